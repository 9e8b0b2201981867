"""DuckDB cross-checks of the data quality reports, with one simple query per declared rule."""

from collections.abc import Iterable

from millrace.functions import fragments_sql as q
from millrace.tables import TABLES, ComputedValue, Field, Table, UniqueConstraint

_FIELDS = [(table, field) for table in TABLES.values() for field in table.fields]


def _union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _violations_sql(
    table: Table,
    field: Field,
    kind: str,
    predicate: str,
    names: str,
    extra_columns: str = "",
) -> str:
    kind_alias, count_alias, first_id_alias = names.split()
    return f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{kind}' AS {kind_alias},
        count(*) AS rows_checked, {extra_columns} {q.count_where(predicate)} AS {count_alias},
        min({table.id}) FILTER (WHERE {predicate}) AS {first_id_alias}
    FROM {q.deduplicate_and_parse(table)}"""


def _duplicate_values_sql(table: Table, rule: UniqueConstraint) -> str:
    composite_key = " || ':' || ".join(
        f"coalesce(CAST({name} AS VARCHAR), '')" for name in rule.columns
    )
    return f"""
    SELECT '{table.name}' AS table_name, '{rule.name}' AS rule_name,
        {composite_key if len(rule.columns) > 1 else rule.columns[0]} AS shared_value,
        count(*) AS id_count, min({table.id}) AS lowest_id, max({table.id}) AS highest_id
    FROM {q.deduplicate_and_parse(table)} {f"WHERE company_role = '{rule.role}'" if rule.role else ""}
    GROUP BY {", ".join(rule.columns)} HAVING count(*) > 1"""


def _orphan_counts_sql(table: Table, field: Field) -> str:
    parent = TABLES[field.parent.table]
    role_filter = (
        f"WHERE company_role = '{field.parent.role}'" if field.parent.role else ""
    )
    return f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{parent.name}' AS parent_table,
        count(*) AS rows_checked, count(*) - count(pointer) AS null_references,
        count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values
    FROM (
        SELECT {field.name} AS pointer, CASE WHEN {field.name} NOT IN
            (SELECT {parent.id} FROM {q.deduplicate_and_parse(parent)} {role_filter}) THEN {field.name} END AS orphan
        FROM {q.deduplicate_and_parse(table)})"""


DQ_PRIMARY_KEYS = _union_all(
    f"""SELECT '{name}' AS table_name, {table.id} AS id_value, count(*) AS row_count,
        count(DISTINCT row({", ".join(table.columns)})) AS version_count,
        min(export_seq) AS first_export_seq, max(export_seq) AS last_export_seq
    FROM {name} GROUP BY {table.id} HAVING count(*) > 1"""
    for name, table in TABLES.items()
)

DQ_UNIQUE_VALUES = _union_all(
    _duplicate_values_sql(table, rule)
    for table in TABLES.values()
    for rule in table.unique
)

DQ_FOREIGN_KEYS = _union_all(
    _orphan_counts_sql(table, field) for table, field in _FIELDS if field.parent
)

DQ_CHECK_RULES = _union_all(
    _violations_sql(
        table,
        field,
        field.check.kind,
        f"NOT ({field.check.condition(field.name)})",
        "check_kind violations first_violating_id",
        f"{q.count_where(f'({field.check.condition(field.name)}) IS NULL')} AS undecided_rows,",
    )
    for table, field in _FIELDS
    if field.check
)

DQ_REQUIRED_AND_LENGTHS = _union_all(
    _violations_sql(
        table, field, kind, predicate, "rule_kind violations first_violating_id"
    )
    for table, field in _FIELDS
    for kind, constraint, predicate in (
        ("required", field.required, f"{field.name} IS NULL"),
        ("length", field.max_length, f"length({field.name}) > {field.max_length}"),
    )
    if constraint
)

DQ_DEFAULT_VALUES = _union_all(
    _violations_sql(
        table,
        field,
        "now" if field.default is ComputedValue.NOW else field.default,
        f"{field.name} IS NULL",
        "default_value defaulted_rows first_defaulted_id",
    )
    for table, field in _FIELDS
    if field.default is not None
)
