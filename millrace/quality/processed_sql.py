"""DuckDB cross-check of rule violations in the processed tables, with one simple query per rule."""

from collections.abc import Iterator

from millrace.cleaning.single_tables_sql import cleaned_table_sql
from millrace.tables import TABLES, Table


def _violation_predicates(table: Table) -> Iterator[tuple[str, str, str]]:
    for field in table.fields:
        name = field.name
        if field.required:
            yield name, "required", f"{name} IS NULL"
        if field.max_length:
            yield name, "length", f"length({name}) > {field.max_length}"
        if field.check:
            yield name, field.check.kind, f"NOT ({field.check.condition(name)})"
        if parent := field.parent:
            parent_ids_sql = f"SELECT {TABLES[parent.table].id} FROM cleaned_{parent.table} WHERE {_role_predicate(parent.role)}"
            yield name, "reference", f"{name} NOT IN ({parent_ids_sql})"
    for rule in table.unique:
        lowest_id_sql = f"min({table.id}) OVER (PARTITION BY {_role_predicate(rule.role)}, {', '.join(rule.columns)})"
        yield rule.columns[
            -1
        ], "unique", f"{_role_predicate(rule.role)} AND {table.id} > {lowest_id_sql}"


def _role_predicate(role: str | None) -> str:
    return f"company_role = '{role}'" if role else "true"


_CLEANED_CTES = ", ".join(
    f"cleaned_{name} AS MATERIALIZED {cleaned_table_sql(name)}" for name in TABLES
)

DQ_PROCESSED_RULES = f"WITH {_CLEANED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{kind}' AS rule_kind, count(*) AS rows_checked,
        count(*) FILTER (WHERE broken) AS violations, min(id) FILTER (WHERE broken) AS first_violating_id
    FROM (SELECT {table.id} AS id, {predicate} AS broken FROM cleaned_{name})"""
    for name, table in TABLES.items()
    for column, kind, predicate in _violation_predicates(table)
)
