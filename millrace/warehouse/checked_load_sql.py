"""DuckDB cross-check of the checked load: each table is validated against its parents' loaded rows."""

from millrace.functions import fragments_sql as q
from millrace.tables import TABLES, ComputedValue, Field, Table, UniqueConstraint

_REJECT_REASONS = (
    "bad_required",
    "bad_length",
    "bad_check",
    "bad_reference",
    "bad_unique",
)


def _apply_default_sql(field: Field) -> str:
    if field.default is None:
        return field.name
    default = (
        f"CAST({q.AS_OF} AS TIMESTAMP)"
        if field.default is ComputedValue.NOW
        else repr(field.default)
    )
    return f"coalesce({field.name}, {default}) AS {field.name}"


def _orphan_predicate(field: Field) -> str:
    parent = TABLES[field.parent.table]
    role_filter = (
        f"AND company_role = '{field.parent.role}'" if field.parent.role else ""
    )
    parent_ids_sql = f"SELECT {parent.id} FROM judged_{parent.name} WHERE reason IS NULL {role_filter}"
    return f"({field.name} IS NOT NULL AND {field.name} NOT IN ({parent_ids_sql}))"


def _duplicate_predicate(table: Table, constraint: UniqueConstraint) -> str:
    in_scope = f"company_role = '{constraint.role}'" if constraint.role else "true"
    partition_keys = ", ".join((*constraint.columns, in_scope, "fault"))
    return f"({in_scope} AND {table.id} > min({table.id}) OVER (PARTITION BY {partition_keys}))"


def _judged(table: Table) -> str:
    def any_of(conditions) -> str:
        return " OR ".join(conditions) or "false"

    fields = table.fields
    default_count_sql = " + ".join(
        f"CAST({f.name} IS NULL AS INTEGER)" for f in fields if f.default is not None
    )
    return f"""judged_{table.name} AS MATERIALIZED (
    SELECT *, coalesce(fault,
        CASE WHEN {any_of(_duplicate_predicate(table, constraint) for constraint in table.unique)} THEN 'bad_unique' END) AS reason
    FROM (
        SELECT *, CASE
            WHEN {any_of(f"{f.name} IS NULL" for f in fields if f.required)} THEN 'bad_required'
            WHEN {any_of(f"length({f.name}) > {f.max_length}" for f in fields if f.max_length)} THEN 'bad_length'
            WHEN {any_of(f"NOT ({f.check.condition(f.name)})" for f in fields if f.check)} THEN 'bad_check'
            WHEN {any_of(map(_orphan_predicate, table.foreign_keys))} THEN 'bad_reference' END AS fault
        FROM (SELECT {", ".join(map(_apply_default_sql, fields))}, {default_count_sql} AS defaults FROM {q.deduplicate_and_parse(table)})))"""


VALIDATION_CTES = "WITH " + ", ".join(map(_judged, TABLES.values()))

WAREHOUSE_CHECKED_LOAD = VALIDATION_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS rows_offered,
        {", ".join(q.count_where(f"reason = '{reason}'") + f" AS {reason}" for reason in _REJECT_REASONS)},
        {q.count_where("reason IS NULL")} AS rows_loaded,
        {q.total("CASE WHEN reason IS NULL THEN defaults END", "BIGINT")} AS defaults_applied
    FROM judged_{name}""" for name in TABLES)
