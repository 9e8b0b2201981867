"""DuckDB reference query for validating the cleaning audit."""

from millrace.functions import fragments_sql as q
from millrace.tables import TABLES, TEXT, Field, Table


def _column_audit_sql(table: Table, field: Field) -> str:
    is_missing = f"{q.null_if_missing(field.name) if field.export_type == TEXT else field.name} IS NULL"
    is_unusable = f"{q.parse_field(field)} IS NULL"
    return f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS rows_checked,
        {q.count_where(is_missing)} AS missing_values,
        {q.count_where(f"{is_unusable} AND NOT {is_missing}")} AS unreadable_values,
        {q.count_where("false" if field.is_time else is_unusable)} AS filled_values
    FROM {table.name} {"WHERE company_role = 'Supplier'" if field.name == "quality_rating" else ""}"""


CLEANING_AUDIT = " UNION ALL ".join(
    _column_audit_sql(table, field)
    for table in TABLES.values()
    for field in table.fields
)
