"""DuckDB cross-check of the counts reported by a reload of the processed tables."""

from millrace.cleaning.single_tables_sql import cleaned_table_sql
from millrace.functions import fragments_sql as q
from millrace.tables import TABLES, TEXT, Field


def _null_count_sql(field: Field) -> str:
    if field.type == TEXT:
        return q.count_where(f"{q.null_if_missing(field.name)} IS NULL")
    return q.count_where(
        f"{field.name if field.is_time else f'TRY_CAST({field.name} AS {field.type})'} IS NULL"
    )


RELOAD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {position} AS load_order, count(*) AS rows_inserted,
        count(*) AS rows_in_table, {" + ".join(map(_null_count_sql, table.fields))} AS null_values
    FROM {cleaned_table_sql(name)}"""
    for position, (name, table) in enumerate(TABLES.items(), 1)
)
