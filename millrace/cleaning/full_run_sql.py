"""DuckDB reference query for validating the row counts reported by the full cleaning job."""

from millrace.cleaning.single_tables_sql import FILLED
from millrace.tables import TABLES

CLEANING_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, rows_read, rows_read - different AS exact_duplicates,
        different - ids AS key_duplicates, ids AS rows_written
    FROM (
        SELECT count(*) AS rows_read, count(DISTINCT {table.id}) AS ids,
            (SELECT count(*) FROM (SELECT DISTINCT {FILLED[name]} FROM {name})) AS different
        FROM {name})"""
    for name, table in TABLES.items()
)
