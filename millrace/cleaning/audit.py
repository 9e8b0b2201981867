"""Column-level data quality audit of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cleaning.filling import is_applicable
from millrace.operators.frames import stacked
from millrace.sources.exports import Export, open_export
from millrace.tables import TABLES


def cleaning_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the missing, unparseable and filled values in every column of every export.

    Counts cover all rows, including duplicates. Dates and timestamps are never filled.
    """
    return stacked(
        audit_columns(open_export(spark, raw_folder, table))
        for table in TABLES.values()
    )


def audit_columns(export: Export) -> DataFrame:
    """Audit all columns of one export in a single scan."""
    column_stats = []
    for field in export.table.fields:
        applicable = is_applicable(field)
        missing_count = F.count_if(applicable & export.is_missing(field))
        unusable_count = F.count_if(applicable & export.is_unusable(field))
        column_stats.append(
            F.struct(
                F.lit(export.table.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count_if(applicable).alias("rows_checked"),
                missing_count.alias("missing_values"),
                (unusable_count - missing_count).alias("unreadable_values"),
                (F.lit(0).cast("bigint") if field.is_time else unusable_count).alias(
                    "filled_values"
                ),
            )
        )
    return export.delivered.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
