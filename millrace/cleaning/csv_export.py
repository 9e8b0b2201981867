"""Export the processed tables as CSV, with control totals for downstream reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from millrace.cleaning.full_run import run_cleaning
from millrace.cleaning.kpis import KPI_TABLE
from millrace.operators.frames import stacked
from millrace.sources.store import CSV, TableStore
from millrace.tables import SNAPSHOT_DATE, TABLES, TIME


def processed_csv_export(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Clean all exports and overwrite the twelve tables and the KPI summary in ``output_folder`` as CSV.

    Any failure aborts the job. Returns :func:`compute_control_totals` for each table, read back from the files.
    """
    store = TableStore.at(spark, output_folder, "processed-csv")
    run_cleaning(spark, raw_folder, store.path, snapshot, CSV, partial_kpis=False)
    return stacked(
        compute_control_totals(name, store.read(name)) for name in (*TABLES, KPI_TABLE)
    )


def compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute per-column row and null counts plus, by type, the total code points, sum or max timestamp."""

    def build_column_totals(position: int, field: StructField) -> Column:
        def cast_if_type(
            source_types: type | tuple[type, ...], target_type: str
        ) -> Column:
            return (
                F.col(field.name)
                if isinstance(field.dataType, source_types)
                else F.lit(None)
            ).cast(target_type)

        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            F.sum(F.char_length(cast_if_type(StringType, "string"))).alias(
                "text_length"
            ),
            F.sum(cast_if_type(NumericType, "double")).alias("number_sum"),
            F.max(cast_if_type((DateType, TimestampNTZType), TIME)).alias(
                "latest_time"
            ),
        )

    column_totals = (
        build_column_totals(position, field)
        for position, field in enumerate(df.schema, 1)
    )
    return df.agg(F.array(*column_totals).alias("columns")).select(F.inline("columns"))
