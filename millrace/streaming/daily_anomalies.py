"""Incrementally maintain the daily anomaly rate and mean temperature for each machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import share
from millrace.functions.times import to_date
from millrace.reports.common import anomalous
from millrace.sources.merge_table import (
    CHANGE_COLUMN,
    DAYS_PER_PARTITION,
    ChangeSet,
    MergeTable,
)
from millrace.streaming.feed import DerivedFeedJob, reading_schema

_KEY_COLUMNS = ["reading_date", "machine_id"]
_SUM_COLUMNS = (
    "reading_count",
    "anomaly_count",
    "temperature_sum",
    "temperature_count",
)
_SCHEMA = (
    "machine_id bigint, reading_date date, reading_count bigint, anomaly_count bigint, "
    "anomaly_pct decimal(5,2), avg_temperature double, temperature_sum decimal(28,3), temperature_count bigint"
)


class DailyAnomalies(DerivedFeedJob):
    """Aggregate readings by machine and event date, regardless of how late they arrive.

    The table stores exact sums alongside the rates. Each batch applies signed deltas to the sums of
    the affected machine-days, without reading or rewriting any others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = MergeTable(
            spark, f"{folder}/daily", _KEY_COLUMNS, _SCHEMA, DAYS_PER_PARTITION
        )
        ledger_schema = reading_schema(
            "machine_id", "reading_time", "temperature", "is_anomaly"
        )
        super().__init__(spark, folder, ledger_schema, table)

    def derive(self, reading_changes: ChangeSet) -> ChangeSet:
        sign = F.col(CHANGE_COLUMN)
        temperature = F.col("temperature")
        deltas_df = reading_changes.signed.dropna(
            subset=["machine_id", "reading_time"]
        ).select(
            to_date("reading_time").alias("reading_date"),
            "machine_id",
            sign.alias("reading_count"),
            F.when(anomalous(), sign).alias("anomaly_count"),
            (sign * temperature).alias("temperature_sum"),
            F.when(temperature.isNotNull(), sign).alias("temperature_count"),
            F.lit(False).alias("stored"),
        )
        existing_df = self.table.near(deltas_df).select(
            *_KEY_COLUMNS, *_SUM_COLUMNS, F.lit(True).alias("stored")
        )
        daily_totals_df = (
            existing_df.unionByName(deltas_df)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *(
                    F.expr(
                        f"coalesce(sum({name}) FILTER (WHERE stored), 0) AS old_{name}"
                    )
                    for name in _SUM_COLUMNS
                ),
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS new_{name}")
                    for name in _SUM_COLUMNS
                ),
            )
        )
        return ChangeSet.replacing(
            daily_totals_df, old=_build_daily_row("old"), new=_build_daily_row("new")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("temperature_sum", "temperature_count")


def _build_daily_row(prefix: str) -> Column:
    """Build a row struct from the sum columns starting with ``prefix``, or null if the day has no readings."""
    reading_count, anomaly_count, temperature_sum, temperature_count = (
        F.col(f"{prefix}_{name}").alias(name) for name in _SUM_COLUMNS
    )
    metrics = (
        share(anomaly_count, reading_count).alias("anomaly_pct"),
        F.try_divide(temperature_sum.cast("double"), temperature_count).alias(
            "avg_temperature"
        ),
    )
    return F.when(
        reading_count > 0,
        F.struct(
            *_KEY_COLUMNS,
            reading_count,
            anomaly_count,
            temperature_sum,
            temperature_count,
            *metrics,
        ),
    )
