"""Business definitions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.numbers import percent, share, zero_filled
from millrace.functions.times import time_boundaries_between, to_date, start_of_month
from millrace.operators.frames import with_share_of_total
from millrace.sources.plant import Plant
from millrace.tables import SENSOR_MEASURES

QUANTITY_TOTAL_TYPE = "decimal(24,3)"
MONEY_TOTAL_TYPE = "decimal(26,2)"

# Anomaly rate thresholds, in percent, above which a machine is classified as Unstable or Watch.
UNSTABLE_ABOVE_PCT = 8
WATCH_ABOVE_PCT = 3


def equals_flag(column: str, value: str | int, alias: str) -> Column:
    """Return a null-safe flag that is true if the column equals ``value`` and false otherwise."""
    return F.col(column).eqNullSafe(value).alias(alias)


def fill_null_label(column: str, fallback: str = "Unknown") -> Column:
    """Replace nulls in a string column with ``fallback``, so those rows form a labeled group."""
    return F.coalesce(column, F.lit(fallback)).alias(column)


def anomalous() -> Column:
    return equals_flag("is_anomaly", 1, "anomalous")


def completed_maintenance_start() -> Column:
    """Return the start time of a maintenance job if it was completed, otherwise null."""
    return F.when(
        F.col("maintenance_status") == "Completed", F.col("start_time")
    ).alias("serviced_at")


def shift_minutes() -> Column:
    """Return the shift duration as minute boundaries crossed, or 0 if the start or end time is null."""
    minutes = time_boundaries_between("MINUTE", "shift_start_time", "shift_end_time")
    return F.zeroifnull(minutes).alias("shift_minutes")


def scrap_pct() -> Column:
    """Return scrapped units as a percentage of total units (good plus scrapped)."""
    total_units = F.col("units_produced") + F.col("units_scrapped")
    return percent("units_scrapped", total_units).alias("scrap_pct")


def stability_status(pct: Column) -> Column:
    return (
        F.when(pct > UNSTABLE_ABOVE_PCT, "Unstable")
        .when(pct > WATCH_ABOVE_PCT, "Watch")
        .otherwise("Stable")
    )


def time_series_window(period: str | list[str], *partition_columns: str) -> WindowSpec:
    """Return a window partitioned by ``partition_columns`` and ordered by ``period``.

    Intended for DataFrames with one row per series and day, month or quarter, where partition size
    is bounded by the number of periods regardless of the input volume.
    """
    return Window.partitionBy(*partition_columns).orderBy(period)


def group_by_month(
    df: DataFrame, date_column: str, month_alias: str, *group_columns: str
) -> GroupedData:
    """Group by ``group_columns`` and the month of ``date_column``, excluding null dates."""
    return df.where(F.col(date_column).isNotNull()).groupBy(
        *group_columns, start_of_month(date_column).alias(month_alias)
    )


def group_by_key(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, excluding null keys."""
    return df.where(F.col(key).isNotNull()).groupBy(key)


def get_status_distribution(plant: Plant, table: str) -> DataFrame:
    """Return the count and percentage of a table's orders in each status."""
    orders_df = plant.records(table, fill_null_label("order_status"))
    status_counts_df = orders_df.groupBy("order_status").agg(
        F.count("*").alias("order_count")
    )
    return with_share_of_total(status_counts_df, "order_count", "order_pct")


def get_log_units(plant: Plant, *columns: Column | str) -> DataFrame:
    """Return the production logs with zero-filled produced and scrapped units, plus ``columns``."""
    unit_columns = zero_filled("units_produced"), zero_filled("units_scrapped")
    return plant.records("production_logs", *unit_columns, *columns)


def get_sensor_metrics(plant: Plant) -> DataFrame:
    """Return additive sensor metrics that can be summed by ``machine_id`` and ``reading_date``.

    The metrics are ``readings``, ``anomalies``, and each measure's ``_count``, ``_sum`` and ``_squares`` (sum of squares).
    """
    return plant.summable(_get_metrics_per_reading, "machine_id", "reading_date")


def anomaly_counts() -> tuple[Column, Column]:
    """Return the reading and anomaly counts as aggregate expressions over :func:`get_sensor_metrics`."""
    return F.sum("readings").alias("reading_count"), F.sum("anomalies").alias(
        "anomaly_count"
    )


def anomaly_pct() -> Column:
    """Return the anomaly percentage as an aggregate expression over :func:`get_sensor_metrics`."""
    return share(F.sum("anomalies"), F.sum("readings")).alias("anomaly_pct")


def _get_metrics_per_reading(plant: Plant) -> DataFrame:
    reading_date = to_date("reading_time").alias("reading_date")
    metrics = {"readings": F.lit(1), "anomalies": F.col("anomalous").cast("int")}
    for measure in SENSOR_MEASURES:
        value = F.col(measure)
        is_not_null = F.col(measure).isNotNull().cast("int")
        metrics |= {
            f"{measure}_count": is_not_null,
            f"{measure}_sum": value,
            f"{measure}_squares": value * value,
        }
    readings_df = plant.records(
        "sensor_readings", "machine_id", reading_date, *SENSOR_MEASURES, anomalous()
    )
    return readings_df.withColumns(metrics).select(
        "machine_id", "reading_date", *metrics
    )
