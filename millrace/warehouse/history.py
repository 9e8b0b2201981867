"""Query a machine's history for a date range without a full table scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import to_date
from millrace.session import run_concurrently
from millrace.sources.plant import open_plant
from millrace.sources.scratch import new_scratch_folder
from millrace.sources.store import TableStore
from millrace.tables import SENSOR_MEASURES, PRODUCTION_LOGS, SENSOR_READINGS, Table
from millrace.warehouse.layout import (
    in_period,
    apply_storage_layout,
    open_warehouse,
    record_completed_load,
)

# Default date range for history queries.
FIRST_DAY = date(2025, 3, 15)
LAST_DAY = date(2025, 6, 14)

_LOG_COLUMNS = (
    "production_order_id",
    "operator_id",
    "shift_end_time",
    "units_produced",
    "units_scrapped",
    "downtime_minutes",
)


def store_history(spark: SparkSession, raw_folder: str, history_folder: str) -> None:
    """Write deduplicated readings and shift logs with their exported values, partitioned by month.

    Rows with a null date get their own partition. The result is a warehouse of just these two tables.
    """
    plant = open_plant(spark, raw_folder)
    store = TableStore(spark, history_folder)

    def stage_table(table: Table):
        return store.draft(
            table.name,
            apply_storage_layout(table, plant.records(table.name, *table.columns[1:])),
        )

    for staged in run_concurrently(
        spark, stage_table, (SENSOR_READINGS, PRODUCTION_LOGS)
    ):
        staged.publish()
    record_completed_load(store)


def get_machine_history(
    spark: SparkSession,
    warehouse_folder: str,
    machine_id: int | None,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per reading and per log of a machine, from ``start_date`` to ``end_date`` inclusive.

    Months outside the range are pruned. Files are sorted by machine, so most of each file is skipped too.
    """
    tables = open_warehouse(spark, warehouse_folder).tables

    def select_records(
        kind: str, table: Table, time_column: str, *columns: str
    ) -> DataFrame:
        df = in_period(table, tables[table.name], start_date, end_date).where(
            F.col("machine_id") == machine_id
        )
        return df.select(
            F.lit(kind).alias("record_kind"),
            F.col(table.id).alias("record_id"),
            "machine_id",
            to_date(table.dated_by).alias("record_date"),
            F.col(time_column).alias("record_time"),
            *columns,
        )

    readings = select_records(
        "reading", SENSOR_READINGS, "reading_time", *SENSOR_MEASURES, "is_anomaly"
    )
    logs = select_records("log", PRODUCTION_LOGS, "shift_start_time", *_LOG_COLUMNS)
    return readings.unionByName(logs, allowMissingColumns=True)


def machine_period_history(
    spark: SparkSession,
    raw_folder: str,
    history_folder: str | None = None,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Store all history and return the period's records for the machine with the most readings (lowest id on ties)."""
    folder = history_folder or new_scratch_folder(spark, "history")
    store_history(spark, raw_folder, folder)
    readings = in_period(
        SENSOR_READINGS,
        TableStore(spark, folder).read(SENSOR_READINGS.name),
        start_date,
        end_date,
    )
    top_machine = (
        readings.groupBy("machine_id")
        .count()
        .dropna()
        .orderBy(F.desc("count"), "machine_id")
        .first()
    )
    return get_machine_history(
        spark, folder, top_machine and top_machine.machine_id, start_date, end_date
    )
