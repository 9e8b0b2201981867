"""Jobs that process a single table or compute the KPIs without running the full cleaning job.

Each job reads the raw export folder, overwrites its table in ``processed_folder`` and returns
the written data. If ``processed_folder`` is omitted, the table is written to a new scratch folder.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.cleaning.features import enrich_table
from millrace.cleaning.filling import fill_missing_values
from millrace.cleaning.kpis import KPI_TABLE, kpi_summary
from millrace.operators.versions import first_versions
from millrace.sources.exports import open_export
from millrace.sources.store import PARQUET, TableStore
from millrace.tables import SEQUENCE_COLUMN, SNAPSHOT_DATE, TABLES


def cleaned_table(spark: SparkSession, raw_folder: str, name: str) -> DataFrame:
    """Cast, fill and deduplicate the table ``name``, keeping the first exported row per id."""
    table = TABLES[name]
    return first_versions(
        fill_missing_values(open_export(spark, raw_folder, table)), table.id
    ).drop(SEQUENCE_COLUMN)


def build_processed_table(
    spark: SparkSession, raw_folder: str, name: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Clean the table ``name`` with :func:`cleaned_table` and add its derived columns."""
    get_cleaned_table = partial(cleaned_table, spark, raw_folder)
    return enrich_table(name, get_cleaned_table(name), get_cleaned_table, snapshot)


def process_table(
    spark: SparkSession,
    raw_folder: str,
    name: str,
    processed_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    file_format: str = PARQUET,
) -> DataFrame:
    """Process the table ``name`` and write it."""
    processed_df = build_processed_table(spark, raw_folder, name, snapshot)
    return TableStore.at(spark, processed_folder, "processed", file_format).write(
        name, processed_df
    )


def plant_kpi_summary(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute and write the KPI summary directly from the exports, reading only the required columns."""
    kpi_df = kpi_summary(
        spark, lambda name: build_processed_table(spark, raw_folder, name, snapshot)
    )
    return TableStore.at(spark, processed_folder, "processed").write(KPI_TABLE, kpi_df)


def etl_companies(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process customers and suppliers, filling missing or unparseable supplier ratings with the supplier median."""
    return process_table(spark, raw_folder, "companies", processed_folder)


def etl_inventory_items(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process inventory items, adding stock status and value. Missing costs are filled with the median."""
    return process_table(spark, raw_folder, "inventory_items", processed_folder)


def etl_purchase_orders(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Process purchase orders, adding the planned lead time and the delay as of ``snapshot``."""
    return process_table(
        spark, raw_folder, "purchase_orders", processed_folder, snapshot
    )


def etl_purchase_order_lines(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process purchase order lines, adding the line total and received rate."""
    return process_table(spark, raw_folder, "purchase_order_lines", processed_folder)


def etl_machines(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Process machines, adding the latest completed maintenance time and an overdue flag."""
    return process_table(spark, raw_folder, "machines", processed_folder, snapshot)


def etl_operators(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process operators, treating a missing or unparseable active flag as inactive."""
    return process_table(spark, raw_folder, "operators", processed_folder)


def etl_production_orders(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process production orders, adding the finish time (from shift logs), delay and completion rate."""
    return process_table(spark, raw_folder, "production_orders", processed_folder)


def etl_sensor_readings(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process sensor readings, filling missing values with each measure's exact plant-wide median."""
    return process_table(spark, raw_folder, "sensor_readings", processed_folder)


def etl_production_logs(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process shift logs, adding the duration, downtime flag, utilization rate and scrap rate."""
    return process_table(spark, raw_folder, "production_logs", processed_folder)


def etl_quality_inspections(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process inspections, parsing manually entered timestamps and defect counts and adding a pass flag."""
    return process_table(spark, raw_folder, "quality_inspections", processed_folder)


def etl_maintenance_logs(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process maintenance logs, adding the job duration and a flag for unplanned work."""
    return process_table(spark, raw_folder, "maintenance_logs", processed_folder)


def etl_shipments(
    spark: SparkSession, raw_folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Process shipments, adding the delay in days and an on-time flag."""
    return process_table(spark, raw_folder, "shipments", processed_folder)
