"""Storage layout of warehouse tables, and consistent snapshots of their versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import null_if_missing
from millrace.functions.times import to_date
from millrace.sources.files import Folder
from millrace.sources.plant import StoredPlant
from millrace.sources.store import TableStore
from millrace.tables import (
    MONTH_COLUMN,
    PURCHASE_ORDER_LINES,
    TABLES,
    TEXT,
    Field,
    Table,
)

COMPLETED_LOADS_FOLDER = "completed_loads"
QUARANTINE_FOLDER = "quarantine"


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match the warehouse schema of ``table``.

    Extra columns are dropped. Missing columns, missing-value placeholders, NaN and numbers that overflow
    their type become null. The result is prepared for writing by :func:`apply_storage_layout`.
    """
    if table.id not in df.columns:
        raise ValueError(f"the rows for {table.name} have no column {table.id}")

    def get_source_column(field: Field) -> Column:
        if field.name not in df.columns:
            return F.lit(None)
        return null_if_missing(field.name) if field.type == TEXT else F.col(field.name)

    typed_df = df.select(
        *(
            get_source_column(field).try_cast(field.type).alias(field.name)
            for field in table.fields
        )
    )
    if table is PURCHASE_ORDER_LINES:
        typed_df = typed_df.withColumn(
            "line_total", F.col("quantity_ordered") * F.col("unit_price")
        )
    return apply_storage_layout(table, typed_df)


def apply_storage_layout(table: Table, df: DataFrame) -> DataFrame:
    """Add the month partition column if the table has one, and sort within partitions by its lookup columns.

    Partition pruning and Parquet statistics then serve as an index, and neither requires a shuffle.
    """
    sort_columns = table.sorted_by or (table.id,)
    if table.dated_by:
        record_date = to_date(table.dated_by)
        df = df.withColumn(
            MONTH_COLUMN, F.year(record_date) * 100 + F.month(record_date)
        )
        sort_columns = (MONTH_COLUMN, *sort_columns)
    return df.sortWithinPartitions(*sort_columns)


def in_period(
    table: Table, df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter a month-partitioned table to an inclusive date range, pruning all other partitions."""
    month_bounds = (day.year * 100 + day.month for day in (start_date, end_date))
    return df.where(
        F.col(MONTH_COLUMN).between(*month_bounds)
        & to_date(table.dated_by).between(start_date, end_date)
    )


def record_completed_load(warehouse: TableStore) -> None:
    """Record the current version of every table as a consistent snapshot for reports to read."""
    versions = {name: warehouse.versions(name).current() for name in TABLES}
    loads = warehouse.versions(COMPLETED_LOADS_FOLDER)
    loads.publish(
        loads.unused(), {name: version for name, version in versions.items() if version}
    )


def get_last_completed_load(warehouse: TableStore) -> dict[str, int]:
    """Return each table's version as of the last completed load, or an empty dict if there is none."""
    loads = warehouse.versions(COMPLETED_LOADS_FOLDER)
    return loads.note(current) if (current := loads.current()) else {}


def find_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the version folders under ``folder`` that are safe to delete once no job is running.

    ``folder`` may be a warehouse or any other folder of stored tables or models. The library
    never deletes anything itself; the list is intended for a retention job.
    """
    store = TableStore(spark, folder)
    pinned_versions = get_last_completed_load(store)
    names = [entry.name for entry in Folder(spark, folder).entries() if entry.is_folder]
    names += [f"{QUARANTINE_FOLDER}/{name}" for name in TABLES] + [""]
    return [
        path
        for name in names
        for path in store.versions(name).superseded([pinned_versions.get(name)])
    ]


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    return bool(get_last_completed_load(TableStore(spark, folder)))


def open_warehouse(spark: SparkSession, warehouse_folder: str) -> StoredPlant:
    """Open the warehouse as of the last completed load, isolated from concurrent and later loads."""
    warehouse = TableStore(spark, warehouse_folder)
    versions = get_last_completed_load(warehouse)
    if not versions:
        raise FileNotFoundError(
            f"no load of the warehouse at {warehouse.path} has completed"
        )
    return StoredPlant(
        {name: warehouse.read(name, version) for name, version in versions.items()}
    )
