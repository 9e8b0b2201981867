"""Load the processed tables into the warehouse."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cleaning.filling import get_cleaned_type
from millrace.cleaning.full_run import AUDIT_TABLE
from millrace.cleaning.kpis import KPI_TABLE
from millrace.operators.frames import create_summary_df
from millrace.quality.processed import VIOLATIONS_TABLE
from millrace.session import job_pool
from millrace.sources.csv import ExportError, read_csv_text, cast_columns
from millrace.sources.files import Folder
from millrace.sources.store import StagedVersion, TableStore
from millrace.tables import TABLES, Table
from millrace.warehouse.layout import conform_to_schema, record_completed_load

log = logging.getLogger(__name__)

REPORTING_TABLES = (KPI_TABLE, AUDIT_TABLE, VIOLATIONS_TABLE)
REPORT_SCHEMA = (
    "table_name string, load_order int, load_action string, "
    "rows_before bigint, rows_inserted bigint, rows_in_table bigint, null_values bigint"
)


class Mode(StrEnum):
    RELOAD = "reload"
    SKIP = "skip"


class LoadError(Exception):
    """Raised when a table fails row count reconciliation."""


class DiscoveryResult(NamedTuple):
    """The loadable tables in a processed folder, and the names of reporting, unknown and missing ones."""

    tables: dict[str, DataFrame]
    reporting: list[str]
    unknown: list[str]
    missing: list[str]


def discover_tables(spark: SparkSession, processed_folder: str) -> DiscoveryResult:
    """Find the processed tables, stored either as cleaning job output or as ``<table>.csv``."""
    folder = Folder(spark, processed_folder)
    store = TableStore(spark, processed_folder)
    if not folder.exists():
        raise ExportError(f"there is no processed folder at {folder.path}")
    tables, reporting, unknown = {}, [], []
    for entry in folder.entries():
        name = entry.name.removesuffix(".csv")
        if name.lower() in REPORTING_TABLES:
            reporting.append(entry.name)
        elif name not in TABLES or name in tables:
            unknown.append(entry.name)
        elif name != entry.name:
            csv_df = read_csv_text(spark, entry.path)
            types = {
                f.name: get_cleaned_type(f)
                for f in TABLES[name].fields
                if f.name in csv_df.columns
            }
            tables[name] = cast_columns(csv_df, types)
        elif store.has(name):
            tables[name] = store.read(name)
    return DiscoveryResult(
        tables, reporting, unknown, [name for name in TABLES if name not in tables]
    )


def load_warehouse(
    spark: SparkSession,
    processed_folder: str,
    warehouse_folder: str,
    mode: Mode | str = Mode.RELOAD,
) -> DataFrame:
    """Load the tables found by :func:`discover_tables` using :func:`load_tables`, skipping other entries."""
    discovered = discover_tables(spark, processed_folder)
    for name in discovered.unknown:
        log.warning("%s is no plant table and is passed over", name)
    for name in discovered.missing:
        log.warning("%s has no processed file and is left as it is", name)
    if not discovered.tables:
        raise ExportError(f"{processed_folder} holds no plant table")
    return load_tables(spark, discovered.tables, warehouse_folder, mode)


def load_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse_folder: str,
    mode: Mode | str = Mode.RELOAD,
) -> DataFrame:
    """Load ``tables`` into the warehouse and return the reconciled counts for each table.

    ``reload`` truncates the tables before loading, children first. ``skip`` leaves non-empty tables
    unchanged, so it resumes an interrupted load. Constraints and defaults are not applied.

    Tables are staged concurrently but published sequentially, parents first, and only after their
    row counts are reconciled. The first failure aborts the load, so no table is ever partially
    loaded or visible before its parents. Reports keep reading the last completed load throughout.
    """
    start_time = time.monotonic()
    warehouse = TableStore(spark, warehouse_folder)
    tables_to_load = [table for table in TABLES.values() if table.name in tables]
    if Mode(mode) is Mode.RELOAD:
        for table in reversed(tables_to_load):
            warehouse.clear(table.name)

    report = []
    with job_pool(spark) as submit:
        futures = [
            submit(_stage_table, warehouse, table, tables[table.name])
            for table in tables_to_load
        ]
        for table, future in zip(tables_to_load, futures):
            staged, row_count, null_count = future.result()
            if staged:
                staged.publish()
            action, rows_before, rows_inserted = (
                ("loaded", 0, staged.rows_sent) if staged else ("skipped", row_count, 0)
            )
            log.info(
                "%s: %s, %d rows inserted, %d stored",
                table.name,
                action,
                rows_inserted,
                row_count,
            )
            load_order = list(TABLES).index(table.name) + 1
            report.append(
                (
                    table.name,
                    load_order,
                    action,
                    rows_before,
                    rows_inserted,
                    row_count,
                    null_count,
                )
            )
    record_completed_load(warehouse)
    log.info("%d tables handled in %.1f s", len(report), time.monotonic() - start_time)
    return create_summary_df(spark, report, REPORT_SCHEMA)


def _stage_table(
    warehouse: TableStore, table: Table, rows: DataFrame
) -> tuple[StagedVersion | None, int, int]:
    """Stage ``rows`` unless the table has data. Return the staged version (or None), row count and null count."""
    if warehouse.has(table.name):
        row_count, null_count = _count_rows_and_nulls(table, warehouse.read(table.name))
        if row_count:
            return None, row_count, null_count
    staged = warehouse.draft(table.name, conform_to_schema(table, rows))
    row_count, null_count = _count_rows_and_nulls(table, staged.rows)
    if row_count != staged.rows_sent:
        raise LoadError(
            f"{table.name}: {staged.rows_sent} rows were inserted but {row_count} are stored"
        )
    return staged, row_count, null_count


def _count_rows_and_nulls(table: Table, rows: DataFrame) -> tuple[int, int]:
    row_count, *non_null_counts = rows.agg(
        F.count("*"), *map(F.count, table.columns)
    ).collect()[0]
    return row_count, row_count * len(non_null_counts) - sum(non_null_counts)
