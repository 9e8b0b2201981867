"""End-to-end cleaning job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from millrace.cleaning.audit import audit_columns
from millrace.cleaning.features import TABLE_DEPENDENCIES, enrich_table
from millrace.cleaning.filling import fill_missing_values
from millrace.cleaning.kpis import KPI_TABLE, kpi_summary
from millrace.operators.frames import create_summary_df
from millrace.operators.versions import (
    DuplicateKeyFilter,
    count_distinct_rows,
    first_versions,
)
from millrace.session import job_pool, run_concurrently
from millrace.sources.exports import Export, open_export
from millrace.sources.store import PARQUET, StagedVersion, TableStore
from millrace.tables import SEQUENCE_COLUMN, SNAPSHOT_DATE, TABLES

log = logging.getLogger(__name__)

AUDIT_TABLE = "cleaning_audit"
AUDIT_SCHEMA = (
    "table_name string, column_name string, rows_checked bigint, "
    "missing_values bigint, unreadable_values bigint, filled_values bigint"
)
REPORT_SCHEMA = "table_name string, rows_read bigint, exact_duplicates bigint, key_duplicates bigint, rows_written bigint"


@dataclass(frozen=True)
class _ProcessedTable:
    draft: StagedVersion
    audit: list[Row]
    distinct_rows: int
    rows_written: int

    @property
    def counts(self) -> tuple[int, int, int, int]:
        """Counts of rows read, exact duplicates, key duplicates and rows written."""
        rows_read = self.audit[0].rows_checked
        return (
            rows_read,
            rows_read - self.distinct_rows,
            self.distinct_rows - self.draft.rows_sent,
            self.rows_written,
        )


def run_cleaning(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    snapshot: date = SNAPSHOT_DATE,
    file_format: str = PARQUET,
    partial_kpis: bool = True,
) -> DataFrame:
    """Process all twelve exports, then write the column audit followed by the KPI summary.

    A missing or empty export aborts the job before anything is written. Tables are staged
    concurrently and published only after all have succeeded. With ``partial_kpis``, KPIs that
    fail to compute are skipped and the rest are still written.

    Returns per-table counts of rows read, exact duplicates dropped (after casting and filling),
    key duplicates dropped (same id as an earlier row but different values) and rows written.
    """
    exports = run_concurrently(
        spark, lambda table: open_export(spark, raw_folder, table), TABLES.values()
    )
    store = TableStore(spark, processed_folder, file_format)

    # Submit dependent tables last, since they read the staged output of their upstream table.
    futures: dict[str, Future] = {}
    with job_pool(spark) as submit:
        for export in sorted(
            exports, key=lambda export: export.table.name in TABLE_DEPENDENCIES
        ):
            futures[export.table.name] = submit(
                _process_export, export, store, snapshot, futures
            )
        results = {name: futures[name].result() for name in TABLES}

    for name, table in results.items():
        table.draft.publish()
        _log_audit_results(name, table)
    audit_rows = [row for table in results.values() for row in table.audit]
    store.write(
        AUDIT_TABLE, create_summary_df(spark, audit_rows, AUDIT_SCHEMA).coalesce(1)
    )
    store.write(
        KPI_TABLE,
        kpi_summary(spark, lambda name: results[name].draft.rows, partial_kpis),
    )
    return create_summary_df(
        spark, [(name, *table.counts) for name, table in results.items()], REPORT_SCHEMA
    )


def _process_export(
    export: Export, store: TableStore, snapshot: date, others: Mapping[str, Future]
) -> _ProcessedTable:
    table, export = export.table, export.parsed_once()
    audit_rows = audit_columns(export).collect()
    filled_df = fill_missing_values(export)
    unique_key_df, duplicate_key_df = DuplicateKeyFilter(filled_df, table.id).split(
        filled_df
    )
    distinct_count = unique_key_df.count() + count_distinct_rows(
        duplicate_key_df, table.id
    )
    deduplicated_df = unique_key_df.unionByName(
        first_versions(duplicate_key_df, table.id)
    ).drop(SEQUENCE_COLUMN)
    enriched_df = enrich_table(
        table.name,
        deduplicated_df,
        lambda name: others[name].result().draft.rows,
        snapshot,
    )
    staged = store.draft(table.name, enriched_df)
    return _ProcessedTable(staged, audit_rows, distinct_count, staged.rows.count())


def _log_audit_results(name: str, table: _ProcessedTable) -> None:
    for stats in table.audit:
        if stats.unreadable_values:
            log.warning(
                "%s.%s: %d unreadable values",
                name,
                stats.column_name,
                stats.unreadable_values,
            )
        if stats.filled_values:
            log.info(
                "%s.%s: %d values filled", name, stats.column_name, stats.filled_values
            )
    log.info(
        "%s: %d rows read, %d exact and %d key duplicates dropped, %d written",
        name,
        *table.counts,
    )
