"""Run the full report catalog as a single batch."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_summary_df
from millrace.reports.catalog import REPORTS, Report
from millrace.session import run_concurrently
from millrace.sources.plant import SharedPlant
from millrace.sources.store import StagedVersion, TableStore
from millrace.tables import SNAPSHOT_DATE
from millrace.warehouse.layout import open_warehouse

INDEX_TABLE = "report_index"
INDEX_SCHEMA = (
    "report_name string, as_of date, row_count bigint, column_count int, purpose string"
)


def run_reports(
    spark: SparkSession,
    warehouse_folder: str,
    output_folder: str,
    as_of: date = SNAPSHOT_DATE,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Write the reports in ``names`` (all by default), each in its display order, and return their index.

    All reports use the last completed warehouse load and the same ``as_of`` date, even if another
    load is in progress. They run concurrently, share pre-aggregated readings and logs, and replace
    their previous results only after all have succeeded.
    """
    reports = [REPORTS[name] for name in names or REPORTS]
    plant = SharedPlant(open_warehouse(spark, warehouse_folder).tables)
    output_store = TableStore(spark, output_folder)

    def stage_report(report: Report) -> StagedVersion:
        return output_store.draft(
            report.name, report.sorted_for_storing(report.run(spark, plant, as_of))
        )

    staged_versions = run_concurrently(spark, stage_report, reports)
    run_concurrently(spark, StagedVersion.publish, staged_versions)
    index_rows = [
        (report.name, as_of, staged.rows_sent, len(staged.rows.columns), report.purpose)
        for report, staged in zip(reports, staged_versions)
    ]
    return output_store.write(
        INDEX_TABLE, create_summary_df(spark, index_rows, INDEX_SCHEMA).coalesce(1)
    )
