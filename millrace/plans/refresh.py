"""Resumable pipeline from raw exports to the executive KPIs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cleaning.full_run import run_cleaning
from millrace.functions.numbers import RATIO_TYPE, share
from millrace.operators.frames import stacked
from millrace.quality.processed import check_processed
from millrace.reports import executive
from millrace.sources.files import Folder
from millrace.sources.plant import Source, open_plant
from millrace.sources.store import TableStore
from millrace.tables import OPEN_PRODUCTION_STATUSES, SNAPSHOT_DATE
from millrace.warehouse.layout import open_warehouse
from millrace.warehouse.load import Mode, load_warehouse

log = logging.getLogger(__name__)

STAGES = ("clean", "check", "load", "report")
FIGURES_TABLE = "executive_figures"


def executive_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute five KPIs as percentages: on-time delivery, first-pass yield, scrap, yield and open orders."""
    plant = open_plant(spark, source)
    orders = plant.records(
        "production_orders",
        F.col("order_status").isin(*OPEN_PRODUCTION_STATUSES).alias("open"),
    )
    reports = (
        (
            executive.on_time_delivery_rate(spark, plant),
            {"on_time_delivery": "on_time_pct"},
        ),
        (
            executive.first_pass_yield(spark, plant),
            {"first_pass_yield": "first_pass_yield_pct"},
        ),
        (
            executive.plant_scrap_yield(spark, plant),
            {"scrap_rate": "scrap_pct", "production_yield": "yield_pct"},
        ),
        (
            orders.agg(share(F.count_if("open"), F.count("*")).alias("open_pct")),
            {"open_orders": "open_pct"},
        ),
    )
    return stacked(
        report.select(
            *(
                F.col(column).cast(RATIO_TYPE).alias(name)
                for name, column in metrics.items()
            )
        ).unpivot([], list(metrics), "figure_name", "figure_value")
        for report, metrics in reports
    )


def refresh_plant(
    spark: SparkSession,
    raw_folder: str,
    workspace: str,
    run_id: str,
    snapshot: date = SNAPSHOT_DATE,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Clean the exports, report remaining rule violations, reload the warehouse, and write the executive KPIs.

    Output is written to ``processed``, ``warehouse`` and ``reports`` under ``workspace``. Each completed
    stage is recorded under ``run_id``, and a failure aborts the run, so rerunning with the same id
    resumes at the first incomplete stage. A new id starts from the beginning.

    Returns the KPIs, or None if ``stop_after`` names a stage before the last.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"the stages are {', '.join(STAGES)}, not {stop_after}")
    processed = f"{workspace}/processed"
    warehouse = f"{workspace}/warehouse"
    reports = TableStore(spark, f"{workspace}/reports")
    stage_runners = {
        "clean": lambda: run_cleaning(spark, raw_folder, processed, snapshot),
        "check": lambda: check_processed(spark, processed),
        "load": lambda: load_warehouse(spark, processed, warehouse, Mode.RELOAD),
        "report": lambda: reports.write(
            FIGURES_TABLE, executive_figures(spark, open_warehouse(spark, warehouse))
        ),
    }
    run_folder = Folder(spark, f"{workspace}/runs/{run_id}")
    inputs = {"raw_folder": str(raw_folder), "snapshot": snapshot.isoformat()}

    for stage in STAGES:
        marker_file = f"{stage}.json"
        if not run_folder.exists(marker_file):
            log.info("run %s: starting %s", run_id, stage)
            stage_runners[stage]()
            run_folder.write_json(marker_file, inputs)
        elif (previous_inputs := run_folder.read_json(marker_file)) != inputs:
            raise ValueError(
                f"run {run_id} was started with {previous_inputs}; use a new id for other inputs"
            )
        if stage == stop_after != STAGES[-1]:
            return None
    return reports.read(FIGURES_TABLE)
