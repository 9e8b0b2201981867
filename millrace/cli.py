"""The command line: one subcommand per job. Any failure ends with status 1."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.anomaly import jobs as anomaly_jobs
from millrace.anomaly import profile as sensor_statistics
from millrace.anomaly.classifier import Forest
from millrace.cleaning.audit import cleaning_audit
from millrace.cleaning.csv_export import processed_csv_export
from millrace.cleaning.full_run import run_cleaning
from millrace.cleaning.single_tables import process_table
from millrace.plans.refresh import STAGES, refresh_plant
from millrace.plans.report_batch import run_reports
from millrace.quality import constraints
from millrace.quality.processed import check_processed
from millrace.reports.catalog import REPORTS
from millrace.session import build_session, run_concurrently
from millrace.sources.classic_layout import import_classic
from millrace.sources.csv import write_csv
from millrace.sources.exports import open_export
from millrace.sources.merge_table import read_stored_table
from millrace.sources.plant import Source
from millrace.sources.store import FORMATS, PARQUET, TableStore
from millrace.streaming.alerts import AnomalyAlerts
from millrace.streaming.daily_anomalies import DailyAnomalies
from millrace.streaming.ingest import SensorIngest
from millrace.streaming.latest_state import LatestState
from millrace.synthetic.plant import generate_exports
from millrace.tables import MACHINES, SNAPSHOT_DATE, TABLES
from millrace.warehouse.backfill import purchase_order_total_backfill
from millrace.warehouse.checked_load import warehouse_checked_load
from millrace.warehouse.deliveries import open_merge_table, upsert_batch
from millrace.warehouse.history import get_machine_history
from millrace.warehouse.layout import (
    is_warehouse,
    open_warehouse,
    find_superseded_folders,
)
from millrace.warehouse.load import Mode, load_warehouse
from millrace.warehouse.purge import purge_warehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

QUALITY_REPORTS = (
    cleaning_audit,
    constraints.dq_primary_keys,
    constraints.dq_unique_values,
    constraints.dq_foreign_keys,
    constraints.dq_check_rules,
    constraints.dq_required_and_lengths,
    constraints.dq_default_values,
)


def generate(spark: SparkSession, args: Arguments) -> None:
    """Write made-up raw exports to try the other commands on."""
    generate_exports(spark, args.raw, args.scale, args.seed, args.format)


def convert(spark: SparkSession, args: Arguments) -> None:
    """Turn CSV files in the classic CamelCase layout into raw exports."""
    log.info("imported %s", ", ".join(import_classic(spark, args.classic, args.raw)))


def check(spark: SparkSession, args: Arguments) -> None:
    """Write the data-quality reports on the raw exports."""
    store = TableStore(spark, args.output)
    run_concurrently(
        spark,
        lambda report: store.write(report.__name__, report(spark, args.raw)),
        QUALITY_REPORTS,
    )


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean and enrich the raw exports; write the processed tables and the KPI summary."""
    if args.table:
        return process_table(
            spark, args.raw, args.table, args.processed, args.as_of, args.format
        )
    return run_cleaning(spark, args.raw, args.processed, args.as_of, args.format)


def publish_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the processed tables and the KPI summary as CSV, and show control totals read from the files."""
    return processed_csv_export(spark, args.raw, args.output, args.as_of)


def check_cleaned(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the report on the declared rules for the processed tables, and show those that they break."""
    return check_processed(spark, args.processed).where("violations > 0")


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the processed tables into the warehouse."""
    return load_warehouse(spark, args.processed, args.warehouse, args.mode)


def load_checked(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the raw exports under the declared rules, and quarantine the rows that break one."""
    return warehouse_checked_load(spark, args.raw, args.warehouse, args.as_of)


def history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one machine's readings and shift logs of one period."""
    return get_machine_history(
        spark, args.warehouse, args.machine, args.first, args.last
    ).orderBy("record_time")


def purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Purge old orders and retired master records from the warehouse, with what depends on them."""
    return purge_warehouse(spark, args.warehouse, args.before)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the purchase orders with totals recomputed from their lines."""
    return purchase_order_total_backfill(spark, args.raw, args.output)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a further delivery of one export into its stored table."""
    table = TABLES[args.table]
    upsert_batch(
        open_merge_table(spark, args.output, table),
        open_export(spark, args.raw, table).rows,
    )


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one report."""
    chosen = REPORTS[args.name]
    return chosen.sorted(
        chosen.run(spark, _resolve_source(spark, args.source), args.as_of)
    )


def reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all reports from one state of the warehouse."""
    return run_reports(spark, args.warehouse, args.output, args.as_of, args.only)


def refresh(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Clean, check, load and report in one run, which resumes if started again with the same id."""
    return refresh_plant(
        spark, args.raw, args.workspace, args.run_id, args.as_of, args.stop_after
    )


def profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the sensor feed's statistics, label balance and correlations."""
    quartiles = (
        sensor_statistics.sensor_quartiles_approx
        if args.approximate
        else sensor_statistics.sensor_profile
    )
    for statistics in (quartiles, sensor_statistics.sensor_label_balance):
        statistics(spark, args.raw).show(args.rows, truncate=False)
    return sensor_statistics.sensor_label_correlation(spark, args.raw)


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save the anomaly classifier, and show its scores on held-out readings."""
    forest = Forest(args.trees, args.max_depth, args.max_rows, args.min_leaf_share)
    return anomaly_jobs.anomaly_model_training(
        spark, _resolve_source(spark, args.source), args.model, forest
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score all readings with the saved classifier."""
    return anomaly_jobs.anomaly_model_scoring(
        spark, _resolve_source(spark, args.source), args.model, args.output
    )


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job over a folder of arriving sensor readings."""
    match args.job:
        case "ingest" if args.raw:
            job = SensorIngest(
                spark, args.output, open_export(spark, args.raw, MACHINES).rows
            )
        case "alerts" if args.model:
            job = AnomalyAlerts(spark, args.output, args.model)
        case "daily":
            job = DailyAnomalies(spark, args.output)
        case "latest":
            job = LatestState(spark, args.output)
        case _:
            raise ValueError("ingest needs --raw, and alerts needs --model")
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()
    return job.read()


def export(spark: SparkSession, args: Arguments) -> None:
    """Copy a stored table or report to a new folder of CSV files."""
    write_csv(read_stored_table(spark, args.folder, args.name), args.output)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the replaced versions under a folder, which a retention job may remove."""
    for path in find_superseded_folders(spark, args.folder):
        print(path)


def _resolve_source(spark: SparkSession, folder: str) -> Source:
    return open_warehouse(spark, folder) if is_warehouse(spark, folder) else folder


_HELP = {
    "raw": "folder of the raw exports",
    "classic": "folder of CSV files in the classic layout",
    "processed": "folder of the processed tables",
    "warehouse": "folder of the warehouse",
    "source": "folder of the raw exports or of a warehouse",
    "workspace": "folder for the processed tables, the warehouse and the figures",
    "model": "folder of the saved classifier",
    "inbox": "folder in which Parquet files of readings arrive",
    "output": "folder to write to",
    "folder": "folder of stored tables",
    "name": "name of the table or report",
}


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="millrace", description="Factory analytics on Spark."
    )
    root.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    root.add_argument(
        "--rows", type=int, default=25, help="rows of a result to show (default 25)"
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *folders: str, dated: bool = False, **layout
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary, **layout
        )
        sub.set_defaults(job_function=job)
        for folder in folders:
            sub.add_argument(folder, help=_HELP[folder])
        if dated:
            sub.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=SNAPSHOT_DATE,
                help="snapshot date (default %(default)s)",
            )
        return sub

    sub = command(generate, "raw")
    sub.add_argument(
        "--scale", type=float, default=1.0, help="1 gives about 30,000 rows"
    )
    sub.add_argument("--seed", type=int, default=42)
    sub.add_argument("--format", choices=FORMATS, default=PARQUET)
    command(convert, "classic", "raw")
    command(check, "raw", "output")
    sub = command(clean, "raw", "processed", dated=True)
    sub.add_argument("--table", choices=TABLES, help="only this table")
    sub.add_argument("--format", choices=FORMATS, default=PARQUET)
    command(publish_csv, "raw", "output", dated=True)
    command(check_cleaned, "processed")
    command(load, "processed", "warehouse").add_argument(
        "--mode", choices=[m.value for m in Mode], default=Mode.RELOAD
    )
    command(load_checked, "raw", "warehouse", dated=True)
    sub = command(history, "warehouse")
    sub.add_argument("machine", type=int, help="id of the machine")
    for day in ("first", "last"):
        sub.add_argument(day, type=date.fromisoformat, help=f"{day} day of the period")
    sub = command(purge, "warehouse")
    sub.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="orders before this day go",
    )
    command(backfill, "raw", "output")
    command(merge, "raw", "output").add_argument(
        "--table", choices=TABLES, default="production_logs"
    )

    listing = "reports:\n" + "\n".join(
        f"  {name}\n      {entry.purpose}" for name, entry in REPORTS.items()
    )
    sub = command(
        report,
        "source",
        dated=True,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    sub = command(reports, "warehouse", "output", dated=True)
    sub.add_argument(
        "--only", nargs="+", choices=REPORTS, metavar="name", help="just these reports"
    )
    sub = command(refresh, "raw", "workspace", dated=True)
    sub.add_argument(
        "--run-id", required=True, help="names the run, for example by its date"
    )
    sub.add_argument("--stop-after", choices=STAGES)

    command(profile, "raw").add_argument(
        "--approximate", action="store_true", help="estimate the quartiles"
    )
    sub = command(train, "source", "model")
    sub.add_argument("--trees", type=int, default=Forest.trees)
    sub.add_argument(
        "--max-depth",
        type=int,
        default=Forest.max_depth,
        help="up to 30 (default %(default)s)",
    )
    sub.add_argument(
        "--max-rows",
        type=int,
        default=Forest.max_rows,
        help="to train on (default %(default)s)",
    )
    sub.add_argument(
        "--min-leaf-share",
        type=float,
        default=Forest.min_leaf_share,
        help="(default %(default)s)",
    )
    command(score, "source", "model", "output")
    sub = command(stream)
    sub.add_argument("job", choices=("ingest", "daily", "latest", "alerts"))
    sub.add_argument("inbox", help=_HELP["inbox"])
    sub.add_argument("output", help="folder for the job's tables and progress")
    sub.add_argument("--raw", help="folder of the machines export, for ingest")
    sub.add_argument("--model", help=_HELP["model"] + ", for alerts")
    sub.add_argument(
        "--every", help="keep running, with a batch every so often, such as '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int)
    command(export, "folder", "name", "output")
    command(superseded, "folder")
    return root


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        result = args.job_function(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        if result is not None:
            result.show(args.rows, truncate=60)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
