"""CLI for the corpus jobs. Each job reads a folder of Parquet tables and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import queries
from millrace.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.document_shards,
    queries.document_token_counts,
    queries.encoding_digests,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="millrace.llm", description="Preparing a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_job_arguments(
            subparsers.add_parser(
                job.__name__.replace("_", "-"), help=inspect.getdoc(job)
            ),
            job,
        )
    _run(parser.parse_args(argv))


def run_job(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run a single job from a standalone script, with the same arguments as its subcommand."""
    _run(_add_job_arguments(argparse.ArgumentParser(), job).parse_args(argv))


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Job
) -> argparse.ArgumentParser:
    parser.description = inspect.getdoc(job)
    parser.set_defaults(job=job, files=None)
    parser.add_argument(
        "tables", help="folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="new folder for the result")
    if "files_folder" in inspect.signature(job).parameters:
        parser.add_argument(
            "--files",
            help="new folder for the files that the job makes; by default a scratch folder",
        )
    return parser


def _run(args: argparse.Namespace) -> None:
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.tables, *filter(None, [args.files])).write.parquet(args.output)
