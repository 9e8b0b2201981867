"""SparkSession setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running many reports or micro-batches generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, checkpoints from every micro-batch accumulate in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` callable that runs Spark actions concurrently in a thread pool.

    Run alone, a small table underutilizes the cluster, and a large table's straggler tasks leave most of it idle.
    On exit, waits for running jobs and cancels pending ones.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently. The first exception in input order is re-raised."""
    with job_pool(spark) as submit:
        return [future.result() for future in [submit(func, item) for item in items]]
