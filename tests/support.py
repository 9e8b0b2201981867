"""Test helpers for comparing Spark results with DuckDB and writing small exports."""

from __future__ import annotations

import csv
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.frames import create_summary_df
from millrace.operators.ordered import ROWS_PER_RANGE_CONF
from millrace.session import job_pool
from millrace.tables import SEQUENCE_COLUMN, TABLES


class PlantUnderTest(NamedTuple):
    folder: str
    spread: bool


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure_partitioning(spark: SparkSession, spread: bool = True):
    """If ``spread`` is set, simulate a large dataset by using many partitions, and many ranges for ordered data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_RANGE_CONF: "12",
    }
    return configured(spark, settings if spread else {})


def run_jobs_concurrently(
    spark: SparkSession, plant: PlantUnderTest, jobs: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run ``jobs`` on ``plant`` concurrently. Each future holds an Arrow table or the job's exception."""
    with configure_partitioning(spark, plant.spread), job_pool(spark) as submit:
        futures = {
            name: submit(lambda job: job(spark, plant.folder).toArrow(), job)
            for name, job in jobs.items()
        }
        wait(futures.values())
    return futures


def query(folder: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet exports in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, folder: str | Path, sql: str) -> None:
    assert_tables_equal(result.toArrow(), query(folder, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def write_exports(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all twelve exports as Parquet. Omitted tables are empty and omitted columns are null.

    Rows without a sequence number are numbered in input order.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        rows = [
            {SEQUENCE_COLUMN: position, **row}
            for position, row in enumerate(tables.get(name, ()), 1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(table.export_schema))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def copy_exports_as_csv(plant: str, folder: Path, without: str = "") -> str:
    """Copy the Parquet exports in ``plant`` to ``folder`` as CSV files, without using Spark."""
    folder.mkdir(parents=True)
    for name in TABLES.keys() - {without}:
        table = pq.read_table(Path(plant, f"{name}.parquet"))
        with (folder / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, table.column_names)
            writer.writeheader()
            writer.writerows(table.to_pylist())
    return str(folder)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame with multiple partitions."""
    return create_summary_df(spark, rows, schema).repartition(3)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect a small DataFrame into a dict of rows keyed by ``key_cols``, using tuples for composite keys."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_latest_execution_id()
    settings = {
        "spark.sql.ui.explainMode": "formatted",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with configured(spark, settings):
        yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def find_plan_nodes(plans: Iterable[str], node_type: str) -> list[str]:
    """Return the descriptions of the executed ``node_type`` nodes in ``plans``."""
    nodes = []
    for plan in plans:
        tree, *details = plan.split("\n\n")
        executed_ids = set(
            re.findall(
                rf"- {node_type} *\((\d+)\)", tree.split("== Initial Plan ==")[0]
            )
        )
        nodes += [
            node
            for node in details
            if (id_match := re.match(r"\s*\((\d+)\)", node))
            and id_match[1] in executed_ids
        ]
    return nodes
