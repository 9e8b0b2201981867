"""Helpers for building result DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.numbers import share
from millrace.sources.scratch import checkpoint_with_metrics


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_share_of_total(
    groups: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each group's ``count_col`` as a percentage of the grand total.

    The total is computed while the groups are checkpointed. A subquery would recompute the groups,
    and a window would move them all into one task.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        groups, F.zeroifnull(F.sum(count_col)).alias("total")
    )
    return checkpointed.withColumn(
        output_col, share(count_col, F.lit(metrics["total"]))
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame for a job summary, such as one row per table.

    Passing the rows as an Arrow table creates a local relation, so using it starts no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
