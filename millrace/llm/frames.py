"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.sources.scratch import new_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes long and are mostly hashes, so keep row groups small and disable dictionary encoding.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives Spark size statistics.
    Upstream shuffle files are no longer needed, so shuffle cleanup is enabled to free disk space immediately.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.options(**PARQUET_OPTIONS).option(
            "parquet.compression.codec.zstd.level", "1"
        )
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that tolerates skewed join keys in ``left``.

    Spark broadcasts ``right`` if its measured size is small. Otherwise it splits skewed partitions,
    which requires both sides to be shuffled for this join. The null-safe comparison forces that
    shuffle, even if one side has just been grouped by the join key.
    """
    right_keys = {key: temp_column_name(key) for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_to_documents(
    documents: DataFrame,
    annotations_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join full documents to a narrow table with at most one row per document, using :func:`skew_safe_join`.

    The narrow table grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the documents.
    """
    return skew_safe_join(documents, annotations_df.hint("shuffle_hash"), on, how)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep one row with the greatest ``order_by`` value per ``key``. Rows with a null key are all kept.

    Duplicates are detected from the key column alone, so a table without any is not shuffled.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = counts.where(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_groups = skew_safe_join(df, duplicate_keys, [key], "semi").groupBy(key)
    deduplicated = duplicate_groups.agg(
        F.max_by(F.struct("*"), F.struct(order_by)).alias("row")
    ).select("row.*")
    return skew_safe_join(df, duplicate_keys, [key], "anti").union(deduplicated)


def collect_most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest positive ``count_col``, using a histogram to pick the cutoff.

    A sort with a limit would instead send ``limit`` rows from every partition to a single task.
    """
    bucket = F.floor(16 * F.log2(count_col))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        index
        for (index, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= limit
    ]
    return counts.where(bucket >= min(top_buckets, default=None)).toArrow()


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_block(df: DataFrame) -> GroupedData:
    """Group by ``block`` id. Blocks are partitioned round-robin, since hashing a small number of them causes skew."""
    return df.repartitionById(get_shuffle_partitions(df), "block").groupBy("block")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
