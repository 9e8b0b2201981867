"""Incrementally upsert export batches into a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.versions import DuplicateKeyFilter, top_n_per_group
from millrace.sources.merge_table import (
    ADDED,
    CHANGE_COLUMN,
    IDS_PER_PARTITION,
    WITHDRAWN,
    ChangeSet,
    MergeTable,
)
from millrace.tables import SEQUENCE_COLUMN, Table


def open_merge_table(
    spark: SparkSession, folder: str, table: Table, span: int = IDS_PER_PARTITION
) -> MergeTable:
    """Open ``table`` under ``folder`` with its export schema, one row per id and ``span`` ids per partition."""
    return MergeTable(
        spark, f"{folder}/{table.name}", [table.id], table.export_schema, span
    )


def upsert_batch(
    target: MergeTable,
    batch_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert ``batch_df`` into ``target``, keeping the earliest exported row seen so far for each id.

    The result does not depend on batch boundaries or batch order. The upsert is idempotent,
    so an interrupted run can safely be retried.

    ``transform`` is a row-wise mapping from the batch to the target schema. Only rows whose id may
    already exist in the target or be duplicated in the batch are shuffled for deduplication.
    """
    (key,) = target.key
    existing_df = target.near(batch_df, exact=False)
    duplicate_filter = DuplicateKeyFilter(
        existing_df.select(key).union(batch_df.select(key)), key
    )
    new_df, batch_candidates = (
        transform(df).select(*target.schema.names)
        for df in duplicate_filter.split(batch_df)
    )
    _, existing_candidates = duplicate_filter.split(existing_df)
    changes_df = first_version_changes(
        existing_candidates, batch_candidates, key
    ).signed
    target.commit(
        ChangeSet(
            new_df.withColumn(CHANGE_COLUMN, F.lit(ADDED)).unionByName(changes_df)
        )
    )


def first_version_changes(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> ChangeSet:
    """Return inserts for batch rows that are new or precede existing ones, and deletes for the rows they replace.

    A single shuffle deduplicates the batch and compares each id's earliest row with its existing
    row. An id may be stored twice if a job was interrupted while moving it between two tables; the
    later row is then deleted. Existing columns missing from the batch are null in the inserted rows.
    """
    combined_df = existing_df.withColumn(CHANGE_COLUMN, F.lit(WITHDRAWN)).unionByName(
        batch_df.withColumn(CHANGE_COLUMN, F.lit(ADDED)), allowMissingColumns=True
    )
    key_window = Window.partitionBy(key)
    is_incoming = F.col(CHANGE_COLUMN) == ADDED
    candidates = top_n_per_group(
        combined_df, key_window.orderBy(CHANGE_COLUMN, SEQUENCE_COLUMN), places=3
    )
    # Keep the earliest row, breaking ties in favor of the existing one.
    is_earliest = (
        F.row_number().over(key_window.orderBy(SEQUENCE_COLUMN, CHANGE_COLUMN)) == 1
    )
    return ChangeSet(
        candidates.withColumn("_wins", is_earliest)
        .where(F.col("_wins") == is_incoming)
        .drop("_wins")
    )
