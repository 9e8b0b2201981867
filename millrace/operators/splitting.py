"""An exact, deterministic stratified split."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ordered import Ranking, with_ranks

_DRAW, _SLOT = "_draw", "_slot"
_SLOT_BITS = 12


def with_holdout(
    df: DataFrame, flag_col: str, *, row_id: str, label: str, fraction: float, seed: int
) -> DataFrame:
    """Add ``flag_col``, true for ``fraction`` of the rows in each class, rounded to the nearest row.

    The rows with the lowest id hashes in each class are held out, so the split does not depend on
    row order or partitioning. Finding the cutoff does not require sorting a whole class: hashes
    are uniformly distributed, a histogram identifies the bucket containing the cutoff, and only
    that bucket is ranked.

    ``label`` must be non-null and low-cardinality. ``df`` is read three times, so it should be a
    stored table or a checkpoint.
    """
    hashed = df.withColumn(_DRAW, F.xxhash64(F.lit(seed), row_id))
    bucketed = hashed.select(
        label, row_id, _DRAW, F.shiftright(_DRAW, 64 - _SLOT_BITS).alias(_SLOT)
    )

    # These windows process at most 2 ** _SLOT_BITS rows per class, and the filter keeps one.
    class_window = Window.partitionBy(label)
    holdout_size = F.round(F.sum("count").over(class_window) * fraction).cast("bigint")
    preceding_count = F.sum("count").over(class_window.orderBy(_SLOT)) - F.col("count")
    cutoff_buckets = (
        bucketed.groupBy(label, _SLOT)
        .count()
        .withColumn("_open_places", holdout_size - preceding_count)
        .where(F.col("_open_places").between(1, F.col("count")))
    )
    candidates = with_ranks(
        bucketed.join(F.broadcast(cutoff_buckets), [label, _SLOT]),
        Ranking(_DRAW, descending=False, position="_place"),
        ties=[row_id],
        within=[label],
    )
    cutoffs = (
        candidates.where(F.col("_place") == F.col("_open_places"))
        .select(label, _DRAW, row_id)
        .collect()
    )
    id_hash = F.col(_DRAW)
    holdout_conditions = (
        (F.col(label) == class_)
        & (
            (id_hash < cutoff_hash)
            | ((id_hash == cutoff_hash) & (F.col(row_id) <= cutoff_id))
        )
        for class_, cutoff_hash, cutoff_id in cutoffs
    )
    return hashed.select(
        *df.columns, reduce(or_, holdout_conditions, F.lit(False)).alias(flag_col)
    )
