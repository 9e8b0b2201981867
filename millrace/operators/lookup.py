"""Skew-safe dimension joins for large tables where one key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FANOUT, _SALT = "_fanout", "_salt"


@dataclass(frozen=True)
class LookupLimits:
    """Tuning thresholds for a lookup join. They do not affect the result."""

    broadcast_rows: int = 1_000_000
    rows_per_task: int = 2_000_000
    hot_keys: int = 10_000
    sample_one_in: int = 1_000


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    row_id: str,
    how: str = "left",
    dimension_rows: int | None = None,
    keys_like: DataFrame | None = None,
    limits: LookupLimits = LookupLimits(),
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has a few fixed-width columns and unique join keys ``on``.

    The dimension is counted, unless ``dimension_rows`` is given, and broadcast if it is small.
    Otherwise both sides are shuffled, and each hot key is salted by ``row_id`` across as many
    tasks as it needs, with its dimension row replicated for each salt. Pass ``keys_like`` to
    detect hot keys from a DataFrame that is cheaper to read than ``rows``. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``.
    """
    keys = list(on)
    if (
        dimension.count() if dimension_rows is None else dimension_rows
    ) <= limits.broadcast_rows:
        return rows.join(F.broadcast(dimension), keys, how)

    hot_keys = F.broadcast(
        _find_hot_keys(rows if keys_like is None else keys_like, keys, row_id, limits)
    )
    fanout = F.coalesce(F.col(_FANOUT), F.lit(1))
    # Null join keys never match, so their rows can go to any partition.
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    id_hash = F.xxhash64(row_id)
    salted = rows.join(hot_keys, keys, "left").withColumn(
        _SALT, F.when(has_key, F.pmod(id_hash, fanout)).otherwise(id_hash)
    )
    replicated = dimension.join(hot_keys, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), fanout - 1))
    )
    return (
        salted.drop(_FANOUT)
        .join(replicated.drop(_FANOUT), [*keys, _SALT], how)
        .drop(_SALT)
    )


def _find_hot_keys(
    rows: DataFrame, keys: list[str], row_id: str, limits: LookupLimits
) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of tasks each needs.

    Row counts are estimated by sampling on a hash of the id. The sample is deterministic, and
    Spark can push it down below deduplication. A key excluded by the ``hot_keys`` limit accounts
    for less than 1 / ``hot_keys`` of the rows.
    """
    is_sampled = F.pmod(F.xxhash64(F.lit("sample"), row_id), limits.sample_one_in) == 0
    num_tasks = F.ceil(F.count("*") * limits.sample_one_in / limits.rows_per_task)
    fanouts = rows.where(is_sampled).groupBy(*keys).agg(num_tasks.alias(_FANOUT))
    return (
        fanouts.where(F.col(_FANOUT) > 1)
        .orderBy(F.desc(_FANOUT), *keys)
        .limit(limits.hot_keys)
    )
