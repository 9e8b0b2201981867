"""Ranks, running totals and lag over window partitions too large for one task.

A window function processes each group, or the whole table, in a single task. These operators
produce the same results with one shuffle of the rows, regardless of grouping:

1. Checkpoint and count the rows, and pick evenly spaced rows from a small sample as range
   boundaries (cuts). A large group or a long run of ties simply spans several ranges.
2. Apply the ordinary window function within each range.
3. Add the carry-over from the preceding ranges to each range. Only the group containing a boundary
   can cross it, so the carry-over is one row per range, regardless of data size.

If the rows fit in one range, the boundaries and the last step are skipped. Prefer a plain window
when groups are inherently bounded, such as one row per month.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.sources.scratch import checkpoint, checkpoint_with_count

# Session config for the maximum average number of rows per range. It does not affect results.
ROWS_PER_RANGE_CONF = "spark.millrace.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 250_000

# Ranges are hash-partitioned across tasks, so too few of them cause skew. Every task gets a copy of
# the boundaries, so beyond the maximum the ranges grow in size instead of number.
MIN_RANGES, MAX_RANGES = 30, 65_536

# With one sample per range, the largest range would be about 10x the mean. Oversampling brings it to about 2x.
SAMPLES_PER_RANGE = 16

_RANGE = "_range"
_KEY = "_key"
_CUT = "_cut"
_CARRY = "_carry"


@dataclass(frozen=True)
class Ranking:
    """A sort order on the numeric column ``by``, nulls last, and the names of its output columns.

    Tied values get the same ``rank`` and ``dense_rank`` but a different ``position`` (row number),
    and may span a ``quartile`` boundary.
    """

    by: str
    _: KW_ONLY
    descending: bool = True
    rank: str | None = None
    dense_rank: str | None = None
    position: str | None = None
    quartile: str | None = None


def with_ranks(
    df: DataFrame, *rankings: Ranking, ties: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each ranking's output columns. The tiebreakers in ``ties`` must make the order unique within a group."""
    if within and any(ranking.quartile for ranking in rankings):
        raise ValueError("quartiles are cut over all rows, not within groups")
    checkpointed, row_count = _checkpoint_and_count(df)
    ranked = checkpointed
    for ranking in rankings:
        value = F.col(ranking.by)
        sort_key = F.struct(
            value.isNull(), -value if ranking.descending else value
        ).alias("value")
        ranked = _with_ranking(
            ranked,
            ranking,
            ties,
            _RangePartitions(
                checkpointed, row_count, within, [sort_key, F.struct(*ties)]
            ),
        )
    return ranked.drop(_RANGE)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals that include the current row. ``totals`` maps output names to source columns.

    Nulls count as 0. ``order_by`` should be unique within a group.
    """
    checkpointed, row_count = _checkpoint_and_count(df)
    ranges = _RangePartitions(checkpointed, row_count, within, [F.struct(*order_by)])
    window = ranges.window(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned, offsets = ranges.scan(
        checkpointed,
        inside={
            name: F.zeroifnull(F.sum(source).over(window))
            for name, source in totals.items()
        },
        carried={
            name: _CarryAggregate(
                F.sum(F.when(_matches_range_boundary("group"), F.col(source)))
            )
            for name, source in totals.items()
        },
    )
    total_cols = (
        (offsets[name] + F.col(name)).cast(scanned.schema[name].dataType).alias(name)
        for name in totals
    )
    return scanned.select(*df.columns, *total_cols)


def with_lag(
    df: DataFrame,
    lags: Mapping[str, str],
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add values from the previous row in the group. ``lags`` maps output names to source columns.

    ``order_by`` must be unique within a group. ``position`` names an optional 1-based row number column.
    """
    checkpointed, row_count = _checkpoint_and_count(df)
    # Here a boundary is the last row of its range, so it holds the lag values for the next range's first row.
    values = F.struct(
        *(F.col(source).alias(name) for name, source in lags.items())
    ).alias("values")
    ranges = _RangePartitions(
        checkpointed, row_count, within, [F.struct(*order_by), values], cut_is_last=True
    )
    window = ranges.window(*order_by)
    lag_cols = {name: F.lag(source).over(window) for name, source in lags.items()}
    scanned, offsets = ranges.scan(
        checkpointed,
        inside=lag_cols | {"_position": F.row_number().over(window)},
        carried={"rows": _CarryAggregate(F.count_if(_matches_range_boundary("group")))},
    )
    if ranges.several:
        is_first_row = F.col("_position") == 1
        boundary = F.col(f"{_CARRY}.{_CUT}.values")
        scanned = scanned.withColumns(
            {
                name: F.when(is_first_row, boundary[name]).otherwise(F.col(name))
                for name in lag_cols
            }
        )
    position_cols = (
        [(offsets["rows"] + F.col("_position")).alias(position)] if position else []
    )
    return scanned.select(*df.columns, *lags, *position_cols)


def _checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Assign all rows to range 0, then checkpoint and count them. Every later step must read the same rows."""
    return checkpoint_with_count(df.withColumn(_RANGE, F.lit(0)))


def _with_ranking(
    df: DataFrame, ranking: Ranking, ties: Sequence[str], ranges: _RangePartitions
) -> DataFrame:
    value = F.col(ranking.by)
    order = value.desc_nulls_last() if ranking.descending else value.asc_nulls_last()
    # A range starts at its boundary row, whose value may also occur in earlier ranges. Each distinct
    # value is counted in the range where it ends.
    carried = {
        "rows": _CarryAggregate(F.count_if(_matches_range_boundary("group"))),
        "tied": _CarryAggregate(
            F.count_if(
                _matches_range_boundary("group") & _matches_range_boundary("value")
            ),
            along=("group", "value"),
        ),
    }
    if ranking.dense_rank:
        carried["values"] = _CarryAggregate(
            F.count_distinct(
                F.when(
                    _matches_range_boundary("group")
                    & ~_matches_range_boundary("value"),
                    value,
                )
            )
        )
    local_ranks = {
        "_position": F.row_number().over(ranges.window(order, *ties)),
        "_rank": F.rank().over(ranges.window(order)),
        "_dense_rank": F.dense_rank().over(ranges.window(order)),
    }
    scanned, offsets = ranges.scan(df, local_ranks, carried)

    rank = F.col("_rank")
    position = offsets["rows"] + F.col("_position")
    results = (
        (
            ranking.rank,
            offsets["rows"] + rank - F.when(rank == 1, offsets["tied"]).otherwise(0),
        ),
        (ranking.dense_rank, F.col("_dense_rank") + offsets.get("values", 0)),
        (ranking.position, position),
        (ranking.quartile, _quartile(position, ranges.size)),
    )
    return scanned.select(
        *df.columns, *(result.alias(name) for name, result in results if name)
    )


def _quartile(position: Column, row_count: int) -> Column:
    """Compute NTILE(4): four buckets whose sizes differ by at most one, with the larger ones first."""
    bucket_size, remainder = divmod(row_count, 4)
    q1_end, q2_end, q3_end = (
        bucket_size * bucket + min(remainder, bucket) for bucket in (1, 2, 3)
    )
    return (
        F.when(position <= q1_end, 1)
        .when(position <= q2_end, 2)
        .when(position <= q3_end, 3)
        .otherwise(4)
    )


class _CarryAggregate(NamedTuple):
    """A per-range aggregate, accumulated over consecutive ranges whose boundaries match on the ``along`` fields."""

    aggregate: Column
    along: tuple[str, ...] = ("group",)


def _matches_range_boundary(field: str) -> Column:
    """Check whether a row's key matches its range's upper boundary on ``field``. For use in carry aggregates."""
    return F.col(f"{_KEY}.{field}") == F.col(f"{_CUT}.{field}")


class _RangePartitions:
    """Range partitioning of a checkpoint with ``size`` rows, ascending by group and then by ``order``."""

    def __init__(
        self,
        checkpointed: DataFrame,
        size: int,
        within: Sequence[str],
        order: Sequence[Column],
        cut_is_last: bool = False,
    ):
        self.stored = checkpointed
        self.size = size
        self.within = within
        self.cut_is_last = cut_is_last
        self.key = F.struct(
            (F.struct(*within) if within else F.lit(0)).alias("group"), *order
        )
        rows_per_range = int(
            checkpointed.sparkSession.conf.get(
                ROWS_PER_RANGE_CONF, str(DEFAULT_ROWS_PER_RANGE)
            )
        )
        self.several = size > rows_per_range
        self.length = max(
            min(rows_per_range, size // MIN_RANGES + 1), 2 * size // MAX_RANGES + 1
        )

    def window(self, *order: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.within, _RANGE).orderBy(*order)

    def scan(
        self,
        df: DataFrame,
        inside: dict[str, Column],
        carried: Mapping[str, _CarryAggregate],
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with the ``inside`` window expressions evaluated per range, and an offset column
        for each ``carried`` aggregate: its sum over the preceding ranges of the row's group.
        """
        if not self.several:
            return df.withColumns(inside), dict.fromkeys(
                carried, F.lit(0).cast("bigint")
            )

        # Use enough binary search steps for at least twice the expected number of boundaries.
        steps = (2 * self.size // self.length).bit_length()
        boundaries = self._cuts(at_most=2**steps - 1)
        carries = self._carries(
            self._placed(self.stored, boundaries, steps), boundaries, carried
        )
        is_same_group = F.col(f"{_CARRY}.{_CUT}.group") == self.key["group"]
        scanned = (
            self._placed(df, boundaries, steps)
            .withColumns(inside)
            .join(F.broadcast(carries), _RANGE, "left")
            .withColumn(_CARRY, F.when(is_same_group, F.col(_CARRY)))
        )
        return scanned, {name: F.zeroifnull(F.col(_CARRY)[name]) for name in carried}

    def _cuts(self, at_most: int) -> Column:
        """Return the sorted boundary keys as a single array that every task can search."""
        samples_per_range = min(SAMPLES_PER_RANGE, self.length)
        is_sampled = (
            F.pmod(F.xxhash64(_KEY), math.ceil(self.length / samples_per_range)) == 0
        )
        sample = (
            self.stored.select(self.key.alias(_KEY))
            .where(is_sampled)
            .distinct()
            .orderBy(_KEY)
        )
        numbered = sample.limit(at_most * samples_per_range).withColumn(
            "number", F.row_number().over(Window.orderBy(_KEY))
        )
        boundaries = numbered.where(F.col("number") % samples_per_range == 0)
        return checkpoint(boundaries.agg(F.sort_array(F.collect_list(_KEY)))).scalar()

    def _placed(self, df: DataFrame, boundaries: Column, steps: int) -> DataFrame:
        """Assign each row its range index, the number of boundaries before it, by binary search.

        Do not filter on the range: Spark would push the predicate down and double its size at every step.
        """
        key, range_index = F.col(_KEY), F.col(_RANGE)
        df = df.withColumns({_KEY: self.key, _RANGE: F.lit(0)})
        for stride in (2**step for step in reversed(range(steps))):
            boundary = F.get(boundaries, range_index + (stride - 1))
            is_past_boundary = key > boundary if self.cut_is_last else key >= boundary
            df = df.withColumn(
                _RANGE, range_index + F.when(is_past_boundary, stride).otherwise(0)
            )
        return df

    @staticmethod
    def _carries(
        partitioned: DataFrame,
        boundaries: Column,
        carried: Mapping[str, _CarryAggregate],
    ) -> DataFrame:
        """For each range except the first, return its lower boundary and the sums carried across it."""
        upper_boundary = F.get(boundaries, F.col(_RANGE))
        running_totals = (
            F.sum(name)
            .over(
                Window.partitionBy(*(f"{_CUT}.{field}" for field in fields)).orderBy(
                    _RANGE
                )
            )
            .alias(name)
            for name, (_, fields) in carried.items()
        )
        return (
            partitioned.withColumn(_CUT, upper_boundary)
            .groupBy(_RANGE)
            .agg(*(aggregate.alias(name) for name, (aggregate, _) in carried.items()))
            .withColumn(_CUT, upper_boundary)
            .select(_RANGE, _CUT, *running_totals)
            .select(
                (F.col(_RANGE) + 1).alias(_RANGE),
                F.struct(_CUT, *carried).alias(_CARRY),
            )
        )
