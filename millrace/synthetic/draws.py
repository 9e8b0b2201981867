"""Deterministic pseudorandom column expressions derived from a seed, a row id and a name.

Unlike ``rand``, the values are stable across partitioning and task retries. This also lets
a child row recompute its parent's values from the parent's id, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.times import SECONDS_PER_DAY, start_of_day

Number = Column | float


@dataclass(frozen=True)
class RowSampler:
    """Samples random values for one row of a table. Each ``name`` gives an independent sample."""

    seed: int
    table: str
    row: Column

    def unit(self, name: str) -> Column:
        """Sample uniformly from [0, 1)."""
        row_hash = F.xxhash64(
            F.lit(f"{self.seed}/{self.table}/{name}"), self.row.cast("bigint")
        )
        return F.shiftrightunsigned(row_hash, 11) / 2.0**53

    def uniform(self, name: str, low: Number, high: Number) -> Column:
        return self.unit(name) * (high - low) + low

    def whole(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return F.floor(self.unit(name) * (high - low + 1)) + low

    def normal(self, name: str, mean: Number, stddev: Number) -> Column:
        radius = F.sqrt(-2 * F.log(1 - self.unit(f"{name} radius")))
        return radius * F.cos(2 * math.pi * self.unit(f"{name} angle")) * stddev + mean

    def chance(self, name: str, probability: float) -> Column:
        return self.unit(name) < probability

    def pick(self, name: str, options: Sequence) -> Column:
        return F.lit(list(options))[self.whole(name, 0, len(options) - 1).cast("int")]

    def weighted(self, name: str, weights: Mapping[str, int]) -> Column:
        sample = self.unit(name) * sum(weights.values())
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(
                F.when(sample < threshold, option)
                for option, threshold in cumulative_weights
            )
        )

    def by_kind(
        self, name: str, category: Column, ranges: Mapping[str, tuple[float, float]]
    ) -> Column:
        """Sample uniformly from the range that ``ranges`` defines for the row's ``category``."""
        return F.coalesce(
            *(
                F.when(category == key, self.uniform(name, *bounds))
                for key, bounds in ranges.items()
            )
        )

    def day(self, name: str, start_date: date, end_date: date) -> Column:
        return F.date_add(
            F.lit(start_date),
            self.whole(name, 0, (end_date - start_date).days).cast("int"),
        )

    def moment(
        self, name: str, start_date: date, end_date: date, places: int = 0
    ) -> Column:
        """Sample a timestamp between the starts of the two dates, with ``places`` fractional-second digits."""
        seconds = self.uniform(name, 0, (end_date - start_date).days * SECONDS_PER_DAY)
        return add_seconds(
            start_of_day(start_date), seconds.cast(f"decimal(18,{places})")
        )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
