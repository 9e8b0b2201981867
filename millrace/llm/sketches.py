"""A mergeable quantile sketch with bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is the count of values per logarithmic bucket, stored as rows. Merging sums the counts, so Spark
builds partial sketches in each task and shuffles only those, regardless of group size. The result does
not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sentinel bucket for zero. It sorts below all other buckets, and its representative value underflows to 0.
_ZERO_BUCKET = -(2**40)


@dataclass(frozen=True)
class QuantileSketches:
    """One sketch per group of ``keys``. ``buckets`` has the key columns, ``bucket`` and ``count``."""

    buckets: DataFrame
    keys: Sequence[str]
    growth: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        relative_error: float = 0.01,
    ) -> QuantileSketches:
        """Build sketches of the non-negative column ``value_col``, ignoring nulls."""
        growth = (1 + relative_error) / (1 - relative_error)
        bucket = F.when(
            F.col(value_col) > 0, F.ceil(F.ln(value_col) / math.log(growth))
        ).otherwise(_ZERO_BUCKET)
        return cls(
            df.where(F.col(value_col).isNotNull())
            .groupBy(*keys, bucket.alias("bucket"))
            .count(),
            keys,
            growth,
        )

    def merged(self, keys: Sequence[str]) -> QuantileSketches:
        """Roll up the sketches to ``keys``, a subset of the current grouping keys."""
        buckets = self.buckets.groupBy(*keys, "bucket").agg(
            F.sum("count").alias("count")
        )
        return QuantileSketches(buckets, keys, self.growth)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each sketch's ``count`` and one approximate quantile column per named probability."""
        window = Window.partitionBy(*self.keys)
        bucket_value = 2 * F.pow(F.lit(self.growth), "bucket") / (self.growth + 1)
        cumulative_counts = self.buckets.withColumns(
            {
                "_reached": F.sum("count").over(window.orderBy("bucket")),
                "_total": F.sum("count").over(window),
            }
        )
        estimates = (
            F.min(
                F.when(F.col("_reached") >= probability * F.col("_total"), bucket_value)
            ).alias(name)
            for name, probability in probabilities.items()
        )
        return cumulative_counts.groupBy(*self.keys).agg(
            F.sum("count").alias("count"), *estimates
        )
