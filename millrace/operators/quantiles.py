"""Exact quantiles and other column summary statistics.

Spark's ``percentile`` and ``median`` collect every distinct value of a column in one task. This
module builds a histogram in one pass and computes its cumulative counts across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.ordered import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with counts, mean, standard deviation, min, max and exact quartiles.

    Quantile q is at position q * (n - 1) of the sorted values, with linear interpolation for
    fractional positions. Empty input produces an empty result.
    """
    value = F.col("value")
    frequency = F.col("copies")
    n = F.col("value_count")
    sum_of_squares = F.sum(frequency * F.pow(value - F.col("mean_value"), 2))
    stats = (
        _build_histogram(df, columns)
        .groupBy("column_name", "value_count", "mean_value")
        .agg(
            F.sum(frequency - F.col("counted")).alias("null_count"),
            F.when(n > 1, F.sqrt(F.try_divide(sum_of_squares, n - 1))).alias(
                "stddev_value"
            ),
            F.min(value).alias("min_value"),
            *(_quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )
    return stats.select(
        "column_name",
        "null_count",
        "value_count",
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    medians = describe(df, columns).select("column_name", "p50").collect()
    return dict.fromkeys(columns) | {name: median for name, median in medians}


def _build_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their frequency (``copies``) and cumulative count (``through``).

    Every row also includes its column's ``value_count`` and ``mean_value``.
    """
    # Identify columns by index until after aggregation to keep the grouping key small.
    col_index = F.col("number")
    col_indices = range(len(columns))
    values = F.array(*(F.col(name).cast("double") for name in columns))
    histogram = (
        df.select(F.posexplode(values).alias("number", "value"))
        .groupBy("number", "value")
        .agg(F.count("*").alias("copies"), F.count("value").alias("counted"))
    )

    # with_running_totals checkpoints its input first, so observe the per-column totals during that pass.
    metric_exprs = {"size": "counted", "sum": "value * counted"}
    observation = Observation()
    column_totals = (
        F.expr(f"coalesce(sum(if(number = {i}, {expr}, 0)), 0) AS {name}{i}")
        for name, expr in metric_exprs.items()
        for i in col_indices
    )
    cumulative = with_running_totals(
        histogram.observe(observation, *column_totals),
        {"through": "counted"},
        within=["number"],
        order_by=["value"],
    )
    metrics = observation.get
    count, total = (
        F.get(F.lit([metrics[f"{name}{i}"] for i in col_indices]), col_index)
        for name in metric_exprs
    )
    return cumulative.withColumns(
        {
            "column_name": F.get(F.lit(list(columns)), col_index),
            "value_count": count.cast("bigint"),
            "mean_value": F.try_divide(total, count),
        }
    )


def _quantile(q: float) -> Column:
    position = (F.col("value_count") - 1) * q
    lower, upper = (
        F.min(F.when(F.col("through") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
