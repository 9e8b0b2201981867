"""Sum events over time intervals without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import with_running_totals


def sum_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    *,
    key: str,
    interval_id: str,
    start: str,
    end: str,
    event_id: str,
    time: str,
    summed: Sequence[str],
) -> DataFrame:
    """For each interval, sum the ``summed`` columns of the events in [start, end) with the same ``key``.

    A range join would emit each event once per covering interval, which is quadratic for a hot
    key. Instead, interval endpoints are sorted together with the events, and an interval's total
    is the running total at its end minus the running total at its start. Use exact numeric
    types for ``summed``. Zero-length and open-ended intervals are omitted.
    """
    valid_intervals = intervals.where(
        F.col(key).isNotNull() & (F.col(start) < F.col(end))
    )
    bounds = F.array(
        F.struct(F.col(start).alias(time), F.lit(-1).alias("_sign")),
        F.struct(F.col(end).alias(time), F.lit(1).alias("_sign")),
    )
    endpoints = valid_intervals.select(
        key, F.inline(bounds), F.col(interval_id).alias("_id")
    )
    valid_events = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    timeline = endpoints.withColumn("_is_event", F.lit(False)).unionByName(
        valid_events.select(
            key,
            time,
            F.col(event_id).alias("_id"),
            F.lit(True).alias("_is_event"),
            *summed,
        ),
        allowMissingColumns=True,
    )
    # An endpoint sorts before events with the same timestamp, so its total includes only earlier events.
    endpoint_totals = with_running_totals(
        timeline,
        {f"_{name}": name for name in summed},
        within=[key],
        order_by=[time, "_is_event", "_id"],
    ).where(~F.col("_is_event"))
    return endpoint_totals.groupBy(F.col("_id").alias(interval_id)).agg(
        *(F.sum(F.col(f"_{name}") * F.col("_sign")).alias(name) for name in summed)
    )
