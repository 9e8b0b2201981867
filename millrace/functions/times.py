"""Date and time arithmetic for timezone-naive timestamps.

Plant timestamps have no time zone. Spark's ``date_trunc`` and ``timestampdiff`` would apply the
session time zone, including its DST gaps, so differences are computed by subtraction instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numbers import column

SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def to_date(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_date(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days: 23:00 to 01:00 the next day counts as 1."""
    return F.datediff(to_date(end), to_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as a double, including fractional seconds."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND")) / 1e6


def time_boundaries_between(
    unit: str, start: Column | str, end: Column | str
) -> Column:
    """Count the ``unit`` (HOUR or MINUTE) boundaries crossed: 08:59 to 09:01 counts as one hour."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    interval = F.expr(f"INTERVAL '1' {unit}")
    start_bucket, end_bucket = (
        F.call_function("div", column(ts) - origin, interval) for ts in (start, end)
    )
    return end_bucket - start_bucket
