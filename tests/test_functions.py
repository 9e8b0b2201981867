import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.functions import numbers, text, times
from millrace.operators.frames import create_summary_df
from tests.support import configured


def evaluate_column(spark, column, schema, rows):
    return [
        row[0]
        for row in create_summary_df(spark, rows, schema).select(column).collect()
    ]


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_and_percent_avoid_double_rounding(spark, ansi):
    rng = random.Random(3)
    pairs = [
        (
            Decimal(rng.randint(-(10**9), 10**9)) / 1000,
            Decimal(rng.randint(1, 10**7)) / 1000,
        )
        for _ in range(300)
    ]
    pairs += [
        (Decimal(1), Decimal(8)),
        (Decimal(1), Decimal(-8)),
        (Decimal("99999999999.999"), Decimal("0.001")),
    ]
    # Just below a rounding tie, by a margin too small for Spark's decimal division to preserve.
    pairs += [
        (Decimal(125 * 10**17) - Decimal("0.001"), Decimal(10**20)),
        (Decimal(5), Decimal(0)),
        (None, Decimal(1)),
    ]
    schema = "n decimal(24,3), d decimal(24,3)"
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        for column, factor in (
            (numbers.ratio("n", "d"), 1),
            (numbers.percent("n", "d"), 100),
        ):
            expected = [
                (
                    round_half_away_from_zero(factor * Fraction(n) / Fraction(d), 2)
                    if n and d
                    else None
                )
                for n, d in pairs
            ]
            assert evaluate_column(spark, column, schema, pairs) == expected


def test_round_half_even_matches_numpy(spark):
    values = [501.35 * 63.5, 0.125, 0.135, -0.125, 2.675, 1e15 + 0.5]
    rounded = evaluate_column(
        spark,
        numbers.round_half_even(F.col("v"), 2),
        "v double",
        [(value,) for value in values],
    )
    assert rounded == list(np.round(values, 2))


def test_integer_mean_truncates_toward_zero(spark):
    df = create_summary_df(
        spark, [(1, -3), (1, -4), (2, 3), (2, 4), (2, None), (3, None)], "k int, v int"
    )
    assert dict(df.groupBy("k").agg(numbers.integer_mean("v")).collect()) == {
        1: -3,
        2: 3,
        3: None,
    }


def test_parse_number(spark):
    valid = {
        " 4.20 ": 4.2,
        "+1": 1.0,
        "007": 7.0,
        "-0.5": -0.5,
        "999999999.5": 999999999.5,
    }
    invalid = [
        "4,2",
        "1e3",
        ".5",
        "5.",
        "True",
        "NaN",
        "Infinity",
        "1d",
        "1234567890",
        "1\n",
        "\t1",
        "٣",
        "",
        None,
    ]
    rows = [(value,) for value in (*valid, *invalid)]
    assert evaluate_column(spark, text.parse_number("v"), "v string", rows) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_timestamp(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "1677-12-31",
        "2262-01-01",
        "2024",
        "2024-1-1",
        "2024-01-01T10:00:00",
        "17.06.2024",
    ]
    invalid += [
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01\n",
        "now",
        None,
    ]
    rows = [(value,) for value in (*valid, *invalid)]
    assert evaluate_column(spark, text.parse_timestamp("v"), "v string", rows) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_missing_value_markers_require_exact_match(spark):
    non_markers = [" NA", "na", "none", " ", "Unknown"]
    rows = [(value,) for value in (*text.MISSING_MARKERS, *non_markers)]
    assert (
        evaluate_column(spark, text.null_if_missing("v"), "v string", rows)
        == [None] * 19 + non_markers
    )


def test_time_differences_ignore_session_time_zone(spark):
    intervals = [
        (datetime(2025, 5, 1, 8, 59, 59), datetime(2025, 5, 1, 9, 0, 0, 500_000)),
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 30)),
        (datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1, 0, 0, 10)),
        (datetime(2025, 5, 1, 9), datetime(2025, 5, 1, 8, 59, 59)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_column(
        spark, times.time_boundaries_between("HOUR", "a", "b"), schema, intervals
    ) == [1, 1, 1, -1]
    assert evaluate_column(
        spark, times.time_boundaries_between("MINUTE", "a", "b"), schema, intervals
    ) == [1, 60, 1, -1]
    assert evaluate_column(
        spark, times.seconds_between("a", "b"), schema, intervals
    ) == [1.5, 3600, 40, -1]
    assert evaluate_column(spark, times.days_between("a", "b"), schema, intervals) == [
        0,
        0,
        1,
        0,
    ]
