"""Test the scalable operators against equivalent window, join and loop implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.operators.intervals import sum_events_in_intervals
from millrace.operators.lookup import LookupLimits, lookup_join
from millrace.operators.ordered import ROWS_PER_RANGE_CONF, Ranking
from millrace.operators.quantiles import describe, compute_medians
from millrace.operators.splitting import with_holdout
from millrace.operators.versions import count_distinct_rows, first_versions
from tests.support import assert_dataframes_equal, collect_by_key, configured, frame

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id bigint, grp string, value int"


def generate_skewed_rows(size: int, seed: int = 0) -> list[tuple]:
    """Generate skewed rows: about half share one group, and about half share one value."""
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice(["hot", "hot", "hot", None, "a", f"g{n % 9}"]),
            rng.choice([5, 5, 5, None, n % 7, -n]),
        )
        for n in range(size)
    ]


@pytest.mark.parametrize("size", [0, 1, 3, 402])
@pytest.mark.parametrize("descending", [True, False])
def test_global_ranks_match_window_functions(spark, size, descending):
    df = frame(spark, generate_skewed_rows(size), SCHEMA)
    order = F.desc_nulls_last("value") if descending else F.asc_nulls_last("value")
    rank_window = Window.orderBy(order)
    row_window = Window.orderBy(order, "id")
    expected_df = df.withColumns(
        {
            "r": F.rank().over(rank_window).cast("bigint"),
            "d": F.dense_rank().over(rank_window).cast("bigint"),
            "p": F.row_number().over(row_window).cast("bigint"),
            "q": F.ntile(4).over(row_window),
        }
    )
    ranking = Ranking(
        "value",
        descending=descending,
        rank="r",
        dense_rank="d",
        position="p",
        quartile="q",
    )
    assert_dataframes_equal(ordered.with_ranks(df, ranking, ties=["id"]), expected_df)


def test_multiple_rankings_are_independent(spark):
    df = frame(spark, generate_skewed_rows(300), SCHEMA).withColumn(
        "other", F.col("id") % 11 / -2
    )
    expected_df = df.withColumns(
        {
            "a": F.dense_rank()
            .over(Window.orderBy(F.desc_nulls_last("value")))
            .cast("bigint"),
            "b": F.rank().over(Window.orderBy("other")).cast("bigint"),
        }
    )
    rankings = Ranking("value", dense_rank="a"), Ranking(
        "other", descending=False, rank="b"
    )
    assert_dataframes_equal(ordered.with_ranks(df, *rankings, ties=["id"]), expected_df)


@pytest.mark.parametrize("range_rows", ["1", "7", "60", "300"])
def test_grouped_operators_match_window_functions(spark, range_rows):
    df = frame(spark, generate_skewed_rows(300, seed=int(range_rows)), SCHEMA)
    window = Window.partitionBy("grp")
    rank_window = window.orderBy(F.desc_nulls_last("value"))
    row_window = window.orderBy("value", "id")
    with configured(spark, {ROWS_PER_RANGE_CONF: range_rows}):
        assert_dataframes_equal(
            ordered.with_ranks(
                df,
                Ranking("value", rank="r", dense_rank="d"),
                ties=["id"],
                within=["grp"],
            ),
            df.withColumns(
                {
                    "r": F.rank().over(rank_window).cast("bigint"),
                    "d": F.dense_rank().over(rank_window).cast("bigint"),
                }
            ),
        )
        assert_dataframes_equal(
            ordered.with_running_totals(
                df, {"t": "value"}, within=["grp"], order_by=["value", "id"]
            ),
            df.withColumn("t", F.zeroifnull(F.sum("value").over(row_window))),
        )
        assert_dataframes_equal(
            ordered.with_lag(
                df,
                {"b": "value"},
                within=["grp"],
                order_by=["value", "id"],
                position="p",
            ),
            df.withColumns(
                {
                    "b": F.lag("value").over(row_window),
                    "p": F.row_number().over(row_window).cast("bigint"),
                }
            ),
        )


def test_ranking_distributes_single_valued_group_across_partitions(spark):
    df = spark.range(8000).withColumns({"grp": F.lit("hot"), "value": F.lit(5)})
    ranked_df = ordered.with_ranks(
        df, Ranking("value", rank="r", position="p"), ties=["id"], within=["grp"]
    )
    assert ranked_df.agg(F.max("r"), F.max("p"), F.count_distinct("p")).first() == (
        1,
        8000,
        8000,
    )
    partition_counts_df = ranked_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 8000 * 0.6


def test_first_versions_keeps_whole_rows_including_nulls(spark):
    df = frame(
        spark,
        [
            (1, "late", 9, 7),
            (1, None, 1, 2),
            (1, None, 1, 2),
            (1, None, 1, 5),
            (2, "only", None, 3),
        ],
        "id bigint, a string, b int, export_seq bigint",
    )
    assert sorted(first_versions(df, "id").collect()) == [
        (1, None, 1, 2),
        (2, "only", None, 3),
    ]
    assert count_distinct_rows(df, "id") == 3


def test_distinct_count_respects_null_positions_and_column_boundaries(spark):
    rows = [
        (1, "x", None, 1),
        (1, None, "x", 2),
        (1, "ab", "c", 3),
        (1, "a", "bc", 4),
        (1, "a", "bc", 5),
    ]
    assert (
        count_distinct_rows(
            frame(spark, rows, "id bigint, a string, b string, export_seq bigint"), "id"
        )
        == 4
    )


SHUFFLE_JOIN_LIMITS = LookupLimits(
    broadcast_rows=0, rows_per_task=40, hot_keys=2, sample_one_in=2
)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limits", [LookupLimits(), SHUFFLE_JOIN_LIMITS], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_standard_join(spark, how, limits):
    df = frame(spark, generate_skewed_rows(900), SCHEMA)
    weights = [("hot", 5, 1.0), ("hot", 3, 2.0), ("a", 5, 3.0), ("z", 0, 4.0)]
    dimension_df = frame(spark, weights, "grp string, value int, w double")
    join_keys = ["grp", "value"]
    joined_df = lookup_join(
        df, dimension_df, join_keys, row_id="id", how=how, limits=limits
    )
    assert_dataframes_equal(joined_df, df.join(dimension_df, join_keys, how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(6000).withColumn("key", F.lit(hot_key).cast("bigint"))
    dimension_df = spark.range(100).toDF("key").withColumn("found", F.lit(True))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(
            df, dimension_df, ["key"], row_id="id", limits=SHUFFLE_JOIN_LIMITS
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 6000 / 4


def test_interval_totals_match_nested_loop(spark):
    rng = random.Random(5)

    def random_time():
        return rng.choice([None, *range(12)])

    intervals = [
        (n, rng.choice([1, 1, 2, None]), random_time(), random_time())
        for n in range(120)
    ]
    events = [
        (n, rng.choice([1, 1, 1, 3, None]), random_time(), rng.choice([None, 1, 10]))
        for n in range(400)
    ]
    totals_df = sum_events_in_intervals(
        frame(spark, intervals, "span bigint, k int, lo int, hi int"),
        frame(spark, events, "event bigint, k int, at int, amount int"),
        key="k",
        interval_id="span",
        start="lo",
        end="hi",
        event_id="event",
        time="at",
        summed=["amount"],
    )
    assert dict(totals_df.collect()) == {
        interval_id: sum(
            amount or 0
            for _, key, time, amount in events
            if key == k and time is not None and lo <= time < hi
        )
        for interval_id, k, lo, hi in intervals
        if None not in (k, lo, hi) and lo < hi
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 500])
def test_describe_matches_numpy(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([2.5, 2.5, round(rng.uniform(-50, 50), 1)]) for _ in range(size)
    ]
    df = frame(
        spark, [(value, None) for value in (*values, None)], "x double, nothing double"
    )
    stats = collect_by_key(describe(df, ["x", "nothing"]), "column_name")
    stddev = np.std(values, ddof=1) if size > 1 else None
    expected = (
        1,
        size,
        np.mean(values),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert stats["x"][1:] == pytest.approx(expected)
    assert stats["nothing"][1:] == (size + 1, 0, *[None] * 7)
    assert compute_medians(df, ["x", "nothing"]) == {
        "x": np.median(values),
        "nothing": None,
    }


def get_holdout_ids(df, seed=42):
    split_df = with_holdout(
        df, "out", row_id="id", label="label", fraction=0.2, seed=seed
    )
    return {
        label: set(ids)
        for label, ids in split_df.where("out")
        .groupBy("label")
        .agg(F.collect_list("id"))
        .collect()
    }


def test_holdout_is_exact_deterministic_and_unbiased(spark):
    class_sizes = {0: 50_002, 1: 13, 2: 2, 3: 3}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    df = frame(spark, enumerate(labels), "id bigint, label int")
    holdout_ids = get_holdout_ids(df)
    assert {label: len(ids) for label, ids in holdout_ids.items()} == {
        0: 10_000,
        1: 3,
        3: 1,
    }
    assert (
        get_holdout_ids(df.repartition(7).sortWithinPartitions(F.desc("id")))
        == holdout_ids
    )
    assert len(get_holdout_ids(df, seed=43)[0] & holdout_ids[0]) < 2500
    assert all(
        900 < count < 1100 for count in np.histogram(list(holdout_ids[0]), bins=10)[0]
    )
