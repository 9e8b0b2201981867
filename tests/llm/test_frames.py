from pyspark.sql import functions as F

from millrace.llm.frames import skew_safe_join, collect_most_frequent
from tests.support import configured, get_physical_plan


def test_collect_most_frequent_respects_limit(spark):
    counts_df = spark.range(1, 1001).withColumn("count", F.expr("1000 div id"))
    assert sorted(
        collect_most_frequent(counts_df, "count", 10)["id"].to_pylist()
    ) == list(range(1, 11))
    assert [
        len(collect_most_frequent(counts_df, "count", limit))
        for limit in (0, 999, 1000)
    ] == [0, 500, 1000]


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.hash("id")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, settings):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)
