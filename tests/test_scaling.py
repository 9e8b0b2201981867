"""Test the query plan properties that let jobs scale to large and skewed datasets."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from millrace.cleaning.full_run import run_cleaning
from millrace.operators.lookup import LookupLimits
from millrace.operators.ordered import (
    ROWS_PER_RANGE_CONF,
    Ranking,
    with_lag,
    with_ranks,
    with_running_totals,
)
from millrace.operators.versions import DuplicateKeyFilter, first_versions
from millrace.quality.constraints import dq_primary_keys
from millrace.reports.catalog import REPORTS
from millrace.session import run_concurrently
from millrace.sources import scratch
from millrace.sources.merge_table import ChangeSet, MergeTable
from millrace.sources.plant import open_plant
from millrace.streaming.ingest import SensorIngest
from millrace.tables import SENSOR_MEASURES, SENSOR_READINGS
from millrace.warehouse import deliveries
from millrace.warehouse.checked_load import warehouse_checked_load
from millrace.warehouse.deliveries import (
    open_merge_table,
    first_version_changes,
    upsert_batch,
)
from tests.support import (
    assert_dataframes_equal,
    configured,
    copy_exports_as_csv,
    executed_plans,
    get_physical_plan,
    find_plan_nodes,
)

# Matches a partial WindowGroupLimit directly below an Exchange, i.e. a per-group limit applied map-side.
LIMIT_BEFORE_SHUFFLE = re.compile(
    r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*, Partial"
)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of checkpointed steps, which do not appear in the final result's plan."""
    plans = []
    original_checkpoint = scratch.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(scratch, "checkpoint", checkpoint_spy)
    return plans


def test_duplicate_ids_are_dropped_before_shuffle(spark):
    df = spark.range(0, 9000, 1, 6).select(
        F.lit(7).alias("key"), F.col("id").alias("export_seq")
    )
    df = scratch.checkpoint(df)
    changes_df = first_version_changes(df.where("export_seq = 5"), df, "key").signed
    for result_df, expected in (
        (first_versions(df, "key"), [(7, 0)]),
        (changes_df, [(7, 0, 1), (7, 5, -1)]),
    ):
        plan = get_physical_plan(result_df)
        assert plan.count("Exchange") == len(LIMIT_BEFORE_SHUFFLE.findall(plan)) == 1
        assert sorted(result_df.collect()) == expected


def test_reports_avoid_cross_joins_python_udfs_and_shuffling_all_duplicates(
    spark, awkward_plant, stored_plans
):
    plans = run_concurrently(
        spark,
        lambda report: get_physical_plan(report.run(spark, awkward_plant)),
        REPORTS.values(),
    )
    for plan in plans + stored_plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
        assert len(LIMIT_BEFORE_SHUFFLE.findall(plan)) == plan.count("FileScan")


@pytest.mark.parametrize("name", ["production_status_mix", "priority_profile"])
def test_percent_of_total_uses_single_scan(spark, awkward_plant, stored_plans, name):
    plans = [get_physical_plan(REPORTS[name].run(spark, awkward_plant)), *stored_plans]
    assert sum(plan.count("FileScan") for plan in plans) == 1


def test_single_group_is_split_into_balanced_ranges(spark):
    df = spark.range(40_000).withColumns({"grp": F.lit("hot"), "one": F.lit(1)})
    settings = {
        ROWS_PER_RANGE_CONF: "4000",
        "spark.sql.shuffle.partitions": "97",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        totals_df = with_running_totals(
            df, {"total": "one"}, within=["grp"], order_by=["id"]
        )
        counts = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("total") == F.col("id") + 1))
            .collect()
        )
    partition_sizes = [size for _, size in counts]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 6


def test_plans_stay_small_at_max_range_count(spark):
    df = spark.range(40_000).withColumn("grp", F.col("id") % 3)
    with configured(spark, {ROWS_PER_RANGE_CONF: "1"}):
        ranked_df = with_ranks(
            df, Ranking("id", rank="place"), ties=["id"], within=["grp"]
        ).where("place < 9")
        lagged_df = with_lag(
            df, {"before": "id"}, within=["grp"], order_by=["id"]
        ).where("before IS NOT NULL")
    assert all(
        len(get_physical_plan(result_df)) < 100_000
        for result_df in (ranked_df, lagged_df)
    )


@pytest.mark.parametrize(
    "job",
    [run_cleaning, partial(warehouse_checked_load, limits=LookupLimits(0))],
    ids=["cleaning", "checked load"],
)
def test_csv_is_parsed_once_and_whole_rows_are_shuffled_once(
    spark, awkward_plant, tmp_path, job
):
    raw_dir = copy_exports_as_csv(awkward_plant, tmp_path / "raw")
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        job(spark, raw_dir, str(tmp_path / "output"))
    assert len(find_plan_nodes(plans, "Scan csv")) == 12
    for text_column in ("notes#", "remarks#", "address#", "tracking_number#"):
        assert (
            sum(
                text_column in shuffle for shuffle in find_plan_nodes(plans, "Exchange")
            )
            == 1
        )


def test_duplicate_id_check_does_not_shuffle_text_columns(spark, awkward_plant):
    with executed_plans(spark) as plans:
        dq_primary_keys(spark, awkward_plant).collect()
    shuffles = find_plan_nodes(plans, "Exchange")
    assert len(shuffles) == 2 and not any("notes#" in shuffle for shuffle in shuffles)


def readings(spark, num_rows: int, **column_exprs: str):
    """Build ``num_rows`` sensor readings from SQL expressions over the row index ``id``.

    ``reading_id`` and ``export_seq`` default to ``id``; all other columns default to null.
    """
    column_exprs = {"reading_id": "id", "export_seq": "id"} | column_exprs
    column_types = SENSOR_READINGS.export_types.items()
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in column_types
    )
    return spark.range(num_rows).selectExpr(*columns)


def test_large_key_lookup_is_distributed_across_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], "id bigint")
    ids_df = spark.range(600_000)
    table.commit(ChangeSet.of(ids_df, spark.range(0)))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with configured(spark, settings):
        partition_sizes = [
            size
            for _, size in table.near(ids_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 250_000


def test_large_batch_is_ingested_without_semi_join_on_ids(spark, tmp_path):
    job = SensorIngest(spark, str(tmp_path), spark.range(1).toDF("machine_id"))
    job.apply(readings(spark, 10, machine_id="id % 2", reading_time="'2025-01-01'"))
    prior_export = {
        "reading_id": "3 * id",
        "export_seq": "-1 - id",
        "machine_id": "0",
        "reading_time": "'2025-01-02'",
    }
    with executed_plans(spark) as plans:
        job.apply(readings(spark, 260_000, **prior_export))
    assert not any("LeftSemi" in plan for plan in plans)
    assert sorted(row.reading_id for row in job.quarantine.read().collect()) == [
        1,
        5,
        7,
    ]
    assert sorted(
        job.readings.read().groupBy(F.day("reading_time")).count().collect()
    ) == [(1, 3), (2, 260_000)]


@pytest.mark.parametrize("words, least_single", [(1, 0), (8, 300), (2**19, 890)])
def test_duplicate_key_filter_has_no_false_negatives_at_any_size(
    spark, words, least_single
):
    keys = [*range(-500, 500), *range(100), 7, 7, None, None]
    df = spark.range(1).select(
        F.explode(F.lit(keys).cast("array<bigint>")).alias("key")
    )
    unique, candidates = (
        [row.key for row in split_df.collect()]
        for split_df in DuplicateKeyFilter(df, "key", words).split(df)
    )
    assert sorted(unique + candidates, key=str) == sorted(keys, key=str)
    assert all(keys.count(key) == 1 for key in unique) and len(unique) >= least_single


def test_wide_records_matches_records(spark, awkward_plant):
    plant = open_plant(spark, awkward_plant)
    table_and_columns = ("sensor_readings", *SENSOR_MEASURES)
    assert_dataframes_equal(
        plant.wide_records(*table_and_columns), plant.records(*table_and_columns)
    )


def test_upsert_compares_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    def first_version_changes_spy(existing_df, incoming_df, key):
        input_counts.append(existing_df.count() + incoming_df.count())
        return first_version_changes(existing_df, incoming_df, key)

    table = open_merge_table(spark, str(tmp_path), SENSOR_READINGS)
    input_counts = []
    monkeypatch.setattr(deliveries, "first_version_changes", first_version_changes_spy)
    upsert_batch(table, readings(spark, 1000, reading_id="2 * id"))
    upsert_batch(
        table,
        readings(
            spark,
            260_000,
            reading_id="if(id < 5, 2 * id, 2 * id + 1)",
            export_seq="-1 - id",
        ),
    )
    assert input_counts[0] == 0 and 10 <= input_counts[1] < 20
    assert table.read().selectExpr("count(*)", "count_if(export_seq >= 0)").first() == (
        260_995,
        995,
    )
