"""Reports on machine output, utilization and downtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import percent, ratio, total, zero_filled
from millrace.functions.times import start_of_month
from millrace.operators.ordered import Ranking, with_ranks
from millrace.reports.common import (
    QUANTITY_TOTAL_TYPE,
    anomaly_counts,
    group_by_month,
    time_series_window,
    group_by_key,
    get_sensor_metrics,
    shift_minutes,
)
from millrace.sources.plant import Plant, Source, open_plant

# Minimum utilization percentages for the High and Moderate tiers.
HIGH_UTILIZATION_PCT = 85
MODERATE_UTILIZATION_PCT = 70

# (risk class, downtime minutes, anomaly count). A class applies if either threshold is exceeded.
RISK_THRESHOLDS = (("High Risk", 5000, 500), ("Medium Risk", 2500, 250))

# 2 ** 13 HyperLogLog buckets estimate a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13

_NAME_COLUMNS = ("machine_code", "machine_name")
_DESCRIPTION_COLUMNS = (*_NAME_COLUMNS, "machine_type", "machine_status")


def _get_log_metrics(plant: Plant, key: Column | str) -> DataFrame:
    logs = plant.records(
        "production_logs",
        "machine_id",
        key,
        "units_produced",
        "downtime_minutes",
        shift_minutes(),
    )
    return logs.drop("production_log_id").withColumn("log_count", F.lit(1))


def _get_log_metrics_with_month(plant: Plant) -> DataFrame:
    return _get_log_metrics(plant, start_of_month("log_date").alias("log_month"))


def _get_log_metrics_with_order(plant: Plant) -> DataFrame:
    return _get_log_metrics(plant, "production_order_id")


def _get_monthly_log_metrics(plant: Plant) -> DataFrame:
    return plant.summable(_get_log_metrics_with_month, "machine_id", "log_month")


def _aggregate_logs_by_machine(plant: Plant, *order_aggregates: Column) -> DataFrame:
    """Aggregate shift logs by machine ID, including IDs missing from the machines table.

    ``order_aggregates`` are additional aggregates over each machine's set of production orders.
    """
    logs = (
        plant.summable(_get_log_metrics_with_order, "machine_id", "production_order_id")
        if order_aggregates
        else _get_monthly_log_metrics(plant)
    )
    return group_by_key(logs, "machine_id").agg(
        total("log_count"),
        total("units_produced").cast(QUANTITY_TOTAL_TYPE).alias("units_produced"),
        total("downtime_minutes"),
        total("shift_minutes"),
        *order_aggregates,
    )


def _uptime_pct() -> Column:
    return percent(F.col("shift_minutes") - F.col("downtime_minutes"), "shift_minutes")


def machine_output_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Rank machines by output and by output per minute of downtime.

    One minute is added to the downtime to avoid division by zero for machines with no downtime.
    """
    units = F.col("units_produced")
    adjusted_downtime = F.col("downtime_minutes") + 1
    machines = _aggregate_logs_by_machine(open_plant(spark, source)).select(
        "machine_id",
        "log_count",
        "units_produced",
        "downtime_minutes",
        (units.cast("double") / F.col("log_count")).alias("avg_units"),
    )
    ranked = with_ranks(
        machines.withColumn("exact_score", F.try_divide(units, adjusted_downtime)),
        Ranking("units_produced", rank="output_rank", quartile="output_quartile"),
        Ranking("exact_score", rank="efficiency_rank"),
        ties=["machine_id"],
    )
    score = ratio(units, adjusted_downtime).alias("efficiency_score")
    return ranked.select(
        *machines.columns, "output_rank", "output_quartile", score, "efficiency_rank"
    )


def machine_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's uptime as a percentage of logged shift time, and its utilization tier."""
    plant = open_plant(spark, source)
    log_totals = _aggregate_logs_by_machine(plant).select(
        "machine_id", "shift_minutes", "downtime_minutes"
    )
    utilization = F.col("utilization_pct")
    tier = (
        F.when(utilization >= HIGH_UTILIZATION_PCT, "High")
        .when(utilization >= MODERATE_UTILIZATION_PCT, "Moderate")
        .otherwise("Low")
    )
    return (
        plant.records("machines", *_NAME_COLUMNS, "machine_type")
        .join(log_totals, "machine_id")
        .withColumn("utilization_pct", _uptime_pct())
        .withColumn("utilization_tier", tier)
    )


def machine_performance_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank machines by highest output and by lowest downtime."""
    plant = open_plant(spark, source)
    log_totals = _aggregate_logs_by_machine(plant).select(
        "machine_id", "units_produced", "downtime_minutes"
    )
    machines = plant.records("machines", *_DESCRIPTION_COLUMNS).join(
        log_totals, "machine_id"
    )
    return with_ranks(
        machines,
        Ranking("units_produced", dense_rank="output_rank", quartile="output_quartile"),
        Ranking("downtime_minutes", descending=False, dense_rank="reliability_rank"),
        ties=["machine_id"],
    ).select(*machines.columns, "output_rank", "reliability_rank", "output_quartile")


def machine_downtime_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's monthly downtime, its prior month's downtime and its rank within the month."""
    plant = open_plant(spark, source)
    monthly_downtime = group_by_month(
        _get_monthly_log_metrics(plant), "log_month", "downtime_month", "machine_id"
    ).agg(total("downtime_minutes"))
    prior_downtime = F.lag("downtime_minutes").over(
        time_series_window("downtime_month", "machine_id")
    )
    trend = monthly_downtime.join(
        plant.records("machines", *_NAME_COLUMNS), "machine_id"
    ).select(
        "machine_id",
        "downtime_month",
        *_NAME_COLUMNS,
        "downtime_minutes",
        prior_downtime.alias("prior_downtime_minutes"),
    )
    return with_ranks(
        trend,
        Ranking("downtime_minutes", rank="rank_in_month"),
        ties=["machine_id"],
        within=["downtime_month"],
    )


def work_center_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return output, capacity utilization and maintenance cost for every machine."""
    plant = open_plant(spark, source)
    jobs = plant.records("maintenance_logs", "machine_id", "maintenance_cost")
    maintenance_totals = group_by_key(jobs, "machine_id").agg(
        F.sum("maintenance_cost").cast("decimal(26,2)").alias("maintenance_cost"),
        F.count("*").alias("maintenance_jobs"),
    )
    return (
        plant.records("machines", *_DESCRIPTION_COLUMNS)
        .join(_aggregate_logs_by_machine(plant), "machine_id", "left")
        .join(maintenance_totals, "machine_id", "left")
        .select(
            "machine_id",
            *_DESCRIPTION_COLUMNS,
            zero_filled("units_produced"),
            zero_filled("downtime_minutes"),
            _uptime_pct().alias("capacity_pct"),
            zero_filled("maintenance_cost"),
            zero_filled("maintenance_jobs"),
        )
    )


def production_bottlenecks(spark: SparkSession, source: Source) -> DataFrame:
    """Flag machines in the top quartile by downtime, by orders served, or by both."""
    plant = open_plant(spark, source)
    log_totals = _aggregate_logs_by_machine(
        plant, F.count_distinct("production_order_id").alias("orders_served")
    )
    machines = plant.records("machines", *_NAME_COLUMNS).join(
        log_totals.drop("log_count", "shift_minutes"), "machine_id"
    )
    ranked = with_ranks(
        machines,
        Ranking("downtime_minutes", quartile="by_downtime"),
        Ranking("orders_served", quartile="by_orders"),
        ties=["machine_id"],
    )
    has_high_downtime = F.col("by_downtime") == 1
    has_high_order_count = F.col("by_orders") == 1
    flag = (
        F.when(has_high_downtime & has_high_order_count, "Critical Bottleneck")
        .when(has_high_downtime | has_high_order_count, "Potential Bottleneck")
        .otherwise("Normal")
    )
    return ranked.select(*machines.columns, flag.alias("bottleneck_flag"))


def orders_served_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct order count per machine to screen for bottlenecks.

    HyperLogLog sketches merge map-side, avoiding the shuffle of all machine-order pairs that the
    exact count in :func:`production_bottlenecks` requires.
    """
    sketch = F.hll_sketch_agg("production_order_id", SKETCH_BITS)
    log_totals = _aggregate_logs_by_machine(
        open_plant(spark, source),
        F.hll_sketch_estimate(sketch).alias("orders_estimate"),
    )
    return log_totals.select("machine_id", "log_count", "orders_estimate")


def machine_risk_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify machine risk by downtime and anomaly count, using both actual and fan-out totals.

    The ``paired_*`` columns reproduce the fan-out of joining every log of a machine to all of its
    readings. They overstate both metrics and are kept for comparison with reports built that way.
    They are computed by multiplying the actual totals by row counts, so the many-to-many join is
    never materialized. A total that overflows bigint is null, but its risk class is still correct.
    """
    plant = open_plant(spark, source)
    sensor_totals = group_by_key(get_sensor_metrics(plant), "machine_id").agg(
        *anomaly_counts()
    )
    downtime = F.col("downtime_minutes")
    anomalies = F.zeroifnull("anomaly_count")
    paired_downtime = downtime.cast("decimal(19,0)") * F.coalesce(
        "reading_count", F.lit(1)
    )
    paired_anomalies = anomalies.cast("decimal(19,0)") * F.col("log_count")
    return (
        _aggregate_logs_by_machine(plant)
        .join(sensor_totals, "machine_id", "left")
        .select(
            "machine_id",
            downtime,
            anomalies.alias("anomaly_count"),
            _risk_class(downtime, anomalies).alias("risk_class"),
            paired_downtime.try_cast("bigint").alias("paired_downtime_minutes"),
            paired_anomalies.try_cast("bigint").alias("paired_anomaly_count"),
            _risk_class(paired_downtime, paired_anomalies).alias("paired_risk_class"),
        )
    )


def _risk_class(downtime: Column, anomalies: Column) -> Column:
    risk_cases = (
        F.when((downtime > max_downtime) | (anomalies > max_anomalies), label)
        for label, max_downtime, max_anomalies in RISK_THRESHOLDS
    )
    return F.coalesce(*risk_cases, F.lit("Low Risk"))
