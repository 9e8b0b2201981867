"""Reports on maintenance recency, frequency, cost and effectiveness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    mean,
    share,
    integer_mean,
    integer_divide,
    zero_filled,
)
from millrace.functions.times import time_boundaries_between, to_date, days_between
from millrace.operators.lookup import lookup_join
from millrace.operators.ordered import Ranking, with_lag, with_ranks
from millrace.reports.common import (
    MONEY_TOTAL_TYPE,
    anomalous,
    anomaly_pct,
    completed_maintenance_start,
    group_by_key,
    get_sensor_metrics,
)
from millrace.sources.plant import Plant, Source, open_plant
from millrace.sources.scratch import checkpoint_with_count
from millrace.tables import SNAPSHOT_DATE

# Risk tier thresholds: anomaly rate in percent and days since the last service.
ELEVATED_ANOMALY_PCT, ELEVATED_DAYS = 5, 120
CRITICAL_ANOMALY_PCT, CRITICAL_DAYS = 10, 180


def _get_completed_maintenance(plant: Plant, *columns) -> DataFrame:
    """Return completed jobs with a non-null machine ID and start time (``serviced_at``)."""
    jobs = plant.records(
        "maintenance_logs", "machine_id", *columns, completed_maintenance_start()
    )
    return jobs.dropna(subset=["machine_id", "serviced_at"])


def predictive_maintenance_risk(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Assign each machine a failure risk tier based on its anomaly rate and days since last service."""
    plant = open_plant(spark, source)
    anomaly_rates = group_by_key(get_sensor_metrics(plant), "machine_id").agg(
        anomaly_pct()
    )
    last_service_times = (
        _get_completed_maintenance(plant)
        .groupBy("machine_id")
        .agg(F.max("serviced_at").alias("last_maintenance_time"))
    )
    anomaly_rate = F.col("anomaly_pct")
    days_since_service = F.col("days_since_maintenance")
    tier = (
        F.when(days_since_service.isNull(), "Critical - Never Serviced")
        .when(
            (anomaly_rate > CRITICAL_ANOMALY_PCT)
            & (days_since_service > CRITICAL_DAYS),
            "Critical",
        )
        .when(
            (anomaly_rate > ELEVATED_ANOMALY_PCT)
            | (days_since_service > ELEVATED_DAYS),
            "Elevated",
        )
        .otherwise("Normal")
    )
    return (
        plant.records("machines", "machine_code", "machine_name")
        .join(anomaly_rates, "machine_id", "left")
        .join(last_service_times, "machine_id", "left")
        .withColumns(
            {
                "anomaly_pct": F.zeroifnull(anomaly_rate).cast("decimal(5,2)"),
                "days_since_maintenance": days_between(
                    "last_maintenance_time", F.lit(as_of)
                ),
            }
        )
        .withColumn("risk_tier", tier)
    )


def maintenance_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days between consecutive completed jobs on each machine."""
    completed_jobs = _get_completed_maintenance(
        open_plant(spark, source), "maintenance_type"
    )
    return (
        with_lag(
            completed_jobs.withColumnRenamed("serviced_at", "start_time"),
            {"prior_start_time": "start_time"},
            within=["machine_id"],
            order_by=["start_time", "maintenance_log_id"],
        )
        .where(F.col("prior_start_time").isNotNull())
        .withColumn("days_since_prior", days_between("prior_start_time", "start_time"))
    )


def latest_maintenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return every machine with its latest completed job, if any, breaking ties by lowest log ID."""
    plant = open_plant(spark, source)
    job = F.struct(
        F.col("maintenance_type").alias("last_type"),
        F.col("serviced_at").alias("last_start_time"),
        F.col("maintenance_cost").alias("last_cost"),
    )
    sort_key = F.struct("serviced_at", F.bitwise_not("maintenance_log_id"))
    latest_jobs = (
        _get_completed_maintenance(
            plant, "maintenance_type", zero_filled("maintenance_cost")
        )
        .groupBy("machine_id")
        .agg(F.max_by(job, sort_key).alias("job"))
    )
    machines = plant.records(
        "machines", "machine_code", "machine_name", "machine_status"
    )
    return machines.join(latest_jobs, "machine_id", "left").select(
        *machines.columns, "job.*"
    )


def mean_time_between_maintenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's mean time between job starts in whole hours, regardless of job status.

    Consecutive intervals sum to the span from the first start to the last, so no sort is needed.
    """
    jobs = open_plant(spark, source).records(
        "maintenance_logs", "machine_id", "start_time"
    )
    interval_count = F.count("start_time") - 1
    span_hours = time_boundaries_between(
        "HOUR", F.min("start_time"), F.max("start_time")
    )
    return (
        group_by_key(jobs, "machine_id")
        .agg(
            interval_count.alias("interval_count"),
            integer_divide(span_hours, interval_count).alias("mean_hours"),
        )
        .where(F.col("interval_count") > 0)
    )


def maintenance_cost_and_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank machines by maintenance cost and report their mean and maximum job duration."""
    jobs = open_plant(spark, source).records(
        "maintenance_logs",
        "machine_id",
        zero_filled("maintenance_cost"),
        time_boundaries_between("MINUTE", "start_time", "end_time").alias("minutes"),
    )
    machines = group_by_key(jobs, "machine_id").agg(
        F.count("*").alias("job_count"),
        F.sum("maintenance_cost").cast(MONEY_TOTAL_TYPE).alias("total_cost"),
        mean("maintenance_cost").alias("avg_cost"),
        F.count("minutes").alias("timed_jobs"),
        integer_mean("minutes").alias("avg_minutes"),
        F.max("minutes").alias("longest_minutes"),
    )
    return with_ranks(
        machines, Ranking("total_cost", rank="cost_rank"), ties=["machine_id"]
    ).select(
        "machine_id",
        "job_count",
        "total_cost",
        "avg_cost",
        "cost_rank",
        "timed_jobs",
        "avg_minutes",
        "longest_minutes",
    )


def anomalies_by_service_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's anomaly rate by days since its last service at the time of the reading.

    The age bands use the day thresholds of :func:`predictive_maintenance_risk` in order to validate
    them. Ages are in calendar days, so readings can be pre-aggregated by day before being merged
    with the machine's service history. A day is split only at its first service.
    """
    plant = open_plant(spark, source)
    join_keys = ["machine_id", "day"]
    service_days, service_day_count = checkpoint_with_count(
        _get_completed_maintenance(plant)
        .groupBy("machine_id", to_date("serviced_at").alias("day"))
        .agg(F.min("serviced_at").alias("first_service"))
    )
    readings = (
        plant.records("sensor_readings", "machine_id", "reading_time", anomalous())
        .dropna(subset=["machine_id", "reading_time"])
        .withColumn("day", to_date("reading_time"))
    )

    # Order within a day: 0 = readings before the first service, 1 = that service, 2 = readings at or after it.
    intraday_order = F.when(
        F.col("reading_time") >= F.col("first_service"), 2
    ).otherwise(0)
    daily_counts = (
        lookup_join(
            readings,
            service_days,
            join_keys,
            row_id="reading_id",
            dimension_rows=service_day_count,
        )
        .groupBy(*join_keys, intraday_order.alias("step"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if("anomalous").alias("anomaly_count"),
        )
    )
    history = daily_counts.unionByName(
        service_days.select(
            *join_keys, F.lit(1).alias("step"), F.col("day").alias("service_day")
        ),
        allowMissingColumns=True,
    )
    cumulative_window = Window.partitionBy("machine_id").orderBy("day", "step")
    days_since_service = F.datediff("day", F.max("service_day").over(cumulative_window))
    age_band = (
        F.when(days_since_service.isNull(), "never serviced")
        .when(days_since_service <= ELEVATED_DAYS, f"0-{ELEVATED_DAYS}")
        .when(
            days_since_service <= CRITICAL_DAYS, f"{ELEVATED_DAYS + 1}-{CRITICAL_DAYS}"
        )
        .otherwise(f"over {CRITICAL_DAYS}")
    )
    return (
        history.withColumn("age_band", age_band)
        .where(F.col("reading_count").isNotNull())
        .groupBy("machine_id", "age_band")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
        .withColumn("anomaly_pct", share("anomaly_count", "reading_count"))
    )
