"""Reports on machine telemetry. Means ignore nulls but include outliers and sensor error values."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import safe_divide, ratio, stddev_from_sums, zero_filled
from millrace.operators.intervals import sum_events_in_intervals
from millrace.operators.ordered import Ranking, with_ranks
from millrace.reports.common import (
    anomalous,
    anomaly_counts,
    anomaly_pct,
    time_series_window,
    group_by_key,
    get_sensor_metrics,
    stability_status,
)
from millrace.sources.plant import Source, open_plant
from millrace.tables import SENSOR_MEASURES

ROLLING_DAYS = 7

# Points deducted from a base health score of 100 per unit of anomaly rate, mean vibration and mean temperature.
ANOMALY_WEIGHT = 60
VIBRATION_WEIGHT = Decimal("0.5")
TEMPERATURE_WEIGHT = Decimal("0.1")


def _sum_and_count(measure: str) -> tuple[Column, Column]:
    return F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")


def process_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's stability status and the mean and stddev of its temperature and vibration."""
    plant = open_plant(spark, source)

    def mean_and_stddev(measure: str) -> tuple[Column, Column]:
        sum_and_count = _sum_and_count(measure)
        result_type = "decimal(10,3)"
        stddev = stddev_from_sums(
            F.sum(f"{measure}_squares"), *sum_and_count, result_type
        )
        return ratio(*sum_and_count, result_type).alias(f"avg_{measure}"), stddev.alias(
            f"{measure}_stddev"
        )

    machine_stats = group_by_key(get_sensor_metrics(plant), "machine_id").agg(
        F.sum("readings").alias("reading_count"),
        *mean_and_stddev("temperature"),
        *mean_and_stddev("vibration"),
        anomaly_pct(),
    )
    return (
        plant.records("machines", "machine_code", "machine_name")
        .join(machine_stats, "machine_id")
        .withColumn("stability_status", stability_status(F.col("anomaly_pct")))
    )


def daily_anomaly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return plant-wide daily anomaly counts, with the counts for the previous and next days with readings."""
    daily_anomalies = group_by_key(
        get_sensor_metrics(open_plant(spark, source)), "reading_date"
    ).agg(*anomaly_counts(), anomaly_pct())
    window = time_series_window("reading_date")
    return daily_anomalies.withColumns(
        {
            "previous_anomalies": F.lag("anomaly_count").over(window),
            "next_anomalies": F.lead("anomaly_count").over(window),
        }
    )


def machine_health_score(spark: SparkSession, source: Source) -> DataFrame:
    """Rank machines by health score: 100 minus weighted anomaly, vibration and temperature penalties."""

    def divide_high_precision(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(numerator.cast("decimal(18,3)"), denominator).cast(
            "decimal(30,22)"
        )

    penalty = (
        divide_high_precision(F.sum("anomalies"), F.sum("readings")) * ANOMALY_WEIGHT
        + divide_high_precision(*_sum_and_count("vibration")) * VIBRATION_WEIGHT
        + divide_high_precision(*_sum_and_count("temperature")) * TEMPERATURE_WEIGHT
    )
    # Reduce the scale to discard rounding error from the divisions, so that equal scores tie.
    score = (100 - penalty).cast("decimal(28,18)")
    machine_scores = group_by_key(
        get_sensor_metrics(open_plant(spark, source)), "machine_id"
    ).agg(
        *(
            safe_divide(*_sum_and_count(measure)).alias(f"avg_{measure}")
            for measure in SENSOR_MEASURES
        ),
        anomaly_pct(),
        score.alias("health_score"),
    )
    ranked = with_ranks(
        machine_scores,
        Ranking("health_score", dense_rank="health_rank"),
        ties=["machine_id"],
    )
    return ranked.withColumn(
        "health_score", F.col("health_score").cast("decimal(10,2)")
    )


def rolling_machine_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily mean temperature per machine and its rolling average over the last seven days with readings."""
    daily_means = (
        get_sensor_metrics(open_plant(spark, source))
        .dropna(subset=["machine_id", "reading_date"])
        .groupBy("machine_id", "reading_date")
        .agg(ratio(*_sum_and_count("temperature"), "decimal(11,6)").alias("daily_mean"))
    )
    window = time_series_window("reading_date", "machine_id").rowsBetween(
        1 - ROLLING_DAYS, 0
    )
    temperature_type = "decimal(10,2)"
    rolling_avg = ratio(
        F.sum("daily_mean").over(window),
        F.count("daily_mean").over(window),
        temperature_type,
    )
    return daily_means.select(
        "machine_id",
        "reading_date",
        F.col("daily_mean").cast(temperature_type).alias("avg_temperature"),
        rolling_avg.alias("rolling_temperature"),
    )


def shift_sensor_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shift's downtime and scrap with its machine's sensor readings aggregated over the shift.

    Shifts are half-open intervals, [start, end). If shifts overlap, a reading counts toward each of them.
    """
    plant = open_plant(spark, source)
    logs = plant.records(
        "production_logs",
        "machine_id",
        "shift_start_time",
        "shift_end_time",
        zero_filled("downtime_minutes"),
        zero_filled("units_scrapped"),
    )
    cols_to_sum = {
        "reading_count": F.lit(1),
        "anomaly_count": anomalous().cast("int"),
        "temperature": F.col("temperature"),
        "temperatures": F.col("temperature").isNotNull().cast("int"),
        "vibration": F.col("vibration"),
        "vibrations": F.col("vibration").isNotNull().cast("int"),
    }
    readings = plant.records(
        "sensor_readings",
        "machine_id",
        "reading_time",
        "temperature",
        "vibration",
        "is_anomaly",
    )
    shift_totals = sum_events_in_intervals(
        logs,
        readings.withColumns(cols_to_sum),
        key="machine_id",
        interval_id="production_log_id",
        start="shift_start_time",
        end="shift_end_time",
        event_id="reading_id",
        time="reading_time",
        summed=list(cols_to_sum),
    )
    return logs.join(shift_totals, "production_log_id", "left").select(
        "production_log_id",
        "machine_id",
        "downtime_minutes",
        "units_scrapped",
        zero_filled("reading_count"),
        zero_filled("anomaly_count"),
        F.try_divide(F.col("temperature").cast("double"), "temperatures").alias(
            "avg_temperature"
        ),
        F.try_divide(F.col("vibration").cast("double"), "vibrations").alias(
            "avg_vibration"
        ),
    )
