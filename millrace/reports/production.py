"""Reports on production orders, shifts and operators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    mean,
    ratio,
    total,
    integer_mean,
    integer_divide,
    zero_filled,
)
from millrace.functions.times import days_between
from millrace.operators.frames import with_share_of_total
from millrace.operators.ordered import Ranking, with_ranks, with_running_totals
from millrace.reports.common import (
    QUANTITY_TOTAL_TYPE,
    fill_null_label,
    get_log_units,
    group_by_month,
    time_series_window,
    group_by_key,
    scrap_pct,
)
from millrace.sources.plant import Plant, Source, open_plant
from millrace.tables import OPEN_PRODUCTION_STATUSES, SNAPSHOT_DATE

MOVING_AVERAGE_DAYS = 7
FORECAST_MONTHS = 3

# Exclusive upper bounds for 'Within Tolerance' and 'Elevated', as a percentage of produced plus scrapped units.
SCRAP_TOLERANCE_PCT = 5
SCRAP_ELEVATED_PCT = 15


def priority_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of orders, actual quantity and scheduled cycle time in days per priority."""
    orders = open_plant(spark, source).records(
        "production_orders",
        fill_null_label("priority", "Medium"),
        zero_filled("actual_quantity"),
        days_between("scheduled_start_date", "scheduled_end_date").alias("cycle_days"),
    )
    priority_stats = orders.groupBy("priority").agg(
        F.count("*").alias("order_count"),
        total("actual_quantity"),
        mean("actual_quantity").alias("avg_actual_quantity"),
        integer_mean("cycle_days").cast("int").alias("avg_cycle_days"),
        F.min("cycle_days").alias("min_cycle_days"),
        F.max("cycle_days").alias("max_cycle_days"),
    )
    return with_share_of_total(priority_stats, "order_count", "order_pct").select(
        "priority", "order_count", "order_pct", *priority_stats.columns[2:]
    )


def daily_output_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily output and scrap, with a moving average of output over the last seven logged days."""
    logs = get_log_units(open_plant(spark, source), "log_date")
    daily_totals = group_by_key(logs, "log_date").agg(
        total("units_produced"), total("units_scrapped")
    )
    window = time_series_window("log_date").rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    moving_avg = F.sum("units_produced").over(window).cast("double") / F.count(
        "*"
    ).over(window)
    return daily_totals.withColumn("moving_avg_units", moving_avg)


def _aggregate_logs_by_operator(plant: Plant) -> DataFrame:
    """Sum production logs per operator, excluding unknown operators and those with no logs."""
    logs = get_log_units(plant, "operator_id", "downtime_minutes")
    operator_totals = group_by_key(logs, "operator_id").agg(
        F.count("*").alias("log_count"),
        total("units_produced"),
        total("units_scrapped"),
        total("downtime_minutes"),
    )
    return plant.records("operators", "full_name", fill_null_label("work_shift")).join(
        operator_totals, "operator_id"
    )


def operator_rank_in_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Rank operators within each shift by units produced, excluding scrap."""
    operators = _aggregate_logs_by_operator(open_plant(spark, source)).drop(
        "log_count", "downtime_minutes"
    )
    return with_ranks(
        operators,
        Ranking("units_produced", rank="rank_in_shift"),
        ties=["operator_id"],
        within=["work_shift"],
    )


def shift_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return output, scrap and downtime per shift. Logs are attributed to their operator's shift."""
    return (
        _aggregate_logs_by_operator(open_plant(spark, source))
        .groupBy("work_shift")
        .agg(
            total("log_count"),
            F.sum("units_produced").cast(QUANTITY_TOTAL_TYPE).alias("units_produced"),
            F.sum("units_scrapped").cast(QUANTITY_TOTAL_TYPE).alias("units_scrapped"),
            total("downtime_minutes"),
        )
        .select("*", scrap_pct())
    )


def scrap_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's scrap rate across all its orders and the resulting risk tier."""
    plant = open_plant(spark, source)
    unit_cols = ("units_produced", "units_scrapped")
    order_totals = group_by_key(
        get_log_units(plant, "production_order_id"), "production_order_id"
    ).agg(*map(total, unit_cols))
    totals_with_item = order_totals.join(
        plant.records("production_orders", "item_id"), "production_order_id"
    )
    item_totals = group_by_key(totals_with_item, "item_id").agg(
        *(F.sum(name).cast(QUANTITY_TOTAL_TYPE).alias(name) for name in unit_cols)
    )
    produced, scrapped = map(F.col, unit_cols)
    # The thresholds are integers, so comparing the truncated rate is equivalent to comparing the exact rate.
    truncated_pct = integer_divide(scrapped * 100, produced + scrapped)
    risk_tier = (
        F.when(scrapped == 0, "No Scrap")
        .when(truncated_pct < SCRAP_TOLERANCE_PCT, "Within Tolerance")
        .when(truncated_pct < SCRAP_ELEVATED_PCT, "Elevated")
        .otherwise("Critical")
    )
    items = plant.records("inventory_items", "item_name", "item_category")
    return items.join(item_totals, "item_id").select(
        "*", scrap_pct(), risk_tier.alias("scrap_risk")
    )


def schedule_risk_watchlist(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return open production orders with days past due, flagging overdue orders as 'At Risk'."""
    orders = open_plant(spark, source).records(
        "production_orders",
        "order_number",
        "order_status",
        fill_null_label("priority", "Medium"),
        "scheduled_start_date",
        "scheduled_end_date",
    )
    days_past_due = days_between("scheduled_end_date", F.lit(as_of))
    return orders.where(
        F.col("order_status").isin(*OPEN_PRODUCTION_STATUSES)
    ).withColumns(
        {
            "days_past_due": days_past_due,
            "risk_flag": F.when(days_past_due > 0, "At Risk").otherwise("On Track"),
        }
    )


def order_cumulative_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return the running total of units produced per order, accumulated by log date, then log ID."""
    logs = open_plant(spark, source).records(
        "production_logs",
        "production_order_id",
        "log_date",
        zero_filled("units_produced"),
    )
    return with_running_totals(
        logs.dropna(subset=["production_order_id", "log_date"]),
        {"cumulative_units": "units_produced"},
        within=["production_order_id"],
        order_by=["log_date", "production_log_id"],
    )


def production_forecast_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly quantity, its three-month rolling average and its deviation from a naive forecast.

    The forecast for a month is the average of the preceding three months.
    """
    orders = open_plant(spark, source).records(
        "production_orders", "scheduled_start_date", "actual_quantity"
    )
    monthly_totals = group_by_month(
        orders, "scheduled_start_date", "production_month"
    ).agg(total("actual_quantity"))

    def rolling_average(start_offset: int, end_offset: int):
        window = time_series_window("production_month").rowsBetween(
            start_offset, end_offset
        )
        return ratio(F.sum("actual_quantity").over(window), F.count("*").over(window))

    forecast_variance = F.col("actual_quantity") - rolling_average(-FORECAST_MONTHS, -1)
    return monthly_totals.withColumns(
        {
            "rolling_avg": rolling_average(1 - FORECAST_MONTHS, 0),
            "forecast_variance": forecast_variance.cast(QUANTITY_TOTAL_TYPE),
        }
    )
