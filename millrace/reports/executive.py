"""Plant-wide KPI reports for management."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import percent, share, total, integer_mean
from millrace.reports.common import (
    equals_flag,
    get_log_units,
    group_by_month,
    time_series_window,
    group_by_key,
    scrap_pct,
    get_status_distribution,
)
from millrace.sources.plant import Source, open_plant
from millrace.tables import OPEN_PRODUCTION_STATUSES

TOP_CUSTOMERS = 10


def on_time_delivery_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of delivered shipments that arrived by their estimated date.

    Shipments with a null actual or estimated arrival date cannot be evaluated and are excluded.
    """
    is_on_time = F.col("actual_arrival_date") <= F.col("estimated_arrival_date")
    on_time_flag = F.when(F.col("shipment_status") == "Delivered", is_on_time).alias(
        "on_time"
    )
    counts = (
        open_plant(spark, source)
        .records("shipments", on_time_flag)
        .agg(
            F.count("on_time").alias("delivered_shipments"),
            F.count_if("on_time").alias("on_time_shipments"),
        )
    )
    return counts.withColumn(
        "on_time_pct", share("on_time_shipments", "delivered_shipments")
    )


def first_pass_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of final inspections that passed without failure or rework."""
    inspections = open_plant(spark, source).records(
        "quality_inspections",
        equals_flag("inspection_type", "FinalInspection", "final"),
        equals_flag("inspection_result", "Pass", "passed"),
    )
    counts = inspections.where("final").agg(
        F.count("*").alias("final_inspections"),
        F.count_if("passed").alias("passed_inspections"),
    )
    return counts.withColumn(
        "first_pass_yield_pct", share("passed_inspections", "final_inspections")
    )


def production_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of production orders by status."""
    return get_status_distribution(open_plant(spark, source), "production_orders")


def monthly_production_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return planned and actual quantity by scheduled start month, with month-over-month growth."""
    orders = open_plant(spark, source).records(
        "production_orders",
        "scheduled_start_date",
        "planned_quantity",
        "actual_quantity",
    )
    prior_quantity = F.col("prior_actual_quantity")
    return (
        group_by_month(orders, "scheduled_start_date", "production_month")
        .agg(total("planned_quantity"), total("actual_quantity"))
        .withColumn(
            "prior_actual_quantity",
            F.lag("actual_quantity").over(time_series_window("production_month")),
        )
        .withColumn(
            "growth_pct",
            percent(F.col("actual_quantity") - prior_quantity, prior_quantity),
        )
    )


def top_customers_delivered(
    spark: SparkSession, source: Source, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the ``top`` customers by delivered quantity, breaking ties at the cutoff by lowest ID."""
    plant = open_plant(spark, source)
    shipments = plant.records(
        "shipments",
        "customer_id",
        F.col("shipped_quantity").alias("delivered_quantity"),
        equals_flag("shipment_status", "Delivered", "delivered"),
    )
    delivery_totals = group_by_key(shipments.where("delivered"), "customer_id").agg(
        total("delivered_quantity"), F.count("*").alias("shipment_count")
    )
    quantity_desc = F.desc("delivered_quantity")
    sorted_customers = (
        plant.customers()
        .join(delivery_totals, "customer_id")
        .orderBy(quantity_desc, "customer_id")
    )
    # Ranking after the limit is exact because every higher-ranked row is also in the top N.
    rank = F.rank().over(Window.orderBy(quantity_desc)).cast("bigint")
    return sorted_customers.limit(top).withColumn("customer_rank", rank)


def plant_scrap_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plant's scrap rate and yield, weighted by units rather than by shifts."""
    unit_totals = get_log_units(open_plant(spark, source)).agg(
        total("units_produced"), total("units_scrapped")
    )
    units_processed = F.col("units_produced") + F.col("units_scrapped")
    return unit_totals.select(
        "*", scrap_pct(), percent("units_produced", units_processed).alias("yield_pct")
    )


def downtime_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean downtime per logged order in whole minutes and the count of orders with downtime."""
    logs = open_plant(spark, source).records(
        "production_logs", "production_order_id", "downtime_minutes"
    )
    order_downtime = group_by_key(logs, "production_order_id").agg(
        total("downtime_minutes")
    )
    counts = order_downtime.agg(
        F.count("*").alias("orders_logged"),
        integer_mean("downtime_minutes").alias("avg_downtime_minutes"),
        F.count_if(F.col("downtime_minutes") > 0).alias("orders_with_downtime"),
    )
    return counts.withColumn(
        "downtime_order_pct", share("orders_with_downtime", "orders_logged")
    )


def quarterly_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count open production orders by scheduled start quarter, with the quarter-over-quarter change."""
    start_date = F.col("scheduled_start_date")
    orders = open_plant(spark, source).records(
        "production_orders",
        start_date,
        F.col("order_status").isin(*OPEN_PRODUCTION_STATUSES).alias("open"),
    )
    quarter_window = time_series_window(["order_year", "order_quarter"])
    return (
        orders.where(start_date.isNotNull())
        .groupBy(
            F.year(start_date).alias("order_year"),
            F.quarter(start_date).alias("order_quarter"),
        )
        .agg(
            F.count_if("open").alias("open_orders"), F.count("*").alias("total_orders")
        )
        .withColumn("prior_open_orders", F.lag("open_orders").over(quarter_window))
        .withColumn("backlog_change", F.col("open_orders") - F.col("prior_open_orders"))
    )
