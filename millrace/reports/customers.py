"""Reports on customer demand, shipments and growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import share, total, integer_mean, zero_filled
from millrace.functions.times import days_between
from millrace.operators.ordered import Ranking, with_lag, with_ranks
from millrace.reports.common import (
    QUANTITY_TOTAL_TYPE,
    equals_flag,
    fill_null_label,
    group_by_month,
    time_series_window,
    group_by_key,
)
from millrace.sources.plant import Plant, Source, open_plant


def _get_monthly_demand(
    plant: Plant, quantity_column: str, demand_alias: str
) -> DataFrame:
    """Sum ``quantity_column`` by customer and month, adding the totals of the previous and next months with data."""
    orders_df = plant.records(
        "production_orders",
        "customer_id",
        "scheduled_start_date",
        F.col(quantity_column).alias(demand_alias),
    )
    monthly_df = group_by_month(
        orders_df, "scheduled_start_date", "demand_month", "customer_id"
    ).agg(total(demand_alias))
    window = time_series_window("demand_month", "customer_id")
    return monthly_df.withColumns(
        {
            "prior_demand": F.lag(demand_alias).over(window),
            "next_demand": F.lead(demand_alias).over(window),
        }
    )


def _aggregate_shipments_by_customer(plant: Plant) -> DataFrame:
    shipments_df = plant.records(
        "shipments", "customer_id", zero_filled("shipped_quantity")
    )
    return group_by_key(shipments_df, "customer_id").agg(
        F.count("*").alias("shipment_count"),
        F.sum("shipped_quantity").alias("total_quantity"),
    )


def customer_planned_demand_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report planned quantity by customer and month, with its quartile across all customer-months."""
    plant = open_plant(spark, source)
    demand_df = (
        _get_monthly_demand(plant, "planned_quantity", "planned_demand")
        .join(plant.customers(), "customer_id")
        .select(
            "customer_id",
            "demand_month",
            "customer_name",
            "planned_demand",
            "prior_demand",
            "next_demand",
        )
    )
    return with_ranks(
        demand_df,
        Ranking("planned_demand", quartile="demand_quartile"),
        ties=["customer_id", "demand_month"],
    )


def customer_actual_demand_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report quantity produced by customer and month. Make-to-stock orders form a separate series."""
    return _get_monthly_demand(
        open_plant(spark, source), "actual_quantity", "actual_demand"
    )


def customer_shipment_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by shipment count, and those with shipments also by quantity."""
    plant = open_plant(spark, source)
    customers_df = (
        plant.customers()
        .join(_aggregate_shipments_by_customer(plant), "customer_id", "left")
        .fillna({"shipment_count": 0})
    )
    ranked_df = with_ranks(
        customers_df,
        Ranking("shipment_count", dense_rank="frequency_rank"),
        Ranking("total_quantity", dense_rank="quantity_rank"),
        ties=["customer_id"],
    )
    return ranked_df.select(
        "customer_id",
        "customer_name",
        "shipment_count",
        "frequency_rank",
        "total_quantity",
        F.when(F.col("shipment_count") > 0, F.col("quantity_rank")).alias(
            "quantity_rank"
        ),
    )


def customer_production_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each customer's order completion rate, with its rank and quartile by quantity produced."""
    plant = open_plant(spark, source)
    orders_df = plant.records(
        "production_orders",
        "customer_id",
        equals_flag("order_status", "Completed", "completed"),
        F.col("actual_quantity").alias("total_production"),
    )
    order_stats_df = group_by_key(orders_df, "customer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if("completed").alias("completed_orders"),
        share(F.count_if("completed"), F.count("*")).alias("completion_pct"),
        total("total_production"),
    )
    return with_ranks(
        plant.customers().join(order_stats_df, "customer_id"),
        Ranking(
            "total_production", dense_rank="production_rank", quartile="demand_quartile"
        ),
        ties=["customer_id"],
    )


def shipments_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer countries by total quantity shipped."""
    plant = open_plant(spark, source)
    country_totals_df = (
        plant.customers(fill_null_label("country"))
        .join(_aggregate_shipments_by_customer(plant), "customer_id")
        .groupBy("country")
        .agg(
            total("shipment_count"),
            F.sum("total_quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
        )
    )
    return with_ranks(
        country_totals_df,
        Ranking("total_quantity", dense_rank="country_rank"),
        ties=["country"],
    )


def customer_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Count new customers per month, with a running total."""
    customers_df = open_plant(spark, source).customers("created_at")
    return (
        group_by_month(customers_df, "created_at", "created_month")
        .agg(F.count("*").alias("new_customers"))
        .withColumn(
            "cumulative_customers",
            F.sum("new_customers").over(time_series_window("created_month")),
        )
    )


def customer_shipment_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's shipments by date and then id, and add the previous shipment date."""
    shipments_df = open_plant(spark, source).records(
        "shipments", "customer_id", "shipment_date", zero_filled("shipped_quantity")
    )
    return with_lag(
        shipments_df.dropna(subset=["customer_id", "shipment_date"]),
        {"previous_shipment_date": "shipment_date"},
        within=["customer_id"],
        order_by=["shipment_date", "shipment_id"],
        position="shipment_sequence",
    ).select(*shipments_df.columns, "shipment_sequence", "previous_shipment_date")


def customer_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report each customer's mean, minimum and maximum days in transit for shipments that have arrived."""
    plant = open_plant(spark, source)
    shipments_df = plant.records(
        "shipments",
        "customer_id",
        F.col("actual_arrival_date").isNotNull().alias("arrived"),
        days_between("shipment_date", "actual_arrival_date").alias("days"),
    )
    delivery_stats_df = group_by_key(shipments_df.where("arrived"), "customer_id").agg(
        F.count("*").alias("arrived_shipments"),
        integer_mean("days").cast("int").alias("avg_delivery_days"),
        F.min("days").alias("fastest_days"),
        F.max("days").alias("slowest_days"),
    )
    return plant.customers().join(delivery_stats_df, "customer_id")
