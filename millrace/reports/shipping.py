"""Reports on shipments and carriers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    mean,
    rounded_mean,
    share,
    integer_mean,
    zero_filled,
)
from millrace.functions.times import days_between
from millrace.operators.ordered import Ranking, with_ranks
from millrace.reports.common import (
    QUANTITY_TOTAL_TYPE,
    equals_flag,
    fill_null_label,
    group_by_month,
    time_series_window,
)
from millrace.sources.plant import Source, open_plant


def _transit_days() -> Column:
    return days_between("shipment_date", "actual_arrival_date").alias("transit_days")


def carrier_delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each carrier's on-time delivery rate and mean transit time in whole days.

    A delivery with a null actual or estimated arrival date cannot be confirmed on time, so it counts as late.
    """
    shipments = open_plant(spark, source).records(
        "shipments",
        fill_null_label("carrier"),
        equals_flag("shipment_status", "Delivered", "delivered"),
        (F.col("actual_arrival_date") <= F.col("estimated_arrival_date")).alias(
            "in_time"
        ),
        _transit_days(),
    )
    delivered_count = F.count_if("delivered")
    on_time_count = F.count_if(F.col("delivered") & F.col("in_time"))
    return shipments.groupBy("carrier").agg(
        F.count("*").alias("shipment_count"),
        delivered_count.alias("delivered_shipments"),
        on_time_count.alias("on_time_deliveries"),
        share(on_time_count, delivered_count).alias("on_time_pct"),
        integer_mean("transit_days").cast("int").alias("avg_transit_days"),
    )


def carrier_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Rank carriers by shipped quantity and by mean transit time in whole days. Ties share a rank."""
    shipments = open_plant(spark, source).records(
        "shipments",
        fill_null_label("carrier"),
        zero_filled("shipped_quantity"),
        "actual_arrival_date",
        _transit_days(),
    )
    carrier_stats = shipments.groupBy("carrier").agg(
        F.count("*").alias("shipment_count"),
        F.sum("shipped_quantity").alias("total_quantity"),
        mean("shipped_quantity").alias("avg_quantity"),
        F.count("actual_arrival_date").alias("arrived_shipments"),
        integer_mean("transit_days").cast("int").alias("avg_delivery_days"),
    )
    ranked = with_ranks(
        carrier_stats,
        Ranking("total_quantity", dense_rank="volume_rank"),
        Ranking("avg_delivery_days", descending=False, dense_rank="speed_rank"),
        ties=["carrier"],
    )
    return ranked.select(
        "carrier",
        "shipment_count",
        "total_quantity",
        "avg_quantity",
        "volume_rank",
        "arrived_shipments",
        "avg_delivery_days",
        F.when(F.col("avg_delivery_days").isNotNull(), F.col("speed_rank")).alias(
            "speed_rank"
        ),
    )


def monthly_shipment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly shipped quantity and its month-over-month change."""
    shipments = open_plant(spark, source).records(
        "shipments", "shipment_date", zero_filled("shipped_quantity")
    )
    quantity = F.col("total_quantity")
    previous_quantity = F.col("previous_quantity")
    return (
        group_by_month(shipments, "shipment_date", "shipment_month")
        .agg(F.sum("shipped_quantity").alias("total_quantity"))
        .withColumn(
            "previous_quantity",
            F.lag(quantity).over(time_series_window("shipment_month")),
        )
        .withColumn(
            "quantity_change", (quantity - previous_quantity).cast(QUANTITY_TOTAL_TYPE)
        )
    )


def shipment_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of distinct customers, shipment count, quantity and date range."""
    shipments = open_plant(spark, source).records(
        "shipments", "customer_id", "shipment_date", zero_filled("shipped_quantity")
    )
    return shipments.agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count("*").alias("shipment_count"),
        F.sum("shipped_quantity").cast("decimal(26,2)").alias("total_quantity"),
        rounded_mean("shipped_quantity").alias("avg_quantity"),
        F.min("shipment_date").alias("first_shipment"),
        F.max("shipment_date").alias("latest_shipment"),
    )
