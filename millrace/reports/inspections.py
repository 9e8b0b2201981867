"""Reports on inspection results and orders shipped without a passed final inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import share, total, zero_filled
from millrace.reports.common import (
    equals_flag,
    get_log_units,
    group_by_month,
    time_series_window,
    group_by_key,
    scrap_pct,
)
from millrace.sources.plant import Source, open_plant
from millrace.tables import FAILED_INSPECTION_RESULTS


def pass_rate_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly inspection pass rate and the prior month's rate."""
    inspections = open_plant(spark, source).records(
        "quality_inspections",
        "inspection_date",
        equals_flag("inspection_result", "Pass", "passed"),
    )
    return (
        group_by_month(inspections, "inspection_date", "inspection_month")
        .agg(
            F.count("*").alias("total_inspections"),
            F.count_if("passed").alias("passed_inspections"),
        )
        .withColumn("pass_pct", share("passed_inspections", "total_inspections"))
        .withColumn(
            "prior_pass_pct",
            F.lag("pass_pct").over(time_series_window("inspection_month")),
        )
    )


def scrap_rework_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scrap rate and count of inspections requiring rework for each month with production."""
    plant = open_plant(spark, source)
    monthly_scrap = group_by_month(
        get_log_units(plant, "log_date"), "log_date", "production_month"
    ).agg(total("units_produced"), total("units_scrapped"))
    inspections = plant.records(
        "quality_inspections",
        "inspection_date",
        equals_flag("inspection_result", "ReworkRequired", "rework"),
    )
    monthly_rework = group_by_month(
        inspections.where("rework"), "inspection_date", "production_month"
    ).agg(F.count("*").alias("rework_count"))
    return monthly_scrap.join(monthly_rework, "production_month", "left").select(
        *monthly_scrap.columns, scrap_pct(), zero_filled("rework_count")
    )


def production_order_traceability(spark: SparkSession, source: Source) -> DataFrame:
    """Return production, inspection and shipment totals for each order.

    An order is flagged if it has a non-cancelled shipment but no passed final inspection.
    Each source is aggregated before joining to avoid join fan-out.
    """
    plant = open_plant(spark, source)
    join_key = "production_order_id"
    production_totals = group_by_key(get_log_units(plant, join_key), join_key).agg(
        F.count("*").alias("log_count"),
        total("units_produced"),
        total("units_scrapped"),
    )
    result = F.col("inspection_result")
    inspections = plant.records(
        "quality_inspections",
        join_key,
        result.isin(*FAILED_INSPECTION_RESULTS).alias("failed"),
        ((F.col("inspection_type") == "FinalInspection") & (result == "Pass")).alias(
            "final_pass"
        ),
    )
    inspection_totals = group_by_key(inspections, join_key).agg(
        F.count("*").alias("inspection_count"),
        F.count_if("failed").alias("failed_inspections"),
        F.count_if("final_pass").alias("final_passes"),
    )
    shipments = plant.records(
        "shipments",
        join_key,
        "shipped_quantity",
        equals_flag("shipment_status", "Cancelled", "cancelled"),
    )
    shipment_totals = group_by_key(shipments.where(~F.col("cancelled")), join_key).agg(
        F.count("*").alias("shipment_count"), total("shipped_quantity")
    )

    orders = plant.records("production_orders")
    for totals in (production_totals, inspection_totals, shipment_totals):
        orders = orders.join(totals, join_key, "left")
    shipped_without_final_pass = (F.col("shipment_count") > 0) & (
        F.col("final_passes") == 0
    )
    return orders.select(join_key, *map(zero_filled, orders.columns[1:])).withColumn(
        "shipped_without_final_pass", shipped_without_final_pass
    )
