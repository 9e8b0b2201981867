"""Reports on suppliers and purchase orders."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    mean,
    percent,
    rounded_mean,
    rounded_stddev,
    share,
    integer_mean,
    zero_filled,
)
from millrace.functions.times import days_between
from millrace.operators.lookup import lookup_join
from millrace.operators.ordered import Ranking, with_ranks
from millrace.reports.common import (
    MONEY_TOTAL_TYPE,
    equals_flag,
    group_by_month,
    time_series_window,
    group_by_key,
    get_status_distribution,
)
from millrace.sources.plant import Plant, Source, open_plant
from millrace.sources.scratch import checkpoint_with_count
from millrace.tables import OPEN_PURCHASE_STATUSES, SNAPSHOT_DATE

# A risk tier applies when the rating is below its threshold or the delayed order count is above it.
HIGH_RISK_RATING, HIGH_RISK_DELAYS = 3, 5
MODERATE_RISK_RATING, MODERATE_RISK_DELAYS = 4, 0

# Minimum received-to-ordered ratios for the 'Nearly Complete' and 'Partial' statuses.
NEARLY_COMPLETE_THRESHOLD = Decimal("0.9")
PARTIAL_THRESHOLD = Decimal("0.5")


def _is_overdue(as_of: date) -> Column:
    is_open = F.col("order_status").isin(*OPEN_PURCHASE_STATUSES)
    return (is_open & (F.col("expected_delivery_date") < F.lit(as_of))).alias("overdue")


def _total_spend() -> Column:
    return F.sum("total_amount").cast(MONEY_TOTAL_TYPE).alias("total_spend")


def _supplier_code() -> Column:
    return F.col("company_code").alias("supplier_code")


def _get_active_suppliers(plant: Plant, *columns: Column | str) -> DataFrame:
    is_active = (F.col("is_active").cast("int") == 1).alias("active")
    return plant.suppliers(*columns, is_active).where("active").drop("active")


def supplier_overdue_ranking(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank suppliers by the percentage of orders still open past the expected delivery date.

    Cancelled orders are excluded. The supplier with the lowest percentage ranks first.
    """
    plant = open_plant(spark, source)
    orders = plant.records(
        "purchase_orders",
        "supplier_id",
        equals_flag("order_status", "Cancelled", "cancelled"),
        equals_flag("order_status", "Received", "received"),
        _is_overdue(as_of),
    )
    order_stats = group_by_key(orders.where(~F.col("cancelled")), "supplier_id").agg(
        F.count("*").alias("order_count"),
        F.count_if("received").alias("received_orders"),
        F.count_if("overdue").alias("overdue_orders"),
    )
    suppliers = (
        plant.suppliers(_supplier_code(), "quality_rating")
        .select("supplier_id", "supplier_code", "supplier_name", "quality_rating")
        .join(order_stats, "supplier_id")
        .withColumn("overdue_pct", share("overdue_orders", "order_count"))
    )
    return with_ranks(
        suppliers,
        Ranking("overdue_pct", descending=False, rank="on_time_rank"),
        ties=["supplier_id"],
    )


def supplier_risk_scorecard(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Assign each active supplier a risk tier based on its quality rating and overdue orders.

    If the rating is missing or unparseable, the tier depends on overdue orders only.
    """
    plant = open_plant(spark, source)
    orders = plant.records(
        "purchase_orders", "supplier_id", "total_amount", _is_overdue(as_of)
    )
    order_stats = group_by_key(orders, "supplier_id").agg(
        _total_spend(),
        F.count("*").alias("order_count"),
        F.count_if("overdue").alias("delayed_orders"),
    )
    rating = F.col("quality_rating")
    delays = F.col("delayed_orders")
    risk_tier = (
        F.when((rating < HIGH_RISK_RATING) | (delays > HIGH_RISK_DELAYS), "High Risk")
        .when(
            (rating < MODERATE_RISK_RATING) | (delays > MODERATE_RISK_DELAYS),
            "Moderate Risk",
        )
        .otherwise("Low Risk")
    )
    suppliers = _get_active_suppliers(plant, "quality_rating")
    return suppliers.join(order_stats, "supplier_id", "left").select(
        *suppliers.columns,
        *map(zero_filled, order_stats.columns[1:]),
        risk_tier.alias("risk_tier"),
    )


def order_line_fulfillment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fulfillment percentage and status of each line on a non-cancelled purchase order."""
    plant = open_plant(spark, source)
    orders = plant.records(
        "purchase_orders", equals_flag("order_status", "Cancelled", "cancelled")
    )
    non_cancelled_orders, order_count = checkpoint_with_count(
        orders.where(~F.col("cancelled")).select("purchase_order_id")
    )
    lines = plant.records(
        "purchase_order_lines",
        "purchase_order_id",
        "item_id",
        zero_filled("quantity_ordered"),
        zero_filled("quantity_received"),
    )
    ordered = F.col("quantity_ordered")
    received = F.col("quantity_received")
    status = (
        F.when(received == 0, "Not Received")
        .when(received >= ordered, "Fully Received")
        .otherwise("Partially Received")
    )
    non_cancelled_lines = lookup_join(
        lines,
        non_cancelled_orders,
        ["purchase_order_id"],
        row_id="order_line_id",
        how="semi",
        dimension_rows=order_count,
    )
    return non_cancelled_lines.select(
        *lines.columns,
        percent(received, ordered).alias("fulfillment_pct"),
        status.alias("fulfillment_status"),
    )


def supplier_lead_time_variability(spark: SparkSession, source: Source) -> DataFrame:
    """Return planned lead time statistics for suppliers with at least two non-null lead times."""
    plant = open_plant(spark, source)
    orders = plant.records(
        "purchase_orders",
        "supplier_id",
        days_between("order_date", "expected_delivery_date").alias("lead_days"),
    )
    lead_time_stats = group_by_key(orders, "supplier_id").agg(
        F.count("lead_days").alias("order_count"),
        integer_mean("lead_days").cast("int").alias("avg_lead_days"),
        rounded_stddev("lead_days", "decimal(12,2)").alias("stddev_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )
    return plant.suppliers().join(
        lead_time_stats.where(F.col("order_count") > 1), "supplier_id"
    )


def supplier_spend_and_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Rank suppliers by order count and by spend. Suppliers with no orders get a null spend rank."""
    plant = open_plant(spark, source)
    orders = plant.records(
        "purchase_orders", "supplier_id", zero_filled("total_amount")
    )
    order_stats = group_by_key(orders, "supplier_id").agg(
        F.count("*").alias("order_count"), _total_spend()
    )
    suppliers = (
        plant.suppliers()
        .join(order_stats, "supplier_id", "left")
        .fillna({"order_count": 0})
    )
    ranked = with_ranks(
        suppliers,
        Ranking("order_count", dense_rank="frequency_rank"),
        Ranking("total_spend", dense_rank="spend_rank"),
        ties=["supplier_id"],
    )
    return ranked.select(
        "supplier_id",
        "supplier_name",
        "order_count",
        "frequency_rank",
        "total_spend",
        F.when(F.col("order_count") > 0, F.col("spend_rank")).alias("spend_rank"),
    )


def monthly_procurement(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly order count and spend, with the month-over-month change in spend."""
    orders = open_plant(spark, source).records(
        "purchase_orders", "order_date", zero_filled("total_amount")
    )
    return (
        group_by_month(orders, "order_date", "purchase_month")
        .agg(
            F.count("*").alias("order_count"),
            _total_spend(),
            mean("total_amount").alias("avg_order_value"),
        )
        .withColumn(
            "previous_spend",
            F.lag("total_spend").over(time_series_window("purchase_month")),
        )
        .withColumn(
            "spend_change",
            (F.col("total_spend") - F.col("previous_spend")).cast(MONEY_TOTAL_TYPE),
        )
    )


def supplier_quality_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank active suppliers by quality rating. Null ratings tie for last."""
    suppliers = _get_active_suppliers(
        open_plant(spark, source), _supplier_code(), "country", "quality_rating"
    ).select(
        "supplier_id", "supplier_code", "supplier_name", "country", "quality_rating"
    )
    return with_ranks(
        suppliers,
        Ranking("quality_rating", dense_rank="quality_rank"),
        ties=["supplier_id"],
    )


def purchase_order_fulfillment(spark: SparkSession, source: Source) -> DataFrame:
    """Return fulfillment per purchase order. Over-delivered orders are labeled 'Nearly Complete'."""
    lines = open_plant(spark, source).records(
        "purchase_order_lines",
        "purchase_order_id",
        zero_filled("quantity_ordered"),
        zero_filled("quantity_received"),
    )
    ordered = F.col("total_ordered")
    received = F.col("total_received")
    status = (
        F.when(received == ordered, "Complete")
        .when(received >= ordered * NEARLY_COMPLETE_THRESHOLD, "Nearly Complete")
        .when(received >= ordered * PARTIAL_THRESHOLD, "Partial")
        .otherwise("Low Fulfillment")
    )
    return (
        group_by_key(lines, "purchase_order_id")
        .agg(
            F.sum("quantity_ordered").alias("total_ordered"),
            F.sum("quantity_received").alias("total_received"),
        )
        .withColumns(
            {
                "fulfillment_pct": percent(received, ordered),
                "fulfillment_status": status,
            }
        )
    )


def purchase_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of purchase orders by status."""
    return get_status_distribution(open_plant(spark, source), "purchase_orders")


def purchase_spend_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each purchase order a quartile by amount, with the largest orders in quartile 1."""
    orders = open_plant(spark, source).records(
        "purchase_orders", "po_number", "supplier_id", zero_filled("total_amount")
    )
    return with_ranks(
        orders,
        Ranking("total_amount", quartile="spend_quartile"),
        ties=["purchase_order_id"],
    )


def procurement_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of order count, distinct suppliers, spend and date range."""
    orders = open_plant(spark, source).records(
        "purchase_orders", "supplier_id", "order_date", zero_filled("total_amount")
    )
    return orders.agg(
        F.count("*").alias("order_count"),
        F.count_distinct("supplier_id").alias("supplier_count"),
        _total_spend(),
        rounded_mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    )
