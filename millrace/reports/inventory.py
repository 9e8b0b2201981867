"""Reports on inventory value, aging, turnover and reorder priority."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import ratio, rounded_mean, total, zero_filled
from millrace.functions.times import days_between
from millrace.operators.ordered import Ranking, with_ranks
from millrace.reports.common import (
    QUANTITY_TOTAL_TYPE,
    fill_null_label,
    group_by_month,
    time_series_window,
    group_by_key,
)
from millrace.sources.plant import Plant, Source, open_plant
from millrace.tables import SNAPSHOT_DATE

TOP_ITEMS = 20

# Age categories and their exclusive lower bounds in days.
AGE_CATEGORIES = (
    ("Aged > 2 Years", 730),
    ("Aged 1-2 Years", 365),
    ("Aged 6-12 Months", 180),
)

# Upper bound of the "Monitor" status, as a multiple of the reorder level.
MONITOR_REORDER_RATIO = Decimal("1.2")

_ITEM_COLUMNS = ("item_code", "item_name", "item_category")


def _get_stock_values(plant: Plant, *columns: Column | str) -> DataFrame:
    """Return items with ``columns``, quantity on hand, unit cost and unrounded inventory value."""
    items = plant.records(
        "inventory_items",
        *columns,
        zero_filled("quantity_on_hand"),
        zero_filled("unit_cost"),
    )
    return items.withColumn(
        "inventory_value", F.col("quantity_on_hand") * F.col("unit_cost")
    )


def _stock_aggregates() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        F.sum("quantity_on_hand").alias("total_units"),
        F.sum("inventory_value").alias("inventory_value"),
    ]


def _round_inventory_value(df: DataFrame) -> DataFrame:
    """Round the inventory value. Apply this last, after all aggregation and ranking."""
    return df.withColumn(
        "inventory_value", F.col("inventory_value").cast("decimal(30,2)")
    )


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's ratio of total quantity received to quantity on hand."""
    plant = open_plant(spark, source)
    order_lines = plant.records("purchase_order_lines", "item_id", "quantity_received")
    receipts = group_by_key(order_lines, "item_id").agg(total("quantity_received"))
    items = plant.records(
        "inventory_items", *_ITEM_COLUMNS, zero_filled("quantity_on_hand")
    )
    return (
        items.join(receipts, "item_id", "left")
        .select(*items.columns, zero_filled("quantity_received"))
        .withColumn("turnover_ratio", ratio("quantity_received", "quantity_on_hand"))
    )


def inventory_aging(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each item's days since creation, aging quartile (oldest first) and aging category."""
    items = open_plant(spark, source).records(
        "inventory_items", *_ITEM_COLUMNS, "created_at"
    )
    items_with_age = items.withColumn(
        "age_days", days_between("created_at", F.lit(as_of))
    )
    category_cases = (
        F.when(F.col("age_days") > days, label) for label, days in AGE_CATEGORIES
    )
    return with_ranks(
        items_with_age, Ranking("age_days", quartile="aging_quartile"), ties=["item_id"]
    ).withColumn(
        "aging_category", F.coalesce(*category_cases, F.lit("Recent (< 6 Months)"))
    )


def never_ordered_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return items that have no purchase order lines and may therefore be obsolete."""
    plant = open_plant(spark, source)
    ordered_item_ids = (
        plant.records("purchase_order_lines", "item_id").select("item_id").distinct()
    )
    items = plant.records(
        "inventory_items",
        *_ITEM_COLUMNS,
        zero_filled("quantity_on_hand"),
        fill_null_label("warehouse_location", "Unassigned"),
    )
    return items.join(ordered_item_ids, "item_id", "anti")


def category_consumption_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity produced per item category and month, as a proxy for material consumption."""
    plant = open_plant(spark, source)
    orders = plant.records(
        "production_orders", "item_id", "scheduled_start_date", "actual_quantity"
    )
    monthly_totals = group_by_month(
        orders, "scheduled_start_date", "consumption_month", "item_id"
    ).agg(total("actual_quantity"))
    quantity = F.col("consumed_quantity")
    prior_quantity = F.col("prior_quantity")
    return (
        monthly_totals.join(
            plant.records("inventory_items", fill_null_label("item_category")),
            "item_id",
        )
        .groupBy("item_category", "consumption_month")
        .agg(
            F.sum("actual_quantity")
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("consumed_quantity")
        )
        .withColumn(
            "prior_quantity",
            F.lag(quantity).over(
                time_series_window("consumption_month", "item_category")
            ),
        )
        .withColumn(
            "quantity_change", (quantity - prior_quantity).cast(QUANTITY_TOTAL_TYPE)
        )
    )


def reorder_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all items by their shortage relative to the reorder level."""
    items = open_plant(spark, source).records(
        "inventory_items",
        *_ITEM_COLUMNS,
        zero_filled("quantity_on_hand"),
        zero_filled("reorder_level"),
    )
    on_hand = F.col("quantity_on_hand")
    reorder_level = F.col("reorder_level")
    status = (
        F.when(on_hand <= 0, "Critical")
        .when(on_hand < reorder_level, "Reorder Immediately")
        .when(on_hand <= reorder_level * MONITOR_REORDER_RATIO, "Monitor")
        .otherwise("Healthy")
    )
    items_with_status = items.withColumns(
        {"shortage": reorder_level - on_hand, "stock_status": status}
    )
    return with_ranks(
        items_with_status,
        Ranking("shortage", dense_rank="priority_rank"),
        ties=["item_id"],
    )


def inventory_value_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Rank item categories by inventory value."""
    items = _get_stock_values(
        open_plant(spark, source), fill_null_label("item_category")
    )
    categories = items.groupBy("item_category").agg(*_stock_aggregates())
    return _round_inventory_value(
        with_ranks(
            categories,
            Ranking("inventory_value", rank="value_rank"),
            ties=["item_category"],
        )
    )


def stock_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item count, units, average unit cost and inventory value per warehouse location."""
    items = _get_stock_values(
        open_plant(spark, source), fill_null_label("warehouse_location", "Unassigned")
    )
    item_count, units, value = _stock_aggregates()
    average_cost = rounded_mean("unit_cost").alias("avg_unit_cost")
    return _round_inventory_value(
        items.groupBy("warehouse_location").agg(item_count, units, average_cost, value)
    )


def top_items_by_value(
    spark: SparkSession, source: Source, top: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``top`` items by inventory value, breaking ties at the cutoff by lowest ID."""
    value_desc = F.desc("inventory_value")
    top_items = (
        _get_stock_values(open_plant(spark, source), *_ITEM_COLUMNS)
        .orderBy(value_desc, "item_id")
        .limit(top)
    )
    # Ranking after the limit is exact because every higher-ranked row is also in the top N.
    rank = F.rank().over(Window.orderBy(value_desc)).cast("bigint")
    return _round_inventory_value(top_items.withColumn("value_rank", rank))


def supplier_inventory_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank primary suppliers by inventory value and by item count."""
    plant = open_plant(spark, source)
    items = _get_stock_values(plant, F.col("primary_supplier_id").alias("supplier_id"))
    suppliers = plant.suppliers().join(
        group_by_key(items, "supplier_id").agg(*_stock_aggregates()), "supplier_id"
    )
    ranked = with_ranks(
        suppliers,
        Ranking("inventory_value", dense_rank="value_rank"),
        Ranking("item_count", dense_rank="concentration_rank"),
        ties=["supplier_id"],
    )
    return _round_inventory_value(ranked)
