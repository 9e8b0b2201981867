"""Backfill purchase order totals from their order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import zero_filled
from millrace.operators.versions import first_versions
from millrace.sources.exports import open_export
from millrace.sources.files import Folder
from millrace.sources.plant import open_plant
from millrace.sources.scratch import checkpoint
from millrace.sources.store import TableStore
from millrace.tables import PURCHASE_ORDERS


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set ``total_amount`` to the sum of each order's lines, or 0 if it has none.

    Adds ``booked_amount`` (the previous total) and ``line_count``. Each line is rounded to cents
    as in the cleaning job, and summing whole cents makes the result independent of row order.
    """
    quantity, price = (
        F.zeroifnull(name).cast("double") for name in ("quantity_ordered", "unit_price")
    )
    order_totals = lines.groupBy("purchase_order_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.rint(quantity * price * 100)).alias("cents"),
    )
    return (
        orders.join(order_totals, "purchase_order_id", "left")
        .withColumns(
            {
                "booked_amount": F.col("total_amount"),
                "total_amount": F.zeroifnull("cents") / 100,
            }
        )
        .select(*orders.columns, zero_filled("line_count"), "booked_amount")
    )


def purchase_order_total_backfill(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the purchase orders with recomputed totals, and return the old and new total of each.

    Orders are booked at list prices, so their totals rarely match the sum of their lines. The output
    is written with the export types, so a total that overflows its type becomes null.

    ``folder`` holds the raw exports or a previous backfill's output, whose metadata points to the order lines.
    """
    input_store = TableStore(spark, folder)
    if version := input_store.versions(PURCHASE_ORDERS.name).current():
        orders = input_store.read(PURCHASE_ORDERS.name, version)
        raw_folder = (
            input_store.versions(PURCHASE_ORDERS.name)
            .note(version)
            .get("raw_folder", folder)
        )
    else:
        orders = first_versions(
            open_export(spark, folder, PURCHASE_ORDERS).rows, PURCHASE_ORDERS.id
        )
        raw_folder = Folder(spark, folder).address
    lines = open_plant(spark, raw_folder).records(
        "purchase_order_lines", "purchase_order_id", "quantity_ordered", "unit_price"
    )
    updated_orders = checkpoint(recompute_order_totals(orders, lines))
    cast_total = F.col("total_amount").try_cast(
        PURCHASE_ORDERS.field("total_amount").type
    )
    output_df = updated_orders.select(*orders.columns).withColumn(
        "total_amount", cast_total
    )
    TableStore.at(spark, output_folder, "backfill").draft(
        PURCHASE_ORDERS.name, output_df
    ).publish(raw_folder=raw_folder)
    return updated_orders.select(
        "purchase_order_id", "line_count", "booked_amount", "total_amount"
    )
