"""Derived columns for the cleaned tables. Calculations use doubles and half-even rounding."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import round_half_even
from millrace.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    start_of_day,
)
from millrace.tables import (
    FAILED_INSPECTION_RESULTS,
    OPEN_PURCHASE_STATUSES,
    UNPLANNED_MAINTENANCE_TYPES,
)

# Plant policy thresholds for downtime events, overdue maintenance, full receipt and stock status.
DOWNTIME_EVENT_MINUTES = 30
MAINTENANCE_OVERDUE_DAYS = 180
FULLY_RECEIVED_RATE = 0.999
LOW_STOCK_COVER, ADEQUATE_STOCK_COVER = 1.5, 4.0

# Tables whose derived columns depend on another cleaned table.
TABLE_DEPENDENCIES = {
    "machines": "maintenance_logs",
    "production_orders": "production_logs",
}


def enrich_table(
    name: str,
    df: DataFrame,
    get_cleaned_table: Callable[[str], DataFrame],
    snapshot: date,
) -> DataFrame:
    """Add derived columns to the cleaned table ``name``, loading dependencies with ``get_cleaned_table``."""
    match name:
        case "inventory_items":
            return with_stock_status(df)
        case "purchase_orders":
            return with_supplier_delay(df, snapshot)
        case "purchase_order_lines":
            return with_receipt(df)
        case "machines":
            return with_maintenance_age(
                df, get_cleaned_table(TABLE_DEPENDENCIES[name]), snapshot
            )
        case "production_orders":
            return with_order_progress(df, get_cleaned_table(TABLE_DEPENDENCIES[name]))
        case "production_logs":
            return with_shift_rates(df)
        case "quality_inspections":
            return with_pass_flag(df)
        case "maintenance_logs":
            return with_job_duration(df)
        case "shipments":
            return with_delivery_delay(df)
    return df


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to four decimal places, or 0 if ``denominator`` is null or not positive."""
    return F.when(
        denominator > 0, round_half_even(F.try_divide(numerator, denominator), 4)
    ).otherwise(0.0)


def _hours_between(start: str, end: str) -> Column:
    return round_half_even(seconds_between(start, end) / 3600, 3)


def _clip_delay_days(days: Column) -> Column:
    """Clip negative delays to 0, preserving nulls."""
    return F.when(days < 0, 0).otherwise(days)


def with_stock_status(items: DataFrame) -> DataFrame:
    """Add each item's inventory value and a status based on the ratio of stock to reorder level.

    Items without a reorder level are never flagged as a shortage.
    """
    stock = F.col("quantity_on_hand")
    reorder_level = F.col("reorder_level")
    coverage_ratio = F.try_divide(stock, reorder_level)
    status = (
        F.when(reorder_level <= 0, "Adequate")
        .when(stock <= 0, "OutOfStock")
        .when(coverage_ratio < 1, "Shortage")
        .when(coverage_ratio <= LOW_STOCK_COVER, "Low")
        .when(coverage_ratio <= ADEQUATE_STOCK_COVER, "Adequate")
        .otherwise("Overstock")
    )
    return items.withColumns(
        {
            "inventory_status": status,
            "inventory_value": round_half_even(stock * F.col("unit_cost"), 2),
        }
    )


def with_supplier_delay(orders: DataFrame, snapshot: date) -> DataFrame:
    """Add the planned lead time and, for open orders, the days overdue as of ``snapshot``.

    Receipt dates are not recorded, so received orders count as on time. Otherwise, the delay is
    null if the order is cancelled or has no expected delivery date.
    """
    status = F.col("order_status")
    expected_date = F.col("expected_delivery_date")
    is_delay_known = (status == "Received") | (
        (status != "Cancelled") & expected_date.isNotNull()
    )
    days_overdue = F.when(
        status.isin(*OPEN_PURCHASE_STATUSES),
        days_between(expected_date, F.lit(snapshot)),
    )
    return orders.withColumns(
        {
            "days_to_expected_delivery": days_between("order_date", expected_date),
            "supplier_delay_days": F.when(
                is_delay_known, F.greatest(days_overdue, F.lit(0))
            ),
            "supplier_delay": _flag(days_overdue > 0),
        }
    )


def line_total() -> Column:
    return round_half_even(F.col("quantity_ordered") * F.col("unit_price"), 2)


def with_receipt(lines: DataFrame) -> DataFrame:
    """Add each line's total, received rate (which may exceed 1) and fully-received flag."""
    rate = _rate(F.col("quantity_received"), F.col("quantity_ordered"))
    return lines.withColumns(
        {
            "line_total": line_total(),
            "received_rate": rate,
            "fully_received": _flag(rate >= FULLY_RECEIVED_RATE),
        }
    )


def with_maintenance_age(
    machines: DataFrame, maintenance_logs: DataFrame, snapshot: date
) -> DataFrame:
    """Add the latest completed maintenance time and the full 24-hour days elapsed as of ``snapshot``.

    Machines that were never serviced are flagged as overdue.
    """
    last_maintenance_df = (
        maintenance_logs.where(F.col("maintenance_status") == "Completed")
        .groupBy("machine_id")
        .agg(F.max("start_time").alias("last_maintenance_time"))
    )
    elapsed_days = F.floor(
        seconds_between("last_maintenance_time", start_of_day(snapshot))
        / SECONDS_PER_DAY
    )
    return machines.join(last_maintenance_df, "machine_id", "left").withColumns(
        {
            "days_since_last_maintenance": elapsed_days.cast("int"),
            "maintenance_overdue": 1 - _flag(elapsed_days <= MAINTENANCE_OVERDUE_DAYS),
        }
    )


def with_order_progress(orders: DataFrame, production_logs: DataFrame) -> DataFrame:
    """Add each order's finish time (its latest shift end), delay, quantity variance and completion rate.

    An order is due at the start of its scheduled end date.
    """
    finish_times_df = production_logs.groupBy("production_order_id").agg(
        F.max("shift_end_time").alias("actual_finish_time")
    )
    minutes_late = seconds_between("scheduled_end_date", "actual_finish_time") / 60
    delay = round_half_even(F.greatest(minutes_late, F.lit(0.0)), 2)
    planned = F.col("planned_quantity")
    actual = F.col("actual_quantity")
    return orders.join(finish_times_df, "production_order_id", "left").withColumns(
        {
            "production_delay_minutes": delay,
            "is_delayed": _flag(delay > 0),
            "quantity_variance": round_half_even(actual - planned, 2),
            "completion_rate": _rate(actual, planned),
        }
    )


def with_shift_rates(production_logs: DataFrame) -> DataFrame:
    """Add each shift's duration, downtime flag, utilization rate and scrap rate."""
    shift_minutes = F.col("duration_hours") * 60
    downtime_minutes = F.col("downtime_minutes")
    units_scrapped = F.col("units_scrapped")
    return production_logs.withColumn(
        "duration_hours", _hours_between("shift_start_time", "shift_end_time")
    ).withColumns(
        {
            "downtime_flag": _flag(downtime_minutes > DOWNTIME_EVENT_MINUTES),
            "utilization_rate": _rate(
                F.greatest(shift_minutes - downtime_minutes, F.lit(0.0)), shift_minutes
            ),
            "scrap_rate": _rate(
                units_scrapped, F.col("units_produced") + units_scrapped
            ),
        }
    )


def with_pass_flag(inspections: DataFrame) -> DataFrame:
    """Flag inspections as passed unless they failed or require rework. Unknown results count as passed."""
    is_failed = F.col("inspection_result").isin(*FAILED_INSPECTION_RESULTS)
    return inspections.withColumn("inspection_passed", 1 - _flag(is_failed))


def with_job_duration(maintenance_logs: DataFrame) -> DataFrame:
    """Add each maintenance job's duration in hours (0 if unfinished) and an unplanned flag."""
    return maintenance_logs.withColumns(
        {
            "duration_hours": F.zeroifnull(_hours_between("start_time", "end_time")),
            "is_unplanned": _flag(
                F.col("maintenance_type").isin(*UNPLANNED_MAINTENANCE_TYPES)
            ),
        }
    )


def with_delivery_delay(shipments: DataFrame) -> DataFrame:
    """Add the delay in days past the estimated arrival and, for delivered shipments, an on-time flag."""
    delay_days = days_between("estimated_arrival_date", "actual_arrival_date")
    return shipments.withColumns(
        {
            "shipment_delay_days": _clip_delay_days(delay_days),
            "on_time_delivery": F.when(
                F.col("actual_arrival_date").isNotNull(), 1 - _flag(delay_days > 0)
            ),
        }
    )
