"""Define and compute the eighteen plant-wide KPIs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_summary_df
from millrace.session import job_pool

log = logging.getLogger(__name__)

KPI_TABLE = "kpi_summary"
KPI_SCHEMA = "kpi_name string, kpi_value double, kpi_unit string"


class Kpi(NamedTuple):
    name: str
    unit: str
    aggregate: str


def _rate_kpi(name: str, expr: str) -> Kpi:
    """Build a percentage KPI from the unweighted mean of a row-level rate or flag."""
    return Kpi(name, "%", f"100 * avg({expr})")


def _sum(column: str) -> str:
    # Sum as decimal: over billions of doubles, rounding error affects the cents and varies between runs.
    return f"coalesce(sum(CAST({column} AS decimal(34,9))), 0)"


# KPI definitions in summary order, keyed by the processed table they are computed from.
KPIS = {
    "production_orders": (
        _rate_kpi("OnTimeProductionRate", "1 - is_delayed"),
        Kpi(
            "AverageProductionDelayMinutes",
            "minutes",
            "avg(production_delay_minutes) FILTER (WHERE is_delayed = 1)",
        ),
        _rate_kpi("AverageCompletionRate", "completion_rate"),
    ),
    "production_logs": (
        _rate_kpi("AverageMachineUtilizationRate", "utilization_rate"),
        _rate_kpi("AverageScrapRate", "scrap_rate"),
        _rate_kpi("DowntimeEventRate", "downtime_flag"),
        Kpi("TotalUnitsProduced", "units", _sum("units_produced")),
        Kpi("TotalUnitsScrapped", "units", _sum("units_scrapped")),
    ),
    "quality_inspections": (
        _rate_kpi("InspectionPassRate", "inspection_passed"),
        Kpi("TotalDefectsFound", "defects", f"{_sum('defect_count')} div 1"),
    ),
    "machines": (_rate_kpi("MaintenanceOverdueRate", "maintenance_overdue"),),
    "maintenance_logs": (
        Kpi("AverageMaintenanceCost", "USD", "avg(maintenance_cost)"),
        _rate_kpi("UnplannedMaintenanceRate", "is_unplanned"),
    ),
    "purchase_orders": (
        _rate_kpi("SupplierDelayRate", "supplier_delay"),
        Kpi("TotalPurchaseSpend", "USD", _sum("total_amount")),
    ),
    "inventory_items": (
        _rate_kpi(
            "InventoryShortageRate",
            "int(inventory_status IN ('Shortage', 'OutOfStock'))",
        ),
        Kpi("TotalInventoryValue", "USD", _sum("inventory_value")),
    ),
    "shipments": (_rate_kpi("OnTimeShipmentRate", "on_time_delivery"),),
}


def kpi_summary(
    spark: SparkSession,
    get_processed_table: Callable[[str], DataFrame],
    partial: bool = False,
) -> DataFrame:
    """Return one row per KPI, rounded to two decimal places, loading tables with ``get_processed_table``.

    Each table is aggregated once, independently, and failures are raised by default. With ``partial``,
    failed tables are logged and skipped, and an error is raised only if every table fails.
    """

    def compute_table_kpis(table: str) -> list[tuple]:
        kpi_df = get_processed_table(table).selectExpr(
            *(f"double(round({kpi.aggregate}, 2)) AS {kpi.name}" for kpi in KPIS[table])
        )
        return [
            (kpi.name, value, kpi.unit)
            for kpi, value in zip(KPIS[table], kpi_df.collect()[0])
        ]

    rows, errors = [], []
    with job_pool(spark) as submit:
        for table, future in [
            (table, submit(compute_table_kpis, table)) for table in KPIS
        ]:
            if partial and (error := future.exception()):
                log.error("the KPIs of %s are left out", table, exc_info=error)
                errors.append(error)
            else:
                rows += future.result()
    if not rows:
        raise errors[0]
    return create_summary_df(spark, rows, KPI_SCHEMA).coalesce(1)
