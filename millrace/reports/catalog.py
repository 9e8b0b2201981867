"""Registry of all reports by name, with the display sort order of each."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.reports import (
    customers,
    executive,
    inspections,
    inventory,
    machines,
    maintenance,
    procurement,
    production,
    sensors,
    shipping,
)
from millrace.sources.plant import Source
from millrace.tables import SNAPSHOT_DATE

# Custom sort orders for categorical columns. Unlisted values sort last.
CATEGORY_SORT_ORDERS = {"priority": ["Critical", "High", "Medium", "Low"]}


@dataclass(frozen=True)
class Report:
    """A report function and its sort columns. A leading '-' sorts a column in descending order.

    A ``detailed`` report has roughly as many output rows as input records.
    """

    function: Callable[..., DataFrame]
    order: str = ""
    detailed: bool = False

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.function).splitlines()[0]

    def run(
        self, spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
    ) -> DataFrame:
        accepts_as_of = "as_of" in inspect.signature(self.function).parameters
        return (
            self.function(spark, source, as_of=as_of)
            if accepts_as_of
            else self.function(spark, source)
        )

    def sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self._keys()) if self.order else df

    def sorted_for_storing(self, df: DataFrame) -> DataFrame:
        """Sort for writing. Detailed reports are not read end to end, so sort them within partitions to avoid a shuffle."""
        return (
            df.sortWithinPartitions(*self._keys()) if self.detailed else self.sorted(df)
        )

    def _keys(self) -> Iterator[Column]:
        for key in self.order.split():
            if key in CATEGORY_SORT_ORDERS:
                yield F.nullifzero(
                    F.array_position(F.lit(CATEGORY_SORT_ORDERS[key]), F.col(key))
                ).asc_nulls_last()
            yield F.desc(key[1:]) if key.startswith("-") else F.asc(key)


REPORTS = {
    report.name: report
    for report in (
        Report(executive.on_time_delivery_rate),
        Report(executive.first_pass_yield),
        Report(executive.production_status_mix, "-order_count order_status"),
        Report(executive.monthly_production_growth, "production_month"),
        Report(executive.top_customers_delivered, "customer_rank customer_id"),
        Report(executive.plant_scrap_yield),
        Report(executive.downtime_per_order),
        Report(executive.quarterly_backlog, "order_year order_quarter"),
        Report(production.priority_profile, "priority"),
        Report(production.daily_output_moving_average, "log_date"),
        Report(
            production.operator_rank_in_shift, "work_shift rank_in_shift operator_id"
        ),
        Report(production.shift_summary, "-units_produced work_shift"),
        Report(production.scrap_by_product, "-scrap_pct item_id"),
        Report(
            production.schedule_risk_watchlist, "-days_past_due production_order_id"
        ),
        Report(
            production.order_cumulative_units,
            "production_order_id log_date production_log_id",
            detailed=True,
        ),
        Report(production.production_forecast_baseline, "production_month"),
        Report(inspections.pass_rate_trend, "inspection_month"),
        Report(inspections.scrap_rework_trend, "production_month"),
        Report(
            inspections.production_order_traceability,
            "production_order_id",
            detailed=True,
        ),
        Report(machines.machine_output_efficiency, "output_rank machine_id"),
        Report(machines.machine_utilization, "-utilization_pct machine_id"),
        Report(machines.machine_performance_ranking, "output_rank machine_id"),
        Report(
            machines.machine_downtime_trend,
            "downtime_month rank_in_month machine_id",
            detailed=True,
        ),
        Report(machines.work_center_performance, "-capacity_pct machine_id"),
        Report(
            machines.production_bottlenecks,
            "bottleneck_flag -downtime_minutes machine_id",
        ),
        Report(machines.orders_served_approx, "-orders_estimate machine_id"),
        Report(
            machines.machine_risk_classes, "-downtime_minutes -anomaly_count machine_id"
        ),
        Report(maintenance.predictive_maintenance_risk, "-anomaly_pct machine_id"),
        Report(
            maintenance.maintenance_intervals,
            "machine_id start_time maintenance_log_id",
            detailed=True,
        ),
        Report(maintenance.latest_maintenance, "-last_start_time machine_id"),
        Report(maintenance.mean_time_between_maintenance, "mean_hours machine_id"),
        Report(maintenance.maintenance_cost_and_duration, "cost_rank machine_id"),
        Report(maintenance.anomalies_by_service_age, "machine_id age_band"),
        Report(sensors.process_stability, "-anomaly_pct machine_id"),
        Report(sensors.daily_anomaly_trend, "reading_date"),
        Report(sensors.machine_health_score, "health_rank machine_id"),
        Report(
            sensors.rolling_machine_temperature,
            "machine_id reading_date",
            detailed=True,
        ),
        Report(sensors.shift_sensor_conditions, "production_log_id", detailed=True),
        Report(procurement.supplier_overdue_ranking, "on_time_rank supplier_id"),
        Report(
            procurement.supplier_risk_scorecard, "risk_tier -total_spend supplier_id"
        ),
        Report(
            procurement.order_line_fulfillment,
            "fulfillment_pct order_line_id",
            detailed=True,
        ),
        Report(
            procurement.supplier_lead_time_variability, "-stddev_lead_days supplier_id"
        ),
        Report(procurement.supplier_spend_and_frequency, "-total_spend supplier_id"),
        Report(procurement.monthly_procurement, "purchase_month"),
        Report(
            procurement.supplier_quality_ranking,
            "quality_rank supplier_name supplier_id",
        ),
        Report(
            procurement.purchase_order_fulfillment,
            "-fulfillment_pct purchase_order_id",
            detailed=True,
        ),
        Report(procurement.purchase_status_mix, "-order_count order_status"),
        Report(
            procurement.purchase_spend_quartiles,
            "-total_amount purchase_order_id",
            detailed=True,
        ),
        Report(procurement.procurement_dashboard),
        Report(inventory.inventory_turnover, "-turnover_ratio item_id"),
        Report(inventory.inventory_aging, "-age_days item_id"),
        Report(inventory.never_ordered_items, "-quantity_on_hand item_id"),
        Report(inventory.category_consumption_trend, "item_category consumption_month"),
        Report(inventory.reorder_priority, "priority_rank item_id"),
        Report(inventory.inventory_value_by_category, "value_rank item_category"),
        Report(inventory.stock_by_location, "-inventory_value warehouse_location"),
        Report(inventory.top_items_by_value, "value_rank item_id"),
        Report(inventory.supplier_inventory_concentration, "value_rank supplier_id"),
        Report(
            customers.customer_planned_demand_trend,
            "customer_id demand_month",
            detailed=True,
        ),
        Report(
            customers.customer_actual_demand_trend,
            "customer_id demand_month",
            detailed=True,
        ),
        Report(customers.customer_shipment_ranking, "-total_quantity customer_id"),
        Report(customers.customer_production_profile, "production_rank customer_id"),
        Report(customers.shipments_by_country, "country_rank country"),
        Report(customers.customer_growth, "created_month"),
        Report(
            customers.customer_shipment_timeline,
            "customer_id shipment_sequence",
            detailed=True,
        ),
        Report(customers.customer_delivery_times, "avg_delivery_days customer_id"),
        Report(shipping.carrier_delivery_performance, "-on_time_pct carrier"),
        Report(shipping.carrier_rankings, "volume_rank carrier"),
        Report(shipping.monthly_shipment_trend, "shipment_month"),
        Report(shipping.shipment_dashboard),
    )
}
