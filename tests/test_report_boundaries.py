"""Test report edge cases (tier thresholds, ties, truncated averages, window frames) against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from millrace.reports.catalog import REPORTS
from millrace.tables import TABLES
from tests.support import PlantUnderTest, run_jobs_concurrently, write_exports


class ReportCase(NamedTuple):
    """Columnar input and expected output. Output is sorted by ``by``, or in the report's own order if it is empty."""

    tables: dict[str, dict[str, list]]
    by: str
    expected: dict[str, list]


def days(*offsets):
    """Return dates at the given day offsets from the snapshot date."""
    return [
        None if offset is None else date(2026, 1, 1) + timedelta(offset)
        for offset in offsets
    ]


def days_ago(*ages):
    """Return timestamps at 23:59, each the given number of days before the snapshot date."""
    return [
        None if age is None else datetime(2026, 1, 1, 23, 59) - timedelta(age)
        for age in ages
    ]


def make_timestamps(*times):
    return [time and datetime.fromisoformat(f"2025-05-05 {time}") for time in times]


def make_month_dates(*months):
    return [date(2025, month, 28) for month in months]


def make_machine_columns(num_rows):
    return {"machine_code": ["M"] * num_rows}


def companies(role, num_rows, **columns):
    return {"company_role": [role] * num_rows, "is_active": ["1"] * num_rows, **columns}


CASES = {
    "scrap_by_product": ReportCase(
        {
            "inventory_items": {"item_name": ["part"] * 6},
            "production_orders": {"item_id": [1, 2, 3, 4, 5, 6]},
            "production_logs": {
                "production_order_id": [1, 2, 3, 4, 5, 6],
                "units_produced": [10, 95.001, 95, 85.001, 85, -1],
                "units_scrapped": [None, 4.999, 5, 14.999, 15, 1],
            },
        },
        "item_id",
        {
            "scrap_pct": [0, 5, 5, 15, 15, None],
            "scrap_risk": [
                "No Scrap",
                "Within Tolerance",
                "Elevated",
                "Elevated",
                "Critical",
                "Critical",
            ],
        },
    ),
    "machine_utilization": ReportCase(
        {
            "machines": make_machine_columns(5),
            "production_logs": {
                "machine_id": [1, 2, 3, 4, 5],
                "shift_start_time": make_timestamps("00:00:59") * 4 + [None],
                "shift_end_time": [datetime(2025, 5, 5) + timedelta(minutes=100_000)]
                * 5,
                "downtime_minutes": [15_005, 15_006, 30_000, 30_010, 1],
            },
        },
        "machine_id",
        {
            "utilization_pct": [85, 84.99, 70, 69.99, None],
            "utilization_tier": ["High", "Moderate", "Moderate", "Low", "Low"],
        },
    ),
    "predictive_maintenance_risk": ReportCase(
        {
            "machines": make_machine_columns(6),
            "sensor_readings": {
                "machine_id": [1, 2, 3, 4] + [1] * 8 + [2] * 9 + [3] * 8 + [4] * 19,
                "is_anomaly": [1] * 4 + [None] * 44,
            },
            "maintenance_logs": {
                "machine_id": [1, 2, 3, 4, 5, 6],
                "start_time": days_ago(181, 181, 180, 120, 121, 1),
                "maintenance_status": ["Completed"] * 5 + ["Scheduled"],
            },
        },
        "machine_id",
        {
            "anomaly_pct": [11.11, 10, 11.11, 5, 0, 0],
            "risk_tier": [
                "Critical",
                "Elevated",
                "Elevated",
                "Normal",
                "Elevated",
                "Critical - Never Serviced",
            ],
        },
    ),
    "process_stability": ReportCase(
        {
            "machines": make_machine_columns(4),
            "sensor_readings": {
                "machine_id": [1, 2, 3, 4] * 100,
                "is_anomaly": [
                    int(n < count) for n in range(100) for count in (3, 4, 8, 9)
                ],
                "temperature": [1, 5, None, 99_999.999, 2, None, None, 99_999.997, 4]
                + [None] * 391,
            },
        },
        "machine_id",
        {
            "avg_temperature": [2.333, 5, None, 99_999.998],
            "temperature_stddev": [1.528, None, None, 0.001],
            "stability_status": ["Stable", "Watch", "Watch", "Unstable"],
        },
    ),
    "machine_risk_classes": ReportCase(
        {
            "production_logs": {
                "machine_id": [1, 2, 3, 4],
                "downtime_minutes": [2500, 2501, 5000, 5001],
            }
        },
        "machine_id",
        {"risk_class": ["Low Risk", "Medium Risk", "Medium Risk", "High Risk"]},
    ),
    "production_forecast_baseline": ReportCase(
        {
            "production_orders": {
                "scheduled_start_date": make_month_dates(1, 2, 5, 6, 7),
                "actual_quantity": [10, 20.01, 40, None, 1],
            },
        },
        "production_month",
        {
            "rolling_avg": [10, 15.01, 23.34, 20, 13.67],
            "forecast_variance": [None, 10.01, 24.99, -23.34, -19],
        },
    ),
    "daily_output_moving_average": ReportCase(
        {
            "production_logs": {
                "log_date": days(1, 2, 3, 4, 5, 6, 20, 40),
                "units_produced": [420, 0, 0, 0, 0, 0, 0, 7],
            }
        },
        "log_date",
        {"moving_avg_units": [420, 210, 140, 105, 84, 70, 60, 1]},
    ),
    "rolling_machine_temperature": ReportCase(
        {
            "sensor_readings": {
                "machine_id": [1] * 8,
                "reading_time": days_ago(90, 60, 50, 40, 30, 20, 10, 1),
                "temperature": [10.005, None, None, None, None, None, 20, 30],
            }
        },
        "reading_date",
        {"rolling_temperature": [10.01] * 6 + [15, 25]},
    ),
    "carrier_rankings": ReportCase(
        {
            "shipments": {
                "carrier": ["A", "A", "B", "C", "C", None, "Unknown"],
                "shipped_quantity": [1, 4, 5, 1, None, 2, 2],
                "shipment_date": days(0) * 7,
                "actual_arrival_date": days(2, 3, 2, -1, -2, None, None),
            }
        },
        "carrier",
        {
            "volume_rank": [1, 1, 3, 2],
            "avg_delivery_days": [2, 2, -1, None],
            "speed_rank": [2, 2, 1, None],
        },
    ),
    "carrier_delivery_performance": ReportCase(
        {
            "shipments": {
                "shipment_status": ["Delivered"] * 3 + ["Delayed"],
                "shipment_date": days(0) * 4,
                "estimated_arrival_date": days(3, 3, None, 9),
                "actual_arrival_date": days(3, 4, 3, 5),
            }
        },
        "carrier",
        {"carrier": ["Unknown"], "on_time_pct": [33.33], "avg_transit_days": [3]},
    ),
    "customer_delivery_times": ReportCase(
        {
            "companies": companies("Customer", 2),
            "shipments": {
                "customer_id": [1, 1, 2],
                "shipment_date": days(0, 0, None),
                "actual_arrival_date": days(1, -4, 0),
            },
        },
        "customer_id",
        {"avg_delivery_days": [-1, None], "fastest_days": [-4, None]},
    ),
    "customer_planned_demand_trend": ReportCase(
        {
            "companies": companies("Customer", 2),
            "production_orders": {
                "customer_id": [1, 1, 1, 2, 2],
                "scheduled_start_date": make_month_dates(1, 2, 9, 1, 2),
                "planned_quantity": [5, None, 5, 5, 9],
            },
        },
        "customer_id demand_month",
        {
            "prior_demand": [None, 5, 0, None, 5],
            "next_demand": [0, 5, None, 9, None],
            "demand_quartile": [1, 4, 2, 3, 1],
        },
    ),
    "customer_production_profile": ReportCase(
        {
            "companies": companies("Customer", 3),
            "production_orders": {
                "customer_id": [1, 2, 3],
                "actual_quantity": [1, 7, 7],
            },
        },
        "customer_id",
        {"production_rank": [2, 1, 1], "demand_quartile": [3, 1, 2]},
    ),
    "downtime_per_order": ReportCase(
        {
            "production_logs": {
                "production_order_id": [1, 1, 2, 3, None],
                "downtime_minutes": [5, -5, 8, None, 99],
            }
        },
        "orders_logged",
        {
            "orders_logged": [3],
            "avg_downtime_minutes": [2],
            "downtime_order_pct": [33.33],
        },
    ),
    "inventory_aging": ReportCase(
        {
            "inventory_items": {
                "created_at": days_ago(None, 731, 730, 366, 365, 181, 180)
            }
        },
        "item_id",
        {
            "aging_quartile": [4, 1, 1, 2, 2, 3, 3],
            "aging_category": ["Recent (< 6 Months)", "Aged > 2 Years"]
            + ["Aged 1-2 Years"] * 2
            + ["Aged 6-12 Months"] * 2
            + ["Recent (< 6 Months)"],
        },
    ),
    "reorder_priority": ReportCase(
        {
            "inventory_items": {
                "quantity_on_hand": [None, 9.999, 10, 12, 12.001],
                "reorder_level": [0, 10, 10, 10, 10],
            }
        },
        "item_id",
        {
            "stock_status": [
                "Critical",
                "Reorder Immediately",
                "Monitor",
                "Monitor",
                "Healthy",
            ],
            "priority_rank": [2, 1, 2, 3, 4],
        },
    ),
    "top_items_by_value": ReportCase(
        {
            "inventory_items": {
                "quantity_on_hand": [1] * 21 + [2],
                "unit_cost": [3] * 22,
            }
        },
        "",
        {"item_id": [22, *range(1, 20)], "value_rank": [1] + [2] * 19},
    ),
    "machine_output_efficiency": ReportCase(
        {
            "production_logs": {
                "machine_id": [1, 2, 3],
                "units_produced": [100, 100, 1],
                "downtime_minutes": [299, 300, -1],
            },
        },
        "machine_id",
        {
            "output_rank": [1, 1, 3],
            "efficiency_score": [0.33, 0.33, None],
            "efficiency_rank": [1, 2, 3],
        },
    ),
    "machine_performance_ranking": ReportCase(
        {
            "machines": make_machine_columns(3),
            "production_logs": {
                "machine_id": [1, 2, 3, 9],
                "units_produced": [5, 5, 1, 99],
                "downtime_minutes": [7, 0, None, 1],
            },
        },
        "machine_id",
        {
            "output_rank": [1, 1, 2],
            "reliability_rank": [2, 1, 1],
            "output_quartile": [1, 2, 3],
        },
    ),
    "machine_downtime_trend": ReportCase(
        {
            "machines": make_machine_columns(3),
            "production_logs": {
                "machine_id": [1, 2, 3, 3],
                "log_date": make_month_dates(1, 1, 1, 6),
                "downtime_minutes": [9, 9, 4, 1],
            },
        },
        "machine_id downtime_month",
        {
            "rank_in_month": [1, 1, 3, 1],
            "prior_downtime_minutes": [None, None, None, 4],
        },
    ),
    "production_bottlenecks": ReportCase(
        {
            "machines": make_machine_columns(5),
            "production_logs": {
                "machine_id": [1, 2, 3, 4, 5, 5, 3],
                "production_order_id": [1, 1, 1, 1, 1, 2, 1],
                "downtime_minutes": [9, 9, 9, 0, 0, 0, 0],
            },
        },
        "machine_id",
        {
            "bottleneck_flag": [
                "Critical Bottleneck",
                "Potential Bottleneck",
                *["Normal"] * 2,
                "Potential Bottleneck",
            ],
        },
    ),
    "operator_rank_in_shift": ReportCase(
        {
            "operators": {"work_shift": ["Day", "Day", "Day", "Night"]},
            "production_logs": {
                "operator_id": [1, 2, 3, 4],
                "units_produced": [5, 5, 4, 1],
            },
        },
        "operator_id",
        {"rank_in_shift": [1, 1, 3, 1]},
    ),
    "maintenance_cost_and_duration": ReportCase(
        {
            "maintenance_logs": {
                "machine_id": [1, 1, 2, 3],
                "maintenance_cost": [5, None, 5, 1],
                "start_time": make_timestamps(
                    "08:00:59", "08:00:00", "08:00:00", "08:00:00"
                ),
                "end_time": make_timestamps("08:01:00", "08:02:59", None, "07:59:59"),
            }
        },
        "machine_id",
        {
            "cost_rank": [1, 1, 3],
            "avg_minutes": [1, None, -1],
            "longest_minutes": [2, None, -1],
        },
    ),
    "mean_time_between_maintenance": ReportCase(
        {
            "maintenance_logs": {
                "machine_id": [1, 1, 1, 2, 2, 3],
                "start_time": make_timestamps("08:59", "09:01", "13:00") * 2,
            }
        },
        "machine_id",
        {"interval_count": [2, 1], "mean_hours": [2, 1]},
    ),
    "priority_profile": ReportCase(
        {
            "production_orders": {
                "priority": ["Low", "Low", "Any", None, "High", "Critical"],
                "scheduled_start_date": days(0) * 6,
                "scheduled_end_date": days(-1, -2, 1, 2, 3, None),
            }
        },
        "",
        {
            "priority": ["Critical", "High", "Medium", "Low", "Any"],
            "avg_cycle_days": [None, 3, 2, -1, 1],
        },
    ),
    "order_line_fulfillment": ReportCase(
        {
            "purchase_orders": {"order_status": [None, "Cancelled"]},
            "purchase_order_lines": {
                "purchase_order_id": [1, 1, 1, 1, 2],
                "quantity_ordered": [0, 1000, 10, 0, 1],
                "quantity_received": [0, 999.999, 10, 1, 1],
            },
        },
        "order_line_id",
        {
            "fulfillment_pct": [None, 100, 100, None],
            "fulfillment_status": [
                "Not Received",
                "Partially Received",
                "Fully Received",
                "Fully Received",
            ],
        },
    ),
    "purchase_spend_quartiles": ReportCase(
        {"purchase_orders": {"total_amount": [None, 5, 5, 5, 5, 9]}},
        "purchase_order_id",
        {"spend_quartile": [4, 1, 2, 2, 3, 1]},
    ),
    "supplier_lead_time_variability": ReportCase(
        {
            "companies": companies("Supplier", 2),
            "purchase_orders": {
                "supplier_id": [1, 1, 2],
                "order_date": days(0) * 3,
                "expected_delivery_date": days(1, 2, 5),
            },
        },
        "supplier_id",
        {"avg_lead_days": [1], "stddev_lead_days": [0.71]},
    ),
    "supplier_quality_ranking": ReportCase(
        {
            "companies": companies(
                "Supplier", 5, quality_rating=["4", " 4.0", "3", "4,5", None]
            )
        },
        "supplier_id",
        {"quality_rank": [1, 1, 2, 3, 3]},
    ),
    "supplier_risk_scorecard": ReportCase(
        {
            "companies": companies(
                "Supplier", 5, quality_rating=["2.99", "3", "4", None, None]
            ),
            "purchase_orders": {
                "supplier_id": [3] + [4] * 5 + [5] * 6,
                "order_status": ["Shipped"] * 12,
                "expected_delivery_date": days(0) + days(-1) * 11,
            },
        },
        "supplier_id",
        {
            "risk_tier": [
                "High Risk",
                "Moderate Risk",
                "Low Risk",
                "Moderate Risk",
                "High Risk",
            ]
        },
    ),
}


def build_table_rows(table_name, columns):
    """Yield rows for ``table_name`` from columnar data, with sequential IDs starting at 1."""
    table = TABLES[table_name]
    for row_id, values in enumerate(zip(*columns.values(), strict=True), 1):
        row = {
            column: value for column, value in zip(columns, values) if value is not None
        }
        decimals = {
            column: Decimal(str(row[column]))
            for column in row
            if "decimal" in table.export_types[column]
        }
        yield {table.id: row_id} | row | decimals


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def build_job(report, case):
        tables = {
            name: build_table_rows(name, columns)
            for name, columns in case.tables.items()
        }
        plant = write_exports(tmp_path_factory.mktemp("case"), **tables)
        sort_result = (
            (lambda df: df.orderBy(*case.by.split())) if case.by else report.sorted
        )
        return lambda *_: sort_result(report.run(spark, plant))

    jobs = {name: build_job(REPORTS[name], case) for name, case in CASES.items()}
    return run_jobs_concurrently(spark, PlantUnderTest("", spread=False), jobs)


@pytest.mark.parametrize("name", CASES)
def test_report_handles_boundary_values(results, name):
    actual = results[name].result().to_pydict()
    for column, expected in CASES[name].expected.items():
        assert [
            float(value) if isinstance(value, Decimal) else value
            for value in actual[column]
        ] == expected, column
