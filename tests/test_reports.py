from datetime import date, datetime
from decimal import Decimal
from importlib import import_module

import pytest

from millrace.functions import fragments_sql as q
from millrace.reports import executive, machines, maintenance, production, sensors
from millrace.reports.catalog import REPORTS
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    query,
    run_jobs_concurrently,
    write_exports,
)

APPROXIMATE_REPORTS = {"orders_served_approx"}


@pytest.fixture(scope="module")
def results(spark, any_plant):
    return run_jobs_concurrently(
        spark, any_plant, {name: report.run for name, report in REPORTS.items()}
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in APPROXIMATE_REPORTS]
)
def test_report_matches_reference_sql(results, any_plant, name):
    sql = getattr(
        import_module(REPORTS[name].function.__module__ + "_sql"), name.upper()
    )
    assert_tables_equal(results[name].result(), query(any_plant.folder, sql))


def test_orders_served_estimate_is_within_tolerance(results, any_plant):
    estimates = {
        row["machine_id"]: row
        for row in results["orders_served_approx"].result().to_pylist()
    }
    exact_counts = query(
        any_plant.folder,
        f"""SELECT machine_id, count(*) AS logs, count(DISTINCT production_order_id) AS orders
        FROM {q.LOGS} WHERE machine_id IS NOT NULL GROUP BY 1""",
    ).to_pylist()
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["machine_id"]]
        assert estimate["log_count"] == expected["logs"]
        assert estimate["orders_estimate"] == pytest.approx(
            expected["orders"], rel=0.05, abs=2
        )


def test_deduplicates_to_first_export_before_filtering(spark, tmp_path):
    day = date(2025, 5, 1)
    delivered = {
        "shipment_status": "Delivered",
        "estimated_arrival_date": day,
        "actual_arrival_date": day,
    }
    shipments = [
        {"shipment_id": 1, "export_seq": 9, **delivered},
        {"shipment_id": 1, "export_seq": 2, "shipment_status": "InTransit"},
        {"shipment_id": 2, "export_seq": 3, **delivered},
    ]
    rate_df = executive.on_time_delivery_rate(
        spark, write_exports(tmp_path, shipments=shipments)
    )
    assert rate_df.collect() == [(1, 1, Decimal("100.00"))]


def test_watchlist_risk_depends_on_as_of_date(spark, tmp_path):
    order = {
        "production_order_id": 1,
        "order_status": "OnHold",
        "scheduled_end_date": date(2025, 6, 1),
    }
    plant = write_exports(tmp_path, production_orders=[order])
    for as_of, expected in (
        (date(2025, 6, 1), (0, "On Track")),
        (date(2025, 6, 2), (1, "At Risk")),
    ):
        row = production.schedule_risk_watchlist(spark, plant, as_of).first()
        assert (row.days_past_due, row.risk_flag) == expected


def test_equal_health_scores_tie_despite_different_components(spark, tmp_path):
    def make_readings(machine, vibrations, temperatures):
        return [
            {
                "reading_id": machine * 10 + n,
                "machine_id": machine,
                "vibration": Decimal(v),
                "temperature": Decimal(t),
            }
            for n, (v, t) in enumerate(zip(vibrations, temperatures))
        ]

    # Machines 1 and 2 both have a total penalty of 1/3: 1/6 + 1/6 and 1/3 + 0.
    rows = (
        make_readings(1, "100", "500")
        + make_readings(2, "200", "000")
        + make_readings(3, "9", "9")
    )
    ranked = collect_by_key(
        sensors.machine_health_score(
            spark, write_exports(tmp_path, sensor_readings=rows)
        ),
        "machine_id",
    )
    assert [ranked[machine].health_rank for machine in (1, 2, 3)] == [1, 1, 2]
    assert ranked[1].health_score == Decimal("99.67")


def test_service_start_time_is_inclusive(spark, tmp_path):
    service_start = datetime(2025, 3, 9, 2, 30)
    maintenance_log = {
        "machine_id": 1,
        "maintenance_status": "Completed",
        "start_time": service_start,
    }
    reading_times = [datetime(2025, 3, 9, 2, 29, 59), service_start]
    reading_times += [
        datetime(2025, 7, 7, 23),
        datetime(2025, 7, 8),
        datetime(2025, 9, 6),
    ]
    plant = write_exports(
        tmp_path,
        maintenance_logs=[
            {"maintenance_log_id": log_id, **maintenance_log} for log_id in (1, 2)
        ],
        sensor_readings=[
            {"reading_id": n, "machine_id": 1, "reading_time": t}
            for n, t in enumerate(reading_times)
        ],
    )
    bands = collect_by_key(
        maintenance.anomalies_by_service_age(spark, plant), "age_band"
    )
    counts = {band: row.reading_count for band, row in bands.items()}
    assert counts == {"never serviced": 1, "0-120": 2, "121-180": 1, "over 180": 1}


def test_paired_totals_reflect_join_fan_out(spark, tmp_path):
    plant = write_exports(
        tmp_path,
        production_logs=[
            {"production_log_id": n, "machine_id": 1, "downtime_minutes": 1000}
            for n in (1, 2)
        ],
        sensor_readings=[
            {"reading_id": n, "machine_id": 1, "is_anomaly": n % 2} for n in (1, 2, 3)
        ],
    )
    assert machines.machine_risk_classes(spark, plant).collect() == [
        (1, 2000, 2, "Low Risk", 6000, 4, "High Risk")
    ]
