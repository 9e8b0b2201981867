import logging
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from millrace.cleaning import audit_sql, full_run_sql, single_tables, single_tables_sql
from millrace.cleaning.audit import cleaning_audit
from millrace.cleaning.csv_export import processed_csv_export
from millrace.cleaning.full_run import AUDIT_TABLE, run_cleaning
from millrace.cleaning.kpis import KPI_TABLE, kpi_summary
from millrace.sources.csv import ExportError
from millrace.sources.store import TableStore
from millrace.tables import TABLES
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_by_key,
    copy_exports_as_csv,
    query,
    run_jobs_concurrently,
    write_exports,
)

JOBS = {f"etl_{name}": getattr(single_tables, f"etl_{name}") for name in TABLES}


@pytest.fixture(scope="module")
def results(spark, any_plant):
    summary_jobs = {"kpis": single_tables.plant_kpi_summary, "audit": cleaning_audit}
    return run_jobs_concurrently(spark, any_plant, JOBS | summary_jobs)


def assert_kpis(actual, folder):
    """Assert that the KPIs match the reference SQL, allowing ties to round in either direction."""
    expected = query(folder, single_tables_sql.PLANT_KPI_SUMMARY).to_pylist()
    assert len(expected) == 18
    assert actual.to_pylist() == [
        row | {"kpi_value": pytest.approx(row["kpi_value"], abs=0.0101)}
        for row in expected
    ]


@pytest.mark.parametrize("name", JOBS)
def test_processed_table_matches_reference_sql(results, any_plant, name):
    assert_tables_equal(
        results[name].result(),
        query(any_plant.folder, getattr(single_tables_sql, name.upper())),
    )


def test_kpis_match_reference_sql(results, any_plant):
    assert_kpis(results["kpis"].result(), any_plant.folder)


def test_audit_matches_reference_sql(results, any_plant):
    assert_tables_equal(
        results["audit"].result(), query(any_plant.folder, audit_sql.CLEANING_AUDIT)
    )


def test_full_run_on_csv_exports_is_idempotent(spark, awkward_plant, tmp_path, caplog):
    raw_dir = copy_exports_as_csv(awkward_plant, tmp_path / "raw")
    store = TableStore(spark, str(tmp_path / "processed"))
    with caplog.at_level(logging.INFO, "millrace"):
        for _ in range(2):
            report_df = run_cleaning(spark, raw_dir, store.path)
            assert_matches_sql(
                report_df, awkward_plant, full_run_sql.CLEANING_ROW_COUNTS
            )
    for name in TABLES:
        assert_matches_sql(
            store.read(name),
            awkward_plant,
            getattr(single_tables_sql, f"ETL_{name.upper()}"),
        )
    assert_matches_sql(store.read(AUDIT_TABLE), awkward_plant, audit_sql.CLEANING_AUDIT)
    assert_kpis(store.read(KPI_TABLE).toArrow(), awkward_plant)
    assert all(
        message in caplog.text
        for message in ("unreadable values", "values filled", "duplicates dropped")
    )


@pytest.mark.parametrize("content", [None, ""])
def test_missing_or_empty_export_fails_before_any_write(
    spark, empty_plant, tmp_path, content
):
    raw_dir = copy_exports_as_csv(empty_plant, tmp_path / "raw", without="shipments")
    if content is not None:
        Path(raw_dir, "shipments.csv").write_text(content)
    with pytest.raises(ExportError, match="shipments"):
        run_cleaning(spark, raw_dir, str(tmp_path / "processed"))
    assert not (tmp_path / "processed").exists()


def test_partial_summary_skips_only_failed_kpi(spark, empty_plant):
    def load_table(name):
        return (
            spark.range(1)
            if name == "machines"
            else single_tables.build_processed_table(spark, empty_plant, name)
        )

    kpis = collect_by_key(kpi_summary(spark, load_table, partial=True), "kpi_name")
    assert len(kpis) == 17 and "MaintenanceOverdueRate" not in kpis
    assert (
        kpis["TotalPurchaseSpend"].kpi_value,
        kpis["AverageScrapRate"].kpi_value,
    ) == (0, None)


def test_kpi_job_fails_instead_of_overwriting_with_partial_summary(
    spark, empty_plant, tmp_path
):
    store = TableStore(spark, str(tmp_path / "processed"))
    single_tables.plant_kpi_summary(spark, empty_plant, store.path)
    with pytest.raises(ExportError, match="production_logs"):
        single_tables.plant_kpi_summary(
            spark,
            copy_exports_as_csv(empty_plant, tmp_path / "raw", "production_logs"),
            store.path,
        )
    assert store.read("kpi_summary").count() == 18


def test_csv_export_preserves_all_processed_values(spark, awkward_plant, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("shipments", spark.range(3))
    column_stats = collect_by_key(
        processed_csv_export(spark, awkward_plant, store.path),
        "table_name",
        "column_name",
    )
    statements = {
        name: getattr(single_tables_sql, f"ETL_{name.upper()}") for name in TABLES
    }
    for name, sql in (
        statements | {"kpi_summary": single_tables_sql.PLANT_KPI_SUMMARY}
    ).items():
        expected = query(awkward_plant, sql)
        versions = store.versions(name)
        assert_tables_equal(store.read(name).toArrow(), expected)
        file = next(Path(versions.path(versions.current())).glob("*.csv"))
        assert file.read_text().startswith(",".join(expected.column_names) + "\n")
        for position, column in enumerate(expected.column_names, 1):
            values = expected[column].drop_null().to_pylist()
            strings, numbers, times = (
                [v for v in values if isinstance(v, value_type)]
                for value_type in (str, int | float, date)
            )
            stats = column_stats.pop((name, column))
            assert stats[2:5] == (position, len(expected), len(expected) - len(values))
            assert stats.text_length == (sum(map(len, strings)) if strings else None)
            assert stats.number_sum == (
                pytest.approx(sum(numbers)) if numbers else None
            )
            assert stats.latest_time == (
                datetime.fromisoformat(max(times).isoformat()) if times else None
            )
    assert not column_stats


def test_rating_median_includes_duplicates_and_excludes_non_suppliers(spark, tmp_path):
    ratings = [(1, "1"), (1, "1"), (2, " 2.5 "), (3, "5"), (4, "4,2")]
    companies = [
        {"company_id": n, "company_role": "Supplier", "quality_rating": text}
        for n, text in ratings
    ]
    companies.append(
        {
            "company_id": 5,
            "company_role": "Customer",
            "quality_rating": "5",
            "is_active": "True",
        }
    )
    cleaned = collect_by_key(
        single_tables.etl_companies(
            spark, write_exports(tmp_path, companies=companies)
        ),
        "company_id",
    )
    assert cleaned[4].quality_rating == 1.75
    assert (cleaned[5].quality_rating, cleaned[5].is_active, cleaned[5].email) == (
        None,
        0,
        "unknown@unknown.com",
    )


def test_inventory_status_boundary_values(spark, tmp_path):
    cases = [
        (0, 0, "Adequate"),
        (0, 10, "OutOfStock"),
        (9, 10, "Shortage"),
        (10, 10, "Low"),
        (15, 10, "Low"),
    ]
    cases += [(16, 10, "Adequate"), (40, 10, "Adequate"), (41, 10, "Overstock")]
    items = [
        {
            "item_id": n,
            "quantity_on_hand": Decimal(stock),
            "reorder_level": Decimal(level),
        }
        for n, (stock, level, _) in enumerate(cases)
    ]
    cleaned_df = single_tables.etl_inventory_items(
        spark, write_exports(tmp_path, inventory_items=items)
    )
    assert [
        row.inventory_status for row in cleaned_df.orderBy("item_id").collect()
    ] == [case[2] for case in cases]


def test_maintenance_is_overdue_after_180_full_days(spark, tmp_path):
    snapshot = datetime(2025, 7, 1)
    ages = {
        1: timedelta(days=181, seconds=-1),
        2: timedelta(days=181),
        3: timedelta(seconds=-1),
    }
    logs = [
        {
            "maintenance_log_id": n,
            "machine_id": n,
            "maintenance_status": "Completed",
            "start_time": snapshot - age,
        }
        for n, age in ages.items()
    ]
    plant = write_exports(
        tmp_path,
        machines=[{"machine_id": n} for n in (1, 2, 3, 4)],
        maintenance_logs=logs,
    )
    cleaned_df = single_tables.etl_machines(
        spark, plant, snapshot=date(2025, 7, 1)
    ).orderBy("machine_id")
    actual = cleaned_df.select(
        "days_since_last_maintenance", "maintenance_overdue"
    ).collect()
    assert actual == [(180, 0), (181, 1), (-1, 0), (None, 1)]
