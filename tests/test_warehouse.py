import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.cleaning.single_tables import process_table
from millrace.functions import fragments_sql as q
from millrace.operators.lookup import LookupLimits
from millrace.session import run_concurrently
from millrace.sources.csv import ExportError
from millrace.sources.exports import open_export
from millrace.sources.merge_table import MergeTable
from millrace.sources.store import TableStore, VersionLog
from millrace.tables import PRODUCTION_LOGS, TABLES
from millrace.warehouse import backfill_sql, checked_load_sql, history_sql, load_sql
from millrace.warehouse.backfill import purchase_order_total_backfill
from millrace.warehouse.checked_load import warehouse_checked_load
from millrace.warehouse.deliveries import open_merge_table, upsert_batch
from millrace.warehouse.history import get_machine_history, machine_period_history
from millrace.warehouse.layout import open_warehouse, find_superseded_folders
from millrace.warehouse.load import Mode, discover_tables, load_tables, load_warehouse
from millrace.warehouse.purge import purge_warehouse
from tests.support import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_by_key,
    query,
    configure_partitioning,
    write_exports,
)


@pytest.fixture(scope="module")
def processed(spark, awkward_plant, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("processed"))
    run_concurrently(
        spark,
        lambda name: process_table(spark, awkward_plant, name, output_dir),
        TABLES,
    )
    return output_dir


def test_reload_overwrites_previous_load(spark, awkward_plant, processed, tmp_path):
    warehouse = TableStore(spark, str(tmp_path))
    load_tables(
        spark, {"machines": spark.range(1000, 1003).toDF("machine_id")}, warehouse.path
    )
    report_df = load_warehouse(spark, processed, warehouse.path, Mode.RELOAD)
    assert_matches_sql(
        report_df.drop("load_action", "rows_before"),
        awkward_plant,
        load_sql.RELOAD_COUNTS,
    )

    for name, table in TABLES.items():
        assert warehouse.read(name).dtypes[: len(table.fields)] == [
            (f.name, f.type) for f in table.fields
        ]
    assert warehouse.read("machines").where("machine_id >= 1000").isEmpty()
    assert warehouse.read("production_logs").where("notes = 'None'").isEmpty()
    assert (
        warehouse.read("purchase_order_lines")
        .where("NOT line_total <=> quantity_ordered * unit_price")
        .isEmpty()
    )
    assert find_superseded_folders(spark, warehouse.path) == [
        warehouse.versions("machines").path(1)
    ]


def test_skip_mode_resumes_failed_reload(spark, processed, tmp_path):
    warehouse = TableStore(spark, str(tmp_path))
    tables = discover_tables(spark, processed).tables
    initial_report = collect_by_key(
        load_tables(spark, tables, warehouse.path), "table_name"
    )
    initial_snapshot = open_warehouse(spark, warehouse.path)

    failing_df = tables["sensor_readings"].where(
        F.assert_true(F.col("reading_id") != 500, "power cut").isNull()
    )
    with pytest.raises(Exception, match="power cut"):
        load_tables(
            spark, tables | {"sensor_readings": failing_df}, warehouse.path, Mode.RELOAD
        )
    assert [warehouse.read(name).isEmpty() for name in TABLES] == [False] * 7 + [
        True
    ] * 5
    assert (
        open_warehouse(spark, warehouse.path).records("shipments").count()
        == initial_report["shipments"].rows_in_table
    )
    assert (
        find_superseded_folders(spark, warehouse.path).count(
            warehouse.versions("shipments").path(1)
        )
        == 0
    )

    loaded_versions = {
        name: warehouse.versions(name).written() for name in list(TABLES)[:7]
    }
    resume_report = collect_by_key(
        load_warehouse(spark, processed, warehouse.path, Mode.SKIP), "table_name"
    )
    for name in TABLES:
        count = initial_report[name].rows_in_table
        assert resume_report[name][2:6] == (
            ("skipped", count, 0, count)
            if name in loaded_versions
            else ("loaded", 0, count, count)
        )
        assert_dataframes_equal(warehouse.read(name), initial_snapshot.tables[name])
    assert loaded_versions == {
        name: warehouse.versions(name).written() for name in loaded_versions
    }


def test_only_plant_tables_are_discovered_and_loaded(spark, tmp_path, caplog):
    processed_dir = tmp_path / "processed"
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    processed_dir.mkdir()
    (processed_dir / "kpi_summary.csv").write_text("kpi_name\nx\n")
    (processed_dir / "notes.txt").write_text("not a table")
    with pytest.raises(ExportError):
        load_warehouse(spark, str(processed_dir), warehouse.path)

    (processed_dir / "companies.csv").write_text(
        "extra,quality_rating,company_id,phone\nx,4.255,1,None\nx,12.5,2,7\n"
    )
    result = discover_tables(spark, str(processed_dir))
    assert (list(result.tables), result.reporting, result.unknown) == (
        ["companies"],
        ["kpi_summary.csv"],
        ["notes.txt"],
    )
    assert len(result.missing) == 11
    assert load_warehouse(spark, str(processed_dir), warehouse.path).count() == 1
    loaded_df = warehouse.read("companies").select(
        "company_id", "quality_rating", "phone", "email"
    )
    assert sorted(loaded_df.collect()) == [
        (1, Decimal("4.26"), None, None),
        (2, None, "7", None),
    ]
    assert "notes.txt" in caplog.text and "shipments" in caplog.text


def test_checked_load_matches_reference_sql(spark, any_plant, tmp_path):
    warehouse = TableStore(spark, str(tmp_path))
    # The edge-case dataset (awkward_plant) also exercises the code path for parent tables too large to broadcast.
    limits = (
        LookupLimits(0, rows_per_task=20, sample_one_in=2)
        if any_plant.spread
        else LookupLimits()
    )
    with configure_partitioning(spark, any_plant.spread):
        report_df = warehouse_checked_load(
            spark, any_plant.folder, warehouse.path, limits=limits
        )
    assert_matches_sql(
        report_df, any_plant.folder, checked_load_sql.WAREHOUSE_CHECKED_LOAD
    )

    def build_validation_sql(name, columns, null_check):
        return f"{checked_load_sql.VALIDATION_CTES} SELECT {columns} FROM judged_{name} WHERE reason IS {null_check}"

    for name, table in TABLES.items():
        rejected_df = warehouse.read(f"quarantine/{name}").select(
            table.id, "reject_reason"
        )
        assert_matches_sql(
            rejected_df,
            any_plant.folder,
            build_validation_sql(
                name, f"{table.id}, reason AS reject_reason", "NOT NULL"
            ),
        )
        cast_exprs = ", ".join(
            f"CAST({f'trunc({f.name})' if f.type == 'int' else f.name} AS {f.type.removesuffix('_ntz')}) AS {f.name}"
            for f in table.fields
            if f.name != "quality_rating"
        )
        loaded_df = warehouse.read(name).drop(
            "line_total", "quality_rating", "record_month"
        )
        assert_matches_sql(
            loaded_df, any_plant.folder, build_validation_sql(name, cast_exprs, "NULL")
        )


def test_edge_case_dataset_covers_every_reject_reason(awkward_plant):
    counts = query(awkward_plant, checked_load_sql.WAREHOUSE_CHECKED_LOAD).drop_columns(
        "table_name"
    )
    assert all(sum(column.to_pylist()) > 0 for column in counts.columns)


def test_backfill_matches_reference_sql_and_is_idempotent(spark, any_plant, tmp_path):
    result_df = purchase_order_total_backfill(spark, any_plant.folder, str(tmp_path))
    assert_matches_sql(
        result_df, any_plant.folder, backfill_sql.PURCHASE_ORDER_TOTAL_BACKFILL
    )
    written_df = TableStore(spark, str(tmp_path)).read("purchase_orders")
    unchanged_cols_sql = f"SELECT * EXCLUDE (total_amount) FROM {q.PURCHASE_ORDERS}"
    assert_matches_sql(
        written_df.drop("total_amount"), any_plant.folder, unchanged_cols_sql
    )
    assert dict(written_df.dtypes) == TABLES["purchase_orders"].export_types

    rerun_df = purchase_order_total_backfill(spark, str(tmp_path), str(tmp_path))
    assert_dataframes_equal(
        rerun_df.drop("booked_amount"), result_df.drop("booked_amount")
    )
    assert rerun_df.where("NOT total_amount <=> booked_amount").isEmpty()
    assert_dataframes_equal(
        TableStore(spark, str(tmp_path)).read("purchase_orders"), written_df
    )


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("span", [100, 10**6])
def test_upsert_handles_out_of_order_duplicate_and_failed_batches(
    spark, awkward_plant, tmp_path, monkeypatch, seed, span
):
    logs_df = open_export(spark, awkward_plant, PRODUCTION_LOGS).rows
    batches = [
        logs_df.where(F.pmod(F.xxhash64("export_seq", F.lit(seed)), 3) == bucket)
        for bucket in (0, 1, 2, 0, 3)
    ]
    random.Random(seed).shuffle(batches)
    target: MergeTable = open_merge_table(spark, str(tmp_path), PRODUCTION_LOGS, span)

    upsert_batch(target, batches[0])
    count_before_failure = target.read().count()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionLog, "publish", lambda *_: 1 / 0)
        upsert_batch(target, logs_df)
    assert target.read().count() == count_before_failure

    for batch_df in batches[1:]:
        upsert_batch(target, batch_df)
    assert_matches_sql(target.read(), awkward_plant, f"SELECT * FROM {q.LOGS}")


def test_machine_period_history_matches_reference_sql(spark, any_plant, tmp_path):
    history_df = machine_period_history(spark, any_plant.folder, str(tmp_path))
    assert_matches_sql(history_df, any_plant.folder, history_sql.MACHINE_PERIOD_HISTORY)
    stored_df = (
        TableStore(spark, str(tmp_path)).read("sensor_readings").drop("record_month")
    )
    assert_matches_sql(
        stored_df, any_plant.folder, f"SELECT * EXCLUDE (export_seq) FROM {q.READINGS}"
    )


def loaded(spark, base_dir, **tables):
    raw_dir = write_exports(base_dir / "raw", **tables)
    warehouse = TableStore(spark, str(base_dir / "warehouse"))
    load_tables(
        spark,
        {
            name: open_export(spark, raw_dir, table).rows
            for name, table in TABLES.items()
        },
        warehouse.path,
    )
    return warehouse


def test_machine_history_prunes_month_partitions_outside_date_range(spark, tmp_path):
    timestamps = [
        None,
        datetime(2025, 1, 31),
        datetime(2025, 2, 9, 23, 59),
        datetime(2025, 2, 10),
    ]
    timestamps += [datetime(2025, 3, 31, 23, 59), datetime(2025, 4, 1)]
    readings = [
        {"reading_id": n, "machine_id": 7, "reading_time": ts}
        for n, ts in enumerate(timestamps)
    ]
    logs = [
        {"production_log_id": n, "machine_id": n % 2 + 7, "log_date": date(2025, n, 20)}
        for n in range(1, 5)
    ]
    warehouse = loaded(spark, tmp_path, sensor_readings=readings, production_logs=logs)
    pruned_files = [
        file
        for file in tmp_path.rglob("record_month=*/*.parquet")
        if file.parent.name[-2:] not in ("02", "03")
    ]
    for file in pruned_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    rows = get_machine_history(
        spark, warehouse.path, 7, date(2025, 2, 10), date(2025, 3, 31)
    ).collect()
    assert len(pruned_files) == 5 and sorted(row[:2] for row in rows) == [
        ("log", 2),
        ("reading", 3),
        ("reading", 4),
    ]


@pytest.mark.parametrize(
    "limits",
    [LookupLimits(), LookupLimits(0, 1, sample_one_in=1)],
    ids=["broadcast", "salted"],
)
def test_purge_applies_cascade_set_null_and_restrict_actions(spark, tmp_path, limits):
    expired_date = date(2023, 12, 31)
    cutoff = date(2024, 1, 1)
    warehouse = loaded(
        spark,
        tmp_path,
        companies=[
            {"company_id": n, "is_active": flag}
            for n, flag in enumerate(["0", "0", "0", None], 1)
        ],
        inventory_items=[
            {"item_id": 1, "primary_supplier_id": 1},
            {"item_id": 2, "primary_supplier_id": 2},
        ],
        machines=[
            {"machine_id": n, "machine_status": "Decommissioned"} for n in (1, 2)
        ],
        operators=[{"operator_id": n, "is_active": "0"} for n in (1, 2)],
        purchase_orders=[
            {"purchase_order_id": n, "supplier_id": n, "order_date": day}
            for n, day in ((1, expired_date), (2, cutoff))
        ],
        purchase_order_lines=[
            {"order_line_id": n, "purchase_order_id": n} for n in (1, 2, 9)
        ],
        production_orders=[
            {
                "production_order_id": n,
                "customer_id": 1,
                "scheduled_end_date": expired_date,
            }
            for n in (1, 2)
        ],
        sensor_readings=[{"reading_id": n, "machine_id": n} for n in (1, 2)],
        production_logs=[dict.fromkeys(PRODUCTION_LOGS.key_columns, n) for n in (1, 2)],
        quality_inspections=[
            {"inspection_id": 1, "production_order_id": 1, "inspector_id": 1}
        ],
        maintenance_logs=[
            {"maintenance_log_id": n, "machine_id": n, "operator_id": 1} for n in (1, 2)
        ],
        shipments=[{"shipment_id": 1, "production_order_id": 2, "customer_id": 3}],
    )
    assert {
        row[0]: row[1:]
        for row in purge_warehouse(spark, warehouse.path, cutoff, limits).collect()
    } == {
        "companies": (4, 1, 2, 0, 0, 3),
        "inventory_items": (2, 0, 0, 0, 1, 2),
        "machines": (2, 1, 1, 0, 0, 1),
        "operators": (2, 1, 1, 0, 0, 1),
        "purchase_orders": (2, 1, 0, 0, 0, 1),
        "purchase_order_lines": (3, 0, 0, 1, 0, 2),
        "production_orders": (2, 1, 1, 0, 1, 1),
        "sensor_readings": (2, 0, 0, 1, 0, 1),
        "production_logs": (2, 0, 0, 1, 0, 1),
        "quality_inspections": (1, 0, 0, 1, 0, 0),
        "maintenance_logs": (2, 0, 0, 1, 1, 1),
        "shipments": (1, 0, 0, 0, 0, 1),
    }
    items_df = open_warehouse(spark, warehouse.path).records(
        "inventory_items", "primary_supplier_id"
    )
    assert sorted(items_df.collect()) == [(1, None), (2, 2)]
    versions = [warehouse.versions(name).current() for name in TABLES]
    purge_warehouse(spark, warehouse.path, cutoff, limits)
    assert [warehouse.versions(name).current() for name in TABLES] == versions
