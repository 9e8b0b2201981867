from datetime import date
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from millrace.cleaning.full_run import run_cleaning
from millrace.cleaning.single_tables_sql import cleaned_table_sql
from millrace.functions import fragments_sql as q
from millrace.operators.versions import first_versions
from millrace.plans import refresh, refresh_sql
from millrace.plans.report_batch import INDEX_TABLE, run_reports
from millrace.quality import processed_sql
from millrace.reports.catalog import REPORTS
from millrace.session import run_concurrently
from millrace.sources.csv import ExportError
from millrace.sources.store import TableStore
from millrace.synthetic.plant import generate_exports
from millrace.tables import TABLES
from millrace.warehouse.checked_load import REJECT_REASONS, warehouse_checked_load
from millrace.warehouse.layout import open_warehouse
from millrace.warehouse.load import load_tables, load_warehouse
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_by_key,
    executed_plans,
    frame,
    get_physical_plan,
    query,
    find_plan_nodes,
    write_exports,
)

AS_OF = date(2025, 6, 30)


@pytest.fixture(scope="module")
def sound_plant(spark, tmp_path_factory):
    """Generate and load valid exports, returning the export path, warehouse path and load report."""
    raw_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("raw", "warehouse")
    )
    generate_exports(spark, raw_dir, scale=0.5)
    return (
        raw_dir,
        warehouse_dir,
        warehouse_checked_load(spark, raw_dir, warehouse_dir).collect(),
    )


def test_generated_exports_pass_validation(sound_plant):
    assert all(
        row[reason] == 0
        for row in sound_plant[2]
        for reason in (*REJECT_REASONS, "defaults_applied")
    )


def test_batch_output_matches_reports_run_on_exports(spark, sound_plant, tmp_path):
    raw_dir, warehouse_dir, _ = sound_plant
    store = TableStore(spark, str(tmp_path))
    index = collect_by_key(
        run_reports(spark, warehouse_dir, store.path, AS_OF), "report_name"
    )
    assert index.keys() == REPORTS.keys() and store.has(INDEX_TABLE)

    def assert_report_matches(name):
        actual = store.read(name).toArrow()
        assert (index[name].as_of, index[name].row_count) == (AS_OF, actual.num_rows)
        assert_tables_equal(actual, REPORTS[name].run(spark, raw_dir, AS_OF).toArrow())

    run_concurrently(spark, assert_report_matches, REPORTS)
    ranks = query(
        tmp_path,
        f"SELECT priority_rank FROM '{store.versions('reorder_priority').path(1)}/*.parquet'",
    )
    assert ranks[0].to_pylist() == sorted(ranks[0].to_pylist())


def test_pipeline_produces_correct_reports_from_dirty_exports(
    spark, awkward_plant, tmp_path
):
    """Expected reports come from reference SQL over exports imputed in SQL, with foreign keys left unfilled."""
    processed, warehouse, output, expected = (
        tmp_path / name for name in ("processed", "warehouse", "out", "expected")
    )
    run_cleaning(spark, awkward_plant, str(processed))
    load_warehouse(spark, str(processed), str(warehouse))
    run_reports(spark, str(warehouse), str(output))

    def build_export_expr(field):
        if field.parent:
            parent_has_zero_id = f"0 IN (SELECT {TABLES[field.parent.table].id} FROM {field.parent.table})"
            return f"CASE WHEN {field.name} <> 0 OR {parent_has_zero_id} THEN {field.name} END"
        expr = {
            "string": q.null_if_missing(field.name),
            "int": f"trunc({field.name})",
        }.get(field.type, field.name)
        cast_expr = (
            f"TRY_CAST(CAST({expr} AS VARCHAR) AS {field.type.removesuffix('_ntz')})"
        )
        return f"CAST({cast_expr} AS VARCHAR)" if field.hand_typed else cast_expr

    expected.mkdir()
    for name, table in TABLES.items():
        columns = ", ".join(
            f"{build_export_expr(field)} AS {field.name}" for field in table.fields
        )
        rows = query(
            awkward_plant,
            f"SELECT {columns}, {table.id} AS export_seq FROM {cleaned_table_sql(name)}",
        )
        pq.write_table(rows, expected / f"{name}.parquet")
    for name in REPORTS.keys() - {"orders_served_approx"}:
        sql = getattr(
            import_module(REPORTS[name].function.__module__ + "_sql"), name.upper()
        )
        assert_matches_sql(TableStore(spark, str(output)).read(name), expected, sql)


@pytest.mark.parametrize(("known", "ranked"), [([5], [5]), ([0, 5], [0, 5])])
def test_zero_filled_foreign_key_is_ignored_unless_machine_0_exists(
    spark, tmp_path, known, ranked
):
    machines_df = frame(
        spark, [(machine_id,) for machine_id in known], "machine_id bigint"
    )
    logs_df = frame(
        spark, [(1, 0), (2, 5)], "production_log_id bigint, machine_id bigint"
    )
    load_tables(
        spark, {"machines": machines_df, "production_logs": logs_df}, str(tmp_path)
    )
    report_df = REPORTS["machine_output_efficiency"].run(
        spark, open_warehouse(spark, str(tmp_path))
    )
    assert sorted(row.machine_id for row in report_df.collect()) == ranked


def test_batch_scans_readings_and_logs_once(spark, sound_plant, tmp_path):
    names = [
        "process_stability",
        "daily_anomaly_trend",
        "rolling_machine_temperature",
        "predictive_maintenance_risk",
    ]
    names += [
        "work_center_performance",
        *(name for name in REPORTS if name.startswith("machine_")),
    ]
    with executed_plans(spark) as plans:
        run_reports(spark, sound_plant[1], str(tmp_path), names=names)
    scans = find_plan_nodes(plans, "Scan parquet")
    assert [
        sum(f"/{table}/" in scan for scan in scans)
        for table in ("sensor_readings", "production_logs")
    ] == [1, 1]


def test_warehouse_reports_prune_columns_and_skip_deduplication(spark, sound_plant):
    report_df = REPORTS["plant_scrap_yield"].run(
        spark, open_warehouse(spark, sound_plant[1])
    )
    plan = get_physical_plan(report_df)
    assert "hashpartitioning" not in plan
    assert (
        "ReadSchema: struct<units_produced:decimal(14,3),units_scrapped:decimal(14,3)>"
        in plan
    )


def test_refresh_resumes_at_first_incomplete_stage(
    spark, awkward_plant, tmp_path, monkeypatch
):
    workspace = str(tmp_path)
    assert (
        refresh.refresh_plant(
            spark, awkward_plant, workspace, "monday", stop_after="clean"
        )
        is None
    )
    assert not (tmp_path / "warehouse").exists()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "load_warehouse", lambda *_: 1 / 0)
        refresh.refresh_plant(spark, awkward_plant, workspace, "monday")
    assert not (tmp_path / "reports").exists()
    violations_df = TableStore(spark, workspace).read("processed/rule_violations")
    assert_matches_sql(violations_df, awkward_plant, processed_sql.DQ_PROCESSED_RULES)

    for _ in range(2):
        figures_df = refresh.refresh_plant(spark, awkward_plant, workspace, "monday")
        assert_matches_sql(figures_df, awkward_plant, refresh_sql.EXECUTIVE_FIGURES)
    for table in (
        "processed/shipments",
        "warehouse/shipments",
        "reports/executive_figures",
    ):
        assert TableStore(spark, workspace).versions(table).written() == [1]
    with pytest.raises(ValueError, match="new id"):
        refresh.refresh_plant(spark, awkward_plant, workspace, "monday", snapshot=AS_OF)


def test_cleaning_failure_skips_downstream_stages(spark, tmp_path):
    with pytest.raises(ExportError):
        refresh.refresh_plant(
            spark, str(tmp_path / "nothing"), str(tmp_path), "tuesday"
        )
    assert not list(tmp_path.iterdir())


def test_executive_figures_are_null_without_denominator(spark, empty_plant):
    assert [
        row.figure_value
        for row in refresh.executive_figures(spark, empty_plant).collect()
    ] == [None] * 5


def test_cleaning_compares_only_rows_with_duplicate_ids(spark, tmp_path, monkeypatch):
    def first_versions_spy(df, key):
        if key == "reading_id":
            input_counts.append(df.count())
        return first_versions(df, key)

    readings = [{"reading_id": n, "machine_id": 1} for n in range(300)]
    input_counts = []
    readings += [readings[0], {"reading_id": 1, "machine_id": 2, "export_seq": 0}]
    raw_dir = write_exports(tmp_path / "raw", sensor_readings=readings)
    workspace = str(tmp_path / "plant")
    monkeypatch.setattr("millrace.cleaning.full_run.first_versions", first_versions_spy)
    refresh.refresh_plant(spark, raw_dir, workspace, "first", stop_after="clean")
    cleaned_df = TableStore(spark, f"{workspace}/processed").read("sensor_readings")
    assert sorted(cleaned_df.select("reading_id", "machine_id").collect()) == [
        (n, 1 + (n == 1)) for n in range(300)
    ]
    assert input_counts == [4]
