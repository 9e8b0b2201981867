import shutil

import pytest

from millrace.cli import QUALITY_REPORTS, main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_generated_csv_to_exported_report(run, tmp_path):
    raw, processed, warehouse, reports = (
        tmp_path / name for name in ("raw", "processed", "warehouse", "reports")
    )
    run("generate", raw, "--scale", 0.1, "--format", "csv")
    assert "rows_written" in run(
        "clean", raw, processed, "--as-of", "2025-12-01", "--format", "csv"
    )
    assert list(processed.glob("shipments/*/*.csv")) and not list(
        processed.rglob("*.parquet")
    )
    assert "first_violating_id" in run("check-cleaned", processed)
    assert "loaded" in run("load", processed, warehouse)
    assert "skipped" in run("load", processed, warehouse, "--mode", "skip")
    assert run("report", raw, "shift_summary") == run(
        "report", warehouse, "shift_summary"
    )
    run("reports", warehouse, reports, "--only", "shift_summary")
    run("export", reports, "shift_summary", tmp_path / "csv")
    assert (
        next((tmp_path / "csv").glob("*.csv"))
        .read_text()
        .startswith("work_shift,log_count")
    )
    assert "reading" in run("history", warehouse, 1, "2020-01-01", "2026-01-01")
    assert "rows_cascaded" in run("purge", warehouse, "--before", "2025-01-01")


def test_check_backfill_and_merge_commands(run, awkward_plant, tmp_path):
    run("check", awkward_plant, tmp_path / "findings")
    assert {path.name for path in (tmp_path / "findings").iterdir()} == {
        report.__name__ for report in QUALITY_REPORTS
    }
    for _ in range(2):
        assert "booked_amount" in run("backfill", awkward_plant, tmp_path / "amended")
    assert run("superseded", tmp_path / "amended").split() == [
        f"{tmp_path}/amended/purchase_orders/v000001"
    ]
    run("merge", awkward_plant, tmp_path / "merged", "--table", "shipments")
    assert list((tmp_path / "merged" / "shipments").rglob("*.parquet"))


def test_profile_and_stream_sensor_readings(run, awkward_plant, tmp_path):
    assert "label_correlation" in run("profile", awkward_plant, "--approximate")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_plant}/sensor_readings.parquet", input_dir)
    assert "stability_status" in run("stream", "latest", input_dir, tmp_path / "state")

    run("export", tmp_path / "state", "machines", tmp_path / "csv")
    assert (
        next((tmp_path / "csv").glob("*.csv"))
        .read_text()
        .startswith("machine_id,last_reading_id")
    )


def test_failed_command_exits_with_status_1(run, tmp_path):
    run("clean", tmp_path / "nothing", tmp_path / "processed", status=1)
    run("load", tmp_path / "nothing", tmp_path / "warehouse", status=1)
    run("stream", "alerts", tmp_path, tmp_path / "state", status=1)
    assert not list(tmp_path.iterdir())
