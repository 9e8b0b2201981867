from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from millrace.sources.exports import open_export
from millrace.sources.store import VersionLog
from millrace.streaming import final_state_sql
from millrace.streaming.daily_anomalies import DailyAnomalies
from millrace.streaming.ingest import SensorIngest
from millrace.streaming.latest_state import LatestState
from millrace.tables import MACHINES, SENSOR_READINGS
from tests.support import assert_matches_sql, write_exports


def run_stream_with_crash(
    job_factory, plant_dir: str, input_dir: Path, monkeypatch, crashing_table: str
):
    """Stream the shuffled readings as three files, failing the second micro-batch between its two commits."""
    readings = pq.read_table(Path(plant_dir, "sensor_readings.parquet"))
    batch_size = readings.num_rows // 3
    input_dir.mkdir()
    pq.write_table(readings[:batch_size], input_dir / "0.parquet")
    job_factory().catch_up(str(input_dir))

    original_publish = VersionLog.publish

    def publish_or_fail(version_log, *args):
        if version_log.folder.path.endswith(crashing_table):
            raise OSError("power cut")
        original_publish(version_log, *args)

    pq.write_table(readings[batch_size : 2 * batch_size], input_dir / "1.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionLog, "publish", publish_or_fail)
        job_factory().catch_up(str(input_dir))

    # The last file also contains duplicates of earlier rows.
    pq.write_table(readings[batch_size:], input_dir / "2.parquet")
    job = job_factory()
    job.catch_up(str(input_dir), files_per_batch=1)
    return job


def test_ingest_recovers_from_crash(spark, awkward_plant, tmp_path, monkeypatch):
    def create_job():
        return SensorIngest(
            spark,
            str(tmp_path / "state"),
            open_export(spark, awkward_plant, MACHINES).rows,
        )

    job = run_stream_with_crash(
        create_job, awkward_plant, tmp_path / "inbox", monkeypatch, "/quarantine"
    )
    assert_matches_sql(job.read(), awkward_plant, final_state_sql.INGESTED_READINGS)
    assert (
        job.readings.read()
        .where("reading_time IS NULL OR machine_id IS NULL")
        .isEmpty()
    )
    assert {row.reject_reason for row in job.quarantine.read().collect()} == {
        "no_time",
        "unknown_machine",
    }


@pytest.mark.parametrize(
    "job_class, table, sql",
    [
        (DailyAnomalies, "/daily", final_state_sql.MACHINE_DAILY_ANOMALIES),
        (LatestState, "/machines", final_state_sql.MACHINE_LATEST_STATE),
        (LatestState, "/history", final_state_sql.MACHINE_LATEST_STATE),
    ],
    ids=["daily", "latest", "latest-history"],
)
def test_aggregates_recover_from_crash(
    spark, awkward_plant, tmp_path, monkeypatch, job_class, table, sql
):
    job = run_stream_with_crash(
        lambda: job_class(spark, str(tmp_path / "state")),
        awkward_plant,
        tmp_path / "inbox",
        monkeypatch,
        table,
    )
    assert_matches_sql(job.read(), awkward_plant, sql)


def test_superseded_reading_is_replaced_without_full_history_scan(
    spark, tmp_path, monkeypatch
):
    def create_batch(name, readings):
        return open_export(
            spark,
            write_exports(tmp_path / name, sensor_readings=readings),
            SENSOR_READINGS,
        ).rows

    def spy_on_near(keys_df):
        matched_df = original_near(keys_df)
        scanned_partitions.update(
            Path(file).parts[-3] for file in matched_df.inputFiles()
        )
        return matched_df

    job = LatestState(spark, str(tmp_path / "state"))
    start = datetime(2022, 1, 1)
    history = [
        {
            "reading_id": n,
            "machine_id": n % 3,
            "reading_time": start + timedelta(40 * n),
        }
        for n in range(30)
    ]
    job.apply(create_batch("history", history))
    scanned_partitions = set()
    original_near = job.history.near
    monkeypatch.setattr(job.history, "near", spy_on_near)
    monkeypatch.setattr(job.ledger, "read", None)
    job.apply(create_batch("overruling", [{"reading_id": 29, "export_seq": 0}]))
    assert job.read().where("machine_id = 2").select(
        "last_reading_id", "reading_count"
    ).collect() == [(26, 9)]
    assert len(scanned_partitions) == 7 and len(job.history.partitions()) == 30


def test_duplicate_with_lower_export_seq_retracts_latest_reading(spark, tmp_path):
    def create_batch(name, *readings):
        rows = [
            {
                "reading_id": id_,
                "machine_id": machine_id,
                "reading_time": datetime(2025, 1, day),
                "export_seq": seq,
            }
            for id_, machine_id, day, seq in readings
        ]
        return open_export(
            spark, write_exports(tmp_path / name, sensor_readings=rows), SENSOR_READINGS
        ).rows

    def collect_state():
        return sorted(
            job.read()
            .select("machine_id", "last_reading_id", "reading_count")
            .collect()
        )

    job = LatestState(spark, str(tmp_path / "state"))
    job.apply(create_batch("first", (1, 7, 1, 10), (2, 7, 5, 11), (3, 8, 1, 12)))
    job.apply(create_batch("late", (4, 7, 2, 13), (2, 7, 9, 14)))
    assert collect_state() == [(7, 2, 3), (8, 3, 1)]
    job.apply(create_batch("overruling", (2, 9, 5, 1), (3, None, 1, 2)))
    assert collect_state() == [(7, 4, 2), (9, 2, 1)]
