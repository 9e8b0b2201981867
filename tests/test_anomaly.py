from decimal import Decimal

import numpy as np
import pytest

from millrace.anomaly import jobs, profile, profile_sql
from millrace.anomaly.evaluation import classification_report
from millrace.functions import fragments_sql as q
from millrace.tables import SENSOR_MEASURES
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    frame,
    query,
    run_jobs_concurrently,
    write_exports,
)

EXACT_REPORTS = ("sensor_profile", "sensor_label_correlation", "sensor_label_balance")


@pytest.fixture(scope="module")
def results(spark, any_plant):
    profile_jobs = {
        name: getattr(profile, name)
        for name in (*EXACT_REPORTS, "sensor_quartiles_approx")
    }
    return run_jobs_concurrently(
        spark, any_plant, profile_jobs | {"split": jobs.sensor_stratified_split}
    )


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_statistics_match_reference_sql(results, any_plant, name):
    assert_tables_equal(
        results[name].result(),
        query(any_plant.folder, getattr(profile_sql, name.upper())),
    )


def test_approximate_quartiles_are_within_rank_error_bound(results, any_plant):
    estimates = results["sensor_quartiles_approx"].result().to_pylist()
    assert [row["measure_name"] for row in estimates] == list(SENSOR_MEASURES)
    for row in estimates:
        name = row["measure_name"]
        values = np.array(
            query(
                any_plant.folder, f"SELECT CAST({name} AS DOUBLE) FROM sensor_readings"
            )[0].drop_null()
        )
        assert row["value_count"] == (n := len(values))
        for column, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if not n:
                assert row[column] is None
                continue
            assert (values < row[column]).sum() <= (quantile + 0.001) * n + 1
            assert (values <= row[column]).sum() >= (quantile - 0.001) * n - 1


def test_stratified_split_holds_out_20_percent_per_class(results, any_plant):
    split = results["split"].result()
    labelled_sql = (
        f"SELECT reading_id, is_anomaly FROM {q.READINGS} WHERE is_anomaly IN (0, 1)"
    )
    assert_tables_equal(
        split.drop_columns("split_name"), query(any_plant.folder, labelled_sql)
    )
    for label in (0, 1):
        split_names = [
            row["split_name"] for row in split.to_pylist() if row["is_anomaly"] == label
        ]
        assert (split_names.count("test"), set(split_names) - {"test", "train"}) == (
            round(len(split_names) / 5),
            set(),
        )


def test_constant_measure_has_null_correlation(spark, tmp_path):
    readings = [
        {
            "reading_id": n,
            "temperature": Decimal("0.1"),
            "rpm": Decimal(-n),
            "is_anomaly": n,
        }
        for n in range(3)
    ]
    plant = write_exports(tmp_path, sensor_readings=readings)
    correlations = collect_by_key(
        profile.sensor_label_correlation(spark, plant), "measure_name"
    )
    assert [correlations[name][1:] for name in ("temperature", "pressure")] == [
        (3, None),
        (0, None),
    ]
    assert correlations["rpm"].label_correlation == pytest.approx(-1)


def test_classification_report_matches_hand_computed_metrics(spark):
    outcomes = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)]
    predictions_df = frame(spark, outcomes, "is_anomaly int, predicted_anomaly int")
    report = collect_by_key(classification_report(predictions_df), "report_row")
    assert report["0"][1:] == pytest.approx((8, 6, 2, 6 / 7, 0.75, 0.8, 0.7))
    assert report["1"][1:] == pytest.approx((2, 1, 1, 1 / 3, 0.5, 0.4, 0.7))
    assert report["macro avg"][1:] == pytest.approx(
        (10, 7, 3, 25 / 42, 0.625, 0.6, 0.7)
    )
    assert report["weighted avg"][1:] == pytest.approx(
        (10, 7, 3, 79 / 105, 0.7, 0.72, 0.7)
    )


@pytest.mark.parametrize("cause", ["heat", "vibration"])
def test_model_learns_precise_threshold_and_near_constant_feature(
    spark, tmp_path, cause
):
    """Synthetic anomalies exceed 79 degrees, or are the only nonzero vibration readings apart from one error value."""
    rng, readings = np.random.default_rng(2), []
    for n, values in enumerate(rng.normal(70, 6, (20_000, len(SENSOR_MEASURES)))):
        reading = {
            name: Decimal(f"{value:.2f}")
            for name, value in zip(SENSOR_MEASURES, values)
        }
        is_anomaly = reading["temperature"] > 79 if cause == "heat" else n % 25 == 1
        if cause == "vibration":
            reading["vibration"] = Decimal(6 * is_anomaly if n else "-99.9")
        readings.append(reading | {"reading_id": n, "is_anomaly": int(is_anomaly)})
    report_df = jobs.anomaly_model_training(
        spark, write_exports(tmp_path, sensor_readings=readings)
    )
    assert collect_by_key(report_df, "report_row")["1"].f1_score >= 0.9
