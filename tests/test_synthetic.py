import pytest
from pyspark.sql import functions as F

from millrace.synthetic import plant as synthetic
from millrace.synthetic.plant import SyntheticPlant
from millrace.tables import TABLES
from tests.support import assert_dataframes_equal


@pytest.fixture(scope="module")
def export(spark):
    plant = SyntheticPlant(spark, scale=10)
    return lambda name: plant.export(TABLES[name])


def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate_logs(seed):
        return SyntheticPlant(spark, 0.1, seed).export(TABLES["production_logs"])

    baseline_df = generate_logs(1)
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 70)
    assert_dataframes_equal(generate_logs(1), baseline_df)
    assert generate_logs(2).intersect(baseline_df).isEmpty()


def test_sensor_readings_match_normal_and_anomalous_regimes(export):
    readings_df = export("sensor_readings")
    assert readings_df.agg(F.count("*"), F.avg("is_anomaly")).first() == pytest.approx(
        (200_000, 0.04), rel=0.05
    )
    for label, *stats in (
        readings_df.groupBy("is_anomaly")
        .agg(F.avg("temperature"), F.stddev("temperature"))
        .collect()
    ):
        assert list(map(float, stats)) == pytest.approx(
            synthetic.SENSOR_REGIMES["temperature"][label], rel=0.03
        )


def test_order_status_frequencies_match_configured_weights(export):
    percentages = dict(
        export("production_orders")
        .groupBy("order_status")
        .agg(F.count("*") / 50)
        .collect()
    )
    assert percentages == pytest.approx(synthetic.ORDER_STATUSES, abs=2)


def test_child_tables_are_consistent_with_parent_tables(export):
    orders_df = export("production_orders")
    logs_df = export("production_logs").join(orders_df, "production_order_id")
    assert logs_df.where(
        "log_date NOT BETWEEN scheduled_start_date AND scheduled_end_date"
    ).isEmpty()
    shipments_df = export("shipments").join(
        orders_df.withColumnRenamed("customer_id", "buyer"), "production_order_id"
    )
    assert shipments_df.where(
        "customer_id != buyer OR shipment_date <= scheduled_end_date"
    ).isEmpty()

    line_totals_df = (
        export("purchase_order_lines")
        .groupBy("purchase_order_id")
        .agg(
            F.sum(F.col("quantity_ordered") * F.col("unit_price")).alias("worth"),
            F.sum("quantity_received").alias("received"),
        )
    )
    purchases_df = export("purchase_orders").join(
        line_totals_df, "purchase_order_id", "left"
    )
    assert purchases_df.where(
        "worth IS NULL OR abs(worth - total_amount) > 0.1"
    ).isEmpty()
    assert purchases_df.where(
        "(received > 0) != (order_status IN ('Received', 'PartiallyReceived'))"
    ).isEmpty()
