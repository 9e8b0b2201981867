"""Streaming ingestion of the sensor feed, with a quarantine table for invalid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.lookup import lookup_join
from millrace.sources.merge_table import CHANGE_COLUMN, WITHDRAWN, ChangeSet, MergeTable
from millrace.sources.scratch import checkpoint, checkpoint_with_count
from millrace.streaming.feed import FeedJob
from millrace.tables import SENSOR_READINGS, SEQUENCE_COLUMN
from millrace.warehouse.deliveries import first_version_changes

REJECT_REASON_COLUMN = "reject_reason"


class SensorIngest(FeedJob):
    """Deduplicates the feed into ``readings``, routing rows with no timestamp or known machine to ``quarantine``.

    ``machines`` is read once at startup. A null ``is_anomaly`` is stored as 0. If an earlier export of
    a reading arrives late, it replaces the stored version and may move the reading to the other table.
    """

    def __init__(self, spark: SparkSession, folder: str, machines: DataFrame):
        super().__init__(spark, folder)
        key_columns = [SENSOR_READINGS.id]
        schema = SENSOR_READINGS.export_schema
        self.readings = MergeTable(
            spark, f"{self.folder}/readings", key_columns, schema
        )
        self.quarantine = MergeTable(
            spark,
            f"{self.folder}/quarantine",
            key_columns,
            f"{schema}, {REJECT_REASON_COLUMN} string",
        )
        known_machines_df = (
            machines.select("machine_id").distinct().withColumn("known", F.lit(True))
        )
        self._machines, self._machine_count = checkpoint_with_count(known_machines_df)

    def apply(self, batch_df: DataFrame) -> None:
        accepted_df, rejected_df = (
            table.near(batch_df, exact=False)
            for table in (self.readings, self.quarantine)
        )
        existing_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        changes_df = checkpoint(
            self._judged(
                first_version_changes(existing_df, batch_df, SENSOR_READINGS.id).signed,
                batch_df,
            )
        )
        # The two commits need not be atomic: replaying the batch completes whichever is missing.
        self.readings.commit(
            ChangeSet(changes_df.where(F.col(REJECT_REASON_COLUMN).isNull()))
        )
        self.quarantine.commit(
            ChangeSet(changes_df.where(F.col(REJECT_REASON_COLUMN).isNotNull()))
        )

    def read(self) -> DataFrame:
        """Return the union of both tables; ``reject_reason`` is null for accepted readings."""
        return (
            self.readings.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .drop(SEQUENCE_COLUMN)
        )

    def _judged(self, changes_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Validate inserted rows and set their reject reason. Retracted rows keep their stored reason."""
        joined_df = lookup_join(
            changes_df,
            self._machines,
            ["machine_id"],
            row_id=SENSOR_READINGS.id,
            dimension_rows=self._machine_count,
            keys_like=batch_df,
        )
        reject_reason = (
            F.when(F.col(CHANGE_COLUMN) == WITHDRAWN, F.col(REJECT_REASON_COLUMN))
            .when(F.col("reading_time").isNull(), "no_time")
            .when(F.col("known").isNull(), "unknown_machine")
        )
        return (
            joined_df.withColumn(REJECT_REASON_COLUMN, reject_reason)
            .drop("known")
            .fillna({"is_anomaly": 0})
        )
