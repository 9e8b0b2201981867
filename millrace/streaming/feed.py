"""Base classes for Structured Streaming jobs that consume the sensor feed."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.merge_table import ChangeSet, MergeTable
from millrace.tables import SENSOR_READINGS, SEQUENCE_COLUMN
from millrace.warehouse.deliveries import upsert_batch


def reading_schema(*columns: str) -> str:
    """Return a DDL schema with the reading id, ``columns`` and the export sequence column."""
    column_types = SENSOR_READINGS.export_types
    return ", ".join(
        f"{name} {column_types[name]}"
        for name in (SENSOR_READINGS.id, *columns, SEQUENCE_COLUMN)
    )


class FeedJob(ABC):
    """A job that streams Parquet files from an input directory and stores its state in ``folder``.

    Spark replays the unfinished micro-batch after a restart, so ``apply`` must be idempotent:
    replaying a fully or partially applied batch must produce the same tables as applying it once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch of exported readings."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last micro-batch."""

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming ``input_path``. Without ``trigger_interval``, process the available files and stop."""
        reader = self.spark.readStream.schema(SENSOR_READINGS.export_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(input_path)
            .writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_path: str, files_per_batch: int | None = None) -> None:
        """Process the files in ``input_path`` that earlier runs have not consumed, then stop."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()


class DerivedFeedJob(FeedJob):
    """A job that incrementally maintains a table derived from the deduplicated readings.

    Each batch is first upserted into a ledger holding the earliest version of each reading. The
    resulting inserts and retractions are then propagated to ``table``, which bookmarks the last
    ledger commit it applied, so each commit is applied exactly once wherever the job was interrupted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ledger_schema: str, table: MergeTable
    ):
        super().__init__(spark, folder)
        self.ledger = MergeTable(
            spark, f"{self.folder}/ledger", [SENSOR_READINGS.id], ledger_schema
        )
        self.table = table

    @abstractmethod
    def derive(self, reading_changes: ChangeSet) -> ChangeSet:
        """Compute the changes to ``table`` that result from ``reading_changes``."""

    def recorded(self, readings_df: DataFrame) -> DataFrame:
        """Return the incoming readings with the ledger's columns. Defaults to a no-op."""
        return readings_df

    def apply(self, batch_df: DataFrame) -> None:
        upsert_batch(self.ledger, batch_df, self.recorded)
        for commit in self.ledger.commits_after(self.table.bookmark()):
            self.take_in(commit)

    def take_in(self, commit: int) -> None:
        self.table.commit(self.derive(self.ledger.changes(commit)), bookmark=commit)

    def read(self) -> DataFrame:
        return self.table.read()
