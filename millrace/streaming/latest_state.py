"""Streaming job that maintains one row per machine with its latest reading and stability status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import share, total
from millrace.functions.times import to_date
from millrace.operators.frames import stacked
from millrace.reports.common import anomalous, stability_status
from millrace.sources.merge_table import (
    ADDED,
    CHANGE_COLUMN,
    DAYS_PER_PARTITION,
    ChangeSet,
    MergeTable,
)
from millrace.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from millrace.streaming.feed import DerivedFeedJob, reading_schema

_READING_COLUMNS = ("reading_id", "reading_time", "temperature", "vibration")
_SCHEMA = (
    "machine_id bigint, last_reading_id bigint, last_reading_time timestamp_ntz, last_temperature decimal(8,3), "
    "last_vibration decimal(8,3), reading_count bigint, anomaly_count bigint, stability_status string"
)
_HISTORY_KEY = ("period", "machine_id", "reading_id")
_HISTORY_SCHEMA = (
    "period bigint, machine_id bigint, reading_id bigint, reading_time timestamp_ntz, temperature decimal(8,3), "
    "vibration decimal(8,3), is_anomaly int"
)


class LatestState(DerivedFeedJob):
    """Tracks each machine's latest reading by event time, not arrival order; ties go to the lower id.

    Each batch is merged with the stored state of its machines. If an earlier export retracts a machine's
    latest reading, the previous reading is needed. To find it, ``history`` stores readings by period and
    machine, and is scanned backwards from the retracted reading's period only until a match is found.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = MergeTable(spark, f"{folder}/machines", ["machine_id"], _SCHEMA)
        super().__init__(
            spark,
            folder,
            reading_schema("machine_id", *_READING_COLUMNS[1:], "is_anomaly"),
            table,
        )
        self.history = MergeTable(
            spark, f"{folder}/history", _HISTORY_KEY, _HISTORY_SCHEMA, span=1
        )

    def take_in(self, commit: int) -> None:
        if self.history.bookmark() < commit:
            self.history.commit(
                ChangeSet(_placed(self.ledger.changes(commit).signed)), bookmark=commit
            )
        super().take_in(commit)

    def derive(self, reading_changes: ChangeSet) -> ChangeSet:
        sign = F.col(CHANGE_COLUMN)
        retracted_df = _placed(reading_changes.withdrawn)
        updates_df = _build_state_updates(
            _placed(reading_changes.signed), sign == ADDED, sign
        )
        retracted_ids_df = retracted_df.select(
            F.col("reading_id").alias("last_reading_id"), "period"
        )
        state_df, metrics = checkpoint_with_metrics(
            self.table.near(updates_df).join(
                retracted_ids_df, "last_reading_id", "left"
            ),
            F.count("period").alias("overruled"),
        )
        stored_latest = F.struct(
            *(F.col(f"last_{name}").alias(name) for name in _READING_COLUMNS)
        )
        update_dfs = [
            updates_df,
            state_df.select(
                "machine_id",
                F.when(F.col("period").isNull(), stored_latest).alias("newest"),
                "reading_count",
                "anomaly_count",
                F.struct(*self.table.schema.names).alias("old"),
            ),
        ]
        if metrics["overruled"]:
            stale_state_df = state_df.dropna(subset="period").join(
                retracted_df.groupBy("machine_id").count(), "machine_id"
            )
            update_dfs += self._earlier_readings(
                stale_state_df.where(F.col("reading_count") > F.col("count"))
            )

        new_state = F.struct(
            "machine_id",
            *(F.col("newest")[name].alias(f"last_{name}") for name in _READING_COLUMNS),
            "reading_count",
            "anomaly_count",
            stability_status(share("anomaly_count", "reading_count")).alias(
                "stability_status"
            ),
        )
        has_readings = F.col("reading_count") > 0
        return ChangeSet.replacing(
            _aggregate_updates_by_machine(stacked(update_dfs)),
            old=F.col("old"),
            new=F.when(has_readings, new_state),
        )

    def _earlier_readings(self, machines_df: DataFrame) -> list[DataFrame]:
        """Look up each machine's latest reading in ``history``, in or before its ``period``."""
        periods = F.lit(sorted(self.history.partitions(), reverse=True)).cast(
            "array<bigint>"
        )
        remaining_periods = F.filter(
            periods, lambda period: period <= F.col("period")
        ).alias("unread")
        pending_df, pending_count = checkpoint_with_count(
            machines_df.select("machine_id", remaining_periods)
        )
        matched_dfs = []
        while pending_count:
            # Double the lookback each time so that even a long gap in readings takes few iterations.
            lookback = 2 ** len(matched_dfs)
            lookup_keys_df = pending_df.select(
                "machine_id", F.explode(F.slice("unread", 1, lookback)).alias("period")
            )
            matched_dfs.append(
                checkpoint(
                    _aggregate_updates_by_machine(
                        _build_state_updates(
                            self.history.near(lookup_keys_df), F.lit(True), F.lit(0)
                        )
                    )
                )
            )
            unmatched_df = pending_df.where(F.size("unread") > lookback).join(
                matched_dfs[-1], "machine_id", "anti"
            )
            remaining_periods = F.slice("unread", lookback + 1, F.size("unread"))
            pending_df, pending_count = checkpoint_with_count(
                unmatched_df.withColumn("unread", remaining_periods)
            )
        return matched_dfs


def _placed(readings_df: DataFrame) -> DataFrame:
    """Drop readings with a null machine id or timestamp and add the ``period`` partition column."""
    period = F.floor(F.unix_date(to_date("reading_time")) / DAYS_PER_PARTITION)
    return readings_df.dropna(subset=["machine_id", "reading_time"]).withColumn(
        "period", period
    )


def _build_state_updates(
    readings_df: DataFrame, is_latest_candidate: Column, count_delta: Column
) -> DataFrame:
    """Map each reading to a state update: an optional latest-reading candidate and deltas for the counts."""
    return readings_df.select(
        "machine_id",
        F.when(is_latest_candidate, F.struct(*_READING_COLUMNS)).alias("newest"),
        count_delta.alias("reading_count"),
        F.when(anomalous(), count_delta).alias("anomaly_count"),
        F.lit(None).alias("old"),
    )


def _aggregate_updates_by_machine(updates_df: DataFrame) -> DataFrame:
    """Aggregate state updates into one row per machine, keeping its stored row as ``old``."""
    candidate = F.col("newest")
    sort_key = F.when(
        candidate.isNotNull(),
        F.struct(candidate["reading_time"], F.bitwise_not(candidate["reading_id"])),
    )
    return updates_df.groupBy("machine_id").agg(
        F.max_by(candidate, sort_key).alias("newest"),
        total("reading_count"),
        total("anomaly_count"),
        F.first("old", ignorenulls=True).alias("old"),
    )
