"""Checkpointing for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.sources.files import PARQUET_CODEC

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    Only local-mode sessions may leave it unset; they fall back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="millrace-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint folder so that all later actions see the same data."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that later reads benefit from column pruning."""
    path = new_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named ``aggregates`` in the same pass.

    The metrics are observed in the write stage, where Spark counts retried tasks only once.
    """
    observation = Observation()
    return checkpoint(rows.observe(observation, *aggregates)), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, F.count("*").alias("rows"))
    return checkpointed_df, metrics["rows"]
