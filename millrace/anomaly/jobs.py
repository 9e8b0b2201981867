"""Train/test split, training and scoring jobs for the anomaly classifier.

``source`` is the raw export folder or an open warehouse. Readings are deduplicated first to
prevent leakage between the training and holdout sets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.anomaly import classifier
from millrace.anomaly.evaluation import classification_report
from millrace.anomaly.profile import LABEL
from millrace.operators.frames import create_summary_df
from millrace.operators.splitting import with_holdout
from millrace.sources.plant import Source, open_plant
from millrace.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_folder,
)
from millrace.sources.store import TableStore
from millrace.tables import SENSOR_MEASURES

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
SCORED_TABLE = "scored_readings"


def _split(readings_df: DataFrame, seed: int) -> DataFrame:
    """Filter to readings labelled 0 or 1 and flag 20% of each class as ``held_out``."""
    labelled_df = readings_df.where(F.col(LABEL).isin(0, 1))
    return with_holdout(
        labelled_df,
        "held_out",
        row_id="reading_id",
        label=LABEL,
        fraction=HOLDOUT_FRACTION,
        seed=seed,
    )


def sensor_stratified_split(
    spark: SparkSession, source: Source, seed: int = classifier.SEED
) -> DataFrame:
    """Assign each labelled reading to 'train' or 'test' using a stratified 80/20 split.

    The split is deterministic for a given input and seed, and matches the one used in training.
    """
    readings_df = checkpoint(
        open_plant(spark, source).records("sensor_readings", LABEL)
    )
    split_name = F.when(F.col("held_out"), "test").otherwise("train")
    return _split(readings_df, seed).select(
        "reading_id", LABEL, split_name.alias("split_name")
    )


def anomaly_model_training(
    spark: SparkSession,
    source: Source,
    model_folder: str | None = None,
    forest: classifier.Forest = classifier.Forest(),
) -> DataFrame:
    """Train the classifier, save it to ``model_folder`` and return its holdout metrics.

    Row, null and class counts are logged and saved with the model, along with the metrics.
    """
    readings_df, input_stats = checkpoint_with_metrics(
        open_plant(spark, source).wide_records(
            "sensor_readings", *SENSOR_MEASURES, LABEL
        ),
        F.count("*").alias("rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in (*SENSOR_MEASURES, LABEL)
        ),
        F.count_if(F.col(LABEL) == 0).alias("normal"),
        F.count_if(F.col(LABEL) == 1).alias("anomalous"),
    )
    log.info("readings: %s", input_stats)

    split_df = _split(readings_df, forest.seed)
    model = classifier.fit(split_df.where(~F.col("held_out")), forest)
    report_df = classification_report(
        classifier.with_scores(model, split_df.where("held_out"))
    )
    report_rows = report_df.collect()
    for row in report_rows:
        log.info("held out: %s", row.asDict())
    metadata = {
        "readings": input_stats,
        "held_out": [row.asDict() for row in report_rows],
    }
    classifier.save(
        spark, model, model_folder or new_scratch_folder(spark, "model"), metadata
    )
    return create_summary_df(spark, report_rows, report_df.schema.toDDL())


def anomaly_model_scoring(
    spark: SparkSession,
    source: Source,
    model_folder: str | None = None,
    output_folder: str | None = None,
) -> DataFrame:
    """Score every reading, labelled or not, with the saved classifier and write the results.

    If ``model_folder`` is omitted, first train a classifier on ``source`` and save it to a scratch folder.
    """
    if model_folder is None:
        model_folder = new_scratch_folder(spark, "model")
        anomaly_model_training(spark, source, model_folder)
    readings_df = open_plant(spark, source).records(
        "sensor_readings", "machine_id", "reading_time", LABEL, *SENSOR_MEASURES
    )
    scored_df = classifier.with_scores(
        classifier.load(spark, model_folder), readings_df
    )
    return TableStore.at(spark, output_folder, "scores").write(
        SCORED_TABLE, scored_df.drop(*SENSOR_MEASURES)
    )
