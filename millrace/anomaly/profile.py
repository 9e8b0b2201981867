"""Profile the raw sensor feed for exploratory analysis before model training.

Statistics cover all exported rows, including duplicates, outliers and invalid labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.frames import create_summary_df, with_share_of_total
from millrace.operators.quantiles import QUARTILES, describe
from millrace.sources.exports import open_export
from millrace.tables import SENSOR_MEASURES, SENSOR_READINGS

LABEL = "is_anomaly"

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8_192

# Per-partition sketches are merged into this many groups before the final single-task merge.
SKETCH_GROUPS = 256


def _read_sensor_readings(spark: SparkSession, raw_folder: str) -> DataFrame:
    return open_export(spark, raw_folder, SENSOR_READINGS).rows


def _aggregate_per_measure(
    rows: DataFrame, build_aggs: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Apply ``build_aggs`` to each measure column in a single scan, returning one row per measure."""
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure_name"),
            *(v.alias(k) for k, v in build_aggs(F.col(name)).items()),
        )
        for name in SENSOR_MEASURES
    )
    return rows.agg(F.array(*measure_structs).alias("measures")).select(
        F.inline("measures")
    )


def sensor_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the null count, mean, stddev, min, max and exact quartiles of each measure and the label."""
    columns = [*SENSOR_MEASURES, LABEL]
    columns_df = create_summary_df(
        spark, [(name,) for name in columns], "column_name string"
    )
    stats_df = columns_df.join(
        describe(_read_sensor_readings(spark, raw_folder), columns),
        "column_name",
        "left",
    )
    return stats_df.fillna(0, ["null_count", "value_count"])


def sensor_quartiles_approx(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Approximate each measure's quartiles in a single scan, without shuffling raw values.

    Intended for very large feeds. Sketches are randomized, so runs may differ within the error bound.
    """
    grouped = (
        _read_sensor_readings(spark, raw_folder)
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
    )
    sketches_df = grouped.agg(
        *(
            F.kll_sketch_agg_double(F.col(name).cast("double"), SKETCH_SIZE).alias(name)
            for name in SENSOR_MEASURES
        )
    )
    merged_df = _aggregate_per_measure(
        sketches_df,
        lambda sketch: {"sketch": F.kll_merge_agg_double(sketch, SKETCH_SIZE)},
    )
    count = F.kll_sketch_get_n_double("sketch")
    quartiles = (
        F.when(count > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(
            name
        )
        for name, q in QUARTILES.items()
    )
    return merged_df.select("measure_name", count.alias("value_count"), *quartiles)


def sensor_label_correlation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute each measure's Pearson correlation with the label over rows where both are non-null.

    The correlation is null if either column is constant.
    """

    def build_correlation_aggs(measure: Column) -> dict[str, Column]:
        x = F.when(F.col(LABEL).isNotNull(), measure.cast("double"))
        y = F.when(measure.isNotNull(), F.col(LABEL))
        # The built-in corr raises an error for a constant column.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        clipped_r = F.greatest(F.lit(-1.0), F.least(r, F.lit(1.0)))
        return {
            "pair_count": F.count(x),
            "label_correlation": F.when(both_vary, clipped_r),
        }

    return _aggregate_per_measure(
        _read_sensor_readings(spark, raw_folder), build_correlation_aggs
    )


def sensor_label_balance(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the label distribution, including null and invalid labels."""
    label_counts_df = (
        _read_sensor_readings(spark, raw_folder)
        .groupBy(LABEL)
        .agg(F.count("*").alias("row_count"))
    )
    return with_share_of_total(label_counts_df, "row_count", "row_pct")
