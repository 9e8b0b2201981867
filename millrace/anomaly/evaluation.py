"""Evaluation metrics for binary classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.anomaly.profile import LABEL

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Compute per-class metrics and their macro and support-weighted averages in a single aggregation.

    The two ``predicted_`` columns of the class rows form the confusion matrix. A metric with a
    zero denominator is reported as 0.
    """
    label = F.col(LABEL)
    prediction = F.col("predicted_anomaly")
    confusion_df = scored_df.agg(
        *(
            F.count_if((label == i) & (prediction == j)).alias(f"n{i}{j}")
            for i in (0, 1)
            for j in (0, 1)
        )
    )
    cm = [[F.col(f"n{i}{j}") for j in (0, 1)] for i in (0, 1)]
    support = [cm[i][0] + cm[i][1] for i in (0, 1)]
    pred_counts = [cm[0][j] + cm[1][j] for j in (0, 1)]
    total = support[0] + support[1]
    class_metrics = [
        (
            _divide_or_zero(cm[i][i], pred_counts[i]),
            _divide_or_zero(cm[i][i], support[i]),
            _divide_or_zero(2 * cm[i][i], support[i] + pred_counts[i]),
        )
        for i in (0, 1)
    ]
    macro_avg = [(normal + anomalous) / 2 for normal, anomalous in zip(*class_metrics)]
    weighted_avg = [
        _divide_or_zero(a * support[0] + b * support[1], total)
        for a, b in zip(*class_metrics)
    ]

    def build_report_row(
        name: str, row_support: Column, row_pred_counts: list[Column], metrics
    ) -> Column:
        return F.struct(
            F.lit(name).alias("report_row"),
            row_support.alias("support"),
            row_pred_counts[0].alias("predicted_normal"),
            row_pred_counts[1].alias("predicted_anomalous"),
            *(
                metric.alias(metric_name)
                for metric, metric_name in zip(metrics, _METRIC_COLUMNS)
            ),
            _divide_or_zero(cm[0][0] + cm[1][1], total).alias("accuracy"),
        )

    report_rows = F.array(
        *(
            build_report_row(str(i), support[i], cm[i], class_metrics[i])
            for i in (0, 1)
        ),
        build_report_row("macro avg", total, pred_counts, macro_avg),
        build_report_row("weighted avg", total, pred_counts, weighted_avg),
    )
    return confusion_df.select(F.inline(report_rows))


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
