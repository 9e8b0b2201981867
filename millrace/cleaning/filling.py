"""Type casting and missing value imputation for raw exports.

Cleaning only casts types and fills nulls. It never trims, changes case, checks ranges or imputes
dates and timestamps. Validation is left to the quality reports and the validated warehouse load.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.quantiles import compute_medians
from millrace.sources.exports import Export
from millrace.tables import SEQUENCE_COLUMN, TEXT, ComputedValue, Field

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"


def get_cleaned_type(field: Field) -> str:
    """Return double for decimals and manually entered counts; keys, flags, text and times keep their type."""
    is_manual_count = field.hand_typed and not (field.is_time or field.flag)
    return (
        "double" if is_manual_count or field.type.startswith("decimal") else field.type
    )


def is_applicable(field: Field) -> Column:
    """Return whether the field applies to a row. For example, quality ratings do not apply to customers."""
    return F.col("company_role").eqNullSafe(field.role) if field.role else F.lit(True)


def fill_missing_values(export: Export) -> DataFrame:
    """Cast ``export`` to its cleaned types and fill missing values, keeping all rows including duplicates."""
    parsed_df = export.values
    medians = _compute_fill_medians(export, parsed_df)
    columns = (
        _fill_column(field, medians).alias(field.name) for field in export.table.fields
    )
    return parsed_df.select(*columns, SEQUENCE_COLUMN)


def _compute_fill_medians(export: Export, parsed_df: DataFrame) -> dict[str, float]:
    """Compute the exact median of each median-imputed column over all applicable rows, or 0 if it has no values."""
    fields = [
        field for field in export.table.fields if field.fill is ComputedValue.MEDIAN
    ]
    if not fields:
        return {}
    applicable_df = parsed_df.select(
        *(F.when(is_applicable(f), F.col(f.name)).alias(f.name) for f in fields)
    )
    medians = {
        name: median or 0.0
        for name, median in compute_medians(
            applicable_df, applicable_df.columns
        ).items()
    }
    log.info("%s: gaps are filled with the medians %s", export.table.name, medians)
    return medians


def _fill_column(field: Field, medians: dict[str, float]) -> Column:
    value = F.col(field.name).cast(get_cleaned_type(field))
    if field.is_time:
        return value
    fill_value = medians.get(
        field.name, field.fill or (UNKNOWN if field.type == TEXT else 0)
    )
    filled_col = F.coalesce(value, F.lit(fill_value))
    return F.when(is_applicable(field), filled_col) if field.role else filled_col
