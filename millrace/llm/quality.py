"""Quality filters with adaptive thresholds per language and source.

No single threshold suits all text: German words are longer than English ones, and code has more
symbols than news. The first pass builds quantile sketches of four ratios per language and source and
derives outlier bounds (Tukey fences) from their quartiles. The second pass joins the fences to the
documents. Only sketches are shuffled. Unlike percentile cutoffs, fences reject nothing when there
are no outliers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged
from millrace.llm.frames import skew_safe_join, temp_column_name, stored
from millrace.llm.sketches import QuantileSketches
from millrace.llm.tasks import make_text_udf
from millrace.llm.words import word_byte_mask, hash_windows, hash_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


class Ratio(NamedTuple):
    """A ratio of two count columns. ``least_spread`` is a floor on its interquartile range, which is often 0."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    may_be_low: bool = True


RATIOS = (
    Ratio("word_length", "word_chars", "n_words", 0.75, may_be_low=False),
    Ratio("symbols", "n_symbols", "n_words", 0.04),
    Ratio("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Ratio("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. ``reach`` is the distance from a quartile to its fence, in interquartile ranges.

    A (language, source) group with fewer than ``min_documents`` falls back to its language's fences,
    and a language with too few documents falls back to the corpus-wide fences.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    ratios: tuple[Ratio, ...] = RATIOS
    reach: float = 3.0
    min_documents: int = 50


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the counts from :func:`with_quality_counts`, plus ``base_failed``, ``outliers`` and ``kept``.

    Documents that are too short (including null and empty texts) or too repetitive fail the base rules
    and are excluded when computing fences. For the rest, ``outliers`` lists the ratios outside their
    fences (bounds are inclusive), and ``kept`` is true if there are none. A null language or source
    forms its own group, and duplicate rows are counted separately.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    is_short = F.col("n_words") < rules.min_words
    doc_stats = with_quality_counts(documents).withColumn(
        "base_failed", is_short | is_repetitive
    )
    fences_col = temp_column_name("fences")
    fences = stored(
        compute_quality_fences(doc_stats.where(~F.col("base_failed")), rules), "fences"
    )
    joined = skew_safe_join(
        doc_stats,
        fences.withColumnRenamed("fences", fences_col),
        ["lang", "source"],
        "left",
    )

    def flag_outlier(ratio: Ratio) -> Column:
        fence = F.col(fences_col)[ratio.name]
        return F.when(
            ~F.col("base_failed")
            & ~_ratio_value(ratio).between(fence["low"], fence["high"]),
            ratio.name,
        )

    flagged = joined.withColumn(
        "outliers", F.array_compact(F.array(*map(flag_outlier, rules.ratios)))
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    ).drop(fences_col)


def with_quality_counts(documents: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    counts_col = temp_column_name("counts")
    count_udf = make_text_udf(
        documents.sparkSession,
        _count,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    doc_stats = documents.withColumn(counts_col, count_udf("text"))
    return doc_stats.withColumns(
        {name: F.col(counts_col)[name] for name in COUNT_COLUMNS}
    ).drop(counts_col)


def compute_quality_fences(
    doc_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a ``fences`` map from ratio name to ``low`` and ``high`` bounds for each ``lang`` and ``source``."""
    values = doc_stats.select(
        "lang",
        "source",
        F.explode(_build_ratio_map(rules, _ratio_value)).alias("ratio", "value"),
    )
    sketches = QuantileSketches.of(values, ["ratio", "lang", "source"], "value")
    sketches = replace(sketches, buckets=stored(sketches.buckets, "sketches"))

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        quartiles = sketches.merged(keys).quantiles({"lower": 0.25, "upper": 0.75})
        return quartiles.select(*keys, F.struct("count", "lower", "upper").alias(name))

    levels = compute_quartiles("own", "ratio", "lang", "source")
    levels = skew_safe_join(
        levels, compute_quartiles("language", "ratio", "lang"), ["ratio", "lang"]
    )
    levels = skew_safe_join(levels, compute_quartiles("corpus", "ratio"), ["ratio"])
    eligible = (
        F.when(F.col(level)["count"] >= rules.min_documents, F.col(level))
        for level in ("own", "language")
    )
    q1 = F.col("chosen.lower")
    q3 = F.col("chosen.upper")

    def build_fence(ratio: Ratio) -> Column:
        margin = rules.reach * F.greatest(q3 - q1, F.lit(ratio.least_spread))
        low = F.lit(0.0) if ratio.may_be_low else q1 - margin
        return F.struct(low.alias("low"), (q3 + margin).alias("high"))

    entries = F.collect_list(
        F.struct("ratio", _build_ratio_map(rules, build_fence)[F.col("ratio")])
    )
    resolved = levels.withColumn("chosen", F.coalesce(*eligible, "corpus"))
    return resolved.groupBy("lang", "source").agg(
        F.map_from_entries(entries).alias("fences")
    )


def _build_ratio_map(
    rules: QualityRules, value_fn: Callable[[Ratio], Column]
) -> Column:
    return F.create_map(
        *(
            expr
            for ratio in rules.ratios
            for expr in (F.lit(ratio.name), value_fn(ratio))
        )
    )


def _ratio_value(ratio: Ratio) -> Column:
    return F.try_divide(ratio.numerator, ratio.denominator)


def _count(batch: pa.Array) -> pa.StructArray:
    texts = Ragged.of(batch)
    words = hash_words(texts)
    raw_texts = [text.tobytes() for text in texts]
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    counts = {
        "n_words": words.lengths,
        "word_chars": texts.sums(
            word_byte_mask(texts.values) & (texts.values & 0xC0 != 0x80)
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": words.sums(_in_repeated_window(words)),
        "n_lines": [len(lines) for lines in lines_by_doc],
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _in_repeated_window(words: Ragged) -> np.ndarray:
    hashes, is_full_window = hash_windows(words, REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(
        pd.Index(hashes + words.owners()).duplicated(keep=False) & is_full_window
    )
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
