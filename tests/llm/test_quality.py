import math
import random
from collections import Counter

import pytest

from millrace.llm import queries
from millrace.llm.quality import evaluate_quality
from millrace.llm.sketches import QuantileSketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    simulate_cluster,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, frame

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_text_with_symbols(seed):
    """Generate synthetic text with a symbol appended to every second word."""
    return " ".join(
        word + "#" * (i % 2) for i, word in enumerate(generate_text(seed, 80).split())
    )


def test_base_metrics_for_edge_case_texts(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b\r\na b",
        "x x x x",
        "p q",
        "r p q",
        "r",
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    texts += [
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
        generate_text(3, 200_000),
    ]
    results = collect_by_key(evaluate_quality(corpus(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == expected_base_metrics(text), doc_id
        assert not (results[doc_id].base_failed and results[doc_id].kept)


def test_outlier_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(200 + n, generate_text_with_symbols(n), "en", None) for n in range(50)]
    rows += [
        (300 + n, generate_text_with_symbols(n), None, f"forge{n}") for n in range(50)
    ]
    outlier_rows = [
        (900, generate_text_with_symbols(0), "en", "news"),
        (901, generate_text_with_symbols(1), "en", "blog"),
    ]
    outlier_rows += [(902, generate_text(0, 240).replace(" ", "", 160), "xx", "news")]
    with simulate_cluster(spark):
        results = evaluate_quality(documents(spark, rows + outlier_rows)).collect()
    rejected = {row.doc_id: row.outliers for row in results if not row.kept}
    assert rejected == {900: ["symbols"], 901: ["symbols"], 902: ["word_length"]}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    input_df = documents(
        spark,
        [(1, generate_text(1, 60), "en", "a")] * 2
        + [(None, generate_text(2, 60), None, None)],
    )
    results = evaluate_quality(
        add_conflicting_columns(input_df, "kept", "fences", "ratio")
    ).collect()
    assert [(row.kept, row.fences, row["a.b"]) for row in results] == [
        (True, "mine", "mine")
    ] * 3


def test_empty_table(spark):
    assert evaluate_quality(corpus(spark, [])).collect() == []


def test_merged_sketches_stay_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    input_df = frame(
        spark,
        [("all", i % 7, v) for i, v in enumerate([*values, None])],
        "k string, part int, v double",
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    (actual,) = (
        QuantileSketches.of(input_df, ["k", "part"], "v")
        .merged(["k"])
        .quantiles(quantiles)
        .collect()
    )
    assert actual["count"] == 2000
    for name, quantile in quantiles.items():
        assert actual[name] == pytest.approx(
            sorted(values)[math.ceil(quantile * 2000) - 1], rel=0.0101
        )


def test_sample_data_matches_expected_metrics_and_quality_labels(spark, sample_plant):
    results = collect_by_key(queries.quality_verdicts(spark, sample_plant), "doc_id")
    for row in read_sample_rows(sample_plant):
        assert tuple(
            results[row["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == expected_base_metrics(row["text"])
    for label in read_sample_rows(sample_plant, "labels"):
        result = results[label["doc_id"]]
        assert result.base_failed or result.kept == bool(label["quality"])
