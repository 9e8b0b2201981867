import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.arrays import Ragged
from millrace.llm.repeats import (
    remove_spans_from_bytes,
    remove_spans_from_text,
    with_repeated_spans,
)
from millrace.llm.run_index import RunIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    simulate_cluster,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_by_key


def brute_force_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if hash_counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def collect_spans(spark, texts, window, **options):
    results = collect_by_key(
        with_repeated_spans(corpus(spark, texts), window, **options), "doc_id"
    )
    return [
        [tuple(span) for span in results[doc_id].spans] for doc_id in range(len(texts))
    ]


def build_run_index(strings, duplicate_flags):
    return RunIndex.build(
        Ragged.of(pa.array(strings, pa.binary())), np.array(duplicate_flags)
    )


def test_index_stores_bwt_runs_and_boundary_samples():
    index = build_run_index([b"banana"], [False])
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in index.symbols)
        == "anb$a"
    )
    assert index.lengths.tolist() == [1, 2, 1, 1, 2]
    assert (index.first_samples.tolist(), index.last_samples.tolist()) == (
        [6, 5, 1, 0, 4],
        [6, 3, 1, 0, 2],
    )


def test_duplicate_strings_add_only_terminator_runs():
    text = generate_text(0, 300).encode()
    assert (
        len(build_run_index([text] * 40, [False] * 40).symbols)
        == len(build_run_index([text], [False]).symbols) + 39
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\x00ab", max_size=40).map(str.encode), st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_brute_force(entries):
    strings, duplicate_flags = zip(*entries)
    indexed = [
        *strings,
        *(string for string, is_duplicated in entries if is_duplicated),
    ]
    suffixes = [string[i:] for string in indexed for i in range(len(string) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        build_run_index(strings, duplicate_flags).matching_statistics().values.tolist()
        == expected
    )


def test_handles_window_boundaries_overlaps_and_edge_case_texts(spark):
    passage = generate_text("passage", 200).replace("é", "e")
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{passage[:200]}B",
        f"C{passage[:200]}",
        f"D{passage[300:499]}E",
        f"F{passage[300:499]}G",
        passage[600:700],
        passage[700:800],
        passage[600:800],
        "xy" * 101,
        "uv" * 100 + "u",
        "z" * 201,
        long_text + long_text[500:1000],
        long_text[32_000:34_000] + long_text[90_000:90_200],
    ]
    assert collect_spans(spark, texts, 200) == brute_force_spans(texts, 200)


@pytest.mark.parametrize("window", [1, 14])
def test_spans_match_brute_force_on_random_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(120)] + [
        "c"
    ]
    assert collect_spans(spark, texts, window) == brute_force_spans(texts, window)


def test_splitting_high_frequency_passage_preserves_all_spans(spark):
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(n, 12)} {passage[n % 3 :]} {generate_text(n // 2 + 0.5, 12)}"
        for n in range(300)
    ]
    with simulate_cluster(spark):
        assert collect_spans(spark, texts, 200, anchor_bytes=1000) == brute_force_spans(
            texts, 200
        )


def test_removes_span_ending_inside_multibyte_character(spark):
    spans_df = with_repeated_spans(corpus(spark, ["1abcdé2", "3abcdè4", None]), 5)
    result_df = spans_df.select(
        "doc_id", remove_spans_from_bytes(spark), remove_spans_from_text(spark)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, b"1\xa92", "12"),
        (1, b"3\xa84", "34"),
        (2, b"", None),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "the same row")] * 2 + [
        (1, "under one id"),
        (None, "nameless text"),
        (None, "..less te.."),
    ]
    input_df = add_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows]), "spans", "start"
    )
    spans_df = with_repeated_spans(input_df, 6)
    actual = sorted(
        (row.text, [tuple(span) for span in row.spans], row.start)
        for row in spans_df.collect()
    )
    texts = [text for _, text in rows]
    assert actual == sorted(zip(texts, brute_force_spans(texts, 6), ["mine"] * 5))


def test_empty_table(spark):
    assert (
        with_repeated_spans(corpus(spark, []))
        .select(remove_spans_from_text(spark))
        .collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, sample_plant):
    rows = read_sample_rows(sample_plant)
    results = collect_by_key(queries.repeated_passages(spark, sample_plant), "doc_id")
    for row, spans in zip(rows, brute_force_spans([row["text"] for row in rows], 200)):
        retained_bytes = bytearray(data := row["text"].encode())
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert results[row["doc_id"]][1:] == (
            len(data),
            len(data) - len(retained_bytes),
            len(spans),
            digest,
        )
