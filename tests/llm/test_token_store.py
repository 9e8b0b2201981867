import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.bpe import resolve_tokenizer_path
from millrace.llm.queries import BYTE_TOKENIZER
from millrace.llm.rans import (
    CorruptFrameError,
    FrequencyTable,
    decode_frame,
    encode_frame,
)
from millrace.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    corpus,
    documents,
    reference_token_ids,
    simulate_cluster,
    make_edge_case_rows,
    read_sample_rows,
    add_conflicting_columns,
)

TOKEN_ID_LISTS = st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=300)


def build_frequency_table(ids):
    return FrequencyTable.from_counts(np.bincount(ids, minlength=1))


def zipf_ids(count):
    return np.minimum(np.random.default_rng(0).zipf(1.2, count), 50_000)


def expected_documents(rows):
    ids = [
        np.array([*reference_token_ids(BYTE_TOKENIZER, text), 2], "<u4")
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(doc_ids), doc_ids.tobytes())
        for row, offset, doc_ids in zip(rows, offsets, ids)
    ]


@settings(deadline=None)
@given(TOKEN_ID_LISTS, st.integers(1, 5), st.integers(1, 9), st.data())
def test_frame_round_trips_for_any_slice(values, lanes, steps, data):
    ids = np.array(values, np.uint32)
    frame = encode_frame(ids, table := build_frequency_table(ids), lanes, steps)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert decode_frame(frame, table).tolist() == values
    assert decode_frame(frame, table, start, stop).tolist() == values[start:stop]


def test_frame_size_is_close_to_entropy_bound():
    ids = zipf_ids(2_500_000)
    counts = np.unique(ids, return_counts=True)[1]
    frame = encode_frame(ids, build_frequency_table(ids))
    assert np.array_equal(decode_frame(frame, build_frequency_table(ids)), ids)
    assert len(frame) < 1.04 * -(counts * np.log2(counts / len(ids))).sum() / 8


def test_detects_corrupt_frames_and_mismatched_frequency_tables():
    ids = zipf_ids(5000)
    frame = encode_frame(ids, build_frequency_table(ids))
    # Simulate corruption by flipping one bit in each section of the frame.
    for offset in (0, 6, 30, len(frame) // 2, len(frame) - 1):
        with pytest.raises(CorruptFrameError):
            decode_frame(
                frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
                build_frequency_table(ids),
            )
    with pytest.raises(CorruptFrameError):
        decode_frame(frame, build_frequency_table(ids[:2500]))
    with pytest.raises(ValueError, match="missing"):
        encode_frame(np.array([0]), build_frequency_table(ids))


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    df = add_conflicting_columns(
        documents(spark, [(*row, None, None) for row in make_edge_case_rows()]),
        "ids",
        "start",
        "part",
    )
    with simulate_cluster(spark):
        write_token_store(
            df,
            str(tmp_path),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            end_id=2,
            block_tokens=40,
        )
    expected = expected_documents(
        sorted(
            make_edge_case_rows(),
            key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
        )
    )
    assert [
        tuple(row)
        for row in read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    ] == expected
    slice_df = read_token_store(
        spark, str(tmp_path), start=expected[4][1], stop=expected[11][1] + 1
    )
    assert [tuple(row) for row in slice_df.orderBy("start").collect()] == expected[4:12]

    file = next(tmp_path.glob("blocks/*/*.parquet"))
    pq.write_table(pq.ParquetFile(file).read(), file.with_name("stray-copy.parquet"))
    with pytest.raises(ValueError, match="manifest"):
        read_token_store(spark, str(tmp_path))


def test_empty_table(spark, tmp_path):
    write_token_store(
        corpus(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_matches_reference_tokenizer(spark, sample_plant):
    expected = expected_documents(
        sorted((row["doc_id"], row["text"]) for row in read_sample_rows(sample_plant))
    )
    actual = sorted(map(tuple, queries.stored_token_ids(spark, sample_plant).collect()))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
