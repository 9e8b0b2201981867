"""Exact substring deduplication: find and remove long repeats in a corpus using sharded run-length indexes.

An index of the whole corpus does not fit on one machine, so the text is partitioned into small shards
such that identical windows of ``min_bytes`` always land in the same shard:

1. A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. Consecutive
   windows with the same anchor form a chunk. Only chunk locations are shuffled, not their bytes.
2. An anchor that occurs once cannot be part of a repeat, which filters out most of the corpus. The
   remaining chunks are deduplicated by content and fetched along with their copy counts.
3. Chunks are sorted by anchor and split into shards. Each shard is indexed with a :class:`RunIndex`,
   whose matching statistics identify the long matches. These are joined back to every chunk location.

A passage shared by many documents causes skew: a few hot anchors get too many distinct chunks for one
shard. Those chunks are reprocessed with progressively longer anchors, up to the window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged, lengths_to_offsets, run_start_mask, chunk_slices
from millrace.llm.frames import (
    skew_safe_join,
    join_to_documents,
    temp_column_name,
    stored,
)
from millrace.llm.run_index import RunIndex
from millrace.llm.tasks import Columns, make_array_udf, map_batches, slice_text_batches
from millrace.operators.frames import stacked

MIN_BYTES = 200

# Target bytes per index shard, and the maximum that one anchor's chunks may add to it. Neither affects results.
SHARD_BYTES = 256 << 10
ANCHOR_BYTES = 64 << 10

# Windows are hashed in strides that fit in the CPU cache, regardless of text length.
_STRIDE_BYTES = 32 << 10
_HASH_FACTOR = 0x9E3779B97F4A7C15

# Every text has a composite key: (id, hash) for a document and (anchor, content hash) for a chunk.
_TEXT_KEY = ["text_id", "text_hash"]
_PIECE_KEY = ["anchor", "content"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` ranges of repeated UTF-8 bytes in each text.

    A byte is repeated if it is in a substring of ``min_bytes`` that also occurs at another position, in
    the same text or a different one. All occurrences are marked, including overlapping ones, and matches
    never cross text boundaries. Null, empty and shorter texts have no spans. Each row is treated as a
    separate text regardless of its id, so duplicate rows are marked in full.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    join_keys = {
        temp_column_name("id"): F.zeroifnull("doc_id").cast("bigint"),
        temp_column_name("hash"): F.xxhash64("text"),
    }
    keyed = documents.withColumns(join_keys)
    texts = keyed.select(*join_keys, F.col("text").cast("binary"), F.lit(1)).toDF(
        *_TEXT_KEY, "text", "copies"
    )
    spans = stored(
        _find_repeated_spans(texts, min_bytes, anchor_bytes).toDF(*join_keys, "spans"),
        "spans",
    )
    joined = join_to_documents(
        keyed.drop("spans"), spans, list(join_keys), "left"
    ).drop(*join_keys)
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))


def remove_spans_from_bytes(
    spark: SparkSession, text_col: str = "text", spans_col: str = "spans"
) -> Column:
    """Return the text's bytes with its spans removed. A span may split a character. Null yields empty bytes."""

    def join_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(texts, spans)), pa.binary()
        )

    return make_array_udf(spark, join_bytes, "binary")(text_col, spans_col)


def remove_spans_from_text(
    spark: SparkSession, text_col: str = "text", spans_col: str = "spans"
) -> Column:
    """Return the text with its spans removed, dropping any character that a span splits. Nulls are preserved."""

    def join_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_retained_segments(texts, spans)
        ]
        return pa.array(cleaned, pa.string(), mask=np.asarray(texts.is_null()))

    return make_array_udf(spark, join_text, "string")(text_col, spans_col)


def _find_repeated_spans(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the key and ``spans`` of each text that contains a repeat."""
    locations_by_level, chunks_to_index = [], []
    for anchor_length in sorted(
        {max(1, window // 4), max(1, window * 9 // 10), window}
    ):
        locations_by_level.append(
            _filter_repeated_anchors(_locate_chunks(texts, window, anchor_length))
        )
        chunks = stored(_deduplicate_chunks(texts, locations_by_level[-1]), "pieces")
        if (
            anchor_length == window
            or (hot_anchors := _find_hot_anchors(chunks, anchor_bytes)).isEmpty()
        ):
            chunks_to_index.append(chunks)
            break
        chunks_to_index.append(skew_safe_join(chunks, hot_anchors, ["anchor"], "anti"))
        hot_chunks = skew_safe_join(chunks, hot_anchors, ["anchor"], "semi")
        texts = hot_chunks.select(*_PIECE_KEY, "text", "copies").toDF(*texts.columns)

    matches = stored(_find_long_matches(stacked(chunks_to_index), window), "matches")
    spans = _merge_matches_into_spans(locations_by_level.pop(), matches)
    for locations in reversed(locations_by_level):
        spans = _merge_matches_into_spans(
            locations, matches.union(spans.select(*_TEXT_KEY, F.inline("spans")))
        )
    return spans


def _filter_repeated_anchors(locations: DataFrame) -> DataFrame:
    """Keep only the chunk locations whose anchor occurs more than once."""
    locations = stored(locations, "places")
    anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .where(F.col("sightings") > 1)
    )
    return stored(
        skew_safe_join(locations.drop("sightings"), anchors, ["anchor"], "semi"),
        "recurring-places",
    )


def _find_hot_anchors(chunks: DataFrame, anchor_bytes: int) -> DataFrame:
    anchor_sizes = chunks.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    return stored(anchor_sizes.where(F.col("bytes") > anchor_bytes), "crowded-anchors")


def _merge_matches_into_spans(locations: DataFrame, matches: DataFrame) -> DataFrame:
    """Join chunk matches to their locations, and merge overlapping or adjacent intervals within each text.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    interval = F.struct(
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end"))
    )
    intervals = (
        skew_safe_join(locations, matches, _PIECE_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set(interval).alias("marks"))
    )
    boundaries = intervals.withColumns(
        {"starts": F.sort_array("marks.start"), "ends": F.sort_array("marks.end")}
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(F.get("ends", i - 1) < start, F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return boundaries.select(
        *_TEXT_KEY,
        F.arrays_zip(span_starts, span_ends).cast(_SPANS_TYPE).alias("spans"),
    )


def _locate_chunks(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return each chunk's location and key. ``sightings`` exceeds 1 if the chunk alone proves its anchor repeats."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            data = Ragged.of(batch["text"])
            strides = range(0, len(data.values) - window + 1, _STRIDE_BYTES)
            chunks_by_stride = [
                _chunk_stride(data, stride_start, window, anchor_length)
                for stride_start in strides
            ]
            rows, starts, ends, anchors, has_repeated_anchor = map(
                np.concatenate, zip(*chunks_by_stride)
            )
            raw, copies = data.values.tobytes(), np.asarray(batch["copies"])[rows]
            hashes = (
                xxhash.xxh3_64_intdigest(raw[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            )
            yield {name: batch[name].take(rows) for name in _TEXT_KEY} | {
                "offset": starts - data.offsets[rows],
                "size": ends - starts,
                "anchor": anchors.view(np.int64),
                "content": np.fromiter(hashes, np.uint64).view(np.int64),
                "copies": copies,
                "sightings": copies + has_repeated_anchor,
            }

    key_schema = ", ".join(f"{name} bigint" for name in _TEXT_KEY + _PIECE_KEY)
    candidates = texts.where(F.octet_length("text") >= window)
    return map_batches(
        candidates,
        split_into_chunks,
        f"{key_schema}, offset int, size int, copies int, sightings int",
    )


def _chunk_stride(
    texts: Ragged, stride_start: int, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Group one stride's windows into chunks: text index, start, end, anchor, and whether it repeats in the chunk."""
    hashes_per_window = window - anchor_length + 1
    anchors = hashes = _rolling_hashes(
        texts.values[stride_start : stride_start + _STRIDE_BYTES + window - 1],
        anchor_length,
    )
    for shift in _doubling_shifts(1, hashes_per_window):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    is_chunk_start = run_start_mask(anchors)
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - window + 1]) - stride_start
    )
    is_chunk_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    # In periodic text the anchor persists after an occurrence leaves the window. Split such runs to bound chunk size.
    repeat_positions = (
        np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_chunk_start[1:]
        )
        + 1
    )
    is_chunk_start[
        repeat_positions[run_start_mask(repeat_positions // hashes_per_window)]
    ] = True

    starts = np.flatnonzero(is_chunk_start)
    stops = np.append(starts[1:], len(anchors))
    has_repeated_anchor = np.searchsorted(repeat_positions, stops) > np.searchsorted(
        repeat_positions, starts
    )
    rows = np.searchsorted(texts.offsets, stride_start + starts, side="right") - 1
    in_bounds = stride_start + starts + window <= texts.offsets[rows + 1]
    columns = (
        rows,
        stride_start + starts,
        stride_start + stops + window - 1,
        anchors[starts],
        has_repeated_anchor,
    )
    return tuple(column[in_bounds] for column in columns)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. A collision only sends unrelated chunks to the same shard."""
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
            np.uint64
        )
        * _HASH_FACTOR
    )
    for shift in _doubling_shifts(width, length):
        hashes = ((hashes ^ hashes >> 29)[:-shift] + hashes[shift:]) * _HASH_FACTOR
    return hashes


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _deduplicate_chunks(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per chunk key, with its ``size``, ``text`` and number of ``copies`` (capped at 2)."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, SHARD_BYTES):
            data = Ragged.of(batch["text"])
            chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            starts = data.offsets[
                np.asarray(batch["pieces"].value_parent_indices())
            ] + np.asarray(chunks["offset"])
            sizes = np.asarray(chunks["size"])
            for rows in chunk_slices(lengths_to_offsets(sizes), 4 * SHARD_BYTES):
                yield chunks[rows].append_column(
                    "text", data.cut(starts[rows], sizes[rows]).to_binary()
                )

    # Any location works, but the choice must be deterministic or a task retry could drop the chunk.
    location = F.min(F.struct(*_TEXT_KEY, "offset", "size")).alias("place")
    chunk_counts = locations.groupBy(*_PIECE_KEY).agg(
        location, F.least(F.sum("copies"), F.lit(2)).alias("copies")
    )
    distinct_chunks = chunk_counts.select(*_PIECE_KEY, "place.*", "copies")
    chunk = F.struct(*_PIECE_KEY, "offset", "size", "copies")
    chunks_by_text = distinct_chunks.groupBy(*_TEXT_KEY).agg(
        F.collect_list(chunk).alias("pieces")
    )
    sources = (
        texts.drop("copies")
        .dropDuplicates(_TEXT_KEY)
        .join(chunks_by_text, _TEXT_KEY)
        .select("text", "pieces")
    )
    return map_batches(
        sources,
        extract_chunks,
        "anchor bigint, content bigint, size int, text binary, copies int",
    )


def _find_long_matches(chunks: DataFrame, window: int) -> DataFrame:
    """Return the byte ranges of each chunk that are covered by matches of at least ``window`` bytes."""

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _batch_by_anchor(batches):
            index = RunIndex.build(
                Ragged.of(shard["text"]), twice=np.asarray(shard["copies"]) > 1
            )
            match_lengths = index.matching_statistics()
            is_long_match = (
                match_lengths.values[: match_lengths.offsets[len(shard)]] >= window
            )
            starts, stops = (
                np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
            )
            rows = np.searchsorted(match_lengths.offsets, starts, side="right") - 1
            chunk_offsets = match_lengths.offsets[rows]
            keys = {name: shard[name].take(rows) for name in _PIECE_KEY}
            yield keys | {
                "start": starts - chunk_offsets,
                "end": stops - chunk_offsets + window - 1,
            }

    sorted_chunks = chunks.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        sorted_chunks, match_shards, "anchor bigint, content bigint, start int, end int"
    )


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks so that no anchor is split across batches. The input must be sorted by anchor."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_text_batches(batches, SHARD_BYTES):
        chunks = pa.concat_batches([*pending, batch])
        anchors = np.asarray(chunks["anchor"])
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        pending = [chunks[last_anchor_start:]]
        if last_anchor_start:
            yield chunks[:last_anchor_start]
    yield from pending


def _iter_retained_segments(
    texts: pa.Array, spans_to_remove: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(Ragged.of(texts), spans_to_remove.to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        yield [
            text[start:end].tobytes()
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
