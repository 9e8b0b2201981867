"""Compressed storage for a corpus's token ids, as a single sequence ordered by ``doc_id``.

A store is a directory. ``blocks/part=N`` holds Parquet files with one row per block of whole documents:
its ``start`` offset in the sequence, its ``doc_ids`` and their ``lengths``, and its token ids as one rANS ``frame``.
Partitions and blocks are ordered by ``doc_id``, and each block can be decoded independently. ``manifest.json``
holds the frequency table shared by all blocks. It is written last, so a store without it is incomplete.

The texts are range-partitioned by ``doc_id`` in a single shuffle and tokenized once. The uncompressed blocks
are staged in shared storage until the global token frequencies have been computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged, lengths_to_offsets, chunk_slices
from millrace.llm.bpe import BpeTokenizer
from millrace.llm.frames import PARQUET_OPTIONS, stored, sanitized_text
from millrace.llm.rans import FrequencyTable, decode_frame, encode_frame
from millrace.llm.tasks import Columns, map_batches, slice_text_batches
from millrace.llm.vocabulary import TEXT_BYTES
from millrace.sources.files import Folder

BLOCK_TOKENS = 1 << 21
MANIFEST = "manifest.json"

_BLOCK_SCHEMA = (
    "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>"
)
_FRAME_SCHEMA = f"{_BLOCK_SCHEMA}, frame binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full with :class:`BpeTokenizer`, append ``end_id``, and write a new store.

    A null or empty text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values sort
    first, and ties are broken by text. Fails if ``path`` already contains a store.
    """
    spark = documents.sparkSession
    tokenizer = BpeTokenizer(tokenizer_path)
    vocabulary_size = max(tokenizer.size, end_id + 1)
    id_dtype = np.min_scalar_type(vocabulary_size - 1)
    raw_blocks = _build_raw_blocks(
        documents,
        spark.sparkContext.broadcast(tokenizer),
        end_id,
        id_dtype,
        block_tokens,
    )
    blocks = stored(raw_blocks, "token-blocks")

    # Both results are small enough to collect: one row per token id and one row per partition, respectively.
    totals = (
        blocks.select(F.inline(F.arrays_zip("symbols", "counts")))
        .groupBy("symbols")
        .sum("counts")
        .toArrow()
    )
    partition_sizes = dict(sorted(blocks.groupBy("part").sum("n_tokens").collect()))
    counts = np.zeros(vocabulary_size, np.int64)
    counts[np.asarray(totals[0])] = totals[1]
    table = spark.sparkContext.broadcast(FrequencyTable.from_counts(counts))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_single_row_batches(batches):
            start = (
                partition_offsets[block["part"][0].as_py()] + block["start"][0].as_py()
            )
            frame = encode_frame(
                np.frombuffer(block["ids"][0].as_buffer(), id_dtype), table.value
            )
            yield dict(zip(block.column_names, block.columns)) | {
                "start": [start],
                "frame": [frame],
            }

    frames = map_batches(
        blocks.drop("symbols", "counts"), compress_blocks, _FRAME_SCHEMA
    )
    writer = frames.sortWithinPartitions("part", "start").write.options(
        **PARQUET_OPTIONS
    )
    writer.parquet(f"{path}/blocks", partitionBy="part", compression="none")
    manifest = {
        "n_tokens": sum(partition_sizes.values()),
        "end_id": end_id,
        "frequencies": table.value.frequencies.tolist(),
    }
    Folder(spark, path).write_json(MANIFEST, manifest)


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents whose starting token offset is in ``[start, stop)``. Reads all documents by default.

    Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers,
    including the end id). Raises an error on a missing block or a checksum mismatch.
    """
    manifest = Folder(spark, path).read_json(MANIFEST)
    table = spark.sparkContext.broadcast(FrequencyTable(manifest["frequencies"]))
    blocks = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/blocks")
    if (blocks.agg(F.sum("n_tokens")).first()[0] or 0) != manifest["n_tokens"]:
        raise ValueError(f"the blocks in {path} are not those that its manifest counts")
    stop = manifest["n_tokens"] if stop is None else stop

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_single_row_batches(batches):
            block_start = block["start"][0].as_py()
            offsets = lengths_to_offsets(Ragged.of(block["lengths"]).values)
            start_doc, stop_doc = np.searchsorted(
                block_start + offsets[:-1], [start, max(start, stop)]
            )
            ids = decode_frame(
                block["frame"][0].as_py(),
                table.value,
                offsets[start_doc],
                offsets[stop_doc],
            )
            tokens = Ragged(
                ids.astype("<u4", copy=False),
                offsets[start_doc : stop_doc + 1] - offsets[start_doc],
            )
            yield {
                "doc_id": block["doc_ids"].flatten()[start_doc:stop_doc],
                "start": block_start + offsets[start_doc:stop_doc],
                "n_tokens": tokens.lengths,
                "ids": tokens.to_binary(),
            }

    blocks_in_range = blocks.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return map_batches(
        blocks_in_range,
        decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _build_raw_blocks(
    documents: DataFrame,
    tokenizer: Broadcast[BpeTokenizer],
    end_id: int,
    id_dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Build blocks with uncompressed ``ids``, ``symbols`` and their ``counts``, and a partition-relative ``start``."""

    def tokenize_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start = 0
        for batch in slice_text_batches(batches, TEXT_BYTES):
            pre_tokens, pre_token_indices = tokenizer.value.pre_tokenize(batch["text"])
            encodings = tokenizer.value.merge(Ragged.of(pre_tokens))
            tokens = pre_token_indices.expand(
                Ragged(encodings.values.astype(id_dtype), encodings.offsets)
            )
            terminated = Ragged.with_lengths(
                np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
            )
            for rows in chunk_slices(terminated.offsets, block_tokens):
                ids = terminated.rows(rows).values
                counts = np.bincount(ids)
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": [batch["doc_id"][rows].to_pylist()],
                    "lengths": [terminated.lengths[rows]],
                    "ids": [ids.tobytes()],
                    "symbols": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
                start += len(ids)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(
        sorted_texts,
        tokenize_into_blocks,
        f"{_BLOCK_SCHEMA}, ids binary, symbols array<bigint>, counts array<bigint>",
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
