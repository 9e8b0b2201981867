"""The sparse document-shingle incidence matrix, reduced to what pairwise overlap computation needs.

The matrix is transposed once, in packed column blocks. Within each block, single-entry columns are
dropped because they contribute to no overlap, and columns with identical document sets are merged
into one weighted column. Two near-duplicates that share a thousand shingles end up with only a few
entries. Shingles and columns are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    stable_argsort,
)
from millrace.llm.frames import (
    group_by_block,
    collect_most_frequent,
    get_shuffle_partitions,
    stored,
)
from millrace.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    make_text_udf,
    slice_text_batches,
)
from millrace.llm.words import hash_windows, hash_words

# These control how entries are partitioned and do not affect results.
BLOCK_ENTRIES = 2_000_000
SAMPLE_ONE_IN = 64
HOT_SHINGLE_MIN_DOCUMENTS = 2_000
MAX_HOT_SHINGLES = 500_000


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = hash_words(Ragged.of(pc.ascii_lower(texts)))
    hashes, is_valid = hash_windows(words, width)
    is_valid[words.offsets[:-1][words.lengths > 0]] = True
    shingles = Ragged(hashes, words.offsets).where(is_valid)
    for row in shingles:
        row.sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners()))


def fingerprint_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``fingerprint`` of each document's shingle set."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, width)
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, fingerprints], ["n_shingles", "fingerprint"]
        )

    fingerprint_udf = make_text_udf(
        documents.sparkSession,
        fingerprint_texts,
        "n_shingles bigint, fingerprint binary",
    )
    return documents.select("doc_id", fingerprint_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )


def build_incidence_matrix(
    documents: DataFrame,
    width: int,
    entries: int,
    hot_threshold: int = HOT_SHINGLE_MIN_DOCUMENTS,
) -> DataFrame:
    """Build the reduced incidence matrix. ``entries`` is the approximate total size of all shingle sets.

    Each row has a ``doc_id``; its ``columns`` in a global order, rarest first; their ``weights``; and
    ``remaining``, the suffix sums of those weights. The weights of the columns that two rows share
    sum to the size of their intersection.
    """
    num_blocks = max(
        math.ceil(entries / BLOCK_ENTRIES), get_shuffle_partitions(documents)
    )
    hot_shingles = documents.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(documents, width, hot_threshold)
    )

    def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            ids = shingle_sets.spread(np.asarray(batch["doc_id"]))
            # Salt hot shingles by document id so that their entries do not all land in one block.
            salt = np.where(
                hot_shingles.value.index.get_indexer(shingle_sets.values) >= 0,
                mix64(ids),
                0,
            )
            yield _pack_blocks(
                (shingle_sets.values + salt) % num_blocks,
                ids=ids,
                shingles=shingle_sets.values,
            )

    def merge_columns(block: pa.Table) -> Columns:
        merged = _merge_columns(
            Ragged.of(block["ids"]).values,
            Ragged.of(block["shingles"]).values,
            hot_shingles.value,
        )
        return _pack_blocks(mix64(merged["ids"]) % num_blocks, **merged)

    block_schema = "block int, ids array<bigint>"
    row_schema = "columns array<bigint>, weights array<int>"
    by_column = map_batches(
        documents.select("doc_id", "text"),
        partition_entries,
        f"{block_schema}, shingles array<bigint>",
    )
    by_row = map_groups(
        group_by_block(by_column),
        merge_columns,
        f"{block_schema}, {row_schema}, heights array<bigint>",
    )
    return map_groups(
        group_by_block(by_row),
        _assemble_rows,
        f"doc_id bigint, {row_schema}, remaining array<int>",
    )


def _find_hot_shingles(
    documents: DataFrame, width: int, hot_threshold: int
) -> pd.Series:
    """Estimate the document frequency of the most common shingles from a sample.

    A shingle excluded by the size cap accounts for at most about ``1 / MAX_HOT_SHINGLES`` of all
    entries and is partitioned without salting.
    """

    def list_shingles(texts: pa.Array) -> pa.Array:
        return build_shingle_sets(texts, width).to_lists()

    shingles_udf = make_text_udf(documents.sparkSession, list_shingles, "array<bigint>")
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), SAMPLE_ONE_IN) == 0).select(
        shingles_udf("text").alias("set")
    )
    doc_freq = (F.count("*") * SAMPLE_ONE_IN).alias("height")
    doc_freqs = (
        sample.select(F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(doc_freq)
    )
    hot_shingles = stored(
        doc_freqs.where(F.col("height") >= hot_threshold), "hot-shingles"
    )
    return (
        collect_most_frequent(hot_shingles, "height", MAX_HOT_SHINGLES)
        .to_pandas()
        .set_index("shingle")["height"]
    )


def _pack_blocks(blocks: np.ndarray, **entries: np.ndarray) -> Columns:
    """Pack entries into arrays, one row per block. One row per entry would take three times the space."""
    order = stable_argsort(blocks)
    block_starts = np.flatnonzero(run_start_mask(blocks[order]))
    offsets = np.append(block_starts, len(order))
    arrays = {
        name: Ragged(values[order], offsets).to_lists()
        for name, values in entries.items()
    }
    return arrays | {"block": blocks[order[block_starts]]}


def _merge_columns(
    ids: np.ndarray, shingles: np.ndarray, hot_shingles: pd.Series
) -> dict[str, np.ndarray]:
    """Return the entries of a block's shared columns, merging identical columns into one weighted column.

    A column is keyed by a hash of its document ids. Hot columns are keyed by their shingle hash instead.
    """
    sorted_shingles = np.sort(shingles)
    shared = pd.Index(sorted_shingles[~run_start_mask(sorted_shingles)]).difference(
        hot_shingles.index
    )
    col_indices = shared.append(hot_shingles.index).get_indexer(shingles)
    ids = ids[col_indices >= 0]
    col_indices = col_indices[col_indices >= 0]

    keys = np.zeros(len(shared) + len(hot_shingles), np.int64)
    np.add.at(keys, col_indices, mix64(ids))
    doc_freqs = np.bincount(col_indices, minlength=len(keys))
    keys[len(shared) :], doc_freqs[len(shared) :] = hot_shingles.index, hot_shingles
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    weights = np.zeros(len(keys), np.int32)
    weights[first_indices] = counts

    ids = ids[weights[col_indices] > 0]
    col_indices = col_indices[weights[col_indices] > 0]
    return {
        "ids": ids,
        "columns": keys[col_indices],
        "weights": weights[col_indices],
        "heights": doc_freqs[col_indices],
    }


def _assemble_rows(block: pa.Table) -> Columns:
    """Aggregate the entries from all column blocks into one matrix row per document."""
    ids, columns, weights = (
        Ragged.of(block[name]).values for name in ("ids", "columns", "weights")
    )
    order = np.lexsort((columns, Ragged.of(block["heights"]).values, ids))
    starts = np.flatnonzero(run_start_mask(ids[order], columns[order]))
    ids = ids[order[starts]]
    columns = columns[order[starts]]
    weights = np.add.reduceat(weights[order], starts)
    rows = Ragged(columns, np.append(np.flatnonzero(run_start_mask(ids)), len(ids)))
    prefix_sums = lengths_to_offsets(weights)
    return {
        "doc_id": ids[rows.offsets[:-1]],
        "columns": rows.to_lists(),
        "weights": Ragged(weights, rows.offsets).to_lists(),
        "remaining": Ragged(
            rows.spread(prefix_sums[rows.offsets[1:]]) - prefix_sums[:-1], rows.offsets
        ).to_lists(),
    }
