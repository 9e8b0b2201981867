"""Count the tokens in each document without materializing its token ids.

A given pre-token always encodes to the same number of tokens. BPE merges therefore run once per distinct
pre-token in the corpus, and the token count is joined to the per-document frequencies and summed.

The join is split in two. The most frequent pre-tokens are the hot keys and account for about 90% of the
rows. They form a size-limited table that is broadcast and joined map-side, where the frequencies are
computed. The remaining pre-tokens use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged, run_start_mask
from millrace.llm.bpe import BpeTokenizer
from millrace.llm.frames import stored, sanitized_text
from millrace.llm.tasks import Columns, map_batches, make_text_udf, slice_text_batches
from millrace.llm.vocabulary import TEXT_BYTES, collect_top_pre_tokens, pre_token_counts

BROADCAST_PRE_TOKENS = 250_000


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (per :class:`BpeTokenizer`) for each input row.

    Both counts are 0 for null and empty texts. Rows with null or duplicate ids are counted separately.
    ``broadcast_pre_tokens`` does not affect the result.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(BpeTokenizer(tokenizer_path))

    def count_bpe_tokens(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.merge(Ragged.of(pre_tokens)).lengths)

    token_count = make_text_udf(spark, count_bpe_tokens, "bigint")("pre_token")
    vocabulary = stored(
        pre_token_counts(documents, tokenizer).withColumn("pieces", token_count),
        "vocabulary",
    )
    common_vocab = spark.sparkContext.broadcast(
        collect_top_pre_tokens(vocabulary, broadcast_pre_tokens)
    )
    # Materialize the generated row ids so that they stay stable across recomputation.
    with_row_id = _count_document_pre_tokens(
        documents, tokenizer, common_vocab
    ).withColumn("row", F.monotonically_increasing_id())
    doc_counts = stored(with_row_id, "pre-token-frequencies")

    rare_pre_tokens = doc_counts.select("row", F.inline("rare")).join(
        vocabulary, "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return doc_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_document_pre_tokens(
    documents: DataFrame,
    tokenizer: Broadcast[BpeTokenizer],
    common_vocab: Broadcast[pa.Table],
) -> DataFrame:
    """Return each document's token count for common pre-tokens, and the frequencies of its ``rare`` pre-tokens."""

    def join_common_vocab(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, TEXT_BYTES):
            pre_tokens, pre_token_indices = tokenizer.value.pre_tokenize(batch["text"])
            vocab_indices = pc.index_in(pre_tokens, common_vocab.value["pre_token"])
            token_counts = np.asarray(
                common_vocab.value["pieces"].take(vocab_indices).fill_null(0)
            )[pre_token_indices.values]
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]),
                "common_tokens": pre_token_indices.sums(token_counts),
                "rare": _build_frequency_lists(
                    pre_token_indices.where(token_counts == 0), pre_tokens
                ),
            }

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    rare_field = "rare array<struct<pre_token: binary, frequency: int>>"
    return map_batches(
        texts,
        join_common_vocab,
        f"doc_id bigint, n_bytes bigint, common_tokens bigint, {rare_field}",
    )


def _build_frequency_lists(
    pre_token_indices: Ragged, pre_tokens: pa.Array
) -> pa.ListArray:
    packed_keys = np.sort(pre_token_indices.owners() << 32 | pre_token_indices.values)
    run_starts = np.flatnonzero(run_start_mask(packed_keys))
    fields = [
        pre_tokens.take(packed_keys[run_starts] & 0xFFFFFFFF),
        np.diff(run_starts, append=len(packed_keys)),
    ]
    offsets = np.searchsorted(
        packed_keys[run_starts] >> 32, np.arange(len(pre_token_indices) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
    )
