"""Count the occurrences of each distinct pre-token in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe import BpeTokenizer
from millrace.llm.frames import collect_most_frequent, sanitized_text
from millrace.llm.tasks import Columns, map_batches, slice_text_batches

# Maximum pre-token length in a top-N list, so that the number of entries bounds its size in bytes.
COMMON_WORD_BYTES = 32

# Batch size for pre-tokenization. Larger batches have a lower proportion of distinct pre-tokens.
TEXT_BYTES = 16 << 20


def pre_token_counts(
    documents: DataFrame, tokenizer: Broadcast[BpeTokenizer]
) -> DataFrame:
    """Count ``occurrences`` of each binary ``pre_token`` in the full texts, pre-aggregating before the shuffle."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, TEXT_BYTES):
            pre_tokens, indices = tokenizer.value.pre_tokenize(batch["text"])
            yield {"pre_token": pre_tokens, "occurrences": np.bincount(indices.values)}

    texts = documents.select(sanitized_text().alias("text"))
    partial_counts = map_batches(
        texts, count_pre_tokens, "pre_token binary, occurrences bigint"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def collect_top_pre_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens from materialized ``counts``."""
    short_tokens = counts.where(F.octet_length("pre_token") <= COMMON_WORD_BYTES)
    return collect_most_frequent(short_tokens, "occurrences", limit).drop_columns(
        "occurrences"
    )
