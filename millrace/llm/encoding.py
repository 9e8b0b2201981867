"""BPE encoding and decoding of a corpus, using a precomputed lexicon of frequent words.

A first pass counts pre-tokens across all documents. The most frequent are encoded once and compiled
into a minimal transducer, which Spark distributes to each executor as a file. Tasks memory-map the
file, look up their pre-tokens, and fall back to the exact BPE merges only on a miss.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged, chunk_slices
from millrace.llm.bpe import BpeTokenizer
from millrace.llm.frames import stored, sanitized_text
from millrace.llm.lexicon import Lexicon, compile_lexicon
from millrace.llm.tasks import make_array_udf, make_text_udf
from millrace.llm.vocabulary import TEXT_BYTES, collect_top_pre_tokens, pre_token_counts
from millrace.sources.files import Folder
from millrace.sources.scratch import new_scratch_folder

LEXICON_WORDS = 100_000

_DECODE_BATCH_SIZE = 1 << 20


def encode(
    documents: DataFrame, tokenizer_path: str | Path, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Tokenize each full text with :class:`BpeTokenizer`, adding the ``ids`` and ``n_tokens`` columns.

    Null and empty texts produce no ids. Rows are encoded independently without being shuffled, so
    duplicates are preserved. ``lexicon_words`` caps the lexicon size and does not affect the result.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(BpeTokenizer(tokenizer_path))
    lexicon_name = _distribute_lexicon(documents, tokenizer, lexicon_words)

    def encode_texts(batch: pa.Array) -> pa.Array:
        distinct, texts = tokenizer.value.pre_tokenize(batch)
        words = Ragged.of(distinct)
        cached_ids = Lexicon(SparkFiles.get(lexicon_name)).look_up(words)
        misses = np.flatnonzero(cached_ids.lengths == 0)
        return texts.expand(
            cached_ids.replace(misses, tokenizer.value.merge(words.take(misses)))
        ).to_lists()

    ids = make_text_udf(spark, encode_texts, "array<int>", TEXT_BYTES)(sanitized_text())
    return documents.withColumn("ids", ids).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


def decode(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped. A null or empty array decodes to an empty string.
    """
    spark = encoded.sparkSession
    tokenizer = spark.sparkContext.broadcast(BpeTokenizer(tokenizer_path))

    def decode_ids(batch: pa.Array) -> pa.Array:
        chunks = chunk_slices(Ragged.of(batch).offsets, _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [tokenizer.value.decode(Ragged.of(batch[chunk])) for chunk in chunks]
        )

    return encoded.withColumn(
        "decoded", make_array_udf(spark, decode_ids, "string")("ids")
    )


def _distribute_lexicon(
    documents: DataFrame, tokenizer: Broadcast[BpeTokenizer], max_words: int
) -> str:
    """Compile and distribute a lexicon of the most frequent words, and return its ``SparkFiles`` name."""
    spark = documents.sparkSession
    filename = f"lexicon-{uuid.uuid4().hex}.bin"
    words = collect_top_pre_tokens(
        stored(pre_token_counts(documents, tokenizer), "vocabulary"), max_words
    )["pre_token"]
    ids = (row.tolist() for row in tokenizer.value.merge(Ragged.of(words)))
    folder = Folder(spark, new_scratch_folder(spark, "lexicon"))
    folder.write_bytes(filename, compile_lexicon(dict(zip(words.to_pylist(), ids))))
    spark.sparkContext.addFile(f"{folder.address}/{filename}")
    return filename
