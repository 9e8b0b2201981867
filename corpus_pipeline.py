"""Build a mixed, tokenized training corpus from raw documents. Part of the ``millrace.llm`` package.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the document schema. Empty input produces empty output; other edge cases are handled
by each stage's operator. Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import encoding, jaccard, mixing, quality, repeats
from millrace.llm.bpe import resolve_tokenizer_path
from millrace.llm.cli import run_job
from millrace.llm.frames import stored
from millrace.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, read_table
from millrace.llm.words import WORD_PATTERN


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    evaluated_df = quality.evaluate_quality(
        _select_with_row_struct(docs, "text", "lang", "source")
    )
    return evaluated_df.where("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Documents without words are kept."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated spans, dropping documents that lose all their words.

    ``n_chars`` is recomputed for modified documents. All others, including those with null text, are unchanged.
    """
    row_without_text = F.col("row").withField("text", F.lit(""))
    spans_df = repeats.with_repeated_spans(
        _select_with_row_struct(docs, "doc_id", "text").withColumn(
            "row", row_without_text
        )
    )
    has_repeats = F.size("spans") > 0
    cleaned_df = spans_df.withColumn(
        "text", repeats.remove_spans_from_text(spark)
    ).where(~has_repeats | F.col("text").rlike(WORD_PATTERN))
    n_chars = F.when(has_repeats, F.char_length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their original id."""
    return mixing.mix(docs, mixing.cycled_weights(SOURCE_WEIGHTS))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text. Null text produces no tokens."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    decoded_df = encoding.decode(encoding.encode(docs, tokenizer_path), tokenizer_path)
    return decoded_df.select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, so operators cannot overwrite the originals."""
    return docs.select(*columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    run_job(run)
