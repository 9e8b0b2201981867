"""Queries that run each corpus operator with production settings on the Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    encoding,
    jaccard,
    mixing,
    neighbours,
    quality,
    repeats,
    sharding,
    token_store,
    url_filter,
)
from millrace.llm.bpe import resolve_tokenizer_path
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import ALLOW, BLOCK, ListedRule
from millrace.sources.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
END_ID = 2
QUERY_EVERY = 20
SHARDS = range(64)
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the base rules and outlier checks."""
    evaluated = quality.evaluate_quality(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", " ").alias("outliers"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 200 bytes, and hash the remaining text."""
    with_spans = repeats.with_repeated_spans(read_table(spark, folder, "documents"))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(repeats.remove_spans_from_bytes(spark), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. Rules are mined from labelled pages, treating toxic or low-quality ones as blocked."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels")
    is_blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.join(
        labels.select(F.col("doc_id").alias("page_id"), is_blocked.alias("blocked")),
        "page_id",
    )
    classified = url_filter.classify_urls(
        pages, URL_RULES, url_filter.mine_url_rules(labelled)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    )


def document_shards(
    spark: SparkSession, folder: str, files_folder: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's position and size."""
    shards_path = files_folder or new_scratch_folder(spark, "shards")
    sharded = sharding.write_shards(
        read_table(spark, folder, "documents"), shards_path, SHARDS
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return sharded.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of the same size as the corpus."""
    plan = mixing.plan_mix(
        read_table(spark, folder, "documents"), mixing.cycled_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_token_ids(
    spark: SparkSession, folder: str, files_folder: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    store_path = files_folder or new_scratch_folder(spark, "token-store")
    token_store.write_token_store(
        read_table(spark, folder, "documents"),
        store_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    tokens = token_store.read_token_store(spark, store_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    decoded = encoding.decode(
        encoding.encode(read_table(spark, folder, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 5-word shingle sets have Jaccard similarity >= 0.8."""
    return jaccard.find_similar_groups(read_table(spark, folder, "documents"))
