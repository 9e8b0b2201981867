"""Small test corpora and related helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.bpe import resolve_tokenizer_path
from tests.support import configured, frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "No\xa0break\u2003or\x85next\x1cline",
    "It's  THEY'LL 'tis ''s we'd've\n\n 12 345,6 ½ ",
    "ΟΔΟΣ İstanbul Straße e\u0301 漢字 😀😀 \U00016e40 \x00",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " * 700 + "ab" * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering edge-case and long texts, a duplicate row, a duplicate id and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 50_000)]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
        (None, "no id"),
        (None, None),
    ]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with a single language and source and ids starting at 0."""
    return documents(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return frame(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "count", "row", "a.b")}
    )


def read_sample_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def simulate_cluster(spark: SparkSession):
    """Temporarily disable automatic broadcast joins and partition coalescing, and use small Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "3",
    }
    return configured(spark, settings)
