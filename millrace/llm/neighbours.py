"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each vector is hashed by direction into one bucket per table, and the bucket count scales with the number
of vectors. Each query probes its most likely buckets. Queries and vectors are cogrouped by bucket and
scored exactly, and a query's result is the top k across all of its buckets.

The number of probes needed depends on the data, so it is calibrated first: a bounded sample of queries
is answered by brute force, and the probe count is increased until it reaches the target recall on that
sample. Queries too far from all vectors to get k results are retried with more probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import Ragged
from millrace.llm.cross_polytope import CrossPolytopeHash
from millrace.llm.frames import skew_safe_join, deduplicate_by_key, stored
from millrace.llm.tasks import (
    Columns,
    make_array_udf,
    make_batch_converter,
    map_batches,
)
from millrace.operators.frames import stacked

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Maximum number of elements in each of a task's intermediate matrices.
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. ``recall`` is the target recall, measured on a sample of ``sample_queries`` queries.

    The average bucket holds at most ``bucket_rows`` vectors. A bucket with more than ``task_rows`` vectors
    or queries is salted into parts of that size, and each query part is scored against every vector part.
    """

    neighbours: int = 20
    recall: float = 0.97
    sample_queries: int = 200
    tables: int = 8
    bucket_rows: int = 512
    task_rows: int = 4096
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner
    product, ties go to the smaller id, and a query never matches its own id. Rows with a null id are
    dropped, as are vectors that are null, all zero, or contain a null or non-finite value. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    """
    candidates = stored(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), settings.neighbours),
        "vectors",
    )
    queries = stored(_filter_valid_vectors(queries), "queries")
    n_vectors, max_length = candidates.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    max_length = max(
        max_length or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    dimension = 1 << (max_length - 1).bit_length()
    bits = max(dimension.bit_length(), (n_vectors // settings.bucket_rows).bit_length())
    lsh = CrossPolytopeHash(dimension, settings.tables, bits, settings.seed)

    index = _assign_buckets(candidates, lsh, 1)
    n_probes = _estimate_probe_count(candidates, n_vectors, queries, lsh, settings)
    results = []
    while n_probes < 2**bits:
        ranked = stored(
            _search(
                index, _assign_buckets(queries, lsh, n_probes), dimension, settings
            ),
            "neighbours",
        )
        completed_ids = ranked.where(F.col("rank") == settings.neighbours).select(
            "query_id"
        )
        queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        if queries.isEmpty():
            return stacked([*results, ranked])
        results.append(ranked.join(completed_ids, "query_id", "semi"))
        n_probes *= 8
    return stacked(
        [
            *results,
            _search(index, _assign_buckets(queries, lsh, 2**bits), dimension, settings),
        ]
    )


def _search(
    index: DataFrame, queries: DataFrame, dimension: int, settings: SearchSettings
) -> DataFrame:
    index, queries = _salt_buckets(index, queries, settings.task_rows)
    to_batch = make_batch_converter(_SCORES_SCHEMA)

    def rerank_bucket(bucket_queries, bucket_vectors):
        return pa.Table.from_batches(
            [
                to_batch(
                    _compute_top_k(
                        bucket_queries, bucket_vectors, dimension, settings.neighbours
                    )
                )
            ]
        )

    group_keys = ["bucket", "vector_part", "query_part"]
    scores = (
        queries.groupBy(*group_keys)
        .cogroup(index.groupBy(*group_keys))
        .applyInArrow(rerank_bucket, _SCORES_SCHEMA)
    )
    return _rank_top_k(scores, settings.neighbours)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid = vectors.where(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")
    return deduplicate_by_key(valid, "vec_id", "embedding")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding. Identical vectors always tie, so the rest never reach the top k.

    Spark pushes this window limit down to each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the distinct top ``k`` per query. A pair found in several tables has the same score and rank in each."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()


def _estimate_probe_count(
    candidates: DataFrame,
    n_vectors: int,
    queries: DataFrame,
    lsh: CrossPolytopeHash,
    settings: SearchSettings,
) -> int:
    """Estimate the probes per table needed for the target recall, using brute-force results for a query sample."""
    id_hash = F.xxhash64("vec_id")
    modulus = queries.count() // (4 * settings.sample_queries) + 1
    sample = (
        queries.where(F.pmod(id_hash, modulus) == 0)
        .orderBy(id_hash)
        .limit(settings.sample_queries)
        .toArrow()
    )

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _compute_top_k(sample, batch, lsh.dimension, settings.neighbours)
            for batch in batches
        )

    exact_top_k = stored(
        _rank_top_k(
            map_batches(candidates, brute_force_search, _SCORES_SCHEMA),
            settings.neighbours,
        ),
        "answers",
    )
    ground_truth = candidates.join(exact_top_k, "vec_id").toArrow()
    if not len(ground_truth):
        return 2**lsh.bits
    true_buckets = lsh.probes(_to_embedding_matrix(ground_truth, lsh.dimension))[
        :, :, 0
    ]
    buckets_by_query = [
        true_buckets[np.asarray(ground_truth["query_id"]) == query_id]
        for query_id in sample["vec_id"].to_pylist()
    ]
    # For small datasets, start with enough probes that a query can expect at least k candidates.
    n_buckets = 2**lsh.bits
    n_probes = math.ceil(2 * settings.neighbours * n_buckets / n_vectors)
    while n_probes < n_buckets:
        probed = _probe_buckets(sample["embedding"], lsh, n_probes)
        hits = sum(
            np.isin(expected, actual).any(axis=1).sum()
            for expected, actual in zip(buckets_by_query, probed)
        )
        if hits >= settings.recall * len(ground_truth):
            break
        n_probes = math.ceil(1.2 * n_probes)
    return min(n_probes, n_buckets)


def _probe_buckets(
    embeddings: pa.Array, lsh: CrossPolytopeHash, n_probes: int
) -> np.ndarray:
    """Return the bucket ids to probe, one row per vector."""
    chunk_size = max(1, _MATRIX_CELLS // (2 * lsh.dimension * n_probes))
    chunks = (
        {"embedding": embeddings[start : start + chunk_size]}
        for start in range(0, len(embeddings), chunk_size)
    )
    buckets = [
        lsh.probes(_to_embedding_matrix(chunk, lsh.dimension), n_probes)
        for chunk in chunks
    ]
    return np.concatenate(buckets).reshape(len(embeddings), -1)


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    """Explode each vector into one row per ``bucket`` that it hashes to or probes."""

    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        buckets = _probe_buckets(embeddings, lsh, n_probes)
        return Ragged(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
        ).to_lists()

    buckets = make_array_udf(vectors.sparkSession, hash_vectors, "array<bigint>")(
        "embedding"
    )
    hashed = stored(vectors.withColumn("buckets", buckets), "buckets")
    return hashed.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))


def _salt_buckets(
    index: DataFrame, queries: DataFrame, task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salts ``vector_part`` and ``query_part``, replicating each row across the other side's salts."""
    sides = index.select("bucket", F.lit("vector").alias("side")).union(
        queries.select("bucket", F.lit("query"))
    )
    salt_counts = (
        F.ceil(F.count_if(F.col("side") == side) / task_rows).alias(side)
        for side in ("vector", "query")
    )
    hot_buckets = stored(
        sides.groupBy("bucket")
        .agg(*salt_counts)
        .where(F.greatest("vector", "query") > 1),
        "hot-buckets",
    )

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("vec_id"), F.greatest(side, F.lit(1)))
        other_salts = F.sequence(
            F.lit(0).cast("bigint"), F.greatest(other_side, F.lit(1)) - 1
        )
        salt_cols = salt.alias(f"{side}_part"), F.explode(other_salts).alias(
            f"{other_side}_part"
        )
        return skew_safe_join(df, hot_buckets, ["bucket"], "left").select(
            *df.columns, *salt_cols
        )

    return add_salts(index, "vector", "query"), add_salts(queries, "query", "vector")


def _to_embedding_matrix(batch: Columns, dimension: int) -> np.ndarray:
    embeddings = Ragged.of(batch["embedding"])
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < embeddings.lengths[:, None]] = embeddings.values
    return matrix


def _compute_top_k(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int
) -> Columns:
    """Return each query's exact ``k`` nearest neighbours among ``vectors``."""
    vector_ids = np.asarray(vectors["vec_id"])
    matrix = _to_embedding_matrix(vectors, dimension)
    if not len(queries) or not len(vectors):
        return {"query_id": [], "vec_id": [], "score": []}
    chunk_size = max(1, _MATRIX_CELLS // len(vectors))
    chunks = (
        queries[start : start + chunk_size]
        for start in range(0, len(queries), chunk_size)
    )
    results = [
        _rerank(
            np.asarray(chunk["vec_id"]),
            _to_embedding_matrix(chunk, dimension),
            vector_ids,
            matrix,
            k,
        )
        for chunk in chunks
    ]
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` per query with reproducible scores. Floating-point rounding in a matrix product
    depends on its shape, so the product only shortlists pairs, which are then rescored in component order.
    """
    approx_scores = queries @ vectors.T
    is_not_self = query_ids[:, None] != vector_ids
    kth = max(0, len(vectors) - k)
    threshold = np.partition(
        np.where(is_not_self, approx_scores, -np.inf), kth, axis=1
    )[:, kth]
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vector_idx = np.nonzero(
        is_not_self & (approx_scores >= (threshold - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for left, right in zip(queries.T, vectors.T):
        scores += left[query_idx] * right[vector_idx]
    order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_ids[query_idx[top_k]], vector_ids[vector_idx[top_k]], scores[top_k]
