import math

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from millrace.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.corpora import (
    simulate_cluster,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import frame

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, every=20, k=20):
    """Return recall@k for ``results``, also asserting that their scores and ranks are correct."""
    hits = []
    for query_id in range(0, len(vectors), every):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += [row.vec_id in ground_truth for row in neighbours]
    return np.mean(hits)


def search(spark, vectors, settings):
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), settings
    ).collect()


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_hashes_collide_often_for_similar_vectors_and_rarely_for_dissimilar_ones():
    hasher = CrossPolytopeHash(dimension=32, tables=4, bits=9)
    rng = np.random.default_rng(0)
    vectors, noise = rng.normal(size=(2, 3000, 32))
    buckets = hasher.probes(vectors)
    probes = hasher.probes(vectors, 10)
    assert np.array_equal(probes[:, :, :1], hasher.probes(vectors * 2.0**100))
    axis_counts = np.bincount(buckets.ravel() >> 3, minlength=4 * 64)
    assert axis_counts == pytest.approx([3000 / 64] * 256, rel=0.6)
    perturbed_buckets = hasher.probes(vectors + 0.3 * noise)
    assert (
        (hasher.probes(noise) == buckets).mean()
        < 0.01
        < 0.3
        < (perturbed_buckets == buckets).mean()
        < 0.8
    )
    assert (perturbed_buckets == probes).any(axis=2).mean() > 0.85


@pytest.mark.parametrize("lengths_vary", [False, True])
def test_recall_generalizes_beyond_sampled_queries(spark, lengths_vary):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24))
    vectors *= rng.lognormal(0, 0.5 * lengths_vary, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    assert (
        compute_recall(
            search(spark, vectors, SearchSettings(sample_queries=40)), vectors
        )
        >= 0.93
    )


def test_full_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 4))
    vectors[:300], vectors[300:600] = vectors[0], vectors[300] + 1e-6 * rng.normal(
        size=(300, 4)
    )
    with simulate_cluster(spark):
        assert (
            compute_recall(
                search(
                    spark, vectors, SearchSettings(recall=1, tables=2, task_rows=25)
                ),
                vectors,
            )
            == 1
        )


def test_outlier_query_returns_k_neighbours(spark):
    vectors = 1 + 0.01 * np.random.default_rng(3).normal(size=(2000, 16))
    vectors[0] = -1
    results = search(spark, vectors, SearchSettings(sample_queries=5))
    assert (
        compute_recall(results, vectors, every=2000) >= 0.9 and len(results) == 100 * 20
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 7.0]),
        (1, [-9.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = add_conflicting_columns(
        frame(spark, rows, VECTOR_SCHEMA), "rank", "score", "bucket"
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_table(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []


def test_recall_on_sample_data(spark, sample_plant):
    rows = sorted(
        read_sample_rows(sample_plant, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.nearest_embeddings(spark, sample_plant)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(), np.array([row["embedding"] for row in rows])
        )
        >= 0.95
    )
