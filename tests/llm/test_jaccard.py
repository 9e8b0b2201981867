import random
from itertools import combinations

import pytest

from millrace.llm import jaccard, queries, queries_sql
from millrace.llm.components import connected_components
from millrace.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    simulate_cluster,
    generate_text,
    run_duckdb_query,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, frame


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, percent):
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return {
        (a, b): n
        for a, b, n in pairs
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    }


def brute_force_groups(texts, width=5, percent=80):
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b in brute_force_similar_pairs(sets, percent):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def collect_similar_groups(spark, texts, settings=JoinSettings()):
    return sorted(
        map(tuple, find_similar_groups(corpus(spark, texts), settings).collect())
    )


def generate_near_duplicates(seed, count):
    """Generate texts by randomly editing earlier ones, so that similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text((seed, cluster_id), 70) for cluster_id in range(3)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                generate_text(rng.random(), 1)
            ]
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_at_threshold_and_on_edge_cases(spark):
    words = generate_text("base", 104).split()
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    texts += [
        "One  two\nthree",
        "one two three",
        "one two",
        "É b c",
        "é b c",
        long_text,
        long_text[20_000:],
        long_text[:100_000],
    ]
    expected = brute_force_groups(texts)
    assert [group for _, _, group in expected[18:21]] == [18, 18, 20]
    assert collect_similar_groups(spark, texts) == expected


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 93)])
def test_groups_match_brute_force_with_small_blocks_and_hot_shingles(
    spark, width, percent
):
    texts = generate_near_duplicates(width, 260)
    settings = JoinSettings(width, percent / 100, block_rows=5, hot_documents=100)
    with simulate_cluster(spark):
        assert collect_similar_groups(spark, texts, settings) == brute_force_groups(
            texts, width, percent
        )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates("pairs", 150)
    sets = [shingles(text, 5) for text in texts]
    representatives = [sets.index(shingle_set) for shingle_set in sets]
    pairs_df, members_df = find_similar_pairs(
        corpus(spark, texts), JoinSettings(block_rows=8)
    )
    assert [
        row.representative for row in members_df.orderBy("doc_id").collect()
    ] == representatives
    expected = [
        (*pair, n)
        for pair, n in brute_force_similar_pairs(sets, 80).items()
        if set(pair) <= set(representatives)
    ]
    assert sorted(row[:3] for row in pairs_df.collect()) == expected


def test_large_near_duplicate_group_skips_most_tiles(spark, monkeypatch):
    original_multiply = jaccard._multiply
    tile_counts = []

    def multiply_spy(matrix, tiles, *args):
        tile_counts.append(tiles.select("left", "right").distinct().count())
        return original_multiply(matrix, tiles, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    near_duplicates = [f"{generate_text(0, 100)} {i}" for i in range(1000)]
    below_threshold = [
        f"{generate_text(0, 100)} {generate_text(i + 1, 24)}" for i in range(30)
    ]
    actual = collect_similar_groups(
        spark, near_duplicates + below_threshold, JoinSettings(block_rows=10)
    )
    assert [group for _, _, group in actual] == [0] * 1000 + list(range(1000, 1030))
    assert len(tile_counts) == 2 and sum(tile_counts) < 103 * 104 / 2 / 10


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "a b"),
        (3, "c d"),
        (3, None),
        (None, "a b"),
        (None, "a b"),
    ]
    input_df = add_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows]), "component_id", "size"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    actual = sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect())
    assert actual == [(0, "a b"), (0, "a b"), (1, "a b"), (3, "c d")]


def test_empty_table(spark):
    assert collect_similar_groups(spark, []) == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(-5, 20)),
        *((n, 999) for n in range(500, 540)),
        (7, 7),
    ]
    expected = (
        {n: 100 for n in range(101, 160)}
        | {n: -5 for n in range(-4, 21)}
        | {n: 500 for n in range(501, 540)}
    )
    assert dict(
        connected_components(frame(spark, edges, "a bigint, b bigint")).collect()
    ) == expected | {999: 500}


def test_sample_data_matches_reference_sql(spark, sample_plant):
    actual = queries.near_duplicate_groups(spark, sample_plant).toArrow()
    assert_tables_equal(
        actual, run_duckdb_query(sample_plant, queries_sql.NEAR_DUPLICATE_GROUPS)
    )
