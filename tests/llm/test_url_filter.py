"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import MiningSettings, classify_urls, mine_url_rules
from tests.llm.corpora import (
    simulate_cluster,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_by_key, frame

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_pages(seed, count):
    """Yield pages that are bad only when 'free' and 'pills' co-occur, with 5% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["free", "daily", "city"])
        topic = rng.choice(["pills", "maps", "news"])
        is_bad = (host, topic) == ("free", "pills")
        tokens = (f"host:{host}", "host:test", f"path:{topic}")
        yield f"https://{host}.test/{topic}/{seed}{i}", tokens, is_bad, is_bad != (
            rng.random() < 0.05
        )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, label) for url, _, _, label in generate_labelled_pages("a", 900)]
    return mine_url_rules(
        frame(
            spark,
            [*rows, *rows[:50], (None, True), (rows[0][0], None)],
            LABELLED_SCHEMA,
        )
    )


def assert_rules_equal_brute_force(rules_df, examples, max_rule_tokens=3):
    itemset_counts = Counter()
    verdict_counts = Counter()
    total = len(examples)
    for tokens, label in examples:
        for itemset in (
            frozenset(combo)
            for length in range(max_rule_tokens + 1)
            for combo in combinations(tokens, length)
        ):
            itemset_counts[itemset] += 1
            verdict_counts[itemset, "block" if label else "allow"] += 1
    expected = {
        (itemset, verdict): pytest.approx(
            (count / itemset_counts[itemset], count / total)
        )
        for (itemset, verdict), count in verdict_counts.items()
        if count >= 10
        and count / itemset_counts[itemset]
        >= max(0.8, 1.1 * verdict_counts[frozenset(), verdict] / total)
    }
    rules = rules_df.collect()
    assert len(rules) == len(expected) > 0
    assert {
        (frozenset(rule.tokens), rule.verdict): (rule.confidence, rule.support)
        for rule in rules
    } == expected
    for rule in rules:
        assert itemset_counts[frozenset(rule.tokens[:1])] == min(
            itemset_counts[frozenset([token])] for token in rule.tokens
        )


def test_mined_rules_equal_brute_force(mined):
    assert_rules_equal_brute_force(
        mined,
        [(tokens, label) for _, tokens, _, label in generate_labelled_pages("a", 900)],
    )


@pytest.mark.parametrize(
    "settings", [MiningSettings(), MiningSettings(rule_tokens=2, basket_tokens=5)]
)
def test_mines_every_token_of_long_url(spark, settings):
    """The label is the XOR of the step0 and step29 path segments, so neither is predictive on its own."""
    rng, rows, examples = random.Random(1), [], []
    for i in range(200):
        segments = [f"step{step}" for step in range(30) if rng.random() < 0.55]
        is_bad = ("step0" in segments) != ("step29" in segments)
        rows.append((f"http://test/{'/'.join(segments)}/{i}", is_bad))
        examples.append(
            (["host:test", *(f"path:{segment}" for segment in segments)], is_bad)
        )
    rules_df = mine_url_rules(frame(spark, rows, LABELLED_SCHEMA), settings)
    assert_rules_equal_brute_force(rules_df, examples, settings.rule_tokens)


def test_classifies_held_out_pages_correctly(spark, mined):
    pages_df = frame(
        spark,
        [(url, is_bad) for url, _, is_bad, _ in generate_labelled_pages("b", 300)],
        "url string, bad boolean",
    )
    with simulate_cluster(spark):
        classified = classify_urls(pages_df, [], mined).collect()
    assert len(classified) == 300 and all(
        (row.verdict == "block") == row.bad for row in classified
    )


def test_listed_rules_and_edge_case_urls(spark, mined):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://A.ÉXAMPLE.Org/ES/#/x": ("a.Éxample.org", "/ES/", "org/", "allow"),
        "http://www.EXAMPLE.org/es/a\nb?u=ftp://c": (
            "www.example.org",
            "/es/a\nb",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://free.com/fr/pills": ("free.com", "/fr/pills", "com/fr/", "allow"),
        "http://free.com/it/Pills": ("free.com", "/it/Pills", None, "block"),
        "http://x.net/" + "y/" * 50_000: ("x.net", "/" + "y/" * 50_000, None, "allow"),
    }
    pages_df = frame(
        spark, enumerate([*expected, *expected]), "page_id int, url string"
    )
    classified = collect_by_key(
        classify_urls(
            add_conflicting_columns(pages_df, "host", "verdict", "token"),
            URL_RULES,
            mined,
        ),
        "page_id",
    )
    assert len(classified) == 2 * len(expected)
    for row in classified.values():
        assert (row.host, row.path, row.rule, row.verdict, row.token) == (
            *expected[row.url],
            "mine",
        )


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"step{step}" for step in range(60))
    rows = [(f"http://a.test/{path}/{n}", True) for n in range(20)] + [
        (f"http://b.test/{n}", False) for n in range(20)
    ]
    rules_df = mine_url_rules(frame(spark, rows, LABELLED_SCHEMA))
    # Every combination of one to three of the 62 tokens forms a rule, except "test" on its own.
    assert (
        rules_df.where("verdict = 'block'").count()
        == sum(comb(62, length) for length in (1, 2, 3)) - 1
    )


def test_empty_tables(spark):
    empty_df = frame(spark, [], LABELLED_SCHEMA)
    empty_rules_df = mine_url_rules(empty_df)
    assert classify_urls(empty_df, URL_RULES, empty_rules_df).collect() == []
    page_df = frame(spark, [("http://a.test/",)], "url string")
    assert (
        classify_urls(page_df, [], empty_rules_df, "block").first().verdict == "block"
    )


def test_sample_matches_reference_sql(spark, sample_plant):
    actual = queries.url_verdicts(spark, sample_plant).toArrow()
    expected = run_duckdb_query(sample_plant, queries_sql.LISTED_URL_RULES)
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert set(actual["verdict"].to_pylist()) == {"allow", "block"}
