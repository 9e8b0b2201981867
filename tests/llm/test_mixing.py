import math
from collections import Counter, defaultdict

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.mixing import (
    MixSettings,
    cycled_weights,
    mix,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    simulate_cluster,
    run_duckdb_query,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, frame, configure_partitioning


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        target = rows[0].target
        rate = rows[0].target / (rows[0].source_size or 1)
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert {row.copies for row in rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }


@pytest.mark.parametrize(
    ("sources", "targets"),
    [
        ([(300, 1.0), (300, 2.0)], [200, 400]),
        # The second source reaches its cap only after the first source's excess is redistributed.
        ([(10, 3.0), (150, 2.0), (840, 1.0)], [30, 450, 520]),
        ([(0, 3.0), (100, 1.0)], [0, 100]),
        ([(10, 1.0), (990, 0.0)], [30, 0]),
    ],
)
def test_targets_are_capped_and_excess_is_redistributed(spark, sources, targets):
    rows = [(str(i), *row) for i, row in enumerate(sources)]
    sources_df = frame(spark, rows, "source string, source_size bigint, weight double")
    assert [
        row.target
        for row in compute_source_targets(sources_df).orderBy("source").collect()
    ] == pytest.approx(targets)


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = [
        "",
        "Z",
        "a",
        *sorted(f"s{i}" for i in range(30)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    with configure_partitioning(spark):
        weights = dict(
            cycled_weights([1, 2, 3])(
                frame(spark, [(name,) for name in names], "source string")
            ).collect()
        )
    assert [weights[name] for name in names] == [1 + i % 3 for i in range(len(names))]


def test_skewed_source_sampling_meets_target_and_is_unbiased_and_deterministic(spark):
    rows = [(n, "w " * (1, 5, 40)[n % 3], "en", "hot") for n in range(3000)]
    rows += [(3000 + n, "w " * 460, "en", None) for n in range(100)]
    weights = named_weights({"hot": 0.3, None: 1.7})
    settings = MixSettings(fanout=8)
    plan = plan_mix(documents(spark, rows), weights, settings).collect()
    assert_near_targets(plan)
    for size in (1, 5, 40):
        assert sum(row.copies for row in plan if row.size == size) == pytest.approx(
            300, abs=45
        )
    with simulate_cluster(spark):
        assert sorted(
            plan_mix(documents(spark, rows[::-1]), weights, settings).collect()
        ) == sorted(plan)


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (n, text, None, "odd")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 100_000])
    ]
    rows += [(None, "w " * 9000, None, None)] * 2 + [
        (1, "w " * 20_000, None, None),
        (50, None, None, "silent"),
    ]
    input_df = add_conflicting_columns(documents(spark, rows), "size", "copies", "unit")
    weights = cycled_weights([1, 2, 3])
    plan = plan_mix(input_df, weights).collect()
    mixed_df = mix(input_df, weights)
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in rows
    )
    assert mixed_df.columns == input_df.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected
    assert expected[None, None] in (4, 6) and not expected[50, "silent"]


def test_empty_table(spark):
    assert mix(corpus(spark, []), cycled_weights([1])).collect() == []


def test_source_mix_on_sample_data(spark, sample_plant):
    result_df = queries.source_mix(spark, sample_plant)
    plan = result_df.collect()
    expected_sizes = run_duckdb_query(sample_plant, queries_sql.SOURCE_SIZES)
    assert_tables_equal(
        result_df.select(*expected_sizes.column_names).toArrow(), expected_sizes
    )
    assert_near_targets(plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
