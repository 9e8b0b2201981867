from collections import Counter

import pytest

from millrace.llm import queries
from millrace.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_dataframes_equal, get_physical_plan


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert table == build_lookup_table(range(63, -1, -1))


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 49), ([0], 1), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_avoids_shuffle(spark):
    plan = get_physical_plan(assign_shards(spark.range(10), range(4), key="id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_writes_all_edge_case_rows_to_their_assigned_shards(spark, tmp_path):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ] * 2
    rows += [(None, "", "", "")] * 3
    input_df = add_conflicting_columns(documents(spark, rows), "shard", "slot")
    output_df = write_shards(input_df, f"{tmp_path}/shards", [3, 5, 8], size=101)
    table = build_lookup_table([3, 5, 8], 101)
    assert_dataframes_equal(
        output_df.drop("shard", "slot"), input_df.drop("shard", "slot")
    )
    assignments = {(row.doc_id, row.slot, row.shard) for row in output_df.collect()}
    assert len(assignments) == 11 and all(
        table[slot] == shard for _, slot, shard in assignments
    )


def test_empty_table(spark, tmp_path):
    assert write_shards(corpus(spark, []), f"{tmp_path}/shards", [0]).collect() == []


def test_document_shards_on_sample_data(spark, sample_plant):
    results = queries.document_shards(spark, sample_plant).collect()
    expected_sizes = [
        (row["doc_id"], len(row["text"].encode()))
        for row in read_sample_rows(sample_plant)
    ]
    assert sorted((row.doc_id, row.n_bytes) for row in results) == sorted(
        expected_sizes
    )
    assert {row.shard for row in results} == set(queries.SHARDS)
