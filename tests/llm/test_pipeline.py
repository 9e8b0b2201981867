import pytest

import corpus_pipeline
from millrace.llm.frames import stored
from millrace.llm.queries import WORD_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
PASSAGE = generate_text("passage", 60)

# Synthetic cases: an exact duplicate, a near-duplicate, low-quality text, a shared passage, and that passage alone.
INJECTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: CLEAN_DOCS[2].upper().replace("É", "é") + " postscript",
    102: generate_text("junk", 200).replace(" ", " #* "),
    103: f"{generate_text('a', 100)} A{PASSAGE}B",
    104: f"C{PASSAGE}D {generate_text('b', 100)}",
    105: PASSAGE,
}


@pytest.fixture(scope="module")
def stages(spark):
    texts = (
        CLEAN_DOCS
        | INJECTED_DOCS
        | {200 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    )
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, rows[0]]), "kept", "spans", "n_words", "ids"
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = stored(stage(spark, docs_df, ""), name)
    return results


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_input_columns(stages):
    for df in list(stages.values())[:-1]:
        assert df.dtypes == stages["input"].dtypes
        assert {tuple(row[5:]) for row in df.collect()} == {("mine",) * 7}


def test_removes_low_quality_documents_then_duplicates(stages):
    assert collect_doc_ids(stages["quality_rules"]) == [
        0,
        *CLEAN_DOCS,
        100,
        101,
        103,
        104,
        105,
    ]
    assert collect_doc_ids(stages["near_duplicates"]) == [*CLEAN_DOCS, 103, 104, 105]


def test_removes_repeated_passages_and_preserves_clean_texts(stages):
    rows = stages["repeated_passages"].collect()
    trimmed_docs = {
        103: f"{generate_text('a', 100)} AB",
        104: f"CD {generate_text('b', 100)}",
    }
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | trimmed_docs
    assert all(row.n_chars == len(row.text) for row in rows)


def test_mix_matches_source_weights_and_every_row_is_encoded(stages):
    mixed_rows = stages["source_mix"].collect()
    encoded_rows = stages["bpe_encoding"].collect()
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        word_count = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert word_count == pytest.approx((60 * 200 + 2 * 101) * weight / 6, abs=100)
    expected = sorted(
        (row.doc_id, reference_token_ids(WORD_TOKENIZER, row.text))
        for row in mixed_rows
    )
    assert sorted((row.doc_id, row.ids) for row in encoded_rows) == expected


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
