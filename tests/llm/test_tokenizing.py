import hashlib
import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.arrays import Ragged
from millrace.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from millrace.llm.encoding import decode, encode
from millrace.llm.lexicon import Lexicon, compile_lexicon
from millrace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from millrace.llm.token_counts import count_tokens
from tests.llm.corpora import (
    corpus,
    documents,
    library,
    reference_token_ids,
    simulate_cluster,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_by_key, frame

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)

TEXT_FRAGMENTS = [
    *"'stremvldSA1٣.é\u0301Σİ😀 \n\t\xa0\u3000\x1c\x85",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "aaa",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=6,
)


@cache
def own(name):
    return BpeTokenizer(resolve_tokenizer_path(name))


def assert_matches_reference_tokenizer(name, texts):
    distinct_words, words = own(name).pre_tokenize(pa.array(texts, pa.string()))
    ids = words.expand(own(name).merge(Ragged.of(distinct_words)))
    expected = [reference_token_ids(name, text) for text in texts]
    assert [row.tolist() for row in ids] == expected
    assert own(name).decode(ids).to_pylist() == library(name).decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_tokenizers
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_unicode_characters_match_reference_tokenizer(name):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 23),
        *range(0xE000, 0x32400, 11),
    ]
    assert_matches_reference_tokenizer(
        name, [f"a{chr(code_point)}1 {chr(code_point)}." for code_point in code_points]
    )


@parametrize_tokenizers
def test_very_long_words_among_short_ones(name):
    assert_matches_reference_tokenizer(
        name,
        [
            generate_text(0, 40_000).replace(" ", ""),
            f"a {'漢字' * 999} b {'s' * 4097}{'!' * 3000} c",
        ],
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer(tmp_path / "other.json")


def build_lexicon(folder, entries):
    (folder / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(folder / "lexicon")


WORDS = st.text("ab\x00", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    entries=st.dictionaries(WORDS, st.lists(st.integers(0, 3), min_size=1, max_size=4)),
    others=st.lists(WORDS),
)
def test_lexicon_lookup_returns_ids_only_for_known_words(
    tmp_path_factory, entries, others
):
    words = [*entries, *others]
    actual = build_lexicon(tmp_path_factory.mktemp("lexicon"), entries).look_up(
        Ragged.of(pa.array(words, pa.binary()))
    )
    assert [ids.tolist() for ids in actual] == [entries.get(word, []) for word in words]


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 7, b"alking": 8}
    lexicon = build_lexicon(
        tmp_path,
        {
            stem + suffix: [a, b]
            for stem, a in stems.items()
            for suffix, b in suffixes.items()
        },
    )
    # The initial state, one each after the stem, a, l, k, e, i and n, and one each before and after the end of a word.
    assert lexicon.states == 10


@parametrize_tokenizers
def test_encodes_and_decodes_edge_case_rows(spark, name):
    df = add_conflicting_columns(
        documents(spark, [(*row, None, None) for row in make_edge_case_rows()]),
        "ids",
        "decoded",
        "pre_token",
    )
    with simulate_cluster(spark):
        actual = decode(
            encode(df, resolve_tokenizer_path(name), lexicon_words=500),
            resolve_tokenizer_path(name),
        ).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert (row.ids, row.n_tokens, row.pre_token) == (
            reference_token_ids(name, row.text),
            len(row.ids),
            "mine",
        )
        assert row.decoded == library(name).decode(row.ids, skip_special_tokens=False)


@parametrize_tokenizers
def test_decode_handles_null_and_invalid_ids(spark, name):
    id_lists = [None, [], [127, 172, 253, 64], [64, None, 999_999, -1, 65]]
    actual = collect_by_key(
        decode(
            frame(spark, enumerate(id_lists), "doc_id int, ids array<int>"),
            resolve_tokenizer_path(name),
        ),
        "doc_id",
    )
    expected = library(name).decode_batch(
        [[], [], id_lists[2], [64, 65]], skip_special_tokens=False
    )
    assert [actual[doc_id].decoded for doc_id in range(4)] == expected


@pytest.mark.parametrize(
    ("name", "broadcast"),
    [(BYTE_TOKENIZER, 0), (BYTE_TOKENIZER, 300), (WORD_TOKENIZER, 10**5)],
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, name, broadcast
):
    df = add_conflicting_columns(
        documents(spark, [(*row, None, None) for row in make_edge_case_rows()]),
        "n_tokens",
        "rare",
    )
    with simulate_cluster(spark):
        actual = count_tokens(df, resolve_tokenizer_path(name), broadcast).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    empty_df = corpus(spark, [])
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        count_tokens(empty_df, path).collect()
        == decode(encode(empty_df, path), path).collect()
        == []
    )


def test_sample_matches_reference_tokenizer(spark, sample_plant):
    counts = collect_by_key(
        queries.document_token_counts(spark, sample_plant), "doc_id"
    )
    digests = collect_by_key(queries.encoding_digests(spark, sample_plant), "doc_id")
    for row in read_sample_rows(sample_plant):
        n_tokens = len(reference_token_ids(BYTE_TOKENIZER, row["text"]))
        ids = reference_token_ids(WORD_TOKENIZER, row["text"])
        assert counts[row["doc_id"]][1:] == (
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 512,
        )
        texts = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        assert digests[row["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
