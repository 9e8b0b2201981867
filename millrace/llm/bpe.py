"""A vectorized byte-level BPE tokenizer, loaded from a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import (
    CACHED_VALUES,
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    chunk_slices,
)
from millrace.llm.pretokens import UNSPLIT, WORDS_ONLY_PATTERN, split_segments

_NO_MERGE = np.iinfo(np.uint32).max
_LONG_WORD_BYTES = 2048

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Text below the combining marks (U+0300) is already in NFC and lowercases the same in every Unicode version.
_NON_LATIN_PATTERN = re.compile(f"[^\\x00-{chr(0x2FF)}]")


class PreTokens(NamedTuple):
    """A dictionary-encoded batch: ``distinct`` holds the pre-token bytes and ``texts`` indexes into it."""

    distinct: pa.Array
    texts: Ragged


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class BpeTokenizer:
    """Produces the same ids as ``Tokenizer.encode`` without added special tokens, truncation or padding.

    Special token strings in the input are encoded as those tokens. The file is read on the driver and
    the instance is broadcast. Configurations whose output could differ from ``tokenizers`` are rejected.
    """

    def __init__(self, path: str | Path):
        hf_tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(hf_tokenizer.to_str())
        model = config["model"]
        _check_supported(config)
        self.keeps_spaces = _keeps_spaces(config["pre_tokenizer"] or {})
        self.normalizer = hf_tokenizer.normalizer
        normalizers = (config["normalizer"] or {}).get("normalizers")
        self.only_lowers_latin = (
            normalizers == _LOWERCASE_NORMALIZERS and not self.keeps_spaces
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_strings = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        alphabet = build_byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self.size = max((vocab | self.special_ids).values()) + 1
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        left, right, self.merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self.merge_ranks = pd.Index(left * self.size + right)
        _check_merge_order(left, right, self.merged_ids, self.size)

        self.decodes_bytes = config["decoder"] is not None
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self.special_ids).items()
        }
        if self.decodes_bytes:
            regular_tokens = vocab.keys() - self.special_ids.keys()
            token_bytes |= {
                vocab[token]: token.translate(char_to_byte).encode("latin-1")
                for token in regular_tokens
            }
        self.spellings = pa.array(
            [token_bytes.get(token_id) for token_id in range(self.size)], pa.binary()
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        words, counts = zip(
            *(
                self._split(texts[chunk])
                for chunk in chunk_slices(Ragged.of(texts).offsets, 4 * CACHED_VALUES)
            )
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            Ragged.with_lengths(np.asarray(encoded.indices), np.concatenate(counts)),
        )

    def merge(self, words: Ragged) -> Ragged:
        """Apply the BPE merges and return the token ids of each pre-token."""
        is_long = (words.lengths > _LONG_WORD_BYTES) & (
            words.values[words.offsets[:-1]] != UNSPLIT
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(words.offsets[:-1] // CACHED_VALUES, is_long) | is_long
        )
        merged = [
            (self._merge_long if is_long[start] else self._merge_short)(
                words.rows(slice(start, stop))
            )
            for start, stop in pairwise([*chunk_starts, len(words)])
        ]
        return (
            Ragged.stacked(merged)
            if merged
            else Ragged(np.empty(0, np.int32), words.offsets)
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode ids like ``Tokenizer.decode``, keeping special tokens and skipping unknown ids."""
        ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self.spellings.take(ids.values.astype(np.int32))
        )
        if not self.decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and the pre-token count per text."""
        split_texts = [
            self.special_strings.split(text or "") for text in texts.to_pylist()
        ]
        segments = [
            (
                bytes([UNSPLIT]) + part.encode()
                if index % 2
                else self._normalize(part).encode()
            )
            for parts in split_texts
            for index, part in enumerate(parts)
        ]
        words, segment_offsets = split_segments(
            Ragged.of(pa.array(segments, pa.large_binary())), self.keeps_spaces
        )
        return words.to_binary().cast(pa.binary()), np.diff(
            segment_offsets[lengths_to_offsets([*map(len, split_texts)])]
        )

    def _merge_short(self, words: Ragged) -> Ragged:
        """Merge words in vectorized passes, each applying the lowest-ranked merge of every unfinished word."""
        ids = self.byte_ids[words.values]
        last_positions = words.offsets[1:] - 1
        ids[last_positions] = self.last_byte_ids[words.values[last_positions]]
        keep_mask = np.ones(len(ids), bool)
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[last_positions] = _NO_MERGE
        for word_index in np.flatnonzero(words.values[words.offsets[:-1]] == UNSPLIT):
            start, end = words.offsets[word_index : word_index + 2]
            ids[start] = self.special_ids[
                words.values[start + 1 : end].tobytes().decode()
            ]
            keep_mask[start + 1 : end], ranks[start:end] = False, _NO_MERGE

        # Track each active symbol's position in ``ids``, its word index, and its merge rank with the next symbol.
        positions = np.arange(len(ids), dtype=np.int32)
        word_indices = words.owners().astype(np.int32)
        while len(positions):
            min_ranks = np.full(len(words), _NO_MERGE, np.uint32)
            np.minimum.at(min_ranks, word_indices, ranks)
            min_ranks = min_ranks[word_indices]
            is_active = min_ranks != _NO_MERGE
            pair_starts = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            ids[positions[pair_starts]] = self.merged_ids[ranks[pair_starts]]
            keep_mask[positions[pair_starts + 1]] = is_active[pair_starts + 1] = False
            ranks[pair_starts] = _NO_MERGE
            padded = np.append(word_indices, np.int32(-1))
            for left, right in (
                (pair_starts - 1, pair_starts),
                (pair_starts, pair_starts + 2),
            ):
                same_word = np.flatnonzero(padded[left] == padded[right])
                left, right = left[same_word], right[same_word]
                ranks[left] = self._ranks(ids[positions[left]], ids[positions[right]])
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            word_indices = word_indices[remaining]
            ranks = ranks[remaining]
        return Ragged(ids, words.offsets).where(keep_mask)

    def _merge_long(self, word: Ragged) -> Ragged:
        """Merge one long word pair by pair using a heap, avoiding thousands of vectorized passes."""
        ids = np.append(
            self.byte_ids[word.values[:-1]], self.last_byte_ids[word.values[-1]]
        ).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def rank_at(pos: int) -> int | None:
            is_pair = pos >= 0 and ids[pos] is not None and next_pos[pos] < len(ids)
            return (
                self._rank_by_pair.get(ids[pos] * self.size + ids[next_pos[pos]])
                if is_pair
                else None
            )

        def push_candidates(positions: Iterable[int]) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(len(ids)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self.merged_ids[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates((prev_pos[pos], pos))
        remaining_ids = np.array(
            [token_id for token_id in ids if token_id is not None], np.int32
        )
        return Ragged.with_lengths(remaining_ids, [len(remaining_ids)])

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merge_ranks)}

    def _normalize(self, text: str) -> str:
        if self.only_lowers_latin and (
            text.isascii() or not _NON_LATIN_PATTERN.search(text)
        ):
            return text.lower()
        return text if self.normalizer is None else self.normalizer.normalize_str(text)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Missing pairs get -1, which wraps around to ``_NO_MERGE``."""
        return self.merge_ranks.get_indexer(
            left.astype(np.int64) * self.size + right
        ).astype(np.uint32)


def _select_non_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        pair_starts * run_start_mask(pair_starts - np.arange(len(pair_starts)))
    )
    return pair_starts[(pair_starts - run_start) & 1 == 0]


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if model["type"] != "BPE" or decoder["type"] != "ByteLevel" or any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _keeps_spaces(pre_tokenizer: dict) -> bool:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORDS_ONLY_PATTERN
        ):
            return False
    raise ValueError(f"this pre-tokenizer is not supported: {pre_tokenizer}")


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged_ids: np.ndarray, vocab_size: int
) -> None:
    """Check that only later merges use a merge's output, so applying it to all occurrences at once is exact."""
    ranks = np.arange(len(merged_ids))
    producer_rank = np.full(vocab_size, -1)
    producer_rank[merged_ids] = ranks
    if np.any(np.maximum(producer_rank[left], producer_rank[right]) >= ranks):
        raise ValueError("a merge uses a token that a later merge makes")
