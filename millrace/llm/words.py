"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import xxhash

from millrace.llm.arrays import Ragged, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WINDOW_HASH_BASE = 0x2545F4914F6CDD1D


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that belong to a word."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(texts: Ragged) -> Ragged:
    in_word = word_byte_mask(texts.values)
    at_boundary = np.concatenate([[True], ~in_word])
    at_boundary[texts.offsets] = True
    is_start = in_word & at_boundary[:-1]
    word_bytes = texts.values[in_word]
    words = (
        Ragged(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        .to_binary()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(words.dictionary)), np.uint64
    ).view(np.int64)
    return Ragged(
        hashes[np.asarray(words.indices)],
        np.searchsorted(np.flatnonzero(is_start), texts.offsets),
    )


def hash_windows(words: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and a mask of the complete windows.

    An incomplete window is hashed over the words remaining in its text.
    """
    remaining = words.spread(words.offsets[1:]) - np.arange(len(words.values))
    hashes = words.values
    for step in range(1, width):
        hashes = np.where(
            remaining > step,
            hashes * _WINDOW_HASH_BASE + np.roll(words.values, -step),
            hashes,
        )
    return mix64(hashes), remaining >= width
