"""Vectorized pre-tokenization: split a batch of texts into the words within which BPE merges apply.

Regex matching takes several times longer than the rest of tokenization combined. The two common
patterns depend only on character classes, so they are implemented here as array operations.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from millrace.llm.arrays import Ragged, run_start_mask

# Pattern for tokenizers that drop whitespace and split numbers into single digits. The other pattern, built
# into the byte-level pre-tokenizer, keeps whitespace and digit runs, and attaches one space to the next pre-token.
WORDS_ONLY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Sentinel byte that never occurs in UTF-8. A segment that starts with it is a single pre-token.
UNSPLIT = 0xFF

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


def split_segments(
    segments: Ragged, keep_whitespace: bool
) -> tuple[Ragged, np.ndarray]:
    """Return the pre-tokens of UTF-8 ``segments`` and the number of pre-tokens before each segment offset."""
    data = segments.values
    char_classes = _classify_bytes(segments)
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[segments.offsets] = True
    is_token_start = np.append(run_start_mask(char_classes), True) | is_segment_boundary
    is_space = char_classes == _SPACE
    if keep_whitespace:
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
        )
        is_token_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_mid_char := _is_continuation(data[last_spaces])).any():
            last_spaces -= is_mid_char
        is_token_start[last_spaces] = True
    else:
        is_token_start[:-1] |= (char_classes == _NUMBER) & ~_is_continuation(data)

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    if keep_whitespace:
        starts = np.flatnonzero(is_token_start)
        return Ragged(data, starts), np.searchsorted(starts, segments.offsets)
    keep_mask = np.append(~is_space, True)
    words = Ragged(data[keep_mask[:-1]], np.flatnonzero(is_token_start[keep_mask]))
    return words, np.searchsorted(
        np.flatnonzero(is_token_start & keep_mask), segments.offsets
    )


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(segments: Ragged) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    data = segments.values
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    sentinels = non_ascii[data[non_ascii] == UNSPLIT]
    non_ascii = non_ascii[data[non_ascii] != UNSPLIT]
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_idx = np.cumsum(~_is_continuation(data[non_ascii])) - 1
    char_classes[non_ascii] = np.array(
        [_classify_code_point(cp) for cp in distinct.tolist()], np.uint8
    )[inverse[char_idx]]
    for start, end in zip(
        sentinels,
        segments.offsets[np.searchsorted(segments.offsets, sentinels, side="right")],
    ):
        char_classes[start:end] = _OTHER
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using the tokenizers library, since regex engines differ in their Unicode version."""
    return next(
        (
            kind
            for kind in _CHAR_CLASS_PATTERNS
            if not _char_class_remover(kind).normalize_str(chr(code_point))
        ),
        _OTHER,
    )


@cache
def _char_class_remover(kind: int) -> normalizers.Normalizer:
    return normalizers.Replace(Regex(_CHAR_CLASS_PATTERNS[kind]), "")
