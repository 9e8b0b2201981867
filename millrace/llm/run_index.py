"""A run-length Burrows-Wheeler index of the strings in one shard (the r-index; Gagie, Navarro and Prezza, 2020)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import Ragged, run_start_mask, stable_argsort

# Bytes map to symbols 1 to 256. Each string ends with a terminator, and terminators never match each other.
TERMINATOR = 0
_SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with suffix array samples at both ends of each run.

    ``text`` holds the terminated strings. Run ``i`` is ``symbols[i]`` repeated ``lengths[i]`` times, and its
    first and last suffixes start at text positions ``first_samples[i]`` and ``last_samples[i]``. Repeats
    extend runs instead of adding new ones, so repetitive shards need less storage and fewer comparisons.
    """

    text: Ragged
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, strings: Ragged, twice: np.ndarray) -> RunIndex:
        """Index ``strings``, appending a second copy of those selected by the boolean mask ``twice``."""
        symbols = np.insert(
            strings.values.astype(np.uint16) + 1, strings.offsets[1:], TERMINATOR
        )
        originals = Ragged.with_lengths(symbols, strings.lengths + 1)
        has_copy = originals.spread(twice)
        text = Ragged.with_lengths(
            np.append(symbols, symbols[has_copy]),
            np.append(originals.lengths, originals.lengths[twice]),
        )

        # Copies need no sorting: each copied suffix directly follows the corresponding original suffix.
        suffix_array = _build_suffix_array(originals)
        copy_positions = np.where(has_copy, len(symbols) + np.cumsum(has_copy) - 1, -1)
        suffix_array = np.column_stack(
            [suffix_array, copy_positions[suffix_array]]
        ).ravel()
        suffix_array = suffix_array[suffix_array >= 0]

        bwt = text.values[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == TERMINATOR))
        lengths = np.diff(run_starts, append=len(suffix_array))
        return cls(
            text,
            bwt[run_starts],
            lengths,
            suffix_array[run_starts],
            suffix_array[run_starts + lengths - 1],
        )

    def matching_statistics(self) -> Ragged:
        """Return, for each position in each string, the length of the longest match starting at another position.

        A suffix's longest match is adjacent to it in the suffix array. Within a run, both neighbours are
        preceded by the same symbol, so the match length is that of the previous text position minus one.
        Only the samples at run boundaries are therefore compared, and one pass over the text fills in the rest.
        """
        predecessors = self.last_samples[:-1]
        successors = self.first_samples[1:]
        prefix_lengths = _common_prefix_lengths(
            self.text.values, predecessors, successors
        )
        positions = np.arange(len(self.text.values))
        match_ends = positions.copy()
        match_ends[predecessors] = predecessors + prefix_lengths
        match_ends[successors] = np.maximum(
            match_ends[successors], successors + prefix_lengths
        )
        return Ragged(np.maximum.accumulate(match_ends) - positions, self.text.offsets)


def _build_suffix_array(text: Ragged) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(text.values)
    terminators = text.offsets[1:] - 1
    ends = text.spread(terminators)
    suffix_array = np.arange(size)
    prefix_length, keys = 4, np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (
            keys << _SYMBOL_BITS | text.values[np.minimum(suffix_array + offset, ends)]
        )
    keys += len(text)
    keys[terminators] = np.arange(len(text))

    rank = np.empty(size, np.int64)
    tied_rows = suffix_array.copy()
    suffixes = suffix_array.copy()
    while len(tied_rows):
        sort_order = stable_argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        suffix_array[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = (
            rank[suffixes] * size
            + rank[np.minimum(suffixes + prefix_length, ends[suffixes])]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        left_symbols = symbols[left]
        matches = np.flatnonzero(
            (left_symbols == symbols[right]) & (left_symbols != TERMINATOR)
        )
        active_pairs = active_pairs[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lengths[active_pairs] += 1
    return lengths
