"""Array helpers for the work that tasks do on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Steps that make many temporary arrays take about so many values at a time, to stay in the processor's cache.
CACHED_VALUES = 1 << 17


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length, laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> Ragged:
        """The elements of Arrow lists, or the bytes of Arrow strings. A null row is empty."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if isinstance(array, (pa.ListArray, pa.LargeListArray)):
            return cls.with_lengths(
                np.asarray(array.flatten()),
                np.asarray(array.value_lengths().fill_null(0)),
            )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stacked(cls, parts: Sequence[Ragged]) -> Ragged:
        return cls.with_lengths(
            *map(np.concatenate, zip(*((part.values, part.lengths) for part in parts)))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """For each value, its row's entry in ``per_row``."""
        return np.repeat(per_row, self.lengths)

    def owners(self) -> np.ndarray:
        """For each value, the number of its row."""
        return self.spread(np.arange(len(self)))

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """For each row, the sum of its values' entries in ``per_value``."""
        totals = np.zeros(len(self), np.int64)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            per_value, self.offsets[:-1][filled], dtype=np.int64
        )
        return totals

    def where(self, per_value: np.ndarray) -> Ragged:
        """The same rows, with only the values that ``per_value`` marks."""
        return Ragged.with_lengths(self.values[per_value], self.sums(per_value))

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        return self.cut(starts, self.offsets[1:][rows] - starts)

    def rows(self, run: slice) -> Ragged:
        offsets = self.offsets[run.start : run.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """New rows, each a stretch of the values."""
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def replace(self, rows: np.ndarray, others: Ragged) -> Ragged:
        """The same rows, but with ``others`` at the places ``rows``."""
        order = np.arange(len(self))
        order[rows] = len(self) + np.arange(len(others))
        return Ragged.stacked([self, others]).take(order)

    def expand(self, meanings: Ragged) -> Ragged:
        """The same rows, with each value replaced by the row of ``meanings`` that it numbers."""
        runs = map(
            self.rows, chunk_slices(self.offsets, CACHED_VALUES) or [slice(0, 0)]
        )
        parts = (
            (run.offsets, meanings.take(run.values.astype(np.intp))) for run in runs
        )
        return Ragged.stacked(
            [Ragged(meant.values, meant.offsets[offsets]) for offsets, meant in parts]
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def chunk_slices(offsets: np.ndarray, size: int) -> list[slice]:
    """Runs of whole rows that hold about ``size`` values each."""
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(offsets) - 1])]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first place, and every place where a column differs from the place before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers.

    Sorting keys that carry their place in their low bits is several times faster, where both fit.
    """
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(
        keys.astype(np.int64, copy=False) << place_bits | np.arange(len(keys))
    ) & ((1 << place_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers. The constants are those of the SplitMix64 generator."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return (mixed ^ mixed >> 31).view(np.int64)
