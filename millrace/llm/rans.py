"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

The token ids of a block are distributed round-robin across lanes. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words and advance in lockstep. The states are checkpointed at regular
intervals, so that each segment of a block can be decoded and verified independently.

Frame layout (little-endian): magic bytes, id count, lane count and steps per segment; one checkpoint per
segment (first word offset, CRC-32 of its ids, lane states); the word stream; and a CRC-32 of all of the above.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from millrace.llm.arrays import lengths_to_offsets

LANES = 2048
SEGMENT_STEPS = 512

_MAGIC = b"ANS1"
_HEADER = struct.Struct("<4sQII")
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, normalized to sum to a power of two. All blocks of a store share one table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.int64)
        self.starts = lengths_to_offsets(self.frequencies)
        self.precision = int(self.starts[-1]).bit_length() - 1
        if not 0 < self.precision < 32 or self.starts[-1] != 1 << self.precision:
            raise ValueError(
                "frequencies must add up to a power of two, from 2 to 2**31"
            )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table by normalizing raw counts, giving every observed id a frequency of at least 1."""
        num_observed = int(np.count_nonzero(counts))
        total = 1 << max(16, num_observed.bit_length() + 4)
        frequencies = (counts / max(counts.sum(), 1) * (total - num_observed)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_ids(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies
        )


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_frame(
    ids: np.ndarray,
    table: FrequencyTable,
    lanes: int = LANES,
    steps: int = SEGMENT_STEPS,
) -> bytes:
    """Encode a block as a frame. Short blocks use fewer lanes, since each lane costs eight bytes per checkpoint."""
    lanes = max(1, min(lanes, len(ids) // steps))
    grid = np.pad(
        ids, (0, -len(ids) % lanes), constant_values=table.frequencies.argmax()
    ).reshape(-1, lanes)
    steps = _balance_segment_steps(len(grid), steps)
    checkpoints = np.zeros(-(-len(grid) // steps), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.int64)
    words = []
    words_written = 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder emit the ids in order.
    for step in reversed(range(len(grid))):
        row = grid[step].astype(np.intp)
        frequencies = table.frequencies[row]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        overflow_lanes = np.flatnonzero(states >> (63 - table.precision) >= frequencies)
        words.append(states[overflow_lanes].astype("<u4"))
        words_written += len(overflow_lanes)
        states[overflow_lanes] >>= 32
        quotients, remainders = np.divmod(states, frequencies)
        states = (quotients << table.precision) + remainders + table.starts[row]
        if step % steps == 0:
            checkpoints[step // steps] = (
                words_written,
                checksum(ids[step * lanes : (step + steps) * lanes]),
                states,
            )
    checkpoints["first_word"] = words_written - checkpoints["first_word"]
    body = b"".join(
        [
            _HEADER.pack(_MAGIC, len(ids), lanes, steps),
            checkpoints.tobytes(),
            *reversed(words),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_frame(
    frame: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a block's ids in the range ``[start, stop)``, decoding only the segments that contain them."""
    body = memoryview(frame)[:-4]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(frame[-4:], "little"):
        raise CorruptFrameError("the frame does not match its checksum")
    _, count, lanes, steps = _HEADER.unpack_from(body)
    segment_size, stop = lanes * steps, count if stop is None else min(stop, count)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), -(-count // segment_size), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
    aligned_start = start - start % segment_size
    segments = [
        _decode_segment(
            checkpoints[offset // segment_size],
            words,
            min(segment_size, count - offset),
            table,
        )
        for offset in range(aligned_start, stop, segment_size)
    ]
    return np.concatenate([np.empty(0, np.uint32), *segments])[
        start - aligned_start : stop - aligned_start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.int64)
    cursor = int(checkpoint["first_word"])
    grid = np.empty((-(-count // len(states)), len(states)), np.uint32)
    for row in grid:
        slots = states & ((1 << table.precision) - 1)
        row[:] = table.slot_ids[slots]
        symbols = row.astype(np.intp)
        states = (
            table.frequencies[symbols] * (states >> table.precision)
            + slots
            - table.starts[symbols]
        )
        underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        if cursor + len(underflow_lanes) > len(words):
            raise CorruptFrameError("the frame ends too early for this frequency table")
        states[underflow_lanes] = (
            states[underflow_lanes] << 32
            | words[cursor : cursor + len(underflow_lanes)]
        )
        cursor += len(underflow_lanes)
    ids = grid.ravel()[:count]
    if checksum(ids) != checkpoint["checksum"]:
        raise CorruptFrameError("the decoded ids do not match their checksum")
    return ids


def _balance_segment_steps(total_steps: int, target_steps: int) -> int:
    """Return a segment length near ``target_steps`` that avoids spending a checkpoint on a short final segment."""
    return max(1, -(-total_steps // max(1, round(total_steps / target_steps))))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<i8", (lanes,))]
    )
