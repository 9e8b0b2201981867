"""A minimal acyclic finite-state transducer (FST) from words to token ids (Mihov and Maurel, 2001).

Each arc consumes a byte or the end-of-word label and emits the ids determined by the prefix so far.
Emitting ids as early as possible lets words with a common suffix share states.

The FST is queried directly from a file of little-endian 32-bit integers: a magic number, the arc count
and the output count; the arc keys (state * 257 + label) in ascending order, their target states and
their output indices; and the output offsets and token ids. The last state is the start state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from pathlib import Path

import numpy as np

from millrace.llm.arrays import Ragged, lengths_to_offsets

_MAGIC = int.from_bytes(b"LEX1", "little")
_END_OF_WORD, _LABELS = 256, 257


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST that maps exactly the given words to their token ids."""
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state for the suffixes of sorted ``words`` with a common prefix, reusing equivalent states."""
        arcs = []
        for label, group in groupby(words, lambda word: word[0][depth]):
            branch = list(group)
            common_ids = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            target = (
                0
                if label == _END_OF_WORD
                else build_state(branch, depth + 1, len(common_ids))
            )
            arcs.append(
                (
                    label,
                    target,
                    outputs.setdefault(common_ids[n_emitted:], len(outputs)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in entries.items()),
        0,
        0,
    )
    arcs = [
        (state * _LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    offsets = lengths_to_offsets([*map(len, outputs)]).tolist()
    return np.array(
        [_MAGIC, len(arcs), len(outputs), *chain(*zip(*arcs), offsets, *outputs)], "<u4"
    ).tobytes()


class Lexicon:
    """A compiled lexicon file, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str | Path):
        data = np.asarray(np.memmap(path, "<u4", mode="r"))
        magic, n_arcs, n_outputs = data[:3].tolist()
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a lexicon")
        sections = np.split(
            data[3:], np.cumsum([n_arcs, n_arcs, n_arcs, n_outputs + 1])
        )
        self.keys, self.targets, self.arc_outputs, offsets, ids = sections
        self.outputs = Ragged(ids.view("<i4"), offsets.view("<i4"))
        self.states = int(self.keys[-1]) // _LABELS + 1 if n_arcs else 1

    def look_up(self, words: Ragged) -> Ragged:
        """Return each word's token ids, or an empty row for an unknown word. Traversal is vectorized across words."""
        labels = np.insert(
            words.values.astype(np.uint32), words.offsets[1:], _END_OF_WORD
        )
        emitted = Ragged.with_lengths(
            np.zeros(len(labels), np.int32), words.lengths + 1
        )
        is_consumed = np.zeros(len(labels), bool)
        cursors = emitted.offsets[:-1]
        states = np.full(len(cursors), self.states - 1, np.uint32)
        while len(cursors) and len(self.keys):
            keys = states * _LABELS + labels[cursors]
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            matched = np.flatnonzero(self.keys[arcs] == keys)
            cursors, arcs = cursors[matched], arcs[matched]
            emitted.values[cursors], is_consumed[cursors], states = (
                self.arc_outputs[arcs],
                True,
                self.targets[arcs],
            )
            cursors = cursors[states > 0] + 1
            states = states[states > 0]
        is_accepted = is_consumed[emitted.offsets[1:] - 1]
        return emitted.where(emitted.spread(is_accepted) & (emitted.values > 0)).expand(
            self.outputs
        )
