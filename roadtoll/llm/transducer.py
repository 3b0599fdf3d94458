"""A minimal acyclic transducer from words to lists of ids (Mihov and Maurel, 2001), stored as one flat array.

Each id is emitted at the first byte that determines it. The remaining output from a state then depends only on
the rest of the word, so words share states for common suffixes as well as common prefixes.
"""

import itertools
import os
from collections.abc import Iterable

import numpy as np

from roadtoll.llm.arrays import lengths_to_offsets, concat_ranges
from roadtoll.llm.texts import Texts

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_N_LABELS = 257


def compile_transducer(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> np.ndarray:
    """Compile `(word, ids)` entries into a `Transducer` table. Words must be unique."""
    states: dict[tuple, int] = {(): 0}

    def build_state(prefix_entries: list, depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in itertools.groupby(
            prefix_entries, key=lambda entry: entry[0][depth]
        ):
            group = list(group)
            output_prefix = os.path.commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END_LABEL), ids) for word, ids in entries), 0, 0
    )
    arcs = [
        (state * _N_LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    keys, targets, outputs = zip(*arcs, (len(states) * _N_LABELS, 0, ()))
    output_offsets = lengths_to_offsets([len(ids) for ids in outputs])
    return np.fromiter(
        itertools.chain(
            (start_state, len(keys)), keys, targets, output_offsets, *outputs
        ),
        "<i8",
    )


class Transducer:
    """A view over a compiled table, which may be memory-mapped. Arcs are sorted by state and label."""

    def __init__(self, table: np.ndarray):
        self._start, n_arcs = table[:2]
        sections = np.split(np.asarray(table[2:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a compiled table so that all processes on a host share its pages."""
        return cls(np.memmap(path, "<i8", mode="r"))

    @property
    def n_states(self) -> int:
        return int(self._keys[-1] // _N_LABELS)

    def look_up(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorized traversal.

        Returns a mask of known words and two parallel arrays for those words: word indices and emitted ids.
        Each word's ids are in order, but not necessarily contiguous.
        """
        labels = np.insert(words.data.astype(np.int16), words.offsets[1:], _END_LABEL)
        active = np.arange(len(words))
        is_known = np.zeros(len(words), bool)
        positions = words.offsets[:-1] + active
        states = np.full(len(words), self._start)
        visited = [(active[:0], active[:0])]
        while len(active):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            is_word_end = labels[positions] == _END_LABEL
            is_known[active[has_arc & is_word_end]] = True
            visited.append((active, arcs))
            remaining = np.flatnonzero(has_arc & ~is_word_end)
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self._targets[arcs[remaining]]

        word_idx, arcs = map(np.concatenate, zip(*visited))
        word_idx, arcs = word_idx[is_known[word_idx]], arcs[is_known[word_idx]]
        starts = self._output_offsets[arcs]
        counts = self._output_offsets[arcs + 1] - self._output_offsets[arcs]
        return (
            is_known,
            np.repeat(word_idx, counts),
            self._outputs[concat_ranges(starts, counts)],
        )
