"""A trie over character frequency vectors, used to find word pairs at edit distance 1.

Characters are bucketed into groups, and each trie level branches on a word's count for one group. An edit removes
at most one character and adds at most one. A matching word's path is therefore lower by one on at most one level
(the deficit), and higher by one on at most one level (the surplus).

For any matching pair, the search from the word with the greater path reaches the deficit first. Only that direction
is searched, so a surplus is allowed only after the deficit.

Anagrams share a leaf. A single edit leaves the first or last half of a word unchanged, so a leaf indexes each word
by a short hash of each half, and only candidates with a matching hash are verified.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtoll.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from roadtoll.llm.texts import Texts

LEVELS, COUNT_BITS, HALF_BITS = 16, 3, 15
# Higher counts are clipped to this value. Clipping only moves paths closer together, so no pair is missed.
MAX_COUNT = (1 << COUNT_BITS) - 1
# Number of search branches processed in one vectorized step.
BRANCHES_PER_STEP = 1 << 16
# Count delta that a search may apply, indexed by the number of deltas it has already used.
_BRANCH_OFFSETS = np.array([-1, 1, 0])


class CodePointWords:
    """Words stored as code points: word `i` is `points[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def paths(self) -> np.ndarray:
        """Each word's counts packed into one integer, so that a subtree is a contiguous integer range."""
        bins = owners(self.lengths) * LEVELS + self.points % LEVELS
        counts = (
            np.bincount(bins, minlength=len(self) * LEVELS)
            .reshape(-1, LEVELS)
            .clip(max=MAX_COUNT)
        )
        return counts @ (1 << COUNT_BITS * np.arange(LEVELS)[::-1])

    @cached_property
    def halves(self) -> np.ndarray:
        """Four hashes per word: its first and last half, then both at the half width of a word of adjacent length."""
        half_width = self.lengths // 2
        adjacent_width = np.where(
            self.lengths % 2, half_width + 1, half_width - 1
        ).clip(min=0)
        texts = Texts(self.points.view(np.uint8), 4 * self.offsets)
        hashes = [
            (texts.hashes(4 * start, 4 * width) >> 65 - HALF_BITS).view(np.int64) << 1
            | is_last
            for width in (half_width, adjacent_width)
            for is_last, start in enumerate(
                (self.offsets[:-1], self.offsets[1:] - width)
            )
        ]
        return np.column_stack(hashes)

    def agreement(
        self, left: np.ndarray, right: np.ndarray, from_end: bool = False
    ) -> np.ndarray:
        """Return each word pair's common prefix length in code points, or its common suffix length if `from_end`."""
        match_lengths = np.minimum(self.lengths[left], self.lengths[right])
        pair = owners(match_lengths)
        step = concat_ranges(np.zeros_like(match_lengths), match_lengths)
        origins, shift = (
            (self.offsets[1:] - 1, -step) if from_end else (self.offsets, step)
        )
        is_mismatch = (
            self.points[origins[left][pair] + shift]
            != self.points[origins[right][pair] + shift]
        )
        pair, step = pair[is_mismatch], step[is_mismatch]
        is_first = run_start_mask(pair)
        match_lengths[pair[is_first]] = step[is_first]
        return match_lengths


def places(paths: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    """Combine each path with its half hashes into index keys that sort in trie order."""
    return paths[:, None] << HALF_BITS | half_hashes


DescentCallback = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def search(
    paths: np.ndarray, descend: DescentCallback
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse each path and its one-edit variants depth first, yielding query indices and the leaves they reach.

    Args:
        descend: maps a level, query indices, nodes and counts to child nodes, or to -1 to prune. The root is 0.
    """
    stack = []

    def push(level: int, *branches: np.ndarray) -> None:
        for start in range(0, len(branches[0]), BRANCHES_PER_STEP):
            stack.append(
                (
                    level,
                    *(column[start : start + BRANCHES_PER_STEP] for column in branches),
                )
            )

    push(
        0,
        np.arange(len(paths)),
        np.zeros(len(paths), np.int64),
        np.zeros(len(paths), np.int8),
    )
    while stack:
        level, queries, nodes, n_deltas = stack.pop()
        if level == LEVELS:
            yield queries, nodes
            continue
        counts = paths[queries] >> COUNT_BITS * (LEVELS - 1 - level) & MAX_COUNT
        adjusted = counts + _BRANCH_OFFSETS[n_deltas]
        variants = np.flatnonzero(
            (adjusted != counts) & (adjusted >= 0) & (adjusted <= MAX_COUNT)
        )
        queries = np.append(queries, queries[variants])
        n_deltas = np.append(n_deltas, n_deltas[variants] + 1)
        children = descend(
            level,
            queries,
            np.append(nodes, nodes[variants]),
            np.append(counts, adjusted[variants]),
        )
        active = np.flatnonzero(children >= 0)
        push(level + 1, queries[active], children[active], n_deltas[active])


def route_to_partitions(
    paths: np.ndarray, half_hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each word with every partition its search visits. Each sorted key in `bounds` starts a new partition."""
    n_partitions = len(bounds) + 1
    routes = [np.zeros(0, np.int64)]

    def descend(
        level: int, queries: np.ndarray, prefixes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        prefixes = prefixes << COUNT_BITS | counts
        bits_below = COUNT_BITS * (LEVELS - 1 - level) + HALF_BITS
        first = np.searchsorted(bounds, prefixes << bits_below, "right")
        in_one_partition = first == np.searchsorted(
            bounds, prefixes << bits_below | (1 << bits_below) - 1, "right"
        )
        routes.append(
            queries[in_one_partition] * n_partitions + first[in_one_partition]
        )
        return np.where(in_one_partition, -1, prefixes)

    for queries, leaves in search(paths, descend):
        partitions = np.searchsorted(
            bounds, places(leaves, half_hashes[queries]), "right"
        )
        routes.append((queries[:, None] * n_partitions + partitions).ravel())
    sorted_routes = np.sort(np.concatenate(routes))
    return np.divmod(sorted_routes[run_start_mask(sorted_routes)], n_partitions)


class FrequencyTrie:
    """A character frequency trie over a set of words, or one partition of that trie.

    Args:
        is_indexed: for each word, whether this partition indexes it by its first half and by its last half.
    """

    def __init__(self, words: CodePointWords, is_indexed: np.ndarray):
        self._words = words
        word_indices, half = np.nonzero(is_indexed)
        index_keys = places(words.paths, words.halves)[word_indices, half]
        order = np.argsort(index_keys)
        self._filed = word_indices[order]
        self._places = index_keys[order]

        prefixes = self._places >> HALF_BITS
        self._leaves = prefixes = prefixes[run_start_mask(prefixes)]
        self._children = []
        for _ in range(LEVELS):
            is_first_child = run_start_mask(prefixes >> COUNT_BITS)
            children = np.full(max(is_first_child.sum(), 1) << COUNT_BITS, -1, np.int32)
            children[
                np.cumsum(is_first_child) - 1 << COUNT_BITS | prefixes & MAX_COUNT
            ] = np.arange(len(prefixes))
            self._children.insert(0, children)
            prefixes = prefixes[is_first_child] >> COUNT_BITS

    def near_pairs(
        self, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs at edit distance 1 found by querying the given words.

        If every word queries every partition, each pair is yielded once in each direction.
        """
        words = self._words

        def descend(
            level: int, _: np.ndarray, nodes: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            return self._children[level][nodes << COUNT_BITS | counts]

        for queries, leaves in search(words.paths[word_indices], descend):
            lookup_keys = places(
                self._leaves[leaves], words.halves[word_indices[queries]]
            ).ravel()
            starts = np.searchsorted(self._places, lookup_keys)
            hits = np.flatnonzero(self._places.take(starts, mode="clip") == lookup_keys)
            sizes = (
                np.searchsorted(self._places, lookup_keys[hits], "right") - starts[hits]
            )
            for chunk in np.array_split(
                np.arange(len(hits)), sizes.sum() // BRANCHES_PER_STEP + 1
            ):
                branch, half = np.divmod(
                    np.repeat(hits[chunk], sizes[chunk]), words.halves.shape[1]
                )
                candidates = self._filed[
                    concat_ranges(starts[hits[chunk]], sizes[chunk])
                ]
                left, right = self._verified(
                    word_indices[queries[branch]], candidates, half
                )
                is_one_way = words.paths[left] != words.paths[right]
                yield np.append(left, right[is_one_way]), np.append(
                    right, left[is_one_way]
                )

    def _verified(
        self, left: np.ndarray, right: np.ndarray, half: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate pairs to edit distance 1. A pair matching on both halves is kept only for the first."""
        words = self._words
        left_length = words.lengths[left]
        right_length = words.lengths[right]
        shorter = np.minimum(left_length, right_length)
        longer = np.maximum(left_length, right_length)
        prefix_length = words.agreement(left, right)
        suffix_length = words.agreement(left, right, from_end=True)
        is_match = (
            (longer - shorter <= 1)
            & (prefix_length < longer)
            & (prefix_length + suffix_length >= longer - 1)
        )
        keep = is_match & (
            half
            == 2 * (left_length // 2 != right_length // 2)
            + (prefix_length < right_length // 2)
        )
        return left[keep], right[keep]
