"""Jaccard similarity joins on shingle sets, using recursive partitioning into Voronoi cells and boundary windows.

Based on Jacox and Samet, "Metric space similarity joins" (2008). Each text is assigned to its nearest pivot. If two
texts with different pivots are within the join radius, the triangle inequality puts each at most two radii farther
from the other's pivot than from its own. Such texts are replicated into the window between the two cells, where only
opposite sides are compared. Each pair of texts is therefore compared in at most one subregion.

Each pivot's cell is subdivided by distance into rings, which are pruned by the same inequality. Distance ties are
broken randomly, so a region shrinks even when no pivot distinguishes its texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadtoll.llm.arrays import (
    list_sums,
    mix64,
    lengths_to_offsets,
    owners,
    pair_hash,
    concat_ranges,
    run_start_mask,
)
from roadtoll.llm.texts import Texts

# A cell compares all pairs of its texts. A window only compares the first side against the second.
IN_CELL, FIRST_SIDE, SECOND_SIDE = range(3)
SAMPLE_SIZE, MAX_PIVOTS, MAX_RINGS = 24, 6, 8
# Maximum number of input matrix entries per multiplication.
MATRIX_CELLS = 1 << 22
# A position packs the pivot index, an outside-radius flag, the quantized distance and a random tiebreaker.
_STEP_BITS, _LOT_BITS = 20, 38
_STEPS = (1 << _STEP_BITS) - 1


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch, where text `i` has the distinct shingle ids `numbers[offsets[i]:offsets[i + 1]]`.

    The ids are collision-free but local to the batch. The `hashes` are comparable across batches.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build `width`-word shingles, ignoring ASCII case. The words of a shorter text form a single shingle."""
        words = Texts.from_arrow(texts).lower().words()
        word_ids, vocabulary = words.numbered()
        word_hashes = np.append(
            np.uint64(0), vocabulary.hashes(vocabulary.offsets[:-1], vocabulary.lengths)
        )
        # Pad with word id 0 to complete the shingle of a short text.
        padded_offsets = lengths_to_offsets(words.counts + width - 1)
        padded_ids = np.zeros(padded_offsets[-1], np.int64)
        padded_ids[concat_ranges(padded_offsets[:-1], words.counts)] = word_ids + 1
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        starts = concat_ranges(padded_offsets[:-1], counts)

        shingle_ids = padded_ids[starts]
        hashes = word_hashes[padded_ids[starts]]
        for next_word_ids in (padded_ids[starts + shift] for shift in range(1, width)):
            shingle_ids = _rank_pairs(shingle_ids, next_word_ids)
            hashes = pair_hash(hashes, word_hashes[next_word_ids])
        keys = _rank_pairs(owners(counts), shingle_ids)
        order = np.argsort(keys)
        distinct = np.flatnonzero(run_start_mask(keys[order]))
        return cls(
            np.searchsorted(distinct, lengths_to_offsets(counts)),
            shingle_ids[order[distinct]],
            hashes[order[distinct]],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes for two lists of text indices.

        Intersections are computed by matrix multiplication over the shingles that occur in both lists.
        """
        sizes = self.sizes
        ids_by_side = [
            self.numbers[concat_ranges(self.offsets[text_idx], sizes[text_idx])]
            for text_idx in (rows, columns)
        ]
        order = np.argsort(np.concatenate(ids_by_side))
        shingles = np.cumsum(run_start_mask(np.concatenate(ids_by_side)[order])) - 1
        set_idx = owners(sizes[np.append(rows, columns)])[order]
        row_counts = np.bincount(shingles, set_idx < len(rows))
        total_counts = np.bincount(shingles)
        is_common = (row_counts > 0) & (row_counts < total_counts)
        set_idx = set_idx[is_common[shingles]]
        shingles = (np.cumsum(is_common) - 1)[shingles[is_common[shingles]]]

        intersection = np.zeros((len(rows), len(columns)), np.int64)
        n_common = is_common.sum()
        width = max(MATRIX_CELLS // (len(rows) + len(columns)), 1)
        for start in range(0, n_common, width):
            block = slice(*np.searchsorted(shingles, [start, start + width]))
            incidence = np.zeros(
                (len(rows) + len(columns), min(width, n_common - start)), np.float32
            )
            incidence[set_idx[block], shingles[block] - start] = 1
            intersection += (incidence[: len(rows)] @ incidence[len(rows) :].T).astype(
                np.int64
            )
        return intersection, sizes[rows, None] + sizes[columns] - intersection

    def signatures(self, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and blocking keys. Texts at least `threshold_pct` percent similar always share a key.

        Shingles are hashed into more buckets than two such sets can differ in, so at least one bucket is identical
        in both (Deng et al., "An efficient partition based method for exact set similarity joins", 2015). The largest
        identical bucket is among the largest of either set. The smaller set determines the bucket count, which is a
        power of two.
        """
        sizes = self.sizes
        min_match_sizes = -(-sizes * threshold_pct // 100)
        n_keys, min_keys = (
            size * (100 - threshold_pct) // threshold_pct + 1
            for size in (sizes, min_match_sizes)
        )
        max_bits, min_bits = (
            np.frexp(count + count // 2 - 1)[1] for count in (n_keys, min_keys)
        )
        n_schemes = np.where(sizes > 0, max_bits - min_bits + 1, 0)
        text_idx = owners(n_schemes)
        n_buckets = 1 << concat_ranges(min_bits, n_schemes)

        hashes = self.hashes[concat_ranges(self.offsets[text_idx], sizes[text_idx])]
        scheme = owners(sizes[text_idx])
        buckets = lengths_to_offsets(n_buckets)[scheme] + (
            hashes.view(np.int64) & n_buckets[scheme] - 1
        )
        scheme = owners(n_buckets)
        rank = concat_ranges(np.zeros_like(n_buckets), n_buckets)
        bucket_sizes = np.bincount(buckets, minlength=len(scheme))
        keys = list_sums(
            mix64(hashes[np.argsort(buckets)]), lengths_to_offsets(bucket_sizes)
        ) + mix64(n_buckets[scheme] + rank, seed=1)
        largest = np.argsort((scheme << 32) - bucket_sizes, kind="stable")[
            rank < n_keys[text_idx[scheme]]
        ]
        return np.searchsorted(
            text_idx[scheme[largest]], np.arange(len(sizes) + 1)
        ), keys[largest].view(np.int64)


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct `(left, right)` pair as a unique integer, preserving lexicographic order."""
    if (int(left.max(initial=0)) + 1) * (int(right.max(initial=0)) + 1) >= 2**63:
        left, right = (
            np.unique(values, return_inverse=True)[1] for values in (left, right)
        )
    return left * (right.max(initial=0) + 1) + right


class VoronoiCells:
    """A partitioning of a region into cells, derived from a sample. The same sample gives the same cells in every task.

    Args:
        tiebreakers: a random number for each of the `sets`.
        threshold_pct: the minimum Jaccard similarity, in percent, to link two texts. The radius is its complement.
        n_rings: the number of equal-sized ranges to split the sample into, in addition to the split by pivot.
    """

    def __init__(
        self,
        sets: ShingleSets,
        tiebreakers: np.ndarray,
        sample: np.ndarray,
        threshold_pct: int,
        n_rings: int,
    ):
        self._sets = sets
        self._lots = tiebreakers & (1 << _LOT_BITS) - 1
        self._percent = threshold_pct
        # Round up, then add one step to allow for distance quantization error.
        self._radius = _STEPS * (100 - threshold_pct) // 100 + 2
        sample = sample[np.argsort(tiebreakers[sample])]
        distances, is_linked = self._measure(sample, sample)

        selected = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (
                len(selected) < MAX_PIVOTS
                and (distances[candidate, selected] > 2 * self._radius).all()
            ):
                selected.append(candidate)
        self._pivots = sample[selected]
        positions = np.sort(
            self._positions(sample, distances[:, selected], is_linked[:, selected])
        )
        pivot_boundaries = np.arange(2 * len(selected) + 1) << _STEP_BITS + _LOT_BITS
        self._borders = np.union1d(
            pivot_boundaries, positions[np.arange(1, n_rings) * len(sample) // n_rings]
        )

    def _measure(
        self, text_idx: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        intersection, union = self._sets.overlaps(text_idx, pivots)
        return (
            _STEPS * (union - intersection) // union,
            100 * intersection >= self._percent * union,
        )

    def _positions(
        self, text_idx: np.ndarray, distances: np.ndarray, is_linked: np.ndarray
    ) -> np.ndarray:
        nearest = np.arange(len(text_idx)), distances.argmin(axis=1)
        zone = 2 * nearest[1] + ~is_linked[nearest]
        return (zone << _STEP_BITS | distances[nearest]) << _LOT_BITS | self._lots[
            text_idx
        ]

    def split(
        self, text_idx: np.ndarray, sides: np.ndarray, all_links: bool
    ) -> tuple[np.ndarray, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]]:
        """Return the links to the pivots, and each subregion's text indices and sides keyed by its pair of cell ids.

        Unless `all_links` is set, two texts linked to the same pivot need no further comparison.
        """
        distances, is_linked = self._measure(text_idx, self._pivots)
        home_cells = (
            np.searchsorted(
                self._borders, self._positions(text_idx, distances, is_linked), "right"
            )
            - 1
        )
        pivot, is_outside_radius = np.divmod(
            self._borders[:-1] >> _STEP_BITS + _LOT_BITS, 2
        )
        inner = self._borders[:-1] >> _LOT_BITS & _STEPS
        outer = self._borders[1:] - 1 >> _LOT_BITS & _STEPS

        pivot_distances = distances[:, pivot]
        is_near = (
            pivot_distances <= distances.min(axis=1, keepdims=True) + 2 * self._radius
        )
        is_near &= (inner - self._radius <= pivot_distances) & (
            pivot_distances <= outer + self._radius
        )
        is_linked &= not all_links
        is_near &= ~is_linked[:, pivot] | (is_outside_radius == 1)

        member, cell = np.nonzero(is_near)
        home_cell, side = home_cells[member], sides[member]
        side = np.select(
            [side != IN_CELL, home_cell < cell, home_cell > cell],
            [side, FIRST_SIDE, SECOND_SIDE],
            IN_CELL,
        )
        region_ids = np.where(
            side == SECOND_SIDE,
            cell * len(pivot) + home_cell,
            home_cell * len(pivot) + cell,
        )
        regions = {
            divmod(region_id, len(pivot)): (
                text_idx[member[region_ids == region_id]],
                side[region_ids == region_id],
            )
            for region_id in np.flatnonzero(np.bincount(region_ids)).tolist()
        }
        linked_rows, linked_pivots = np.nonzero(is_linked)
        return np.stack([text_idx[linked_rows], self._pivots[linked_pivots]]), regions


def join_region(
    sets: ShingleSets,
    tiebreakers: np.ndarray,
    sides: np.ndarray,
    threshold_pct: int,
    all_links: bool,
    leaf_size: int,
) -> Iterator[np.ndarray]:
    """Run the similarity join on a region that fits in memory, yielding batches of links as two rows of text indices.

    If `all_links` is set, every link is yielded exactly once. Otherwise the yielded links form the same connected
    components. The region is split until each subregion has at most `leaf_size` texts, which are compared pairwise.
    """
    rng = np.random.default_rng(0)
    pending = [(np.arange(len(sides)), sides)]
    while pending:
        text_idx, sides = pending.pop()
        n_rings = choose_ring_count(len(text_idx) / leaf_size)
        cells = VoronoiCells(
            sets,
            tiebreakers,
            rng.permutation(text_idx)[:SAMPLE_SIZE],
            threshold_pct,
            n_rings,
        )
        links, regions = cells.split(text_idx, sides, all_links)
        yield links
        for text_idx, sides in regions.values():
            left = text_idx[sides != SECOND_SIDE]
            right = text_idx[sides != FIRST_SIDE]
            if len(text_idx) < 2 or not len(left) or not len(right):
                continue
            if len(text_idx) > leaf_size:
                pending.append((text_idx, sides))
                continue
            intersection, union = sets.overlaps(left, right)
            is_linked = 100 * intersection >= threshold_pct * union
            left_idx, right_idx = np.nonzero(
                np.triu(is_linked, 1) if sides[0] == IN_CELL else is_linked
            )
            yield np.stack([left[left_idx], right[right_idx]])


def choose_ring_count(size_ratio: float) -> int:
    """Return the ring count for a region that is `size_ratio` times the size limit. A window spans two rings."""
    return 1 if size_ratio <= 1 else min(int(3 * size_ratio) + 1, MAX_RINGS)
