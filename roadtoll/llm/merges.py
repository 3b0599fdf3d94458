"""Apply byte-pair encoding (BPE) merges, always merging the leftmost occurrence of the lowest-ranked pair first."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from roadtoll.llm.arrays import lengths_to_offsets, owners, run_offsets, run_start_mask

# Pieces up to this length are merged as a batch, one merge per piece per pass. Longer ones would need too many passes.
MAX_BATCHED_LENGTH = 64


class MergeTable:
    """BPE merge rules. The rule of rank `r` merges the token ids `lefts[r]` and `rights[r]` into `merged_ids[r]`."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray, merged_ids: np.ndarray):
        self._pairs = pd.Index(lefts << 32 | rights)
        self._results = merged_ids

    def apply(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece in `ids`, and return the piece index and id of each resulting token.

        The tokens of each piece are contiguous and in order.
        """
        pieces = owners(lengths)
        offsets = lengths_to_offsets(lengths)
        results = []
        for piece in np.flatnonzero(lengths > MAX_BATCHED_LENGTH):
            merged = self._apply_to_one(
                ids[offsets[piece] : offsets[piece + 1]].tolist()
            )
            results.append((np.full(len(merged), piece), merged))
        is_short = lengths[pieces] <= MAX_BATCHED_LENGTH
        results += self._apply_side_by_side(ids[is_short], pieces[is_short])
        return tuple(map(np.concatenate, zip((pieces[:0], ids[:0]), *results)))

    def _apply_side_by_side(self, ids: np.ndarray, pieces: np.ndarray) -> list[tuple]:
        results, no_merge = [], len(self._results)
        ranks = self._ranks_at(np.arange(len(ids)), ids, pieces)
        while len(ids):
            offsets = run_offsets(run_start_mask(pieces))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge
            results.append((pieces[~is_active], ids[~is_active]))
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            positions = positions[run_start_mask(pieces[positions])]
            ids[positions], ranks[positions], is_active[positions + 1] = (
                self._results[ranks[positions]],
                -1,
                False,
            )
            active_positions = np.flatnonzero(is_active)
            ids = ids[active_positions]
            pieces = pieces[active_positions]
            ranks = ranks[active_positions]
            changed = np.flatnonzero(ranks < 0)
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            ranks[changed] = self._ranks_at(changed, ids, pieces)
        return results

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pairs.get_indexer(ids[positions] << 32 | ids[next_positions])
        is_pair = (
            (ranks >= 0)
            & (next_positions > positions)
            & (pieces[next_positions] == pieces[positions])
        )
        return np.where(is_pair, ranks, len(self._results))

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _apply_to_one(self, ids: list[int]) -> list[int]:
        """Merge one piece using a linked list and a heap of candidates. -1 marks both ends and removed nodes."""
        ids = [-1, *ids, -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def rank_at(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(ids) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._results[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates(prev_pos[pos], pos)
        return [token for token in ids if token >= 0]
