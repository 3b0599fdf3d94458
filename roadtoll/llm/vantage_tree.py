"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search."""

from collections.abc import Callable

import numpy as np

from roadtoll.llm.arrays import run_offsets, run_start_mask

LEAF_SIZE = 128
NO_ID = np.iinfo(np.int64).max
# Relative tolerance on the bounds, so that rounding errors can't prune a true neighbour.
_TOLERANCE = 1e-10
_PAIRS_PER_BATCH = 4096


class Neighbours:
    """The `k` nearest points found so far for each query, nearest first. Empty slots have infinite distance."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.ids = np.full((len(queries), k), NO_ID)
        self.distances = np.full((len(queries), k), np.inf)
        self.n_compared = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge candidate `points` into the top k of each query in `rows`.

        A matrix product prefilters the candidates. Exact distances are then computed for those that remain.
        """
        self.n_compared += len(rows) * len(points)
        queries, k = self.queries[rows], self.ids.shape[1]
        norms = _squared_norms(queries)[:, None] + _squared_norms(points)
        is_too_far = (
            norms * (1 - _TOLERANCE) - 2 * queries @ points.T
            > self.distances[rows, -1:] ** 2
        )
        query_idx, point_idx = np.nonzero(
            ~is_too_far & (self.query_ids[rows, None] != ids)
        )
        distances = np.empty(len(point_idx))
        for start in range(0, len(point_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            distances[batch] = _distances(
                queries[query_idx[batch]], points[point_idx[batch]]
            )

        updated_rows = rows[np.unique(query_idx)]
        query_idx = np.concatenate([np.repeat(updated_rows, k), rows[query_idx]])
        candidate_ids = np.concatenate([self.ids[updated_rows].ravel(), ids[point_idx]])
        distances = np.concatenate([self.distances[updated_rows].ravel(), distances])
        order = np.lexsort((candidate_ids, distances, query_idx))
        top_k = order[
            run_offsets(run_start_mask(query_idx[order]))[:-1, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.distances[updated_rows] = (
            candidate_ids[top_k],
            distances[top_k],
        )


class VantageTree:
    """Each node splits at the median distance from its vantage point, the point farthest from the node's centroid."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._leaf = (ids, points) if len(points) <= LEAF_SIZE else None
        if not self._leaf:
            self._vantage = points[
                _distances(points, points.mean(axis=0)).argmax()
            ].copy()
            distances = _distances(points, self._vantage)
            inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
            self._radius = distances[outer[0]]
            self._inner = VantageTree(ids[inner], points[inner])
            self._outer = VantageTree(ids[outer], points[outer])

    def search(self, neighbours: Neighbours, relaxation: float) -> None:
        """Update `neighbours` from each query's own leaf, then from the leaves the triangle inequality can't prune.

        A subtree is pruned if it can't contain a point `relaxation` times closer than the current k-th neighbour.
        """

        def may_improve(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return bounds * relaxation <= neighbours.distances[rows, -1]

        def contains_query(_: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return bounds == 0

        all_rows = np.arange(len(neighbours.queries))
        for should_visit in (contains_query, may_improve):
            for leaf, rows, bounds in self._leaves(
                neighbours.queries, all_rows, np.zeros(len(all_rows)), should_visit
            ):
                neighbours.offer(
                    rows if should_visit is contains_query else rows[bounds > 0], *leaf
                )

    def _leaves(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        bounds: np.ndarray,
        should_visit: Callable,
    ):
        """Yield each visited leaf with the rows and bounds of the queries that reach it.

        `bounds` holds lower bounds on the distance from each query in `rows` to any point in this subtree.
        """
        visit_mask = should_visit(rows, bounds)
        rows = rows[visit_mask]
        bounds = bounds[visit_mask]
        if len(rows) and self._leaf:
            yield self._leaf, rows, bounds
        elif len(rows):
            distances = _distances(queries[rows], self._vantage)
            margin = distances - self._radius
            slack = (distances + self._radius) * _TOLERANCE
            yield from self._inner._leaves(
                queries, rows, np.fmax(bounds, margin - slack), should_visit
            )
            yield from self._outer._leaves(
                queries, rows, np.fmax(bounds, -margin - slack), should_visit
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


def _distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(vectors - others))
