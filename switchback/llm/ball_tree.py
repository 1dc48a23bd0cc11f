"""Ball tree for maximum inner product search over a single shard of vectors (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
_BATCH_QUERIES = 256
# Well above a bound's floating-point error, so rounding never prunes a node that contains a top-k result.
_BOUND_TOLERANCE = 1e-9


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[Ball, ...]


class TopKResults(NamedTuple):
    """Running top-k results for each query, sorted best first. A candidate must outrank the k-th result."""

    scores: np.ndarray
    ids: np.ndarray


def outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    """Return whether each result ranks above the other, by descending score with ties broken by ascending id."""
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


class BallTree:
    """Ball tree that prunes nodes using the score upper bound `dot(query, centre) + norm(query) * radius`.

    Scores are exact for integer vectors.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.root = self._build(np.arange(len(ids)), leaf_rows)

    def improve(
        self,
        top_k: TopKResults,
        queries: np.ndarray,
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update `top_k` in place with this tree's vectors, excluding self-matches if `query_ids` is given.

        Queries with similar directions are batched for traversal. Returns the number of scores computed.
        """
        order = self._by_home_leaf(
            self.root, queries.astype(np.float64), np.arange(len(queries))
        )
        batches = (
            order[start : start + _BATCH_QUERIES]
            for start in range(0, len(order), _BATCH_QUERIES)
        )
        return sum(self._walk(top_k, queries, query_ids, batch) for batch in batches)

    def _build(self, rows: np.ndarray, leaf_rows: int) -> Ball:
        """Build a subtree by median split along the axis between two distant vectors. Duplicates also split evenly."""
        points = self.points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return Ball(centre, radius, rows, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(rows[np.argsort(points @ (pivot_a - pivot_b))], 2)
        return Ball(
            centre, radius, rows, tuple(self._build(half, leaf_rows) for half in halves)
        )

    def _by_home_leaf(
        self, node: Ball, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        if not node.children or len(query_indices) < 2:
            return query_indices
        left, right = node.children
        left_mask = queries[query_indices] @ (left.centre - right.centre) > 0
        branches = (left, query_indices[left_mask]), (right, query_indices[~left_mask])
        return np.concatenate(
            [self._by_home_leaf(child, queries, indices) for child, indices in branches]
        )

    def _walk(
        self,
        top_k: TopKResults,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        batch: np.ndarray,
    ) -> int:
        """Traverse nodes best-first by upper bound, skipping queries whose top-k the node cannot improve."""
        n_scores, tiebreaker = 0, count()
        heap = [(0.0, next(tiebreaker), self.root, batch, np.full(len(batch), np.inf))]
        while heap:
            _, _, node, active, upper_bounds = heapq.heappop(heap)
            active = active[upper_bounds >= top_k.scores[active, -1]]
            if not len(active):
                continue
            if not node.children:
                self._score_leaf(top_k, queries, query_ids, active, node.rows)
                n_scores += len(active) * len(node.rows)
                continue
            points = queries[active].astype(np.float64)
            norms = np.linalg.norm(points, axis=1)
            for child in node.children:
                upper_bounds = points @ child.centre + norms * child.radius
                heapq.heappush(
                    heap,
                    (
                        -upper_bounds.mean(),
                        next(tiebreaker),
                        child,
                        active,
                        upper_bounds,
                    ),
                )
        return n_scores

    def _score_leaf(
        self,
        top_k: TopKResults,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        active: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        scores, ids = self._inner_products(queries[active], rows), self.ids[rows]
        kth_score = top_k.scores[active, -1:]
        kth_id = top_k.ids[active, -1:]
        is_candidate = outranks(scores, ids, kth_score, kth_id)
        if query_ids is not None:
            is_candidate &= ids != query_ids[active, None]
        has_candidates = is_candidate.any(axis=1)
        to_update = active[has_candidates]
        is_candidate = is_candidate[has_candidates]
        scores = np.hstack(
            [
                top_k.scores[to_update],
                np.where(
                    is_candidate, scores[has_candidates], kth_score[has_candidates]
                ),
            ]
        )
        ids = np.hstack(
            [top_k.ids[to_update], np.where(is_candidate, ids, kth_id[has_candidates])]
        )
        order = np.lexsort((ids, -scores))[:, : top_k.ids.shape[1]]
        top_k.scores[to_update], top_k.ids[to_update] = (
            np.take_along_axis(values, order, 1) for values in (scores, ids)
        )

    def _inner_products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute deterministic inner products. BLAS is used only when summation order cannot affect the result."""
        if queries.dtype.kind == "i":
            points = queries.astype(np.float64)
            score_bound = (
                np.linalg.norm(points, axis=1).max()
                * np.linalg.norm(self.points[rows], axis=1).max()
            )
            if score_bound < 2**52:
                return (points @ self.points[rows].T).astype(np.int64)
            if score_bound >= 2**63:
                raise OverflowError(
                    "Inner products of these integer vectors may not fit in 64 bits"
                )
        return np.einsum("ij,kj->ik", queries, self.vectors[rows])
