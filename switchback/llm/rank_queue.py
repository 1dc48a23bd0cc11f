"""A priority queue for small integer ranks, with operation costs independent of the queue size."""

from __future__ import annotations

import numpy as np

from switchback.llm import arrays


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a hierarchical bitmap of 64-bit words.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero child word at higher levels.
    Three find-first-set operations are therefore enough to find the minimum of 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * ((n_ranks + 63) // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with the "no rank" sentinel `n_ranks`."""
        valid_idx = np.flatnonzero(ranks < self._n_ranks)
        if not len(valid_idx):
            return
        order = valid_idx[ranks[valid_idx].argsort()]
        ranks, positions = ranks[order], positions[order]
        bounds = arrays.run_bounds(ranks).tolist()
        for rank, start, stop in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit
