"""Word shingling, MinHash LSH banding, and exact intersection sizes between shingle sets."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from switchback.llm import arrays
from switchback.llm.words import CASELESS, Words

# Shingles in at least this many sets are counted by matrix multiplication; rarer ones are counted pair by pair.
_MIN_COMMON_COUNT = 16
_COLUMNS_PER_BATCH = 2048


class LshBanding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all `n_rows` MinHash values match in any of `n_bands` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall_at(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at similarity {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, as a ragged array."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> ShingleSets:
        """Build the set of n-word shingles for each text. A text with 1 to n - 1 words yields a single shingle."""
        words = Words(texts, CASELESS)
        padded_bounds = arrays.sizes_to_bounds(
            np.where(words.counts > 0, np.maximum(words.counts, n), 0)
        )
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[arrays.expand_ranges(padded_bounds[:-1], words.counts)[1]] = (
            words.hashes()
        )
        text_idx, starts = arrays.ngram_starts(padded_bounds, n)
        values = arrays.ngram_hashes(padded, n)[starts]
        bounds = arrays.group_bounds(text_idx, len(texts)).tolist()
        for start, stop in zip(bounds, bounds[1:]):
            values[start:stop].sort()
        distinct_idx = arrays.run_bounds(text_idx, values)[:-1]
        return cls(
            values[distinct_idx],
            arrays.group_bounds(text_idx[distinct_idx], len(texts)),
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 16-byte fingerprint of each set."""
        halves = [
            arrays.row_sums(hashes, self.bounds)
            for hashes in (self.values, arrays.hash_integers(self.values))
        ]
        return pa.array(
            np.column_stack(halves).view("V16").ravel().tolist(), pa.binary()
        )

    def bands(self, banding: LshBanding) -> np.ndarray:
        """Hash each band of each set's MinHash signature, seeding by band index so different bands do not collide."""
        non_empty = np.flatnonzero(self.sizes())
        starts = self.bounds[non_empty]
        shingles = self.values.astype(np.uint32)
        multipliers = (
            arrays.hash_integers(np.arange(math.prod(banding)))
            .astype(np.uint32)
            .reshape(banding)
            | 1
        )
        bands = np.zeros((len(self.bounds) - 1, banding.n_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            hashes = arrays.hash_integers(np.full(len(non_empty), band))
            for multiplier in band_multipliers:
                hashes = arrays.hash_pairs(
                    hashes, np.minimum.reduceat(shingles * multiplier, starts)
                )
            bands[non_empty, band] = hashes
        return bands

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only entries (i, j) with i < j are valid."""
        n_sets = len(self.bounds) - 1
        order = np.argsort(self.values, kind="stable")
        set_ids = arrays.owners(self.bounds)[order]
        runs = arrays.run_bounds(self.values[order])
        starts, doc_freqs = runs[:-1], np.diff(runs)

        intersections = np.zeros(n_sets * n_sets, np.int64)
        for n in np.unique(
            doc_freqs[(doc_freqs > 1) & (doc_freqs < _MIN_COMMON_COUNT)]
        ):
            postings = set_ids[starts[doc_freqs == n, None] + np.arange(n)]
            for offset in range(1, n):
                np.add.at(
                    intersections,
                    (postings[:, :-offset] * n_sets + postings[:, offset:]).ravel(),
                    1,
                )
        intersections = intersections.reshape(n_sets, n_sets)

        common = np.flatnonzero(doc_freqs >= _MIN_COMMON_COUNT)
        for batch_start in range(0, len(common), _COLUMNS_PER_BATCH):
            batch = common[batch_start : batch_start + _COLUMNS_PER_BATCH]
            column_idx, positions = arrays.expand_ranges(
                starts[batch], doc_freqs[batch]
            )
            incidence = np.zeros((n_sets, len(batch)), np.float32)
            incidence[set_ids[positions], column_idx] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return intersections
