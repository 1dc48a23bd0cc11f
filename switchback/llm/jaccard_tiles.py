"""Executor-side functions for the Jaccard join, each operating on a bounded number of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from switchback.llm import arrays
from switchback.llm.minhash import ShingleSets


def find_medoid(block: pa.Table, n: int) -> pa.Table:
    """Return the row with the highest total Jaccard similarity to the other rows."""
    sets = ShingleSets.of(block["text"].combine_chunks(), n)
    overlaps = np.triu(sets.overlaps(), 1)
    sizes = sets.sizes()
    similarities = _jaccard(overlaps + overlaps.T, sizes[:, None], sizes)
    return block.take([similarities.sum(axis=1).argmax()])


def find_core_members(
    medoid: pa.Table, block: pa.Table, n: int, min_similarity: float
) -> pa.Table:
    """Return the `digest` of each row with at least `min_similarity` to the medoid (if any), whose digest is `core`."""
    member_idx = np.zeros(0, np.int64)
    if medoid.num_rows:
        sets, medoid_set = (
            ShingleSets.of(table["text"].combine_chunks(), n)
            for table in (block, medoid)
        )
        overlaps = arrays.row_sums(
            np.isin(sets.values, medoid_set.values), sets.bounds, np.int64
        )
        member_idx = np.flatnonzero(
            _jaccard(overlaps, sets.sizes(), len(medoid_set.values)) >= min_similarity
        )
    return pa.table(
        {
            "digest": block["digest"].take(member_idx),
            "core": medoid["digest"].take(np.zeros_like(member_idx)),
        }
    )


def verify_candidate_pairs(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs. Return each matched set's local component root and number of linked rows."""
    left, right = _find_candidate_pairs(tile)
    if len(left):
        sets = ShingleSets.of(tile["text"].combine_chunks(), n)
        is_match = (
            _jaccard(
                sets.overlaps()[left, right], sets.sizes()[left], sets.sizes()[right]
            )
            >= threshold
        )
        left, right = left[is_match], right[is_match]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.zeros(tile.num_rows, np.int64)
    np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
    root = np.arange(tile.num_rows)
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        while (root != root[root]).any():
            root = root[root]
    linked_idx = np.flatnonzero(n_links)
    digests = tile["digest"]
    return pa.table(
        {
            "digest": digests.take(linked_idx),
            "root": digests.take(root[linked_idx]),
            "n_links": n_links[linked_idx],
        }
    )


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs (left < right) assigned exclusively to this tile for verification."""
    bands = (
        arrays.from_list_array(tile["bands"])[0].to_numpy().reshape(tile.num_rows, -1)
    )
    owned_bands, bounds = arrays.from_list_array(tile["owned"])
    is_owned = np.zeros(bands.shape, bool)
    is_owned[arrays.owners(bounds), owned_bands.to_numpy()] = True
    band_matches = bands[:, None] == bands
    is_candidate = np.triu(
        band_matches.any(axis=2)
        & np.take_along_axis(is_owned, band_matches.argmax(axis=2), axis=1),
        1,
    )
    core_ids = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_candidate &= (core_ids[:, None] != core_ids) | (core_ids < 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        block_ids = tile["block"].to_numpy()
        is_candidate &= block_ids[:, None] != block_ids
    return is_candidate.nonzero()


def _jaccard(
    intersection_size: np.ndarray, left_size: np.ndarray, right_size: np.ndarray | int
) -> np.ndarray:
    return intersection_size / (left_size + right_size - intersection_size)
