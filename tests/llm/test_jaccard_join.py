"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from switchback.llm import jaccard_join as module
from switchback.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from switchback.llm.minhash import LshBanding, ShingleSets
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_jaccard_join(ids: list, texts: list) -> list[dict]:
    shingle_sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    neighbors = []
    for row, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingle_set
            for other in inverted_index[shingle]
            if other != row
        )
        neighbors.append(
            [
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(shingle_set) + len(shingle_sets[other]) - n)
            ]
        )
    return [
        {
            "doc_id": ids[row],
            "class_id": min(
                (ids[member] for member in members if ids[member] is not None),
                default=None,
            ),
            "class_size": len(members),
            "n_links": len(neighbors[row]),
        }
        for members in brute_force.components(range(len(texts)), neighbors.__getitem__)
        for row in members
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edit_positions = rng.sample(range(len(original)), n_edits)
    return [
        f"edit{rng.randrange(3)}" if pos in edit_positions else word
        for pos, word in enumerate(original)
    ]


@pytest.mark.parametrize("block_sets", [512, 16])
def test_matches_brute_force_on_clusters_chains_duplicates_and_edge_cases(
    spark, block_sets
):
    rng = random.Random(1)
    original, chain_words, threshold_doc, long_doc = (
        words(rng, n) for n in (150, 300, 14, 100_000)
    )
    rows = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)]
    rows += [chain_words[start : start + 100] for start in range(0, 200, 8)]
    rows += [
        threshold_doc,
        threshold_doc[:12],
        threshold_doc[1:12],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:50_000],
        ["A", "b"],
        ["a", "B"],
        ["a"],
    ]
    texts = [" ".join(row) for row in rows] + EDGE_CASE_TEXTS * 2
    ids = [rng.choice([i, i, i, 7, None]) for i in range(len(texts))]
    actual_df = jaccard_join(
        with_conflicting_columns(documents(spark, texts, ids), "class_id"),
        JoinSettings(block_sets=block_sets),
    )
    assert_same_rows(actual_df, brute_force_jaccard_join(ids, texts))


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second = (" ".join(words(random.Random(seed), 60)) for seed in (2, 3))
    texts = [first, f"{first} more", first, second, second, None, ""]
    ids = [5, 3, None, 8, 8, 1, 2]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    actual = collect_rows(deduplicated_df.orderBy("doc_id"))
    assert deduplicated_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        (1, None),
        (2, ""),
        (3, texts[1]),
        (8, second),
    ]
    assert_conflicting_columns_preserved(actual)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def tiles_spy(*args):
        tiles = original_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    original_tiles, tile_counts = module._tiles, []
    monkeypatch.setattr(module, "_tiles", tiles_spy)
    rng = random.Random(6)
    settings = JoinSettings(block_sets=32)
    original = words(rng, 400)
    tight_cluster, loose_cluster = (
        [" ".join(apply_random_edits(rng, original, n_edits)) for _ in range(1000)]
        for n_edits in (2, 4)
    )
    assert set(
        values(jaccard_join(documents(spark, tight_cluster), settings), "n_links")
    ) == {999}
    assert values(
        drop_near_duplicates(documents(spark, [*loose_cluster, "other"]), settings),
        "doc_id",
        "doc_id",
    ) == [0, 1000]
    assert tile_counts == [0, 0]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_chooses_most_selective_banding_for_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, 128)
    assert banding == (24, 5) and LshBanding(23, 5).recall_at(
        0.8
    ) < 0.9999 <= banding.recall_at(0.8)
    with pytest.raises(ValueError, match="cannot give"):
        LshBanding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    rng, banding = random.Random(4), LshBanding(4, 5)
    rows = [words(rng, 49, 10**9) for _ in range(4000)]
    full_bands, prefix_bands = (
        ShingleSets.of(
            to_binary_array(" ".join(row[word_slice]) for row in rows), 5
        ).bands(banding)
        for word_slice in (slice(None), slice(40))
    )
    assert (full_bands == prefix_bands).mean() == pytest.approx(0.8**5, abs=0.015)
    assert (full_bands == prefix_bands).any(axis=1).mean() == pytest.approx(
        banding.recall_at(0.8), abs=0.025
    )


def test_overlaps_are_exact_for_rare_and_common_shingles():
    rng = random.Random(5)
    original = words(rng, 2500)
    texts = [
        " ".join(apply_random_edits(rng, original[rng.randrange(300) :], 10))
        for _ in range(40)
    ]
    expected = [
        [len(a & b) for b in map(shingles, texts)] for a in map(shingles, texts)
    ]
    assert (
        np.triu(ShingleSets.of(to_binary_array(texts), 5).overlaps(), 1)
        == np.triu(expected, 1)
    ).all()
