"""Tests for ball tree top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from switchback.llm.ball_tree import BallTree, TopKResults
from switchback.llm.top_k import top_k
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows, element_type=pa.int64()):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(vectors, queries, k: int) -> list[dict]:
    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), i)
                for i, vector in vectors
                if i != query_id
            )[:k],
            1,
        )
    ]


def search(
    tree: BallTree, queries: np.ndarray, k: int, bar=None
) -> tuple[TopKResults, int]:
    scores = (
        np.full((len(queries), k), -(2**62), queries.dtype)
        if bar is None
        else bar.repeat(k, axis=1)
    )
    results = TopKResults(scores, np.full(scores.shape, 2**62))
    return results, tree.improve(results, queries)


def test_sharded_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (600, 4))
    matrix[::3], matrix[7] = [3, 3, -3, 3], 0
    vectors = list(enumerate(matrix.tolist(), start=-20))
    queries = vectors[::7]
    corpus_df = with_conflicting_columns(table(spark, vectors), "score", "shard")
    actual_df = top_k(
        corpus_df, table(spark, queries), 5, exclude_own_id=True, shard_components=200
    )
    assert_same_rows(actual_df, brute_force_top_k(vectors, queries, 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.25]),
        (4, [-1.0, 0.25]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(spark, valid_rows + invalid_rows, pa.float32())
    assert_same_rows(
        top_k(df, df, 10, exclude_own_id=True),
        brute_force_top_k(valid_rows, valid_rows[:4], 10),
    )


def test_allows_self_matches_and_returns_no_rows_for_empty_input(spark):
    single_row_df = table(spark, [(1, [2, 3])])
    empty_df = table(spark, [])
    assert collect_rows(top_k(single_row_df, single_row_df, 3)) == [
        {"query_id": 1, "rank": 1, "vec_id": 1, "score": 13}
    ]
    assert (
        top_k(empty_df, single_row_df, 3).isEmpty()
        and top_k(single_row_df, empty_df, 3).isEmpty()
    )


def test_bounds_prune_clustered_vectors_and_initial_threshold_prunes_more():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(20, size=8000)] + rng.normal(
        scale=0.05, size=(8000, 16)
    )
    tree = BallTree(np.arange(8000), vectors, leaf_rows=32)
    scores = centroids @ vectors.T
    results, n_scores = search(tree, centroids, 5)
    assert (results.ids == np.argsort(-scores)[:, :5]).all()
    assert n_scores < 0.25 * scores.size
    assert (
        search(tree, centroids, 5, bar=(centroids**2).sum(axis=1, keepdims=True))[1]
        < 0.7 * n_scores
    )


def test_integer_scores_stay_exact_beyond_double_precision():
    vectors = np.array([[2**30, i] for i in range(300)])
    results, _ = search(BallTree(np.arange(300), vectors), np.array([[2**30, 1]]), 2)
    assert results.scores.tolist() == [[2**60 + 299, 2**60 + 298]]
    with pytest.raises(OverflowError):
        search(BallTree(np.arange(300), vectors), np.array([[2**40, 1]]), 2)
