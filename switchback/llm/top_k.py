"""Exact maximum inner product search for query sets of any size.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard's
ball tree for one block. Shards are searched in rounds, each several times larger than the last, and each query's
current kth score is its pruning threshold for the next round. Most shards therefore start with a near-final
threshold and return few rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from switchback.functions.sql import alias_columns
from switchback.llm import arrays
from switchback.llm.ball_tree import BallTree, TopKResults, outranks
from switchback.scratch import materialize

# Number of vector components per shard or block: 16,384 vectors of 64 dimensions.
SHARD_COMPONENTS = 1 << 20
_ROUND_GROWTH_FACTOR = 8
_QUERY_KEY = ["query_id", "variant"]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    shard_components: int = SHARD_COMPONENTS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top k vectors, or all if fewer.

    Both inputs have an integer `vec_id` column and an array `vector` column. The score is the inner product: a
    BIGINT if both arrays hold integers, otherwise a DOUBLE. Ties are broken by the smaller ID. With
    `exclude_own_id`, vectors with the same ID as the query are excluded.

    Rows with a null ID, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Duplicate vector rows are separate candidates; query rows are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    score_type = "BIGINT" if is_integral else "DOUBLE"
    # Materialize the nondeterministic partition hash so that retried tasks see the same shards.
    partition_hash = "xxhash64(monotonically_increasing_id()) AS lot"
    vectors = materialize(
        _filter_valid_vectors(vectors, vec_id, vector).selectExpr(
            "id AS vec_id", "vector", partition_hash
        ),
        "vectors",
    )
    queries = _filter_valid_vectors(queries, vec_id, vector).distinct()
    queries = materialize(
        queries.selectExpr(
            "id AS query_id", "xxhash64(vector) AS variant", "vector", partition_hash
        ),
        "queries",
    )

    shapes = [
        df.selectExpr("count(*)", "max(size(vector))").first()
        for df in (vectors, queries)
    ]
    n_dimensions = max(size or 1 for _, size in shapes)
    n_shards, n_blocks = (
        max(math.ceil(n_rows * n_dimensions / shard_components), 1)
        for n_rows, _ in shapes
    )
    vectors = vectors.selectExpr("vec_id", "vector", f"pmod(lot, {n_shards}) AS shard")
    queries = queries.selectExpr(
        *_QUERY_KEY, "vector", f"pmod(lot, {n_blocks}) AS block"
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, n_dimensions, is_integral, exclude_own_id)

    schema = f"query_id BIGINT, variant BIGINT, vec_id BIGINT, score {score_type}"
    top_k_df = queries.limit(0).selectExpr(
        *_QUERY_KEY, "0L AS vec_id", f"{score_type}(0) AS score", "0 AS rank"
    )
    first_shard = 0
    while first_shard < n_shards:
        last_shard = min(first_shard * _ROUND_GROWTH_FACTOR, n_shards - 1)
        thresholds_df = top_k_df.filter(f"rank = {k}").selectExpr(
            *_QUERY_KEY, "score AS bar_score", "vec_id AS bar_id"
        )
        shards_df = vectors.filter(f"shard BETWEEN {first_shard} AND {last_shard}")
        shards_df = shards_df.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        blocks_df = queries.join(thresholds_df, _QUERY_KEY, "left").selectExpr(
            "*", f"explode(sequence({first_shard}L, {last_shard})) AS shard"
        )
        candidates_df = (
            shards_df.groupBy("shard", "block")
            .cogroup(blocks_df.groupBy("shard", "block"))
            .applyInArrow(search, schema)
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id, variant ORDER BY score DESC, vec_id) AS rank"
        top_k_df = materialize(
            candidates_df.union(top_k_df.drop("rank"))
            .selectExpr("*", rank_expr)
            .filter(f"rank <= {k}"),
            "best",
        )
        first_shard = last_shard + 1
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    selected_df = df.select(
        *alias_columns(id=F.col(vec_id).cast("long"), vector=F.col(vector))
    )
    return selected_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(DOUBLE(x)) < DOUBLE('inf'))"
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    n_dimensions: int,
    is_integral: bool,
    exclude_own_id: bool,
) -> pa.Table:
    """For each query, return up to k vectors from the shard that outrank its threshold."""
    dtype, min_score = (
        (np.int64, -np.iinfo(np.int64).max) if is_integral else (np.float64, -np.inf)
    )
    to_matrix = partial(_to_padded_matrix, n_dimensions=n_dimensions, dtype=dtype)
    threshold_score = block["bar_score"].fill_null(min_score).to_numpy()[:, None]
    threshold_id = block["bar_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[:, None]
    results = TopKResults(
        threshold_score.repeat(k, axis=1), threshold_id.repeat(k, axis=1)
    )
    if shard.num_rows and block.num_rows:
        excluded_ids = block["query_id"].to_numpy() if exclude_own_id else None
        BallTree(shard["vec_id"].to_numpy(), to_matrix(shard["vector"])).improve(
            results, to_matrix(block["vector"]), excluded_ids
        )
    is_candidate = outranks(*results, threshold_score, threshold_id)
    query_keys = block.select(_QUERY_KEY).take(is_candidate.nonzero()[0])
    return pa.table(
        [*query_keys.columns, results.ids[is_candidate], results.scores[is_candidate]],
        [*_QUERY_KEY, "vec_id", "score"],
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dimensions: int, dtype) -> np.ndarray:
    values, bounds = arrays.from_list_array(vectors)
    matrix = np.zeros((len(vectors), n_dimensions), dtype)
    matrix[np.arange(n_dimensions) < np.diff(bounds)[:, None]] = values.to_numpy()
    return matrix
