"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from switchback.functions.sql import alias_columns
from switchback.operators.ordering import get_max_task_rows
from switchback.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by a representative node.

    Each iteration hash-partitions the edges into buckets of bounded size, finds the components within each
    bucket, and merges every node into its lowest-hash candidate root across buckets. Node hashes are
    reseeded each iteration, so even a path graph shrinks by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, 2020). Partitioning by edge avoids skew from high-degree nodes. Nodes with
    only self-loops are omitted.
    """
    node_type = edges.schema[0].dataType.simpleString()
    edges_per_bucket = get_max_task_rows(edges.sparkSession)
    edges = edges.toDF("a", "b")
    root_mappings: list[DataFrame] = []
    while True:
        undirected_edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(undirected_edges.distinct(), "edges")
        n_buckets = max(math.ceil(edges.count() / edges_per_bucket), 1)
        seed = len(root_mappings)
        candidate_roots = (
            edges.selectExpr(
                "*",
                f"xxhash64({seed}, a) AS lot_a",
                f"xxhash64({seed}, b) AS lot_b",
                f"pmod(xxhash64(a, b), {n_buckets}) AS share",
            )
            .groupBy("share")
            .applyInPandas(
                _find_local_roots, f"node {node_type}, leader {node_type}, lot BIGINT"
            )
        )
        root_mapping = materialize(
            candidate_roots.groupBy("node").agg(
                *alias_columns(component="min_by(leader, lot)")
            ),
            "merges",
        )
        root_mappings.append(root_mapping)
        if n_buckets == 1:
            break
        edges = edges.join(root_mapping.toDF("a", "new_a"), "a").join(
            root_mapping.toDF("b", "new_b"), "b"
        )
        edges = edges.selectExpr("new_a AS a", "new_b AS b")

    components = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        resolved = with_component(
            root_mapping.toDF("member", "leader"), "leader", components
        )
        components = materialize(
            resolved.selectExpr("member AS node", "component"), "components"
        )
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, "_component"), node_col, "left")
    return joined.selectExpr(
        *df.columns, f"coalesce(_component, {node_col}) AS component"
    )


def _find_local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the node with the lowest hash (`lot`) in its component, using only the given edges."""
    endpoints = pd.DataFrame(
        {
            "node": pd.concat([edges.a, edges.b]),
            "lot": pd.concat([edges.lot_a, edges.lot_b]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("lot", ignore_index=True)
    a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes.assign(
        leader=nodes.node.to_numpy()[parent], lot=nodes.lot.to_numpy()[parent]
    )
