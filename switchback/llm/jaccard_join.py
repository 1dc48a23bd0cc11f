"""Self-join a corpus on the Jaccard similarity of word n-grams (shingles), using MinHash LSH.

1. Documents with identical shingle sets are collapsed into one.
2. Sets are bucketed by band hash. Buckets with the same minimum member form one neighbourhood, so each set is
   shuffled to a few neighbourhoods rather than to one bucket per band.
3. In a large neighbourhood, each set is first compared with a medoid. Jaccard distance obeys the triangle
   inequality, so all sets within half the maximum distance of the medoid match each other. They form a core,
   whose pairs are counted without being compared.
4. Each neighbourhood is split into size-bounded blocks. A task takes a tile (a pair of blocks) and verifies its
   candidate pairs on the full shingle sets. A pair is assigned to its first matching band, so it is counted once.
5. Tasks return a link (matching pair) count per set and just enough edges to preserve connectivity; the full list
   of pairs is never materialized. The connected components are the near-duplicate clusters.

Large groups of exact or very close duplicates therefore take linear time. Sets outside the core must still be
compared with the whole neighbourhood, using matrix products distributed over as many tasks as needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays, jaccard_tiles
from switchback.llm.columns import ROW_KEY, flat_map_texts, row_key, unique_column_name
from switchback.llm.minhash import LshBanding, ShingleSets
from switchback.operators.components import connected_components, with_component
from switchback.scratch import materialize

# Sets with more shingles than this are weighted as multiple sets when splitting a neighbourhood into blocks.
_SHINGLES_PER_SET = 1024
_ROUNDING = 1e-12
_SKETCH = "doc_id BIGINT, key_a BIGINT, key_b BIGINT, digest BINARY, n_shingles BIGINT, bands ARRAY<BIGINT>"


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and LSH tuning parameters for the Jaccard join.

    Attributes:
        n: Number of words per shingle. Words are split on ASCII whitespace, with A-Z lowercased.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        recall: Probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
        max_hashes: Maximum number of MinHash values across all bands.
        block_sets: Number of sets per block. Each task holds two blocks.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_sets: int = 512


DEFAULT_SETTINGS = JoinSettings()


def jaccard_join(
    docs: DataFrame,
    settings: JoinSettings = DEFAULT_SETTINGS,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each row of `docs`. Ids must be integers.

    There are no false positive links. A class is a connected cluster of rows, identified by its minimum id.

    A text with fewer than n words is a single shingle. Null or blank text has no links and forms a singleton
    cluster. Duplicate rows are linked to each other. Null ids are passed through, and `class_id` is null only
    if every id in the cluster is null.
    """
    clusters = _cluster_documents(
        docs, settings, (1 + settings.threshold) / 2 + _ROUNDING, doc_id, text
    )
    return clusters.selectExpr(
        "doc_id", "keeper.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = DEFAULT_SETTINGS,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each `jaccard_join` cluster.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    # Link counts are not needed here, so a core can include every set that matches its medoid.
    clusters = _cluster_documents(docs, settings, settings.threshold, doc_id, text)
    duplicate_keys = (
        clusters.filter("key_a <> keeper.key_a OR key_b <> keeper.key_b")
        .select(*ROW_KEY)
        .distinct()
    )
    join_keys = {
        unique_column_name(docs, name): value
        for name, value in row_key(doc_id, text).items()
    }
    # Deduplication and the join share one shuffle, and duplicates within a partition are dropped map-side.
    deduplicated = docs.withColumns(join_keys).dropDuplicates(list(join_keys))
    return deduplicated.join(
        materialize(duplicate_keys, "near-duplicates").toDF(*join_keys),
        list(join_keys),
        "left_anti",
    ).drop(*join_keys)


def _cluster_documents(
    docs: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each row's id, key, `n_links`, `class_size` and `keeper` (the id and key of its cluster's canonical row)."""
    texts = docs.select(
        *alias_columns(
            doc_id=F.col(doc_id).cast("long"), **row_key(doc_id, text), text=F.col(text)
        )
    )
    banding = LshBanding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )
    sketch_fn = partial(_compute_minhash_sketches, n=settings.n, banding=banding)
    sketches = materialize(
        flat_map_texts(
            texts, sketch_fn, _SKETCH, "text", *map(F.col, ["doc_id", *ROW_KEY])
        ),
        "sketches",
    )
    sketches = sketches.selectExpr(
        "*", "struct(doc_id IS NULL AS unnamed, doc_id, key_a, key_b) AS own"
    )
    weight_sql = f"ceil(max(n_shingles) / {_SHINGLES_PER_SET})"
    agg_exprs = alias_columns(
        copies="count(*)", least="min(own)", weight=weight_sql, bands="first(bands)"
    )
    sets = materialize(
        sketches.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs), "sets"
    )

    edges = _find_similarity_edges(texts, sets, settings, core_similarity)
    link_counts = edges.groupBy("digest").agg(*alias_columns(n_links="sum(n_links)"))
    linked_sets = (
        sets.select("digest", "copies", "least")
        .join(link_counts, "digest", "left")
        .filter("copies > 1 OR n_links > 0")
    )
    linked_sets = materialize(
        with_component(
            linked_sets, "digest", connected_components(edges.drop("n_links"))
        ),
        "linked-sets",
    )
    clusters = linked_sets.groupBy("component").agg(
        *alias_columns(keeper="min(least)", class_size="sum(copies)")
    )
    set_clusters = materialize(
        linked_sets.join(materialize(clusters, "classes"), "component"),
        "classes-of-sets",
    )
    return sketches.join(set_clusters, "digest", "left").selectExpr(
        "doc_id",
        *ROW_KEY,
        "coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(keeper, own) AS keeper",
    )


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    """Return (`digest`, `root`) edges, each with `n_links`, a partial count of the set's links to rows of other sets."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return jaccard_tiles.verify_candidate_pairs(
            tile, settings.n, settings.threshold
        )

    memberships = _assign_neighbourhoods(sets)
    candidate_sets = sets.join(memberships, "digest", "left_semi").select(
        "digest", "copies", "bands", "least.*"
    )
    candidates = (
        texts.select(*ROW_KEY, "text")
        .dropDuplicates(ROW_KEY)
        .join(candidate_sets, ROW_KEY)
    )
    candidates = materialize(
        candidates.selectExpr("digest", "copies", "bands", "BINARY(text) AS text"),
        "candidates",
    )
    cores = _assign_cores(candidates, memberships, settings, core_similarity)
    tiles = _tiles(candidates, memberships, cores, settings.block_sets).groupBy(
        "leader", "low_block", "high_block"
    )
    verified_edges = tiles.applyInArrow(
        verify_tile, "digest BINARY, root BINARY, n_links BIGINT"
    )
    return materialize(verified_edges.union(cores), "links")


def _assign_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return one row per set and neighbourhood (`leader`), with `owned` listing the bands that map the set to it."""
    entries = sets.selectExpr("digest", "weight", "posexplode(bands) AS (band, bucket)")
    buckets = entries.groupBy("bucket").agg(
        *alias_columns(leader="min(xxhash64(digest))", size="count(*)")
    )
    collisions = entries.join(
        materialize(buckets.filter("size > 1").drop("size"), "shared-buckets"), "bucket"
    )
    return materialize(
        collisions.groupBy("digest", "weight", "leader").agg(
            *alias_columns(owned="collect_list(band)")
        ),
        "members",
    )


def _assign_cores(
    candidates: DataFrame,
    memberships: DataFrame,
    settings: JoinSettings,
    min_similarity: float,
) -> DataFrame:
    """Return `digest`, `core` and the within-core `n_links`. A set can only join the core of its largest neighbourhood."""

    def select_medoid(block: pa.Table) -> pa.Table:
        return jaccard_tiles.find_medoid(block, settings.n)

    def select_core_members(medoid: pa.Table, block: pa.Table) -> pa.Table:
        return jaccard_tiles.find_core_members(
            medoid, block, settings.n, min_similarity
        )

    n_blocks_sql = _block_count_sql("sum(weight)", "count(*)", settings.block_sets)
    large_groups = (
        memberships.groupBy("leader")
        .agg(*alias_columns(n="count(*)", n_blocks=n_blocks_sql))
        .filter("n_blocks > 1")
    )
    large_groups = materialize(large_groups, "crowds")
    if large_groups.isEmpty():
        return candidates.limit(0).selectExpr(
            "digest", "digest AS core", "0L AS n_links"
        )
    assignments = (
        memberships.join(large_groups, "leader")
        .groupBy("digest")
        .agg(*alias_columns(home="max(struct(n, leader, n_blocks))"))
    )
    members = candidates.join(materialize(assignments, "homes"), "digest").selectExpr(
        "digest", "text", "home.*", "pmod(xxhash64(digest), home.n_blocks) AS block"
    )
    medoids = (
        members.filter("block = 0")
        .groupBy("leader")
        .applyInArrow(select_medoid, members.schema)
    )
    medoids = medoids.withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    cores = medoids.groupBy("leader", "block").cogroup(
        members.groupBy("leader", "block")
    )
    cores = cores.applyInArrow(select_core_members, "digest BINARY, core BINARY")
    cores = materialize(
        cores.join(candidates.select("digest", "copies"), "digest"), "cores"
    )
    core_sizes = materialize(
        cores.groupBy("core").agg(*alias_columns(n_rows="sum(copies)")), "core-sizes"
    )
    link_counts = cores.join(core_sizes, "core").selectExpr(
        "digest", "core", "n_rows - copies AS n_links"
    )
    return materialize(link_counts, "core-links")


def _tiles(
    candidates: DataFrame, memberships: DataFrame, cores: DataFrame, block_sets: int
) -> DataFrame:
    """Replicate each candidate to every tile (pair of blocks) in which it must be compared.

    A neighbourhood's largest core gets dedicated blocks, which are numbered last and paired only with outer blocks.
    """
    members = memberships.join(cores.select("digest", "core"), "digest", "left")
    largest_core_sql = "max(IF(core IS NULL, NULL, struct(weight, n, core)))"
    block_layouts = (
        members.groupBy("leader", "core")
        .agg(*alias_columns(weight="sum(weight)", n="count(*)"))
        .groupBy("leader")
        .agg(*alias_columns(weight="sum(weight)", n="sum(n)", main=largest_core_sql))
        .selectExpr(
            "leader",
            "main.core AS inner_core",
            f"{_block_count_sql('nvl(main.weight, 0)', 'main.n', block_sets)} AS n_inner",
            f"{_block_count_sql('weight - nvl(main.weight, 0)', 'n - nvl(main.n, 0)', block_sets)} AS n_outer",
        )
    )
    hash_sql = "xxhash64(digest, leader)"
    block_assignments = (
        members.join(materialize(block_layouts, "neighbourhoods"), "leader")
        .filter("n_outer > 0")
        .selectExpr(
            "*",
            f"IF(core = inner_core, n_outer + pmod({hash_sql}, n_inner), pmod({hash_sql}, n_outer)) AS block",
            "IF(core = inner_core, n_outer, n_outer + n_inner) AS n_met",
        )
        .groupBy("digest", "core")
        .agg(*alias_columns(places="collect_list(struct(leader, owned, block, n_met))"))
    )
    return (
        candidates.join(block_assignments, "digest")
        .selectExpr("* EXCEPT (places)", "inline(places)")
        .selectExpr("*", "explode(sequence(0, n_met - 1)) AS other_block")
        .selectExpr(
            "*",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
        )
        .drop("n_met", "other_block")
    )


def _block_count_sql(weight: str, n_sets: str, block_sets: int) -> str:
    return f"least(ceil(({weight}) / {block_sets}), {n_sets})"


def _compute_minhash_sketches(
    texts: pa.Array, *row: pa.Array, n: int, banding: LshBanding
) -> tuple:
    sets = ShingleSets.of(texts, n)
    bands = arrays.to_list_array(
        sets.bands(banding).view(np.int64).ravel(),
        banding.n_bands * np.arange(len(texts) + 1),
    )
    return *row, sets.digests(), sets.sizes(), bands
