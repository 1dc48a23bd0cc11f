"""Cluster and match activities by the similarity of their spatial footprints.

A footprint is the set of grid cells that an activity visits, and footprints are compared by Jaccard
similarity. Activities with identical footprints are deduplicated into one *shape*, identified by their
minimum `file_name`.

Two techniques limit the number of comparisons. With cells ranked rarest first, similar shapes must share a
prefix cell (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Recordings of a popular route do share
those cells, so each is first compared only with its neighbours in a sorted list (sorted neighbourhood
blocking). An exact search then covers the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from switchback.functions.sql import alias_columns
from switchback.operators.components import connected_components, with_component
from switchback.operators.copies import find_duplicates, fingerprint
from switchback.operators.coverage import cell_visits
from switchback.operators.joins import add_other_prefix, salted_join
from switchback.operators.ordering import ROW_NUMBER, order_groups
from switchback.scratch import materialize

MIN_FOOTPRINT_CELLS = 5
SAME_ROUTE_PCT = 70
SIMILAR_ROUTE_PCT = 50
MAX_SUGGESTIONS = 5
SUGGESTION_TOLERANCE_PCT = 10

_N_MINHASHES = 8
_LIST_NEIGHBOURS = 3
_SIZE_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class _FootprintIndex:
    """Index of distinct footprints for finding pairs that are at least `min_pct` percent similar.

    Attributes:
        members: `file_name`, `shape`, `n_cells` and `min_hashes` of each activity.
        tiles: The cells of each `shape` as one 64-bit `mask` per `tile` of 8 by 8 cells. A footprint is
            never collected into a single row.
        leads: The prefix cells of each shape. `n_left` counts its cells from that `cell` onward, which is an
            upper bound on its overlap with a shape whose first shared cell is that one.
    """

    members: DataFrame
    tiles: DataFrame
    leads: DataFrame
    min_pct: int

    @classmethod
    def of(cls, points: DataFrame, min_pct: int, min_cells: int) -> _FootprintIndex:
        if not 0 < min_pct <= 100:
            raise ValueError(f"A similarity is a percentage above 0, got {min_pct}")
        visits = materialize(cell_visits(points).drop("n_points"), "visits")
        footprints = visits.groupBy("file_name").agg(
            *alias_columns(
                fingerprint=fingerprint("cell"),
                n_cells="count(*)",
                min_hashes=f"array({', '.join(f'min(hash({seed}, cell))' for seed in range(_N_MINHASHES))})",
            )
        )
        members = find_duplicates(
            footprints.filter(f"n_cells >= {min_cells:d}")
        ).withColumnRenamed("original", "shape")
        cell_frequencies = materialize(
            visits.groupBy("cell").agg(*alias_columns(n_visitors="count(*)")),
            "cell-popularity",
        )
        cells = visits.join(members.filter("file_name = shape"), "file_name").join(
            cell_frequencies, "cell"
        )
        cells = materialize(cells.drop("file_name", "n_copies"), "shape-cells")

        tiles = cells.groupBy(
            "shape",
            *alias_columns(tile="BIGINT(cell_lat >> 3) * 65536 + (cell_lon >> 3)"),
        ).agg(
            *alias_columns(mask="bit_or(1L << ((cell_lat & 7) * 8 + (cell_lon & 7)))")
        )
        prefix_cells = (
            order_groups(cells, ["shape"], ["n_visitors", "cell"])
            .accumulate(rarity_rank=ROW_NUMBER)
            .to_frame()
            .filter("n_visitors > 1")
            .selectExpr(
                "shape",
                "n_cells",
                "cell",
                "n_cells - rarity_rank + 1 AS n_left",
                "min_hashes",
            )
            .filter(f"100 * n_left >= {min_pct:d} * n_cells")
        )
        return cls(
            members,
            materialize(tiles, "shape-tiles"),
            materialize(prefix_cells, "leading-cells"),
            min_pct,
        )

    def likely_pairs(self) -> DataFrame:
        """Generate candidate pairs from neighbouring shapes, with each cell's shapes sorted by MinHash.

        The signature is rotated per cell, so sort orders differ and pairs from different cells link up.
        """
        rotated_signature = f"slice(concat(min_hashes, min_hashes), 1 + pmod(hash(cell), {_N_MINHASHES}), {_N_MINHASHES})"
        entries = self.leads.selectExpr(
            "cell",
            "shape",
            "n_cells",
            f"{rotated_signature} AS likeness",
            "hash(shape, cell) AS chance",
        )
        posting_lists = order_groups(
            entries, ["cell"], ["likeness", "chance", "shape"], _LIST_NEIGHBOURS
        )
        preceding_sql = ", ".join(
            posting_lists.lag("struct(shape, n_cells)", offset + 1)
            for offset in range(_LIST_NEIGHBOURS)
        )
        return (
            posting_lists.derive(before=f"array({preceding_sql})")
            .to_frame()
            .selectExpr(
                "shape", "n_cells", "inline(before) AS (other_shape, other_n_cells)"
            )
            .filter("other_shape IS NOT NULL")
        )

    def similar(self, candidates: DataFrame) -> DataFrame:
        """Return the deduplicated candidate pairs that meet the threshold, with their exact `similarity`."""
        pair_structs = "struct(shape, n_cells), struct(other_shape AS shape, other_n_cells AS n_cells)"
        pairs = (
            candidates.filter(
                _meets_similarity_sql("least(n_cells, other_n_cells)", self.min_pct)
            )
            .selectExpr(f"least({pair_structs}) AS a", f"greatest({pair_structs}) AS b")
            .selectExpr(
                "a.shape",
                "a.n_cells",
                "b.shape AS other_shape",
                "b.n_cells AS other_n_cells",
            )
        )
        return (
            _count_shared_cells(
                pairs, self.tiles, add_other_prefix(self.tiles, ["tile"]), "other_shape"
            )
            .filter(_meets_similarity_sql("n_shared", self.min_pct))
            .selectExpr(
                "shape",
                "other_shape",
                "n_shared / (n_cells + other_n_cells - n_shared) AS similarity",
            )
        )


def cluster_similar_routes(
    points: DataFrame,
    min_similarity_pct: int = SAME_ROUTE_PCT,
    min_cells: int = MIN_FOOTPRINT_CELLS,
) -> DataFrame:
    """Assign each activity to a route: its connected component in the similarity graph.

    The result is exact. A route is named after the minimum `file_name` among its activities.
    """
    index = _FootprintIndex.of(points, min_similarity_pct, min_cells)
    initial_clusters = connected_components(
        index.similar(index.likely_pairs()).drop("similarity")
    )
    cross_cluster_pairs = index.similar(
        _find_cross_cluster_candidates(index, initial_clusters)
    ).drop("similarity")
    routes = with_component(
        index.members,
        "shape",
        connected_components(initial_clusters.union(cross_cluster_pairs)),
    )
    route_names = routes.groupBy("component").agg(
        *alias_columns(route_name="min(file_name)", route_size="count(*)")
    )
    named_routes = routes.join(materialize(route_names, "routes"), "component")
    return named_routes.select("file_name", "n_cells", "route_name", "route_size")


def find_approx_similar_routes(
    points: DataFrame,
    k: int = MAX_SUGGESTIONS,
    min_similarity_pct: int = SIMILAR_ROUTE_PCT,
    tolerance_pct: int = SUGGESTION_TOLERANCE_PCT,
    min_cells: int = MIN_FOOTPRINT_CELLS,
) -> DataFrame:
    """Return the approximate top `k` similar activities for each activity, with their exact similarity.

    Each activity gets as many suggestions as an exact search would return, and no omitted match exceeds its
    lowest-scoring suggestion by more than `tolerance_pct` percentage points. This tolerance avoids an all-pairs
    comparison among the recordings of a popular route.
    """
    index = _FootprintIndex.of(points, min_similarity_pct, min_cells)
    # Keep k + 1 matches, because all activities of a shape share one list and each excludes itself.
    max_rank = k + 1
    representatives = (
        index.members.selectExpr(
            "*", "row_number() OVER (PARTITION BY shape ORDER BY file_name) AS place"
        )
        .filter(f"place <= {max_rank:d}")
        .selectExpr("shape AS other_shape", "file_name AS similar_file")
    )
    self_pairs = index.members.filter("file_name = shape").selectExpr(
        "shape", "shape AS other_shape", "1D AS similarity"
    )

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        symmetric_pairs = pairs.selectExpr(
            "stack(2, shape, other_shape, other_shape, shape)", "similarity"
        )
        ranked = (
            self_pairs.union(symmetric_pairs)
            .join(representatives, "other_shape")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY shape ORDER BY similarity DESC, similar_file) AS place",
            )
        )
        return ranked.filter(f"place <= {max_rank:d}")

    initial_pairs = materialize(index.similar(index.likely_pairs()), "similar-shapes")
    thresholds = (
        select_top_matches(initial_pairs)
        .groupBy("shape")
        .agg(
            *alias_columns(
                bar_pct=f"IF(count(*) < {max_rank}, {min_similarity_pct}, floor(100 * min(similarity)) + {tolerance_pct:d})"
            )
        )
    )
    additional_pairs = index.similar(
        _find_candidates_above_thresholds(index, materialize(thresholds, "bars"))
    )
    top_matches = (
        select_top_matches(initial_pairs.union(additional_pairs).distinct())
        .groupBy("shape")
        .agg(
            *alias_columns(
                matches="sort_array(collect_list(struct(place, similar_file, similarity)))"
            )
        )
    )
    return (
        index.members.join(materialize(top_matches, "shortlists"), "shape")
        .selectExpr(
            "file_name",
            f"posexplode(slice(filter(matches, m -> m.similar_file <> file_name), 1, {k:d}))",
        )
        .selectExpr(
            "file_name", "col.similar_file", "col.similarity", "pos + 1 AS rank_no"
        )
    )


def _meets_similarity_sql(n_shared: str, min_pct: int | str) -> str:
    """Return an integer-only SQL predicate for whether `n_shared` cells give at least `min_pct` percent similarity."""
    return f"100 * {n_shared} >= {min_pct} * (n_cells + other_n_cells - {n_shared})"


def _count_shared_cells(
    pairs: DataFrame, tiles: DataFrame, other_tiles: DataFrame, other_key: str
) -> DataFrame:
    """Count the shared cells, as `n_shared`, for each distinct pair that has a tile in common."""
    shared_tiles = (
        pairs.distinct().join(tiles, "shape").join(other_tiles, [other_key, "tile"])
    )
    return shared_tiles.groupBy(*pairs.columns).agg(
        *alias_columns(n_shared="sum(bit_count(mask & other_mask))")
    )


def _join_with_size_filter(
    probes: DataFrame,
    entries: DataFrame,
    min_pct: int | str,
    keys: list[str],
    *other_keys: str,
) -> DataFrame:
    """Join probes to index entries on the keys and on size bands that allow `min_pct` percent similarity.

    The fewer remaining cells a probe has (`n_left`), the lower the maximum size of a matching entry.
    """

    def size_band_sql(n_cells: str) -> str:
        return f"floor({_SIZE_BANDS_PER_DOUBLING} * log2({n_cells}))"

    min_size = f"({min_pct} * n_cells + 99) DIV 100"
    max_size = f"100 * n_left DIV {min_pct} + n_left - n_cells"
    bands = f"sequence({size_band_sql(min_size)}, {size_band_sql(max_size)})"
    probes = probes.filter(f"{min_size} <= {max_size}").selectExpr(
        "*", f"explode({bands}) AS band"
    )
    entries = add_other_prefix(
        entries.selectExpr("*", f"{size_band_sql('n_cells')} AS band"), [*keys, "band"]
    )
    return salted_join(probes, entries, [*keys, "band", *other_keys])


def _find_cross_cluster_candidates(
    index: _FootprintIndex, clusters: DataFrame
) -> DataFrame:
    """Return every pair of shapes from different initial clusters that could be similar.

    Cells are joined at the cluster level, so intra-cluster pairs are never generated. Each shape of the smaller
    cluster is then compared with the larger cluster's combined footprint, and is paired with its individual
    shapes only if that overlap is large enough.
    """
    prefix_cells = with_component(index.leads.drop("min_hashes"), "shape", clusters)
    cluster_cells = prefix_cells.groupBy("cell", "component").agg(
        *alias_columns(weight="count(*)", n_cells="min(n_cells)", n_left="max(n_left)")
    )
    cluster_cells = materialize(cluster_cells, "draft-cells")
    cluster_pairs = (
        salted_join(cluster_cells, add_other_prefix(cluster_cells, ["cell"]), ["cell"])
        .filter(
            "weight < other_weight OR (weight = other_weight AND component < other_component)"
        )
        .filter(_meets_similarity_sql("least(n_left, other_n_left)", index.min_pct))
        .select("cell", "component", "other_component", "other_n_cells")
    )
    probes = materialize(
        prefix_cells.join(cluster_pairs, ["cell", "component"]), "probes"
    )

    cluster_tiles = (
        with_component(index.tiles, "shape", clusters)
        .groupBy("component", "tile")
        .agg(*alias_columns(mask="bit_or(mask)"))
    )
    shape_cluster_pairs = probes.select(
        "shape", "n_cells", "other_component", "other_n_cells"
    )
    overlapping_pairs = _count_shared_cells(
        shape_cluster_pairs,
        index.tiles,
        add_other_prefix(cluster_tiles, ["tile"]),
        "other_component",
    ).filter(
        f"100 * n_shared >= {index.min_pct} * n_cells AND {_meets_similarity_sql('n_shared', index.min_pct)}"
    )
    filtered_probes = probes.join(
        overlapping_pairs, shape_cluster_pairs.columns, "left_semi"
    ).drop("other_n_cells")
    pairs = _join_with_size_filter(
        filtered_probes, prefix_cells, index.min_pct, ["cell"], "other_component"
    )
    return pairs.filter(
        _meets_similarity_sql("least(n_left, other_n_left)", index.min_pct)
    )


def _find_candidates_above_thresholds(
    index: _FootprintIndex, thresholds: DataFrame
) -> DataFrame:
    """Return every pair that could meet its first shape's similarity threshold, `bar_pct`.

    A higher threshold shortens the prefixes in which the two shapes must share a cell. Adding the threshold's
    10-point bucket to the join key stops a high-threshold shape from matching entries far beyond that prefix.
    """
    prefix_cells = index.leads.drop("min_hashes")
    probes = prefix_cells.join(
        thresholds.selectExpr("*", "bar_pct DIV 10 AS tens"), "shape"
    )
    probes = probes.filter("100 * n_left >= bar_pct * n_cells")
    entries = prefix_cells.selectExpr(
        "*",
        f"explode(sequence({index.min_pct // 10}L, 10 * n_left DIV n_cells)) AS tens",
    )
    pairs = _join_with_size_filter(probes, entries, "bar_pct", ["cell", "tens"])
    return pairs.filter(
        f"shape <> other_shape AND {_meets_similarity_sql('least(n_left, other_n_left)', 'bar_pct')}"
    )
