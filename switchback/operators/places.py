"""Grid aggregation and density-based clustering of activity start points."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import (
    to_ecef,
    grid_cell,
    haversine_distance,
    is_valid_position,
)
from switchback.functions.sql import double, alias_columns
from switchback.operators.components import connected_components, with_component
from switchback.operators.joins import add_other_prefix, join_within_radius
from switchback.operators.ranking import most_frequent_sql, rank_top_n
from switchback.operators.selection import TOTAL_AGGREGATES
from switchback.scratch import materialize

DEFAULT_ZONE_COUNT = 50
PLACE_RADIUS_M = 150
PLACE_MIN_STARTS = 4

# Boxes shrink by this factor per level. After the last level they are smaller than the coordinate precision.
_BOX_SPLIT_FACTOR = 8
_BOX_LEVELS = 12


def find_busiest_start_zones(
    summary: DataFrame, n: int = DEFAULT_ZONE_COUNT
) -> DataFrame:
    """Return the top `n` grid cells by start count, with their most frequent activity type and mean start position."""
    per_type = (
        _get_valid_starts(summary)
        .groupBy(*grid_cell(), "activity_type")
        .agg(
            *alias_columns(
                n="count(*)",
                km=TOTAL_AGGREGATES["total_km"],
                lat_sum="sum(lat)",
                lon_sum="sum(lon)",
            )
        )
    )
    zones = per_type.groupBy("cell_lat", "cell_lon").agg(
        *alias_columns(
            n_activities="sum(n)",
            total_km="sum(km)",
            main_type=most_frequent_sql("activity_type", "n"),
            centre_lat="sum(lat_sum) / sum(n)",
            centre_lon="sum(lon_sum) / sum(n)",
        )
    )
    return rank_top_n(zones, n, "n_activities", ["cell_lat", "cell_lon"]).selectExpr(
        "rank_no", *zones.columns
    )


def cluster_start_places(
    summary: DataFrame,
    radius_m: float = PLACE_RADIUS_M,
    min_starts: int = PLACE_MIN_STARTS,
) -> DataFrame:
    """Cluster start points into places with exact DBSCAN, labelling each `core`, `border` or `noise` (no place).

    A core point has at least `min_starts` points within `radius_m`, including itself. A cluster is named after the
    minimum file name of its core points. A border point joins the neighbouring cluster whose name sorts first.

    Space is partitioned into cubes with a diagonal just under the radius, so all points in a cube are neighbours.
    Dense cubes contain only core points and are connected at the cube level, avoiding pairwise point comparisons.
    """
    cube_side_m = radius_m / math.sqrt(3) * 0.999
    starts = _get_valid_starts(summary).select("file_name", "lat", "lon", *to_ecef())
    starts = materialize(
        starts.selectExpr(
            "file_name", "lat", "lon", f"{_box_key_sql(cube_side_m, 0)} AS cube"
        ),
        "starts",
    )

    sparse_cubes = materialize(
        starts.groupBy("cube").count().filter(f"count < {min_starts:d}"), "sparse-cubes"
    )
    sparse_starts = starts.join(sparse_cubes, "cube", "left_semi")
    pairs = join_within_radius(starts, sparse_starts, radius_m, right_is_sparse=True)
    neighbours = materialize(
        pairs.selectExpr("other_file_name AS file_name", "file_name AS neighbour"),
        "neighbours",
    )
    non_core_starts = (
        neighbours.groupBy("file_name")
        .count()
        .filter(f"count < {min_starts:d}")
        .select("file_name")
    )
    core_starts = materialize(
        starts.join(non_core_starts, "file_name", "left_anti"), "cores"
    )

    components = connected_components(
        _find_connected_cubes(core_starts, cube_side_m, radius_m)
    )
    core_components = with_component(
        core_starts.selectExpr("file_name", "STRING(cube) AS node"), "node", components
    )
    place_names = materialize(
        core_components.groupBy("component").agg(
            *alias_columns(place_name="min(file_name)")
        ),
        "place-names",
    )
    core_places = core_components.join(place_names, "component").select(
        "file_name", "place_name"
    )
    non_core_places = (
        neighbours.join(non_core_starts, "file_name")
        .join(core_places.toDF("neighbour", "place_name"), "neighbour", "left")
        .groupBy("file_name")
        .agg(
            *alias_columns(
                place_name="min(place_name)",
                start_kind="IF(count(place_name) > 0, 'border', 'noise')",
            )
        )
    )
    assignments = materialize(
        non_core_places.unionByName(
            core_places.withColumn("start_kind", F.lit("core"))
        ),
        "places",
    )
    place_sizes = materialize(
        assignments.groupBy("place_name").agg(*alias_columns(place_size="count(*)")),
        "place-sizes",
    )
    return assignments.join(place_sizes, "place_name", "left").select(
        "file_name", "start_kind", "place_name", "place_size"
    )


def _get_valid_starts(summary: DataFrame) -> DataFrame:
    return summary.withColumnsRenamed({"lat_start": "lat", "lon_start": "lon"}).filter(
        is_valid_position()
    )


def _box_key_sql(cube_side_m: float, level: int) -> str:
    """Return SQL for the key of the box containing `x`, `y`, `z`. Level 0 is the top-level cube."""
    axis_indices = ", ".join(
        f"floor({axis} / {double(cube_side_m)} * {_BOX_SPLIT_FACTOR**level}) AS {axis}"
        for axis in "xyz"
    )
    return f"struct({axis_indices})"


def _aggregate_boxes(
    core_starts: DataFrame, cube_side_m: float, level: int
) -> DataFrame:
    """Return a representative point and the bounds of all points for each non-empty box."""
    bounds = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in "xyz" for agg in ("min", "max")
    }
    return (
        core_starts.select("*", *to_ecef())
        .groupBy(
            "cube",
            *alias_columns(
                parent=_box_key_sql(cube_side_m, max(level - 1, 0)),
                box=_box_key_sql(cube_side_m, level),
            ),
        )
        .agg(
            *alias_columns(
                lat="min(struct(lat, lon)).lat",
                lon="min(struct(lat, lon)).lon",
                is_one_spot="min(struct(lat, lon)) = max(struct(lat, lon))",
                **bounds,
            )
        )
    )


def _find_connected_cubes(
    core_starts: DataFrame, cube_side_m: float, radius_m: float
) -> DataFrame:
    """Return the pairs of cubes that have core points within `radius_m` of each other.

    Two boxes are connected if their representative points are within the radius, and pruned if their bounds are
    farther apart than that. Only unresolved pairs are subdivided and checked again at the next level.
    """
    squared_gaps = (
        f"pow(greatest(min_{axis} - other_max_{axis}, other_min_{axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    may_link = f"sqrt({' + '.join(squared_gaps)}) <= {double(radius_m)} AND NOT (is_one_spot AND other_is_one_spot)"
    is_linked = haversine_distance("lat", "lon", "other_lat", "other_lon") <= radius_m

    cubes = _aggregate_boxes(core_starts, cube_side_m, 0)
    pairs = join_within_radius(cubes, cubes, 3 * radius_m, right_is_sparse=True).filter(
        "cube < other_cube"
    )
    edges = []
    for level in range(1, _BOX_LEVELS + 1):
        candidates = pairs.withColumn("is_linked", is_linked).filter(
            f"is_linked OR {may_link}"
        )
        candidates = materialize(
            candidates.select("cube", "other_cube", "box", "other_box", "is_linked"),
            "box-pairs",
        )
        edges.append(candidates.filter("is_linked").select("cube", "other_cube"))
        unresolved_pairs = candidates.join(
            edges[-1], ["cube", "other_cube"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            break
        child_boxes = _aggregate_boxes(core_starts, cube_side_m, level)
        pairs = (
            unresolved_pairs.selectExpr("box AS parent", "other_box AS other_parent")
            .join(child_boxes, "parent")
            .join(add_other_prefix(child_boxes), "other_parent")
        )
    return reduce(DataFrame.union, edges).selectExpr(
        "STRING(cube)", "STRING(other_cube)"
    )
