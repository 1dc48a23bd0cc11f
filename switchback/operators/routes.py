"""Start markers and route polylines for the explorer's maps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.labels import trace_id
from switchback.functions.sql import double, alias_columns
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    clean_distance_step,
    index_points,
    order_points,
)
from switchback.operators.ordering import ROW_NUMBER, RunningAggregate
from switchback.operators.ranking import rank_top_n
from switchback.operators.selection import DEFAULT_ROUTE_COUNT
from switchback.scratch import materialize

DEFAULT_MARKER_COUNT = 50

_MAX_FILTER_NAMES = 200
_ACTIVITY_TOTAL_COLUMNS = ("activity_type", "total_distance_km", "total_dplus_m")


class Viewport(NamedTuple):
    """An inclusive map bounding box in degrees. If `west` exceeds `east`, it crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float


def filter_located_activities(activities: DataFrame) -> DataFrame:
    """Return activities with a non-null start latitude and longitude."""
    return activities.filter("lat_start IS NOT NULL AND lon_start IS NOT NULL")


def get_longest_activities(
    activities: DataFrame, n: int = DEFAULT_ROUTE_COUNT
) -> DataFrame:
    """Return the top `n` activities by distance with their `rank_no`, breaking ties by file name."""
    return rank_top_n(activities, n, "total_distance_km", ["file_name"])


def get_longest_located_activities(
    activities: DataFrame, n: int = DEFAULT_MARKER_COUNT
) -> DataFrame:
    """Return the `n` longest activities that have start coordinates."""
    return get_longest_activities(filter_located_activities(activities), n)


def start_markers(activities: DataFrame, n: int = DEFAULT_MARKER_COUNT) -> DataFrame:
    """Return start markers with tooltip metrics for the `n` longest activities that have start coordinates."""
    tooltip_columns = ("total_distance_km", "total_dplus_m", "duration_h")
    top_activities = get_longest_located_activities(activities, n)
    return top_activities.selectExpr(
        "rank_no",
        "file_name",
        "activity_type",
        "lat_start",
        "lon_start",
        *tooltip_columns,
    )


def filter_points_by_activities(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Filter points to the given activities. Short file name lists use `isin` to enable predicate pushdown."""
    file_names = [
        row.file_name
        for row in activities.select("file_name").take(_MAX_FILTER_NAMES + 1)
    ]
    if len(file_names) <= _MAX_FILTER_NAMES:
        return points.filter(F.col("file_name").isin(file_names))
    return points.join(activities, "file_name", "left_semi")


def attach_activity_totals(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Join activity columns onto points, overwriting same-named columns, so the short label replaces the raw one."""
    columns_to_replace = (name for name in activities.columns if name != "file_name")
    return points.drop(*columns_to_replace).join(activities, "file_name", "left")


def route_points(
    points: DataFrame, activities: DataFrame, n: int = DEFAULT_ROUTE_COUNT
) -> DataFrame:
    """Return all points of the `n` longest activities, with activity totals. `point_idx` gives the drawing order.

    `points` may be stored or enriched points. Stored points are indexed only after filtering to those activities.
    """
    routes = get_longest_activities(
        activities.select("file_name", "track_id", *_ACTIVITY_TOTAL_COLUMNS), n
    )
    routes = materialize(
        routes.withColumn("trace_id", trace_id("file_name", "track_id")), "routes"
    )
    filtered_points = filter_points_by_activities(points, routes)
    if "point_idx" not in filtered_points.columns:
        filtered_points = index_points(order_points(filtered_points)).to_frame()
    return attach_activity_totals(filtered_points, routes).selectExpr(
        "rank_no",
        "trace_id",
        "file_name",
        "track_id",
        "point_idx",
        "lat",
        "lon",
        "time",
        *_ACTIVITY_TOTAL_COLUMNS,
    )


def build_route_polylines(points: DataFrame, chunk_points: int = 10_000) -> DataFrame:
    """Aggregate `route_points` output to one row per route, with ordered non-null coordinates in `lats` and `lons`.

    Chunks of `chunk_points` points are collected and sorted in parallel, so a route's task only concatenates them.
    """
    route_columns = ("trace_id", "rank_no", "file_name", *_ACTIVITY_TOTAL_COLUMNS)
    vertices = "collect_list(struct(point_idx, lat, lon)) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL)"
    chunks = points.groupBy(
        *route_columns, *alias_columns(chunk_no=f"point_idx DIV {chunk_points:d}")
    ).agg(*alias_columns(vertices=f"sort_array({vertices})"))
    polylines = chunks.groupBy(*route_columns).agg(
        *alias_columns(
            n_vertices="sum(size(vertices))",
            chunks="sort_array(collect_list(struct(chunk_no, vertices.lat AS lats, vertices.lon AS lons)))",
        )
    )
    return polylines.selectExpr(
        *route_columns,
        "n_vertices",
        "flatten(chunks.lats) AS lats",
        "flatten(chunks.lons) AS lons",
    )


def clip_routes_to_viewport(
    points: DataFrame,
    viewport: Viewport,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return one row per route pass through the viewport. Points without coordinates neither count nor end a pass."""
    south, north, west, east = map(double, viewport)
    lon_operator = "AND" if viewport.west <= viewport.east else "OR"
    is_inside = f"""CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
        THEN lat BETWEEN {south} AND {north} AND (lon >= {west} {lon_operator} lon <= {east}) END"""
    activities = clean_distance_step(order_points(points), settings.max_jump_m).derive(
        is_inside=is_inside
    )
    # Gaps and islands: points in the same pass share the same running count of points outside the viewport.
    activities = index_points(activities).accumulate(
        n_outside=RunningAggregate("sum", "INT(is_inside IS FALSE)")
    )
    passes = (
        activities.to_frame()
        .filter("is_inside")
        .withColumn("step_m", F.expr("coalesce(distance_step_m, 0)"))
        .groupBy("file_name", "n_outside")
        .agg(
            *alias_columns(
                start_idx="min(point_idx)",
                end_idx="max(point_idx)",
                n_points="count(*)",
                entered_at="min(time)",
                left_at="max(time)",
                distance_m="sum(step_m) - min_by(step_m, point_idx)",
            )
        )
    )
    numbered_passes = (
        activities.regroup(passes, ["file_name"], ["start_idx"])
        .accumulate(pass_no=ROW_NUMBER)
        .to_frame()
    )
    return numbered_passes.selectExpr(
        "file_name",
        "pass_no",
        "start_idx",
        "end_idx",
        "n_points",
        "entered_at",
        "left_at",
        "distance_m",
    )
