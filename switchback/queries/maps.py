"""Geospatial queries: heatmaps, start locations, routes and shared outings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import (
    consensus,
    coverage,
    footprints,
    outings,
    places,
    routes,
    simplify,
)
from switchback.operators.summary import summarise_points_without_gain
from switchback.plans import publishing
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL, ENRICH_POINTS_SQL
from switchback.queries.fragments import (
    CELL_COLUMNS_SQL,
    STORED_POINTS_SQL,
    USABLE_POSITION_SQL,
    haversine_sql,
)
from switchback.scratch import new_scratch_path
from switchback.sources.tables import read_table

HOME_VIEWPORT = routes.Viewport(south=42, north=51, west=0, east=5)


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a heatmap of all points as web map tiles at four zoom levels."""
    return publishing.publish_heatmap(
        read_table(spark, data_dir, "track_points"), new_scratch_path(spark, "heatmap")
    ).table


HEATMAP_TILES_SQL = f"""
SELECT zoom, least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS n_points, count(DISTINCT file_name) AS n_activities,
    n_activities / max(n_activities) OVER (PARTITION BY zoom) AS intensity
FROM track_points, unnest([5, 8, 11, 14]) AS zooms (zoom) WHERE {USABLE_POSITION_SQL} GROUP BY zoom, tile_x, tile_y"""


def approx_explored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grid cell coverage per activity type and month from compact persisted sketches."""
    points = read_table(spark, data_dir, "track_points")
    return publishing.publish_coverage(
        points, new_scratch_path(spark, "coverage")
    ).table


def explored_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge visited grid cells into contiguous regions, with usage statistics for each."""
    return coverage.explored_regions(read_table(spark, data_dir, "track_points"))


def busiest_start_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 grid cells by number of activity starts."""
    return places.find_busiest_start_zones(
        summarise_points_without_gain(read_table(spark, data_dir, "track_points"))
    )


BUSIEST_START_ZONES_SQL = f"""
WITH starts AS (SELECT *, lat_start AS lat, lon_start AS lon, {CELL_COLUMNS_SQL} FROM ({ACTIVITY_SUMMARY_SQL}) WHERE {USABLE_POSITION_SQL}),
typed AS (SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lon, activity_type) AS n_of_type FROM starts)
SELECT (row_number() OVER (ORDER BY count(*) DESC, cell_lat, cell_lon))::INT AS rank_no, cell_lat, cell_lon,
    count(*) AS n_activities, coalesce(sum(total_distance_km), 0) AS total_km,
    first(activity_type ORDER BY n_of_type DESC, activity_type) AS main_type,
    avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM typed GROUP BY cell_lat, cell_lon QUALIFY rank_no <= 50"""


def start_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster activity start points by density to find common start locations."""
    return places.cluster_start_places(
        summarise_points_without_gain(read_table(spark, data_dir, "track_points"))
    )


def viewport_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route section inside `HOME_VIEWPORT`."""
    return routes.clip_routes_to_viewport(
        read_table(spark, data_dir, "track_points"), HOME_VIEWPORT
    )


VIEWPORT_ROUTES_SQL = f"""
WITH located AS (
    SELECT *, lat BETWEEN 42 AND 51 AND lon BETWEEN 0 AND 5 AS inside,
        inside AND NOT lag(inside, 1, false) OVER (PARTITION BY file_name ORDER BY point_idx) AS enters
    FROM ({ENRICH_POINTS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
passes AS (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY file_name ORDER BY point_idx) AS pass_no FROM located)
SELECT file_name, pass_no, min(point_idx) AS start_idx, max(point_idx) AS end_idx, count(*) AS n_points,
    min(time) AS entered_at, max(time) AS left_at, coalesce(sum(distance_step_m) FILTER (NOT enters), 0) AS distance_m
FROM passes WHERE inside GROUP BY file_name, pass_no"""


def shared_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of activities that overlap in both location and time."""
    return outings.find_shared_outings(read_table(spark, data_dir, "track_points"))


SHARED_OUTINGS_SQL = f"""
WITH positions AS (
    SELECT file_name, date_trunc('minute', time) AS clock, lat, lon
    FROM ({STORED_POINTS_SQL}) WHERE time IS NOT NULL AND {USABLE_POSITION_SQL}
    QUALIFY row_number() OVER (PARTITION BY file_name, clock ORDER BY time, row_no) = 1)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_minutes,
    min(a.clock) AS first_minute, max(a.clock) AS last_minute
FROM positions a JOIN positions b ON a.clock = b.clock AND a.file_name < b.file_name
WHERE {haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 250 GROUP BY file_a, file_b HAVING n_minutes >= 10"""


def simplify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each route's polyline with a tolerance of 25 metres."""
    return simplify.simplify_routes(read_table(spark, data_dir, "track_points"))


def habitual_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster activities by route similarity."""
    return footprints.cluster_similar_routes(
        read_table(spark, data_dir, "track_points")
    )


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours of each activity by route similarity."""
    return footprints.find_approx_similar_routes(
        read_table(spark, data_dir, "track_points")
    )


def consensus_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a consensus polyline and elevation profile for each route recorded at least three times."""
    points = read_table(spark, data_dir, "track_points")
    return consensus.consensus_routes(points, footprints.cluster_similar_routes(points))
