"""Queries for the explorer page: filters, KPIs, charts, maps and saved selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import charts, routes, selection
from switchback.operators.summary import summarise_points
from switchback.plans import publishing
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL, ENRICH_POINTS_SQL
from switchback.queries.fragments import TOTAL_AGGREGATES_SQL
from switchback.scratch import new_scratch_path
from switchback.sources.tables import read_table

DAY_OUTINGS = selection.Selection(
    types=("Road", "Gravel", "MTB", "E-Bike", "Virtual", "Run", "Trail", "Hike"),
    distance_km=(2, 60),
    dplus_m=(0, 800),
    duration_h=(0.25, 4),
)
"""Selection used by the built-in queries: rides, runs and hikes of typical distance, gain and duration."""


def _summary(
    spark: SparkSession, data_dir: str, *, track_ids: bool = False
) -> DataFrame:
    return summarise_points(
        read_table(spark, data_dir, "track_points"), track_ids=track_ids
    )


def _filter_day_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.filter_activities(_summary(spark, data_dir), DAY_OUTINGS)


def prepare_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's initial state: available activity types, slider bounds and overall totals."""
    return selection.prepare_filters(_summary(spark, data_dir))


PREPARE_FILTERS_SQL = f"""
WITH summary AS ({ACTIVITY_SUMMARY_SQL}),
types AS (SELECT activity_type, min(track_id) AS first_id FROM summary GROUP BY activity_type)
SELECT (SELECT coalesce(list(activity_type ORDER BY first_id), []) FROM types) AS activity_types,
    min(total_distance_km) AS distance_min_km, max(total_distance_km) + 1 AS distance_max_km,
    min(total_dplus_m) AS dplus_min_m, max(total_dplus_m) + 1 AS dplus_max_m,
    min(duration_h) AS duration_min_h, max(duration_h) AS duration_max_h, count(*) AS n_activities,
    coalesce(sum(total_distance_km), 0) AS distance_total_km, coalesce(sum(total_dplus_m), 0) AS dplus_total_m
FROM summary"""


def filter_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows that match `DAY_OUTINGS`."""
    return selection.filter_activities(
        _summary(spark, data_dir, track_ids=True), DAY_OUTINGS
    )


FILTER_ACTIVITIES_SQL = f"""
SELECT * FROM ({ACTIVITY_SUMMARY_SQL})
WHERE activity_type IN ('Road', 'Gravel', 'MTB', 'E-Bike', 'Virtual', 'Run', 'Trail', 'Hike')
    AND total_distance_km BETWEEN 2 AND 60 AND total_dplus_m BETWEEN 0 AND 800 AND duration_h BETWEEN 0.25 AND 4"""


def activity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs for the selected activities, as numbers and as display text."""
    return charts.activity_kpis(_filter_day_outings(spark, data_dir))


ACTIVITY_KPIS_SQL = f"""
SELECT n_activities, n_activities > 0 AS has_matches, total_km, total_dplus_m, total_h,
    printf('%.1f', total_km) AS km_text, printf('%.0f', total_dplus_m) AS dplus_text,
    printf('%.1f', total_h) AS hours_text
FROM (SELECT {TOTAL_AGGREGATES_SQL} FROM ({FILTER_ACTIVITIES_SQL}))"""


def activity_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of the selected activities per type."""
    return charts.activity_type_counts(_filter_day_outings(spark, data_dir))


ACTIVITY_TYPE_COUNTS_SQL = f"""
SELECT activity_type, count(*) AS n_activities, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, activity_type))::INT AS rank_no
FROM ({FILTER_ACTIVITIES_SQL}) GROUP BY activity_type"""


def _histogram_sql(measure: str, unit: str) -> str:
    return f"""
WITH spans AS (SELECT {measure} AS v, min(v) OVER () AS lo, max(v) OVER () AS hi FROM ({FILTER_ACTIVITIES_SQL})),
bins AS (
    SELECT *, (CASE WHEN lo = hi THEN 1 ELSE least(floor(50 * (v - lo) / (hi - lo) + 1e-9) + 1, 50) END)::INT AS bin
    FROM spans)
SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS lower_{unit}, lo + bin * (hi - lo) / 50 AS upper_{unit},
    count(*) AS n_activities
FROM bins GROUP BY bin, lo, hi"""


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of distance for the selected activities."""
    return charts.distance_histogram(_filter_day_outings(spark, data_dir))


DISTANCE_HISTOGRAM_SQL = _histogram_sql("total_distance_km", "km")


def gain_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of smoothed elevation gain for the selected activities."""
    return charts.gain_histogram(_filter_day_outings(spark, data_dir))


GAIN_HISTOGRAM_SQL = _histogram_sql("total_dplus_m", "m")


def distance_vs_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for distance versus elevation gain, one row per selected activity."""
    return charts.distance_vs_gain(_filter_day_outings(spark, data_dir))


DISTANCE_VS_GAIN_SQL = f"""
SELECT file_name, activity_type, total_distance_km, total_dplus_m FROM ({FILTER_ACTIVITIES_SQL})"""


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of scatter points, stratified by type and capped to keep the plot renderable."""
    return charts.sample_scatter_points(_filter_day_outings(spark, data_dir))


SAMPLE_SCATTER_POINTS_SQL = f"""
WITH quotas AS (
    SELECT *, count(*) OVER (PARTITION BY activity_type) AS n, least(ceil(n / 10), 1000) AS k
    FROM ({DISTANCE_VS_GAIN_SQL}))
SELECT * EXCLUDE (n, k), n / k AS weight FROM quotas
QUALIFY row_number() OVER (PARTITION BY activity_type ORDER BY sha256(file_name)) <= k"""


def fit_gain_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of elevation gain on distance for each activity type in the scatter plot."""
    return charts.fit_gain_per_km(_filter_day_outings(spark, data_dir))


FIT_GAIN_PER_KM_SQL = f"""
WITH fits AS (
    SELECT activity_type, count(*) AS n_activities, count(*) >= 3 AND count(DISTINCT x) > 1 AS has_line,
        count(DISTINCT y) > 1 AS varies, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) AS r
    FROM ({DISTANCE_VS_GAIN_SQL}) AS scatter (file_name, activity_type, x, y) GROUP BY activity_type)
SELECT activity_type, n_activities, CASE WHEN has_line THEN slope END AS slope_m_per_km,
    CASE WHEN has_line THEN intercept END AS intercept_m, CASE WHEN has_line AND varies THEN r * r END AS r_squared
FROM fits"""

_LENGTH_RANK = (
    "(row_number() OVER (ORDER BY total_distance_km DESC, file_name))::INT AS rank_no"
)


def start_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers for the 50 longest selected activities that have a start position."""
    return routes.start_markers(_filter_day_outings(spark, data_dir))


START_MARKERS_SQL = f"""
SELECT {_LENGTH_RANK}, file_name, activity_type, lat_start, lon_start, total_distance_km, total_dplus_m, duration_h
FROM ({FILTER_ACTIVITIES_SQL}) WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL QUALIFY rank_no <= 50"""


def route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of the 30 longest selected activities, with activity totals, for the route map."""
    return routes.route_points(
        read_table(spark, data_dir, "track_points"), filter_activities(spark, data_dir)
    )


ROUTE_POINTS_SQL = f"""
WITH longest AS (SELECT *, {_LENGTH_RANK} FROM ({FILTER_ACTIVITIES_SQL}) QUALIFY rank_no <= 30)
SELECT rank_no, file_name || '_' || track_id AS trace_id, file_name, track_id, point_idx, lat, lon, time,
    longest.activity_type, total_distance_km, total_dplus_m
FROM ({ENRICH_POINTS_SQL}) JOIN longest USING (file_name, track_id)"""


def route_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered polyline for each of the 30 longest selected activities."""
    return routes.build_route_polylines(route_points(spark, data_dir))


ROUTE_POLYLINES_SQL = f"""
SELECT trace_id, rank_no, file_name, activity_type, total_distance_km, total_dplus_m, count(lat + lon) AS n_vertices,
    coalesce(list(lat ORDER BY point_idx) FILTER (lat + lon IS NOT NULL), []) AS lats,
    coalesce(list(lon ORDER BY point_idx) FILTER (lat + lon IS NOT NULL), []) AS lons
FROM ({ROUTE_POINTS_SQL}) GROUP BY ALL"""


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all explorer tables for the default selection and return a manifest of the output."""
    points = read_table(spark, data_dir, "track_points")
    summary = summarise_points(points, track_ids=True)
    return publishing.publish_report(
        summary, points, new_scratch_path(spark, "report")
    ).table


def _in_range_sql(measure: str, bound_suffix: str) -> str:
    return f"""{measure} IS NOT NULL
        AND (min_{bound_suffix} IS NULL OR isnan(min_{bound_suffix}) OR {measure} >= min_{bound_suffix})
        AND (max_{bound_suffix} IS NULL OR isnan(max_{bound_suffix}) OR {measure} <= max_{bound_suffix})"""


_SAVED_MATCHES = f"""
SELECT * FROM saved_selections, ({ACTIVITY_SUMMARY_SQL})
WHERE (activity_types IS NULL OR list_contains(activity_types, activity_type))
    AND {_in_range_sql("total_distance_km", "km")}
    AND {_in_range_sql("round(total_dplus_m, 6)", "dplus_m")}
    AND {_in_range_sql("duration_h", "hours")}"""


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for all saved selections in one query."""
    return selection.compute_selection_kpis(
        _summary(spark, data_dir), read_table(spark, data_dir, "saved_selections")
    )


SELECTION_KPIS_SQL = f"""
SELECT selection_id, n_activities > 0 AS has_matches, n_activities, n_located, total_km, total_dplus_m, total_h
FROM (SELECT selection_id, count(lat_start + lon_start) AS n_located, {TOTAL_AGGREGATES_SQL}
      FROM saved_selections LEFT JOIN ({_SAVED_MATCHES}) USING (selection_id) GROUP BY selection_id)"""


def selection_longest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest activities for each saved selection, up to its `route_limit`."""
    saved_selections = read_table(spark, data_dir, "saved_selections")
    return selection.get_longest_activities_per_selection(
        _summary(spark, data_dir), saved_selections
    )


SELECTION_LONGEST_ACTIVITIES_SQL = f"""
SELECT selection_id,
    (row_number() OVER (PARTITION BY selection_id ORDER BY total_distance_km DESC, file_name))::INT AS rank_no,
    file_name, activity_type, total_distance_km, total_dplus_m
FROM ({_SAVED_MATCHES}) QUALIFY rank_no <= coalesce(route_limit, 30)"""
