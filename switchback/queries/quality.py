"""Data quality queries on the stored track points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import quality, sketches
from switchback.queries.enrichment import ENRICH_POINTS_SQL
from switchback.queries.fragments import STORED_POINTS_SQL, USABLE_POSITION_SQL
from switchback.schemas import POINT
from switchback.sources.tables import read_table


def activity_label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw activity type labels map to short labels, and flag unknown ones."""
    return quality.activity_label_usage(read_table(spark, data_dir, "track_points"))


ACTIVITY_LABEL_USAGE_SQL = f"""
SELECT coalesce(activity_type, '') AS raw_label, activity_short,
    raw_label IN ('Ride', 'VirtualRide', 'GravelRide', 'MountainBikeRide',
                  'Run', 'TrailRun', 'Walk', 'Hike', 'EBikeRide') AS is_known,
    count(*) AS n_points, count(DISTINCT file_name) AS n_activities, count(*) FILTER (point_idx = 0) AS n_deciding
FROM ({ENRICH_POINTS_SQL}) GROUP BY raw_label, activity_short"""


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate points, timestamp anomalies and spikes per activity."""
    return quality.audit_recording_quality(read_table(spark, data_dir, "track_points"))


RECORDING_QUALITY_SQL = f"""
WITH logged AS (
    SELECT *, lag(time) OVER file AS time0, lag(distance_m) OVER file AS distance0
    FROM ({STORED_POINTS_SQL}) WINDOW file AS (PARTITION BY file_name ORDER BY row_no)),
spikes AS (
    SELECT file_name, count(*) FILTER (abs(altitude_m - altitude_smooth_m) > 25) AS n_altitude_spikes
    FROM ({ENRICH_POINTS_SQL}) GROUP BY file_name)
SELECT file_name, count(*) AS n_points, count(*) - count(time) AS n_untimed,
    count(*) - count(altitude_m) AS n_no_altitude,
    count(*) FILTER ({USABLE_POSITION_SQL} IS NOT TRUE) AS n_bad_position,
    count(*) - count(DISTINCT ({", ".join(POINT)})) AS n_repeated,
    count(*) FILTER (time = time0) AS n_same_time, count(*) FILTER (time < time0) AS n_backward_time,
    count(*) FILTER (distance_m < distance0) AS n_distance_resets, n_altitude_spikes
FROM logged JOIN spikes USING (file_name) GROUP BY file_name, n_altitude_spikes"""


def duplicate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings stored under multiple file names, which are double-counted in totals."""
    return quality.find_duplicate_activities(
        read_table(spark, data_dir, "track_points")
    )


DUPLICATE_ACTIVITIES_SQL = f"""
WITH traces AS (
    SELECT file_name, list((lat, lon, time) ORDER BY point_idx) AS trace
    FROM ({ENRICH_POINTS_SQL}) GROUP BY file_name HAVING count(lat + lon) > 0)
SELECT file_name, min(file_name) OVER copies AS kept_file_name, file_name = kept_file_name AS is_kept,
    count(*) OVER copies AS n_copies, len(trace) AS n_points
FROM traces WINDOW copies AS (PARTITION BY trace) QUALIFY n_copies > 1"""


def approx_point_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and altitude percentiles over all points of each activity type."""
    return sketches.estimate_point_quantiles(
        read_table(spark, data_dir, "track_points")
    )
