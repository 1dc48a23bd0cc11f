"""Queries on pace and climbing within activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import climbing, leaderboards, pacing
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL, ENRICH_POINTS_SQL
from switchback.queries.fragments import (
    CELL_COLUMNS_SQL,
    FILE_OWNERS_SQL,
    USABLE_POSITION_SQL,
    haversine_sql,
    seconds_between_sql,
)
from switchback.sources.tables import read_table, read_tables

_STEPS_SQL = f"""
SELECT *, round(coalesce(distance_step_m, 0) * 100)::BIGINT AS step_cm,
    (sum(step_cm) OVER activity)::BIGINT AS progress,
    epoch_us(time) - epoch_us(lag(time) OVER activity) AS step_us,
    altitude_smooth_m - lag(altitude_smooth_m) OVER activity AS rise
FROM ({ENRICH_POINTS_SQL}) WINDOW activity AS (PARTITION BY file_name ORDER BY point_idx)"""


def moving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving time, pause statistics and moving speed for each activity."""
    return pacing.moving_time(read_table(spark, data_dir, "track_points"))


MOVING_TIME_SQL = f"""
WITH steps AS (
    SELECT *, step_us > 0 AND step_us <= 120e6 AND coalesce(distance_step_m, 0) >= step_us / 2e6 AS moving
    FROM ({_STEPS_SQL})),
runs AS (SELECT *, count(*) FILTER (moving) OVER (PARTITION BY file_name ORDER BY point_idx) AS run FROM steps),
pauses AS (SELECT file_name, sum(step_us) / 1e6 AS s FROM runs WHERE NOT moving GROUP BY file_name, run HAVING s >= 60)
SELECT file_name, coalesce(sum(step_us) FILTER (moving), 0) / 1e6 AS moving_s,
    coalesce(sum(step_us) FILTER (NOT moving), 0) / 1e6 AS stopped_s,
    3.6 * sum(distance_step_m) FILTER (moving) / moving_s AS moving_kmh,
    (SELECT count(*) FROM pauses WHERE pauses.file_name = steps.file_name) AS n_pauses,
    (SELECT max(s) FROM pauses WHERE pauses.file_name = steps.file_name) AS longest_pause_s
FROM steps GROUP BY file_name"""


def kilometre_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, elevation gain and speed for each kilometre split of each activity."""
    return pacing.kilometre_splits(read_table(spark, data_dir, "track_points"))


KILOMETRE_SPLITS_SQL = f"""
SELECT file_name, progress // 100000 + 1 AS split_no, count(*) AS n_points, sum(step_cm) / 100 AS distance_m,
    sum(dplus_step_m) AS dplus_m, sum(step_us) / 1e6 AS elapsed_s,
    CASE WHEN elapsed_s > 0 THEN 3.6 * (sum(step_cm) / 100) / elapsed_s END AS speed_kmh
FROM ({_STEPS_SQL}) GROUP BY file_name, split_no"""


def best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest 1, 5, 10 and 20 km efforts within each activity."""
    return pacing.best_efforts(read_table(spark, data_dir, "track_points"))


BEST_EFFORTS_SQL = f"""
WITH timed AS (SELECT file_name, point_idx, time, progress FROM ({_STEPS_SQL}) WHERE time IS NOT NULL),
starts AS (SELECT *, unnest([1000, 5000, 10000, 20000]) AS target_m FROM timed),
ends AS (SELECT file_name, progress, min(point_idx) AS point_idx, min(time) AS time FROM timed GROUP BY ALL)
SELECT a.file_name, target_m, a.point_idx AS start_idx, b.point_idx AS end_idx,
    {seconds_between_sql("a.time", "b.time")} AS elapsed_s, (b.progress - a.progress) / 100 AS covered_m
FROM starts a ASOF JOIN ends b ON a.file_name = b.file_name AND a.progress + 100 * target_m <= b.progress
QUALIFY row_number() OVER (PARTITION BY a.file_name, target_m ORDER BY elapsed_s, start_idx) = 1"""


def speed_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed by activity type and gradient band."""
    return pacing.speed_by_grade(read_table(spark, data_dir, "track_points"))


SPEED_BY_GRADE_SQL = f"""
SELECT activity_short, greatest(least(2 * floor(100 * rise / distance_step_m / 2 + 1e-9), 20), -20)::INT AS grade_band,
    count(*) AS n_steps, sum(distance_step_m) / 1000 AS distance_km, sum(step_us) / 3.6e9 AS duration_h,
    distance_km / duration_h AS speed_kmh
FROM ({_STEPS_SQL}) WHERE rise IS NOT NULL AND step_us > 0 AND step_us <= 120e6 AND distance_step_m >= 5
GROUP BY activity_short, grade_band"""


def detect_climbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained climbs in each activity and return their length, elevation gain and gradient."""
    return climbing.detect_climbs(read_table(spark, data_dir, "track_points"))


DETECT_CLIMBS_SQL = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (rise IS NULL OR rise < 0) OVER (PARTITION BY file_name ORDER BY point_idx) AS run
    FROM ({_STEPS_SQL}))
SELECT file_name, min(point_idx) AS start_idx, max(point_idx) AS end_idx,
    (max(progress) - min(progress)) / 100 AS length_m,
    arg_max(altitude_smooth_m, point_idx) - arg_min(altitude_smooth_m, point_idx) AS gain_m,
    100 * gain_m / length_m AS grade_pct,
    {seconds_between_sql("first(time ORDER BY point_idx)", "last(time ORDER BY point_idx)")} AS elapsed_s
FROM runs GROUP BY file_name, run HAVING round(gain_m, 3) >= 20 AND length_m >= 300"""


def climb_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes by best time for each detected climb and activity type."""
    return leaderboards.build_climb_leaderboards(
        *read_tables(spark, data_dir, "track_points", "activity_uploads")
    )


CLIMB_LEADERBOARDS_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT file_name, point_idx, lat, lon, time, progress, {CELL_COLUMNS_SQL} FROM ({_STEPS_SQL}) WHERE {USABLE_POSITION_SQL}),
climbs AS MATERIALIZED (
    SELECT c.file_name AS climb_file, start_idx AS climb_idx, top.progress - foot.progress AS cm,
        foot.lat AS foot_lat, foot.lon AS foot_lon, top.lat AS top_lat, top.lon AS top_lon
    FROM ({DETECT_CLIMBS_SQL}) c
    JOIN placed foot ON foot.file_name = c.file_name AND foot.point_idx = start_idx
    JOIN placed top ON top.file_name = c.file_name AND top.point_idx = end_idx
    QUALIFY row_number() OVER (
        PARTITION BY foot.cell_lat, foot.cell_lon, top.cell_lat, top.cell_lon ORDER BY climb_file, climb_idx) = 1),
starts AS MATERIALIZED (SELECT * FROM climbs, placed WHERE {haversine_sql("lat", "lon", "foot_lat", "foot_lon")} <= 100),
finishes AS MATERIALIZED (SELECT * FROM climbs, placed WHERE {haversine_sql("lat", "lon", "top_lat", "top_lon")} <= 100)
SELECT climb_file, climb_idx, activity_type, athlete_id, count(DISTINCT file_name) AS n_activities,
    min({seconds_between_sql("a.time", "b.time")}) AS best_s,
    (rank() OVER (PARTITION BY climb_file, climb_idx, activity_type ORDER BY best_s))::INT AS rank_no
FROM starts a JOIN finishes b USING (climb_file, climb_idx, file_name)
JOIN ({FILE_OWNERS_SQL}) USING (file_name) JOIN ({ACTIVITY_SUMMARY_SQL}) USING (file_name)
WHERE b.time > a.time AND 100 * (b.progress - a.progress) BETWEEN 80 * a.cm AND 120 * a.cm
GROUP BY climb_file, climb_idx, activity_type, athlete_id"""


def elevation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each activity's smoothed altitude at 250-metre intervals."""
    return climbing.elevation_profiles(read_table(spark, data_dir, "track_points"))


ELEVATION_PROFILES_SQL = f"""
WITH knots AS (
    SELECT file_name, progress, arg_min(altitude_smooth_m, point_idx) AS m
    FROM ({_STEPS_SQL}) WHERE altitude_smooth_m IS NOT NULL GROUP BY file_name, progress),
marks AS (SELECT file_name, unnest(generate_series(0, max(progress), 25000)) AS cm FROM knots GROUP BY file_name)
SELECT marks.file_name, cm // 100 AS mark_m,
    CASE WHEN a.progress = cm THEN a.m ELSE a.m + (b.m - a.m) * (cm - a.progress) / (b.progress - a.progress) END
        AS altitude_m
FROM marks
ASOF JOIN knots a ON marks.file_name = a.file_name AND cm >= a.progress
ASOF JOIN knots b ON marks.file_name = b.file_name AND cm <= b.progress"""


def gain_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's elevation gain for 16 combinations of smoothing window and threshold."""
    return climbing.gain_parameter_sweep(read_table(spark, data_dir, "track_points"))


GAIN_PARAMETER_SWEEP_SQL = f"""
WITH sized AS (
    SELECT file_name, point_idx, altitude_m, unnest([1, 4, 7, 15]) AS window_size FROM ({ENRICH_POINTS_SQL})),
smoothed AS (
    SELECT *, list_sort(list(altitude_m) FILTER (altitude_m IS NOT NULL) OVER (
            PARTITION BY file_name, window_size ORDER BY point_idx
            ROWS BETWEEN window_size // 2 PRECEDING AND window_size // 2 FOLLOWING)) AS nearby,
        (nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1]) / 2 AS m
    FROM sized),
rises AS (SELECT *, m - lag(m) OVER (PARTITION BY file_name, window_size ORDER BY point_idx) AS rise FROM smoothed)
SELECT file_name, window_size, threshold_cm, coalesce(sum(rise) FILTER (rise > threshold_cm / 100), 0) AS gain_m,
    count(*) FILTER (rise > threshold_cm / 100) AS n_rises
FROM rises, unnest([0, 40, 80, 200]) AS thresholds (threshold_cm) GROUP BY file_name, window_size, threshold_cm"""
