"""Queries that compute distance, elevation gain and speed from live GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import motion
from switchback.queries.fragments import DISTINCT_FIXES_SQL, haversine_sql
from switchback.sources.tables import read_table

_WINDOWS_SQL = """WINDOW segment AS (PARTITION BY source_path, trk_idx, seg_idx ORDER BY pt_idx),
    track AS (PARTITION BY source_path, trk_idx ORDER BY seg_idx, pt_idx)"""


def fix_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground distance between consecutive fixes and its running total per track, excluding GPS jumps."""
    return motion.compute_fix_distances(read_table(spark, data_dir, "gps_fixes"))


FIX_DISTANCES_SQL = f"""
WITH neighbours AS (
    SELECT *, lag(lat) OVER segment AS lat0, lag(lon) OVER segment AS lon0 FROM ({DISTINCT_FIXES_SQL}) {_WINDOWS_SQL}),
steps AS (
    SELECT *,
        CASE WHEN lat + lon + lat0 + lon0 IS NULL THEN NULL
             WHEN abs(lat - lat0) > 0.2 OR abs(lon - lon0) > 0.2 THEN {haversine_sql("lat", "lon", "lat0", "lon0")}
             ELSE 6378137 * pi() / 180 * sqrt(pow(lat - lat0, 2) + pow((lon - lon0) * cos(radians(lat)), 2))
        END AS raw_step_m,
        CASE WHEN raw_step_m < 200 THEN raw_step_m ELSE 0 END AS step_m
    FROM neighbours)
SELECT source_path, trk_idx, seg_idx, pt_idx, raw_step_m, step_m, sum(step_m) OVER track AS distance_m
FROM steps {_WINDOWS_SQL}"""


def fix_elevation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsmoothed elevation gain between consecutive fixes and its running total per track."""
    return motion.compute_fix_elevation_gain(read_table(spark, data_dir, "gps_fixes"))


FIX_ELEVATION_GAIN_SQL = f"""
WITH rises AS (SELECT *, greatest(ele - lag(ele) OVER segment, 0) AS rise_m FROM ({DISTINCT_FIXES_SQL}) {_WINDOWS_SQL})
SELECT source_path, trk_idx, seg_idx, pt_idx, rise_m, sum(rise_m) OVER track AS dplus_m_cum FROM rises {_WINDOWS_SQL}"""


def fix_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor speed at each fix, falling back to speed derived from distance and time."""
    return motion.compute_fix_speeds(read_table(spark, data_dir, "gps_fixes"))


def sensor_speed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor speed with GPS-derived speed for each recording that has a speed sensor."""
    return motion.compare_sensor_speeds(fix_speeds(spark, data_dir))
