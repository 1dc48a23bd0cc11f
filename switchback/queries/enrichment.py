"""Queries that enrich and summarise stored points and apply revisions to the point and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.plans import enrichment
from switchback.plans.revisions import PointStore, SummaryStore
from switchback.queries.fragments import (
    POINT_COLUMNS_SQL,
    SHORT_LABEL_SQL,
    STORED_POINTS_SQL,
    paris_date_sql,
    seconds_between_sql,
)
from switchback.queries.ingest import READ_POINTS_CSV_SQL
from switchback.schemas import POINT
from switchback.scratch import new_scratch_path
from switchback.sources.tables import read_table


def _enriched_points_sql(points_sql: str) -> str:
    return f"""
WITH smoothed AS (
    SELECT *, dense_rank() OVER (ORDER BY file_name) - 1 AS track_id, row_number() OVER activity - 1 AS point_idx,
        list_sort(list(altitude_m) FILTER (altitude_m IS NOT NULL)
                  OVER (activity ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS nearby,
        (nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1]) / 2 AS altitude_smooth_m,
        distance_m - lag(distance_m) OVER activity AS step
    FROM ({points_sql}) WINDOW activity AS (PARTITION BY file_name ORDER BY time NULLS LAST, row_no)),
rises AS (
    SELECT *, altitude_smooth_m - lag(altitude_smooth_m) OVER (PARTITION BY file_name ORDER BY point_idx) AS rise,
        CASE WHEN rise > 0.8 THEN rise ELSE 0 END AS dplus_step_m
    FROM smoothed)
SELECT {", ".join(POINT)}, track_id, point_idx, altitude_smooth_m,
    CASE WHEN step < 0 OR step > 200 THEN 0 ELSE step END AS distance_step_m,
    dplus_step_m, sum(dplus_step_m) OVER (file ORDER BY point_idx) AS dplus_cum_m,
    CASE WHEN count(time) OVER file >= 2 THEN {seconds_between_sql("min(time) OVER file", "time")} ELSE point_idx END AS time_s,
    {SHORT_LABEL_SQL} AS activity_short, {paris_date_sql("time")} AS date
FROM rises WINDOW file AS (PARTITION BY file_name)"""


def _summary_sql(points_sql: str) -> str:
    return f"""
SELECT file_name, track_id, max(distance_m) AS total_distance_m, max(dplus_cum_m) AS total_dplus_m,
    arg_min(activity_short, point_idx) AS activity_type, min(time) AS start_time, max(time) AS end_time,
    arg_min(lat, point_idx) AS lat_start, arg_min(lon, point_idx) AS lon_start,
    max(distance_m) / 1000 AS total_distance_km, (epoch_us(max(time)) - epoch_us(min(time))) / 3.6e9 AS duration_h
FROM ({_enriched_points_sql(points_sql)}) GROUP BY file_name, track_id"""


def enrich_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort, index, smooth and label all stored points, and write them to the enriched table."""
    points = read_table(spark, data_dir, "track_points")
    return enrichment.store_enriched(
        points, new_scratch_path(spark, "enrichment")
    ).table


ENRICH_POINTS_SQL = _enriched_points_sql(STORED_POINTS_SQL)


def enrich_point_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the point CSV lines, write the 18-column CSV, and read it back."""
    lines = read_table(spark, data_dir, "point_csv_lines")
    return enrichment.enrich_point_csv(
        lines, new_scratch_path(spark, "enrichment")
    ).table


ENRICH_POINT_CSV_SQL = _enriched_points_sql(
    f"SELECT *, line_no AS row_no FROM ({READ_POINTS_CSV_SQL})"
)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary row per activity: distance, elevation gain, duration, type and start position."""
    return enrichment.store_summary(
        enrich_points(spark, data_dir), new_scratch_path(spark, "summary")
    ).table


ACTIVITY_SUMMARY_SQL = _summary_sql(STORED_POINTS_SQL)


def merge_point_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge file-level updates, inserts and deletes into a stored copy of the point table."""
    store = PointStore(spark, new_scratch_path(spark, "point-store"))
    store.initialise(read_table(spark, data_dir, "track_points"))
    store.merge(read_table(spark, data_dir, "point_revisions"))
    return store.read()


MERGE_POINT_REVISIONS_SQL = f"""
WITH latest AS (SELECT * FROM point_revisions QUALIFY revision_no = max(revision_no) OVER (PARTITION BY file_name))
SELECT {POINT_COLUMNS_SQL}, revision_no, row_no FROM latest QUALIFY NOT bool_or(removed) OVER (PARTITION BY file_name)
UNION ALL
SELECT {POINT_COLUMNS_SQL}, NULL, row_no FROM track_points WHERE file_name NOT IN (SELECT file_name FROM point_revisions)"""

REVISED_SUMMARY_SQL = f"""
SELECT file_name, revision_no, summary.* EXCLUDE (file_name, track_id)
FROM ({_summary_sql(f"SELECT * FROM ({MERGE_POINT_REVISIONS_SQL})")}) summary
JOIN (SELECT DISTINCT file_name, revision_no FROM ({MERGE_POINT_REVISIONS_SQL})) USING (file_name)"""


def refresh_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to a stored summary and return each file with its change type."""
    store = SummaryStore(spark, new_scratch_path(spark, "summary-store"))
    store.initialise(read_table(spark, data_dir, "track_points"))
    store.refresh(read_table(spark, data_dir, "point_revisions"))
    return store.changes()


REFRESH_ACTIVITY_SUMMARY_SQL = f"""
SELECT file_name,
    CASE WHEN original.file_name IS NULL THEN 'inserted' WHEN revised.file_name IS NULL THEN 'deleted'
         WHEN revision_no IS NULL THEN 'kept' ELSE 'updated' END AS change_kind,
    revised.* EXCLUDE (file_name, revision_no)
FROM ({REVISED_SUMMARY_SQL}) revised
FULL JOIN (SELECT DISTINCT file_name FROM track_points) original USING (file_name)"""
