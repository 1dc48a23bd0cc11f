"""Streaming queries that process all available rows of a table and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.queries.enrichment import REVISED_SUMMARY_SQL
from switchback.queries.fixes import FIX_DISTANCES_SQL, FIX_ELEVATION_GAIN_SQL
from switchback.queries.fragments import (
    CELL_COLUMNS_SQL,
    DISTINCT_FIXES_SQL,
    FILE_OWNERS_SQL,
    SHORT_LABEL_SQL,
    STORED_POINTS_SQL,
    USABLE_POSITION_SQL,
    seconds_between_sql,
)
from switchback.scratch import new_scratch_path
from switchback.sources.tables import read_table, read_tables, stream_table
from switchback.streaming.ingest import ArchiveExtraction, GpxIngest, SummaryUpserts
from switchback.streaming.monitoring import HourlyFixes, LiveHeatmap
from switchback.streaming.standings import GroupStandings
from switchback.streaming.tracks import LiveTrackTotals, RecordingSessions


def stream_archive_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ZIP exports into the flat GPX store and list its files with their version counts."""
    job = ArchiveExtraction(spark, new_scratch_path(spark, "live-extraction"))
    files = job.run(stream_table(spark, data_dir, "gpx_archives"))
    return files.select(
        "file_name", "archive_id", "uploaded_at", "size_bytes", "sha256", "n_versions"
    )


def stream_gpx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPX stream and return each document's status and the totals of its stored points."""
    return GpxIngest(spark, new_scratch_path(spark, "live-ingest")).run(
        stream_table(spark, data_dir, "gpx_documents")
    )


def stream_summary_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed revisions into the stored activity summary and return the result."""
    job = SummaryUpserts(
        spark,
        new_scratch_path(spark, "live-summary"),
        read_table(spark, data_dir, "track_points"),
    )
    return job.run(stream_table(spark, data_dir, "point_revisions"))


STREAM_SUMMARY_UPSERTS_SQL = REVISED_SUMMARY_SQL


def stream_live_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, raw elevation gain and last position of each live track."""
    job = LiveTrackTotals(spark, new_scratch_path(spark, "live-tracks"))
    return job.run(stream_table(spark, data_dir, "gps_fixes"))


STREAM_LIVE_TRACK_TOTALS_SQL = f"""
SELECT source_path, trk_idx, count(*) AS n_fixes, max(distance_m) AS distance_m, max(dplus_m_cum) AS dplus_m,
    last(lat ORDER BY seg_idx, pt_idx) AS last_lat, last(lon ORDER BY seg_idx, pt_idx) AS last_lon,
    min(time) AS first_time, max(time) AS last_time
FROM ({DISTINCT_FIXES_SQL}) NATURAL JOIN ({FIX_DISTANCES_SQL}) NATURAL JOIN ({FIX_ELEVATION_GAIN_SQL})
GROUP BY source_path, trk_idx"""


def stream_hourly_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active recordings, fixes and late-arriving fixes per hour and activity type."""
    return HourlyFixes(spark, new_scratch_path(spark, "live-hours")).run(
        stream_table(spark, data_dir, "gps_fixes")
    )


STREAM_HOURLY_FIXES_SQL = f"""
SELECT date_trunc('hour', time) AS hour_start, {SHORT_LABEL_SQL} AS activity_short, count(*) AS n_fixes,
    count(DISTINCT source_path) AS n_recordings, count(*) FILTER ({seconds_between_sql("time", "received_at")} > 600) AS n_late,
    max({seconds_between_sql("time", "received_at")}) AS max_delay_s
FROM ({DISTINCT_FIXES_SQL}) WHERE time IS NOT NULL GROUP BY hour_start, activity_short"""


def stream_recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split live recordings into sessions at gaps of more than five minutes."""
    job = RecordingSessions(spark, new_scratch_path(spark, "live-sessions"))
    return job.run(stream_table(spark, data_dir, "gps_fixes"))


STREAM_RECORDING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, {seconds_between_sql("lag(time) OVER (PARTITION BY source_path ORDER BY time)", "time")} AS gap_s
    FROM ({DISTINCT_FIXES_SQL}) WHERE time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap_s > 300) OVER (PARTITION BY source_path ORDER BY time) AS run FROM gaps)
SELECT source_path, min(time) AS session_start, max(time) AS session_end,
    {seconds_between_sql("min(time)", "max(time)")} AS duration_s, count(*) AS n_fixes
FROM numbered GROUP BY source_path, run"""


def stream_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed fixes by grid cell for the live heatmap."""
    return LiveHeatmap(spark, new_scratch_path(spark, "live-heatmap")).run(
        stream_table(spark, data_dir, "gps_fixes")
    )


STREAM_HEATMAP_SQL = f"""
SELECT {CELL_COLUMNS_SQL}, count(*) AS n_fixes, count(DISTINCT source_path) AS n_recordings,
    min(time) AS first_seen, max(time) AS last_seen
FROM ({DISTINCT_FIXES_SQL}) WHERE {USABLE_POSITION_SQL} GROUP BY cell_lat, cell_lon"""


def stream_group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all points and return the distance standings by group (family or club)."""
    uploads, athletes = read_tables(spark, data_dir, "activity_uploads", "athletes")
    job = GroupStandings(
        spark, new_scratch_path(spark, "live-standings"), uploads, athletes
    )
    return job.run(stream_table(spark, data_dir, "track_points"))


STREAM_GROUP_STANDINGS_SQL = f"""
WITH files AS (SELECT file_name, coalesce(max(distance_m), 0) / 1000 AS km FROM ({STORED_POINTS_SQL}) GROUP BY file_name)
SELECT group_id, count(DISTINCT athlete_id) AS n_athletes, count(*) AS n_activities, sum(km) AS total_km,
    max(km) AS longest_km
FROM files JOIN ({FILE_OWNERS_SQL}) USING (file_name) JOIN athletes USING (athlete_id)
WHERE group_id IS NOT NULL GROUP BY group_id"""
