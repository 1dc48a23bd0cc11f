"""Streaming jobs match their batch results despite out-of-order input, multiple micro-batches and a crash."""

from __future__ import annotations

import os
import random
import time

import pytest

from switchback.operators.motion import measure_points
from switchback.queries import live
from switchback.sources.gpx import explode_gpx_points, parse_gpx_documents
from switchback.sources.tables import read_table, read_tables, stream_table
from switchback.streaming.ingest import ArchiveExtraction, GpxIngest, SummaryUpserts
from switchback.streaming.monitoring import HourlyFixes, LiveHeatmap
from switchback.streaming.standings import GroupStandings
from switchback.streaming.tracks import LiveTrackTotals, RecordingSessions
from tests import brute_force
from tests.building import append_to_table
from tests.comparing import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    values,
)
from tests.odd_files import EDGE_CASE_ARCHIVES, EDGE_CASE_DOCUMENTS


@pytest.fixture
def replay(spark, tmp_path, stop_before_commit):
    """Replay rows in two batches, crashing the job in the second just before `last_table` commits, then restarting it.

    The second batch is a backfill: its file's modification time is a year earlier than the first's.
    """

    def run(make_job, table: str, rows: list[dict], last_table: str):
        def process_available_input():
            job = make_job(spark, str(tmp_path / "store"))
            job.run(stream_table(spark, str(tmp_path), table))
            return job

        shuffled_rows = random.Random(0).sample(rows, len(rows))
        append_to_table(tmp_path, table, shuffled_rows[::2])
        process_available_input()
        append_to_table(tmp_path, table, shuffled_rows[1::2])
        os.utime(
            tmp_path / f"{table}.parquet/part-1.parquet",
            (0, time.time() - 365 * 86_400),
        )
        with stop_before_commit(last_table):
            process_available_input()
        return process_available_input()

    return run


@pytest.fixture(scope="module")
def fixes(odd_dir) -> list[dict]:
    return read_table_rows(odd_dir, "gps_fixes")


def test_track_totals_include_late_fixes(replay, odd_dir, fixes):
    job = replay(
        lambda *args: LiveTrackTotals(*args, leg_fixes=4),
        "gps_fixes",
        fixes,
        "track_totals",
    )
    assert_same_rows(
        job.read(), run_duckdb_query(live.STREAM_LIVE_TRACK_TOTALS_SQL, odd_dir)
    )


def test_late_fixes_merge_sessions(replay, odd_dir, fixes):
    job = replay(RecordingSessions, "gps_fixes", fixes, "sessions")
    assert_same_rows(
        job.read(), run_duckdb_query(live.STREAM_RECORDING_SESSIONS_SQL, odd_dir)
    )
    assert set(values(job.sessions.read(as_of=0), "session_start")) - set(
        values(job.read(), "session_start")
    )


def test_heatmap_deduplicates_fixes(replay, odd_dir, fixes):
    assert_same_rows(
        replay(LiveHeatmap, "gps_fixes", fixes, "cells").read(),
        run_duckdb_query(live.STREAM_HEATMAP_SQL, odd_dir),
    )


def test_running_stream_ingests_new_files(spark, tmp_path, odd_dir, fixes):
    append_to_table(tmp_path, "gps_fixes", fixes[::2])
    append_to_table(tmp_path / "upload", "gps_fixes", fixes[1::2])
    job = LiveHeatmap(spark, str(tmp_path / "store"))
    (query,) = job.start(
        stream_table(spark, str(tmp_path), "gps_fixes"), every="1 second"
    )
    try:
        query.processAllAvailable()
        # Files must appear atomically in the source directory.
        (tmp_path / "gps_fixes.parquet/later.parquet").hardlink_to(
            tmp_path / "upload/gps_fixes.parquet/part-0.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.cells.latest_version() == 1
    assert_same_rows(job.read(), run_duckdb_query(live.STREAM_HEATMAP_SQL, odd_dir))


def test_hourly_metrics_match_batch_and_null_timestamps_are_stored_separately(
    replay, odd_dir, fixes
):
    job = replay(HourlyFixes, "gps_fixes", fixes, "hours")
    assert_same_rows(
        job.read(), run_duckdb_query(live.STREAM_HOURLY_FIXES_SQL, odd_dir)
    )
    assert job.untimed.read().count() == len(
        run_duckdb_query("SELECT DISTINCT * FROM gps_fixes WHERE time IS NULL", odd_dir)
    )


def test_group_standings_use_max_distance_across_batches(spark, replay, odd_dir):
    lookup_dfs = read_tables(spark, odd_dir, "activity_uploads", "athletes")
    job = replay(
        lambda *args: GroupStandings(*args, *lookup_dfs),
        "track_points",
        read_table_rows(odd_dir, "track_points"),
        "standings",
    )
    assert_same_rows(
        job.read(), run_duckdb_query(live.STREAM_GROUP_STANDINGS_SQL, odd_dir)
    )


def test_summary_upserts_apply_revisions_across_batches(spark, replay, odd_dir):
    points_df = read_table(spark, odd_dir, "track_points")
    revisions = read_table_rows(odd_dir, "point_revisions")
    job = replay(
        lambda *args: SummaryUpserts(*args, points_df),
        "point_revisions",
        revisions,
        "summary",
    )
    assert_same_rows(
        job.read(), run_duckdb_query(live.STREAM_SUMMARY_UPSERTS_SQL, odd_dir)
    )


def test_older_archive_does_not_overwrite_newer_file(replay):
    job = replay(ArchiveExtraction, "gpx_archives", EDGE_CASE_ARCHIVES, "gpx_files")
    columns = (
        "file_name",
        "archive_id",
        "uploaded_at",
        "sha256",
        "content",
        "n_versions",
    )
    assert_same_rows(
        job.files().select(*columns),
        select_columns(brute_force.build_gpx_store(EDGE_CASE_ARCHIVES), *columns),
    )
    assert values(job.quarantine.read(), "archive_id", "archive_id") == [6, 8, 10, 11]


def test_document_points_are_appended_exactly_once(spark, replay, tmp_path):
    job = replay(GpxIngest, "gpx_documents", EDGE_CASE_DOCUMENTS, "documents")
    parsed_df = parse_gpx_documents(read_table(spark, str(tmp_path), "gpx_documents"))
    assert_same_rows(job.points.read(), measure_points(explode_gpx_points(parsed_df)))
    assert_same_rows(
        job.quarantine.read().select("source_path"),
        parsed_df.filter("status = 'bad'").select("source_path"),
    )


def test_archive_stream_matches_reference_on_sample_data(spark, sample_dir):
    store = brute_force.build_gpx_store(read_table_rows(sample_dir, "gpx_archives"))
    expected = select_columns(
        store,
        "file_name",
        "archive_id",
        "uploaded_at",
        "size_bytes",
        "sha256",
        "n_versions",
    )
    assert_same_rows(live.stream_archive_extraction(spark, sample_dir), expected)


def test_document_stream_matches_batch_on_sample_data(spark, sample_dir):
    parsed_df = parse_gpx_documents(read_table(spark, sample_dir, "gpx_documents"))
    points_by_document = brute_force.group_rows(
        collect_rows(measure_points(explode_gpx_points(parsed_df))), "source_path"
    )

    def compute_totals(points: list[dict]) -> dict:
        tracks = brute_force.group_rows(points, "trk_idx").values()
        return {
            "n_points": len(points),
            "distance_m": sum(
                (max(point["distance_m"] for point in track) for track in tracks), 0.0
            ),
            "dplus_m": sum(
                (max(point["dplus_m_cum"] for point in track) for track in tracks), 0.0
            ),
            "max_speed_kmh": max(
                (point["speed_kmh"] for point in points), default=None
            ),
            "last_time": max(
                (point["time"] for point in points if point["time"]), default=None
            ),
        }

    statuses = collect_rows(
        parsed_df.filter("status <> 'skipped'").select("source_path", "status")
    )
    expected = [
        {**document, **compute_totals(points_by_document[document["source_path"]])}
        for document in statuses
    ]
    assert_same_rows(live.stream_gpx_ingest(spark, sample_dir), expected)
