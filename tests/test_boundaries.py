"""Boundary tests: run queries on inputs at or just past each threshold and compare with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest

from switchback.queries import athletes, efforts, explorer, maps, quality, trends
from tests.building import DEGREES_PER_METRE, at, append_to_table, numbered
from tests.comparing import assert_same_rows

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
HILL_DISTANCES_M = [0, 40, 80, 85, 285, 289.75, 295, 300]


def make_recording(file_name: str, **columns: list) -> list[dict]:
    """Build track point rows from one list of values per column. Times are given in seconds."""
    rows = [
        {"file_name": file_name, **dict(zip(columns, row))}
        for row in zip(*columns.values())
    ]
    return [{**row, "time": at(row.get("time"))} for row in rows]


def make_hill_recording(
    file_name: str, top_m: float = 120, distances_m: list = HILL_DISTANCES_M
) -> list[dict]:
    return make_recording(
        file_name,
        time=range(0, 80, 10),
        distance_m=distances_m,
        altitude_m=[100] * 4 + [top_m] * 4,
    )


def assert_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on a `track_points` table containing only the given rows."""

    def run_query(query, rows: list[dict]):
        data_dir = tmp_path_factory.mktemp("points")
        append_to_table(data_dir, "track_points", numbered(rows))
        return query(spark, str(data_dir))

    return run_query


@pytest.fixture(scope="module")
def club(tmp_path_factory) -> str:
    """Write a dataset of single-point activities and return its directory.

    `a1` and `a2` are one second apart across New Year in Paris time. That day is a Monday, so the week changes too.
    """
    activities = [
        ("a1", [1, 1], "Run", datetime(2023, 12, 31, 22, 59, 59), 10, 45.0),
        ("a2", [1, None], "Run", datetime(2023, 12, 31, 23), 10, 45.003),
        ("a3", [1], "Ride", datetime(2024, 1, 28, 23), 30, 45.0051),
        ("a4", [1], "Ride", datetime(2024, 2, 5, 12), 31, 45.0),
        ("b", [2], "Run", datetime(2024, 1, 10), 40, None),
        ("c", [3], "Run", datetime(2024, 1, 10), 5, None),
        ("d", [4], "Run", datetime(2024, 1, 10), 4, None),
        ("disputed", [1, 2], "Run", datetime(2024, 3, 10), 100, 85.1),
        ("untimed", [5], "Hike", None, None, None),
    ]
    rows = (
        {
            "file_name": name,
            "activity_type": label,
            "time": time,
            "distance_m": km and 1000 * km,
            "lat": lat,
            "lon": 5,
        }
        for name, _, label, time, km, lat in activities
    )
    uploads = (
        {"file_name": name, "athlete_id": athlete_id}
        for name, uploader_ids, *_ in activities
        for athlete_id in uploader_ids
    )
    selections = [
        {"activity_types": ["Run"], "min_km": 10, "max_km": 10, "route_limit": 1},
        {"activity_types": []},
        {"min_km": 11, "max_km": 9},
        {"route_limit": 0},
        {"activity_types": ["Ride", "Road"]},
    ]
    data_dir = tmp_path_factory.mktemp("club")
    append_to_table(data_dir, "track_points", numbered(rows))
    append_to_table(data_dir, "activity_uploads", numbered(uploads, "upload_id"))
    append_to_table(
        data_dir,
        "athletes",
        numbered(
            ({"group_id": group_id} for group_id in (1, 1, 1, 1, None, 2)), "athlete_id"
        ),
    )
    append_to_table(data_dir, "saved_selections", numbered(selections, "selection_id"))
    return str(data_dir)


def test_pace_metrics_at_time_gap_speed_and_split_boundaries(run):
    distances_m = [0, 60, 260, 289.75, 489.75, 689.75, 889.75, 1000]
    rows = make_recording(
        "a", time=[0, 120, 241, 301, 311, 321, 331, 341], distance_m=distances_m
    )
    rows += make_recording("b", time=[0, 60, 61, 120.5], distance_m=[0, 0, 10, 10])
    assert_rows(
        run(efforts.moving_time, rows),
        ("a", 160.0, 181.0, 3.6 * 770.25 / 160, 1, 181.0),
        ("b", 1.0, 119.5, 36.0, 1, 60.0),
    )
    assert_rows(
        run(efforts.kilometre_splits, rows[:8]),
        ("a", 1, 7, 889.75, 0.0, 331.0, 3.6 * 889.75 / 331),
        ("a", 2, 1, 110.25, 0.0, 10.0, 39.69),
    )
    assert_rows(run(efforts.best_efforts, rows), ("a", 1000, 0, 7, 341.0, 1000.0))


def test_climb_at_exact_minimum_gain_and_length(run):
    below_threshold_rows = make_hill_recording(
        "low", top_m=119.999
    ) + make_hill_recording("short", distances_m=[*HILL_DISTANCES_M[:-1], 299.99])
    assert_rows(
        run(efforts.detect_climbs, make_hill_recording("a") + below_threshold_rows),
        ("a", 0, 7, 300.0, 20.0, 20 / 3, 70.0),
    )
    assert_rows(
        run(efforts.elevation_profiles, make_hill_recording("a")),
        ("a", 0, 100.0),
        ("a", 250, 116.5),
    )
    assert_rows(
        run(efforts.speed_by_grade, make_hill_recording("a")),
        ("Other", 0, 5, 0.09525, 50 / 3600, 6.858),
        ("Other", 10, 1, 0.2, 10 / 3600, 72.0),
    )


def test_altitude_spike_counts_as_gain_only_if_unsmoothed_and_above_threshold(run):
    param_grid = product((1, 4, 7, 15), (0, 40, 80, 200))
    expected = (
        (
            "a",
            window,
            epsilon_cm,
            *((2.0, 1) if window == 1 and epsilon_cm < 200 else (0.0, 0)),
        )
        for window, epsilon_cm in param_grid
    )
    assert_rows(
        run(efforts.gain_parameter_sweep, make_recording("a", altitude_m=[0, 2, 0])),
        *expected,
    )


def test_climb_attempts_at_position_length_and_time_boundaries(spark, tmp_path):
    def make_attempt(
        file_name: str, times_s: list, distances_m: list, north_offsets_m: list
    ) -> list[dict]:
        lats = [10 + offset_m * DEGREES_PER_METRE for offset_m in north_offsets_m]
        return make_recording(
            file_name,
            time=times_s,
            distance_m=distances_m,
            lat=lats,
            lon=[5] * len(lats),
        )

    rows = [
        {**row, "lat": 10 + m * DEGREES_PER_METRE, "lon": 5}
        for row, m in zip(make_hill_recording("known"), HILL_DISTANCES_M)
    ]
    attempts = {
        1: make_attempt("shortest", [0, 1, 50], [0, 120, 240], [-99.9, 150, 399.9]),
        2: make_attempt("longest", [0, 1, 50], [0, 180, 360], [0, 150, 300]),
        3: make_attempt(
            "stuck clock",
            [0, 10, 70, 70, 70, 200],
            [0, 0, 0, 150, 300, 300],
            [0, 0, 0, 150, 300, 300],
        ),
        4: make_attempt("too short", [0, 1, 2], [0, 120, 239.99], [0, 150, 300]),
        5: make_attempt("too long", [0, 1, 2], [0, 180, 360.01], [0, 150, 300]),
        6: make_attempt("too far", [0, 1, 2], [0, 150, 300], [0, 150, 400.1]),
        7: make_attempt("downhill", [0, 1, 2], [0, 150, 300], [300, 150, 0]),
    }
    append_to_table(tmp_path, "track_points", numbered(sum(attempts.values(), rows)))
    append_to_table(
        tmp_path,
        "activity_uploads",
        (
            {**points[0], "athlete_id": athlete_id}
            for athlete_id, points in attempts.items()
        ),
    )
    assert_rows(
        efforts.climb_leaderboards(spark, str(tmp_path)),
        ("known", 0, "Other", 1, 1, 50.0, 1),
        ("known", 0, "Other", 2, 1, 50.0, 1),
        ("known", 0, "Other", 3, 1, 60.0, 3),
    )


def test_athlete_comparison_and_leaderboard_exclude_disputed_activities(spark, club):
    assert_rows(
        athletes.athlete_comparison(spark, club).drop("total_dplus_m", "total_h"),
        (1, 1, 4, 81.0, 31.0, "Road", 81 / 130),
        *(
            (athlete_id, 1, 1, km, km, "Run", km / 130)
            for athlete_id, km in [(2, 40.0), (3, 5.0), (4, 4.0)]
        ),
        (5, None, 1, 0.0, None, "Hike", None),
        (6, 2, 0, 0.0, None, None, None),
    )
    assert_rows(
        athletes.group_leaderboard(spark, club).drop("group_id", "total_dplus_m"),
        (DECEMBER, 1, 1, 1, 10.0),
        (JANUARY, 1, 1, 2, 40.0),
        (JANUARY, 2, 1, 1, 40.0),
        (JANUARY, 3, 3, 1, 5.0),
        (FEBRUARY, 1, 1, 1, 31.0),
    )


def test_athlete_history_at_year_and_28_day_window_boundaries(spark, club):
    def run_for_athlete(query):
        return query(spark, club).filter("athlete_id = 1").drop("athlete_id")

    assert_rows(
        run_for_athlete(athletes.athlete_progress).select(
            "file_name", "seq_no", "year_to_date_km", "last_28_days_km", "is_record"
        ),
        ("a1", 1, 10.0, 10.0, True),
        ("a2", 2, 10.0, 20.0, False),
        ("a3", 3, 40.0, 30.0, True),
        ("a4", 4, 71.0, 61.0, True),
    )
    assert_rows(
        run_for_athlete(athletes.weekly_streaks),
        (date(2023, 12, 25), date(2024, 1, 1), 2, 2, 20.0, True),
        (date(2024, 1, 29), date(2024, 2, 5), 2, 2, 61.0, False),
    )
    assert_rows(
        run_for_athlete(athletes.athlete_exploration),
        (DECEMBER, 1, 1, 1),
        (JANUARY, 2, 1, 2),
        (FEBRUARY, 1, 0, 2),
    )


def test_trends_include_subtotals_and_months_without_activity(spark, club):
    assert_rows(
        trends.totals_by_type_and_year(spark, club).drop("total_dplus_m", "total_h"),
        *((label, "2023", 1, 10.0, 10.0, 10.0) for label in ("Run", "")),
        ("Run", "2024", 5, 159.0, 10.0, 100.0),
        ("Run", "all", 6, 169.0, 10.0, 100.0),
        *(("Road", year, 2, 61.0, 30.5, 31.0) for year in ("2024", "all")),
        *(
            (*group_key, 1, 0.0, None, None)
            for group_key in [("Hike", "none"), ("Hike", "all"), ("", "none")]
        ),
        ("", "2024", 7, 220.0, 30.0, 100.0),
        ("", "all", 9, 230.0, 20.0, 100.0),
    )
    run_trends_df = trends.monthly_trends(spark, club).filter("activity_type = 'Run'")
    assert_rows(
        run_trends_df.drop("activity_type", "total_dplus_m", "total_h"),
        (DECEMBER, 1, 10.0, None, None, 10.0),
        (JANUARY, 4, 59.0, 10.0, None, 69.0),
        (FEBRUARY, 0, 0.0, 59.0, None, 69.0),
        (MARCH, 1, 100.0, 0.0, None, 169.0),
    )


def test_start_zones_and_saved_selections(spark, club):
    assert_rows(
        maps.busiest_start_zones(spark, club),
        (1, 9000, 1000, 3, 51.0, "Run", 45.001, 5.0),
        (2, 9001, 1000, 1, 30.0, "Road", 45.0051, 5.0),
    )
    assert_rows(
        explorer.selection_kpis(spark, club).drop("total_dplus_m", "total_h"),
        (1, True, 2, 2, 20.0),
        (2, False, 0, 0, 0.0),
        (3, False, 0, 0, 0.0),
        (4, True, 8, 5, 230.0),
        (5, True, 2, 2, 61.0),
    )
    longest_df = explorer.selection_longest_activities(spark, club).select(
        "selection_id", "rank_no", "file_name"
    )
    assert_rows(longest_df, (1, 1, "a1"), (5, 1, "a4"), (5, 2, "a3"))


def test_recording_across_midnight_with_mixed_labels_and_quality_issues(run):
    rows = make_recording(
        "a",
        time=[20, 20, 19.999999, None, 0],
        activity_type=["Run", "Run", "Run", None, "Run "],
        distance_m=[150, 150, 100, None, 0],
        altitude_m=[0, 0, 25, 25.5, 0],
        lat=[85, 85, 85.01, 0, None],
        lon=[180, 180, 0, 0, 5],
    )
    assert_rows(
        run(trends.daily_totals, rows),
        (date(2024, 1, 15), "Run ", 1, 1, 0.0, 0.0),
        (date(2024, 1, 15), "Run", 1, 1, 0.1, 0.0),
        (date(2024, 1, 16), "Run", 2, 1, 0.05, 0.0),
    )
    assert_rows(
        run(quality.activity_label_usage, rows),
        ("Run", "Run", True, 3, 1, 0),
        ("Run ", "Run ", False, 1, 1, 1),
        ("", "Other", False, 1, 1, 0),
    )
    assert_rows(
        run(
            quality.recording_quality,
            rows + make_recording("b", altitude_m=[0, 25.5, 0, None]),
        ),
        ("a", 5, 1, 0, 3, 1, 1, 1, 1, 0),
        ("b", 4, 4, 1, 4, 1, 0, 0, 0, 1),
    )


def test_duplicates_require_same_positions_in_same_order(run):
    lats_by_file = {
        "a": [1, 2],
        "B": [1, 2],
        "reversed": [2, 1],
        "longer": [1, 2, 2],
        "lost": [None],
        "also lost": [None],
    }
    rows = [
        row
        for name, lats in lats_by_file.items()
        for row in make_recording(name, lat=lats, lon=[5] * 3)
    ]
    rows[0]["altitude_m"] = 7
    assert_rows(
        run(quality.duplicate_activities, rows),
        ("B", "B", True, 2, 2),
        ("a", "B", False, 2, 2),
    )


def test_heatmap_tiles_at_antimeridian(run):
    rows = make_recording("a", lat=[0, 0, 0], lon=[180, 180, -180]) + make_recording(
        "b", lat=[0, 0], lon=[180, 0]
    )
    east_tiles, west_tiles = (
        [(z, x * (2**z - 1), 2 ** (z - 1)) for z in (5, 8, 11, 14)] for x in (1, 0)
    )
    assert_rows(
        run(maps.heatmap_tiles, rows),
        *((*t, 3, 2, 1.0) for t in east_tiles),
        *((*t, 1, 1, 0.5) for t in west_tiles),
    )


def test_shared_outings_require_ten_minutes_within_250_metres(run):
    def make_stationary_track(
        file_name: str, north_m: float, n_minutes: int
    ) -> list[dict]:
        times_s = range(0, 120 * n_minutes, 120)
        return make_recording(
            file_name,
            time=times_s,
            lat=[north_m * DEGREES_PER_METRE] * 10,
            lon=[180] * 10,
        )

    rows = (
        make_stationary_track("b", 0, 10)
        + make_stationary_track("a", 249.9, 10)
        + make_stationary_track("far", -250.1, 10)
        + make_stationary_track("brief", 1, 9)
    )
    assert_rows(run(maps.shared_outings, rows), ("a", "b", 10, at(-40), at(1040)))
