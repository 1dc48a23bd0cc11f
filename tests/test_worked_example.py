"""End-to-end tests from raw GPX to explorer metrics, using three small recordings with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from switchback.operators import charts, routes, selection
from switchback.operators.enrich import (
    EnrichmentSettings,
    enrich_points,
    compute_step_metrics,
)
from switchback.operators.motion import measure_points
from switchback.operators.summary import summarise_enriched_points
from switchback.scratch import materialize
from switchback.sources.gpx import explode_gpx_points, parse_gpx_documents
from tests.building import at, make_df, gpx, points, trk, trkpt
from tests.comparing import collect_rows, values

# Covers an altitude spike, a 334 m jump, a missing elevation, a new segment, a duplicate timestamp and four sensor values.
RIDE_GPX = gpx(
    trk(
        [
            trkpt(45.000, ele=100, time=at(0)),
            trkpt(45.001, ele=102, time=at(10)),
            trkpt(45.002, ele=150, time="2024-01-15T23:00:00+01:00Z", sensor=5),
            trkpt(45.005, ele=106, time=at(30)),
            trkpt(45.006, time=at(40), sensor=50),
        ],
        [
            trkpt(45.007, ele=110, time=at(50)),
            trkpt(45.008, ele=112, time=at(60), sensor=0),
            trkpt(45.009, ele=112.5, time=at(60), sensor="bad"),
        ],
        label="Ride",
    )
)
TWO_TRACKS_GPX = gpx(
    trk([trkpt(46 + i / 1000, ele=200, time=at(60 * i)) for i in (0, 1)], label="Run"),
    trk(
        [trkpt(46 + i / 1000, ele=200, time=at(60 * i)) for i in (2, 3, 4)],
        label="Hike",
    ),
)
MINIMAL_GPX = gpx(trk([trkpt(47.000), trkpt(47.001)]))


@pytest.fixture(scope="module")
def enriched(spark):
    xml_by_path = {"a.gpx": RIDE_GPX, "b.gpx": TWO_TRACKS_GPX, "c.gpx": MINIMAL_GPX}
    documents_df = make_df(
        spark,
        "gpx_documents",
        ({"source_path": path, "gpx_xml": xml} for path, xml in xml_by_path.items()),
    )
    measured_df = measure_points(explode_gpx_points(parse_gpx_documents(documents_df)))
    points_df = materialize(
        measured_df.selectExpr("*", "struct(trk_idx, seg_idx, pt_idx) AS row_no"),
        "points",
    )
    return materialize(enrich_points(points_df), "enriched")


@pytest.fixture(scope="module")
def summary(enriched):
    return materialize(summarise_enriched_points(enriched), "summary")


@pytest.mark.parametrize(
    ("file_name", "column", "expected"),
    [
        (
            "a.gpx",
            "distance_m",
            [0, 111.32, 222.64, 222.64, 333.96, 333.96, 445.28, 556.6],
        ),
        ("a.gpx", "dplus_m_cum", [0, 2, 50, 50, 50, 50, 52, 52.5]),
        ("a.gpx", "speed_kmh", [0, 40.08, 18, 0, 50, 0, 40.08, 0]),
        ("a.gpx", "altitude_smooth_m", [104, 104, 106, 108, 111, 112, 111, 112]),
        (
            "a.gpx",
            "distance_step_m",
            [None, 111.32, 111.32, 0, 111.32, 0, 111.32, 111.32],
        ),
        ("a.gpx", "dplus_cum_m", [0, 0, 2, 4, 7, 8, 8, 9]),
        ("a.gpx", "time_s", [0, 10, 20, 30, 40, 50, 60, 60]),
        ("a.gpx", "date", [date(2024, 1, 15)] * 2 + [date(2024, 1, 16)] * 6),
        ("b.gpx", "distance_m", [0, 111.32, 0, 111.32, 222.64]),
        ("b.gpx", "distance_step_m", [None, 111.32, 0, 111.32, 111.32]),
        ("b.gpx", "speed_kmh", [0, 6.68, 0, 6.68, 6.68]),
        ("c.gpx", "time_s", [0, 1]),
        ("c.gpx", "altitude_smooth_m", [None, None]),
    ],
)
def test_enriched_point_columns(enriched, file_name, column, expected):
    assert values(
        enriched.filter(f"file_name = '{file_name}'"), column, "point_idx"
    ) == pytest.approx(expected)


def test_summary_reports_the_longest_track_and_the_first_label(summary):
    metrics_df = summary.select(
        "track_id",
        "total_distance_m",
        "total_dplus_m",
        "activity_type",
        "lat_start",
        "duration_h",
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        (0, 556.6, 9, "Road", 45, 1 / 60),
        (1, 222.64, 0, "Run", 46, 1 / 15),
        (2, 111.32, 0, "Other", 47, None),
    ]


def test_explorer_filter_options_and_totals_cover_all_activities(summary):
    assert values(selection.activity_types(summary), "activity_type", "position") == [
        "Road",
        "Run",
        "Other",
    ]
    assert tuple(selection.compute_filter_bounds(summary).first()) == pytest.approx(
        (0.11132, 1.5566, 0, 10, 1 / 60, 1 / 15)
    )
    assert tuple(selection.compute_overall_totals(summary).first()) == pytest.approx(
        (3, 0.89056, 9)
    )


def test_default_filter_excludes_activity_without_timestamps(summary):
    kpis = charts.activity_kpis(selection.filter_activities(summary)).first()
    assert tuple(kpis) == pytest.approx(
        (2, True, 0.77924, 9, 1 / 12, "0.8", "9", "0.1")
    )


def test_longest_route_includes_activity_totals(enriched, summary):
    route_rows = collect_rows(
        routes.route_points(enriched, selection.filter_activities(summary), n=1)
    )
    assert sorted(row["point_idx"] for row in route_rows) == list(range(8))
    assert {
        (row["trace_id"], row["activity_type"], row["total_dplus_m"])
        for row in route_rows
    } == {("a.gpx_0", "Road", 9)}


def test_tooltips_round_measures_and_preserve_nulls(summary):
    tooltips_df = (
        charts.format_measures(summary)
        .orderBy("track_id")
        .select("km_text", "dplus_text", "hours_text")
    )
    assert list(map(tuple, tooltips_df.collect())) == [
        ("0.6", "9", "0.0"),
        ("0.2", "0", "0.1"),
        ("0.1", "0", None),
    ]


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (None, [1, 9, None, 3, 5]),
        (2, [1, 9, None, 3, 5]),
        (3, [5, 5, 6, 4, 4]),
        (4, [5, 3, 4, 5, 4]),
        (5, [5, 3, 4, 5, 4]),
    ],
)
def test_smoothing_windows(spark, window, expected):
    steps = compute_step_metrics(
        points(spark, ({"altitude_m": alt} for alt in (1, 9, None, 3, 5))),
        EnrichmentSettings(window=window),
    )
    assert values(steps.to_frame(), "altitude_smooth_m", "row_no") == expected


def test_max_jump_is_inclusive_and_elevation_gain_threshold_is_exclusive(spark):
    rows = [
        {"distance_m": dist, "altitude_m": alt}
        for dist, alt in zip((0, 200, 401, 300, None), (0, 0.8, 2, None, 5))
    ]
    steps_df = compute_step_metrics(
        points(spark, rows), EnrichmentSettings(window=None)
    ).to_frame()
    assert values(steps_df, "distance_step_m", "row_no") == [None, 200, 0, 0, None]
    assert values(steps_df, "dplus_step_m", "row_no") == [0, 0, 1.2, 0, 0]
    lenient_df = compute_step_metrics(
        points(spark, rows),
        EnrichmentSettings(window=None, epsilon_m=0, max_jump_m=300),
    ).to_frame()
    assert values(lenient_df, "distance_step_m", "row_no") == [None, 200, 201, 0, None]
    assert values(lenient_df, "dplus_step_m", "row_no") == [0, 0.8, 1.2, 0, 0]
