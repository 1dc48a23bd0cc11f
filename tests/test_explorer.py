"""Edge-case tests for selections, charts, maps and the published report."""

from __future__ import annotations

import pytest

from switchback.operators import charts, routes
from switchback.operators.selection import Selection, filter_activities, has_matches
from switchback.operators.summary import summarise_points
from switchback.plans.publishing import publish_report
from switchback.queries import explorer
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL
from switchback.schemas import SUMMARY
from switchback.sources.tables import read_table
from tests.building import make_df, points
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query, values


def summary(spark, *rows: dict):
    defaults = {
        "activity_type": "Road",
        "total_distance_km": 10,
        "total_dplus_m": 100,
        "duration_h": 1,
    }
    return make_df(
        spark,
        SUMMARY,
        (
            {"file_name": f"{i}.gpx", "track_id": i, **defaults, **row}
            for i, row in enumerate(rows)
        ),
    )


def make_distance_summary(spark, *distances_km: float):
    return summary(spark, *({"total_distance_km": km} for km in distances_km))


def get_view_row_counts(manifest_df) -> dict[str, int]:
    return {row["view_name"]: row["n_rows"] for row in collect_rows(manifest_df)}


def test_ranges_are_inclusive_and_empty_type_list_matches_nothing(spark):
    activities_df = make_distance_summary(spark, 1.9, 2, 60, 60.1, None)
    assert values(
        filter_activities(activities_df, Selection(distance_km=(2, 60))),
        "track_id",
        "track_id",
    ) == [1, 2]
    assert values(
        filter_activities(activities_df, Selection(distance_km=(None, 2))),
        "track_id",
        "track_id",
    ) == [0, 1]
    assert has_matches(
        filter_activities(activities_df, Selection(types=["Road", "it's"]))
    )
    assert not has_matches(filter_activities(activities_df, Selection(types=[])))


def test_histogram_edge_cases(spark):
    def compute_bins(*distances_km: float) -> list[tuple]:
        return sorted(
            map(
                tuple,
                charts.distance_histogram(
                    make_distance_summary(spark, *distances_km)
                ).collect(),
            )
        )

    assert compute_bins(0, 2, 100, 100) == [
        (1, 0, 2, 1),
        (2, 2, 4, 1),
        (50, 98, 100, 2),
    ]
    assert compute_bins(7, 7) == [(1, 7, 7, 2)]
    assert compute_bins() == []


def test_trend_line_requires_three_activities_and_two_distinct_distances(spark):
    pairs_by_type = {
        "few": [(1, 1), (2, 2)],
        "upright": [(1, 1), (1, 2), (1, 3)],
        "level": [(1, 0.1), (2, 0.1), (3, 0.1)],
    }
    pairs_by_type["sloped"] = [(1, 15), (2, 25), (4, 45)]
    rows = [
        {"activity_type": activity_type, "total_distance_km": x, "total_dplus_m": y}
        for activity_type, pairs in pairs_by_type.items()
        for x, y in pairs
    ]
    fits = {
        row[0]: row[2:]
        for row in charts.fit_gain_per_km(summary(spark, *rows)).collect()
    }
    assert fits.pop("sloped") == pytest.approx((10, 5, 1))
    assert fits == {
        "few": (None, None, None),
        "upright": (None, None, None),
        "level": (0, 0.1, None),
    }


def test_scatter_sample_is_capped_per_type_and_weights_sum_to_row_count(spark):
    sample_df = charts.sample_scatter_points(
        summary(spark, *[{}] * 95, {"activity_type": "Run"}), per_type=5
    )
    assert sorted(values(sample_df, "weight")) == [1] + [19] * 5


def test_activity_without_start_position_has_route_but_no_marker(spark):
    activities_df = summary(
        spark,
        {"total_distance_km": 99, "lat_start": 45},
        {"lat_start": 45, "lon_start": 5},
    )
    assert values(routes.start_markers(activities_df, n=1), "file_name") == ["1.gpx"]
    rows = [{"file_name": "0.gpx", "lat": 45}] + [
        {"file_name": "1.gpx", "lat": 9 - i, "lon": i} for i in range(5)
    ]
    polylines_df = routes.build_route_polylines(
        routes.route_points(points(spark, rows), activities_df), chunk_points=2
    )
    assert values(polylines_df, "lats", "rank_no") == [[], [9, 8, 7, 6, 5]]


def test_viewport_can_span_antimeridian(spark):
    points_df = points(
        spark,
        ({"lat": 0, "lon": lon} for lon in (178, 179.5, None, -179.5, -178, -179)),
    )
    passes_df = routes.clip_routes_to_viewport(
        points_df, routes.Viewport(south=-1, north=1, west=179, east=-179)
    )
    assert sorted(
        map(
            tuple,
            passes_df.select("pass_no", "start_idx", "end_idx", "n_points").collect(),
        )
    ) == [
        (1, 1, 3, 2),
        (2, 5, 5, 1),
    ]


def test_report_lists_tables_for_default_selection(spark, sample_dir):
    has_metrics = "total_distance_km + total_dplus_m + duration_h IS NOT NULL"
    default_selection_sql = (
        f"SELECT * FROM ({ACTIVITY_SUMMARY_SQL}) WHERE {has_metrics}"
    )
    manifest_df = explorer.publish_report(spark, sample_dir)
    row_counts = get_view_row_counts(manifest_df)
    definitions = {
        name: getattr(explorer, f"{name.upper()}_SQL") for name in row_counts
    }
    assert len(row_counts) == 7
    assert row_counts == {
        name: len(
            run_duckdb_query(
                sql.replace(explorer.FILTER_ACTIVITIES_SQL, default_selection_sql),
                sample_dir,
            )
        )
        for name, sql in definitions.items()
    }
    assert set(values(manifest_df, "n_selected")) == {
        len(run_duckdb_query(default_selection_sql, sample_dir))
    }


def test_published_tables_match_sql_definitions(spark, sample_dir, tmp_path):
    points_df = read_table(spark, sample_dir, "track_points")
    selection = Selection(types=["Road", "Run", "Trail"], distance_km=(1, None))
    selection_sql = f"""SELECT * FROM ({ACTIVITY_SUMMARY_SQL}) WHERE activity_type IN ('Road', 'Run', 'Trail')
        AND total_distance_km >= 1 AND total_dplus_m + duration_h IS NOT NULL"""
    manifest_df = publish_report(
        summarise_points(points_df, track_ids=True), points_df, str(tmp_path), selection
    ).table
    for name, n_rows in get_view_row_counts(manifest_df).items():
        definition = getattr(explorer, f"{name.upper()}_SQL").replace(
            explorer.FILTER_ACTIVITIES_SQL, selection_sql
        )
        assert n_rows > 0
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            run_duckdb_query(definition, sample_dir),
        )


def test_empty_selection_overwrites_report_with_empty_tables(spark, tmp_path):
    activities_df = summary(spark, {})
    points_df = points(spark, [{"file_name": "0.gpx"}])
    row_counts = get_view_row_counts(
        publish_report(activities_df, points_df, str(tmp_path)).table
    )
    assert [name for name, n_rows in row_counts.items() if n_rows != 1] == [
        "start_markers"
    ]
    empty_report = publish_report(
        activities_df, points_df, str(tmp_path), Selection(types=[])
    )
    assert get_view_row_counts(empty_report.table) == dict.fromkeys(row_counts, 0)
