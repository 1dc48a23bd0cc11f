"""Check region, start place, route and polyline operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from switchback.operators import footprints, simplify
from switchback.operators.components import connected_components
from switchback.operators.consensus import consensus_routes
from switchback.operators.enrich import EnrichmentSettings
from switchback.operators.joins import join_within_radius, self_join_within_radius
from switchback.operators.places import cluster_start_places
from switchback.operators.simplify import simplify_routes
from switchback.queries import maps
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL, ENRICH_POINTS_SQL
from switchback.schemas import SUMMARY
from switchback.scratch import materialize
from tests import brute_force
from tests.building import DEGREES_PER_METRE, at, make_df, points
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

ROUTE_MEMBER_SCHEMA = {
    "file_name": "STRING",
    "n_cells": "BIGINT",
    "route_name": "STRING",
    "route_size": "BIGINT",
}


def test_connected_components_on_chain_star_and_random_edges(spark, block_size):
    block_size(15)
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(200)]
        + [(5, 5), (1, 0)]
    )
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    result_rows = collect_rows(
        connected_components(
            make_df(
                spark,
                {"a": "BIGINT", "b": "BIGINT"},
                ({"a": a, "b": b} for a, b in edges),
            )
        )
    )
    expected = brute_force.components(
        sum(edges, ()), lambda node: sum((edge for edge in edges if node in edge), ())
    )
    components = [
        sorted(row["node"] for row in group)
        for group in brute_force.group_rows(result_rows, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, expected))


@pytest.mark.usefixtures("small_blocks")
def test_radius_joins_find_all_pairs_in_dense_areas_and_across_grid_boundaries(spark):
    rng = random.Random(4)
    positions = [
        (
            lat + rng.uniform(-0.004, 0.004),
            (lon + rng.uniform(-0.006, 0.006) + 180) % 360 - 180,
        )
        for lat, lon in [(0, 0), (0, 90), (84.99, 30), (-16, 180)] * 50
    ]
    rows = ({"id": i, "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(positions))
    df = make_df(spark, {"id": "INT", "lat": "DOUBLE", "lon": "DOUBLE"}, rows)
    expected = [
        (i, j)
        for (i, a), (j, b) in product(enumerate(positions), repeat=2)
        if brute_force.haversine(a, b) <= 250
    ]
    assert (
        sorted(
            (row["id"], row["other_id"])
            for row in collect_rows(join_within_radius(df, df, 250))
        )
        == expected
    )
    self_join_pairs = [
        tuple(sorted((row["id"], row["other_id"])))
        for row in collect_rows(self_join_within_radius(df, 250, "id"))
    ]
    assert sorted(self_join_pairs) == [(i, j) for i, j in expected if i <= j]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_explored_regions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        maps.explored_regions(spark, data_dir),
        brute_force.find_explored_regions(read_table_rows(data_dir, "track_points")),
    )


def test_start_place_clusters_on_sample_data(spark, sample_dir):
    expected = brute_force.start_places(
        run_duckdb_query(ACTIVITY_SUMMARY_SQL, sample_dir)
    )
    assert_same_rows(maps.start_place_clusters(spark, sample_dir), expected)


def test_start_place_clusters_with_dense_groups_at_radius_boundary(spark):
    rng = random.Random(5)
    positions_m = [(0.0, 0.0)] * 60 + [
        (rng.uniform(500, 2500), rng.uniform(-1000, 1000)) for _ in range(170)
    ]
    # Add three diagonal lines of start points. Only the closest pairs between the first two lines are within the
    # clustering radius; the third line is out of range of both.
    for offset in (0, 149.99, 300.02):
        positions_m += [
            (5000 + (offset + 3 * i) / math.sqrt(2), (offset - 3 * i) / math.sqrt(2))
            for i in range(25)
        ]
    starts = [
        (north * DEGREES_PER_METRE, east * DEGREES_PER_METRE % 360 - 180)
        for north, east in positions_m
    ]
    starts += [(0, 0)] * 5 + [(None, 5), (86, 5)]
    rng.shuffle(starts)
    summary_rows = [
        {"file_name": f"{i}.gpx", "lat_start": lat, "lon_start": lon}
        for i, (lat, lon) in enumerate(starts)
    ]
    expected = brute_force.start_places(summary_rows)
    assert {row["start_kind"] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        cluster_start_places(make_df(spark, SUMMARY, summary_rows)), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_simplified_routes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        maps.simplify_routes(spark, data_dir),
        brute_force.simplified_routes(run_duckdb_query(ENRICH_POINTS_SQL, data_dir)),
    )


@pytest.mark.usefixtures("small_blocks")
def test_simplify_routes_handles_segments_too_long_for_one_task(spark):
    rng = random.Random(6)
    polylines = {
        "loop": [
            (
                45 + 0.02 * math.sin(i / 110) + rng.gauss(0, 2e-4),
                5 + 0.02 * math.cos(i / 110),
            )
            for i in range(690)
        ],
        "straight": [(45 + i * 1e-4, 5) for i in range(400)],
        "standing": [(45, 5)] * 300,
        "laps": [(45, 5), (45.001, 5), (45.001, 5.001), (45, 5.001)] * 61,
        "single": [(45, 5)],
    }
    polylines["loop"].append(polylines["loop"][0])
    rows = [
        {"file_name": name, "point_idx": i, "lat": float(lat), "lon": float(lon)}
        for name, polyline in polylines.items()
        for i, (lat, lon) in enumerate(polyline)
    ]
    assert_same_rows(
        simplify_routes(points(spark, rows)), brute_force.simplified_routes(rows)
    )


def test_simplify_pass_count_does_not_grow_with_lap_count(
    spark, block_size, monkeypatch
):
    def materialize_spy(df, label):
        materialized_labels.append(label)
        return materialize(df, label)

    def count_passes(n_laps: int) -> int:
        circuits = {
            "square": [(45.0, 5.0), (45.001, 5.0), (45.001, 5.001), (45.0, 5.001)],
            "oval": [
                (
                    45 + math.sin(i * math.tau / 7) / 500,
                    5 + math.cos(i * math.tau / 7) / 200,
                )
                for i in range(7)
            ],
        }
        rows = [
            {"file_name": name, "point_idx": i, "lat": lat, "lon": lon}
            for name, lap in circuits.items()
            for i, (lat, lon) in enumerate(lap * n_laps)
        ]
        materialized_labels.clear()
        assert_same_rows(
            simplify_routes(points(spark, rows)), brute_force.simplified_routes(rows)
        )
        return materialized_labels.count("spans")

    materialized_labels = []
    block_size(6)
    monkeypatch.setattr(simplify, "materialize", materialize_spy)
    assert count_passes(200) <= count_passes(25) <= 8


@pytest.fixture(scope="module")
def crowded_routes() -> list[dict]:
    """Return track points for many overlapping footprints with similarities near the thresholds.

    Includes exact duplicates and one large footprint.
    """
    rng = random.Random(8)
    route_cells = [[*range(7)], [*range(10)], [*range(4)], [*range(-150, 150)]] + [
        [*range(100, 108)]
    ] * 9
    for _ in range(260):
        first_cell = rng.choice([20, 22, 26, 40])
        route_cells.append(
            [cell for cell in range(first_cell, first_cell + 18) if rng.random() < 0.6]
            + rng.sample(range(60, 70), 1)
        )
    return [
        {
            "file_name": f"{recording_idx}.gpx",
            "lat": (cell // 12 + 0.5) / 200,
            "lon": (cell % 12 - 5.5) / 200,
        }
        for recording_idx, cells in enumerate(route_cells)
        for cell in cells
    ]


def test_habitual_routes_on_sample_data(spark, sample_dir):
    assert_same_rows(
        maps.habitual_routes(spark, sample_dir),
        brute_force.find_habitual_routes(read_table_rows(sample_dir, "track_points")),
    )


def test_cluster_similar_routes_matches_brute_force_on_overlapping_routes(
    spark, block_size, crowded_routes
):
    block_size(100)
    assert_same_rows(
        footprints.cluster_similar_routes(points(spark, crowded_routes)),
        brute_force.find_habitual_routes(crowded_routes),
    )


def assert_valid_suggestions(suggestions: list[dict], track_points: list[dict]) -> None:
    suggestions_by_file = brute_force.group_rows(
        sorted(suggestions, key=lambda row: row["rank_no"]), "file_name"
    )
    exact_similarities = brute_force.compute_similarities(track_points)
    assert set(suggestions_by_file) <= set(exact_similarities)
    for name, similarities in exact_similarities.items():
        top_scores = sorted(
            (score for score in similarities.values() if score >= 0.5), reverse=True
        )[:5]
        sort_keys = [
            (-row["similarity"], row["similar_file"])
            for row in suggestions_by_file[name]
        ]
        assert [row["rank_no"] for row in suggestions_by_file[name]] == list(
            range(1, len(top_scores) + 1)
        )
        assert sort_keys == sorted(
            {
                (-similarities[similar_file], similar_file)
                for _, similar_file in sort_keys
            }
        )
        assert all(
            row["similarity"] >= max(top_scores[-1] - 0.1, 0.5)
            for row in suggestions_by_file[name]
        )


def test_approx_similar_routes_on_sample_data(spark, sample_dir):
    assert_valid_suggestions(
        collect_rows(maps.approx_similar_routes(spark, sample_dir)),
        read_table_rows(sample_dir, "track_points"),
    )


def test_approx_similar_routes_on_overlapping_routes(spark, block_size, crowded_routes):
    block_size(100)
    assert_valid_suggestions(
        collect_rows(
            footprints.find_approx_similar_routes(points(spark, crowded_routes))
        ),
        crowded_routes,
    )


def test_consensus_route_is_more_accurate_than_individual_recordings(spark):
    """Use a circle of 1 km radius across the antimeridian, recorded with random direction, start point and pace."""
    rng = random.Random(9)
    radius_m = 1000
    noise_m = 12
    n_recordings = 16
    rows = []
    for recording_idx in range(n_recordings):
        n_points = rng.randrange(60, 120)
        start_angle = rng.uniform(0, math.tau)
        direction = rng.choice([-1, 1])
        for i in range(n_points + 1):
            angle = start_angle + direction * math.tau * i / n_points
            radius_deg = rng.gauss(radius_m, noise_m) * DEGREES_PER_METRE
            position = {
                "lat": radius_deg * math.sin(angle),
                "lon": radius_deg * math.cos(angle) % 360 - 180,
            }
            altitude = (
                {"altitude_m": rng.gauss(200 + 50 * math.sin(angle), 4)}
                if recording_idx
                else {}
            )
            rows.append(
                {
                    "file_name": f"{recording_idx}.gpx",
                    "time": at(i),
                    **altitude,
                    **(position if i != 30 else {}),
                }
            )
    members = (
        {
            "file_name": f"{n}.gpx",
            "n_cells": 16,
            "route_name": "0.gpx",
            "route_size": 16,
        }
        for n in range(n_recordings)
    )
    routes_df = make_df(spark, ROUTE_MEMBER_SCHEMA, members)

    polyline = collect_rows(
        consensus_routes(points(spark, rows), routes_df).orderBy("vertex_no")
    )
    errors = [
        brute_force.haversine((0, 180), (vertex["lat"], vertex["lon"])) - radius_m
        for vertex in polyline
    ]
    assert [vertex["vertex_no"] for vertex in polyline] == list(
        range(1, len(polyline) + 1)
    )
    assert math.sqrt(sum(error**2 for error in errors) / len(errors)) < noise_m / 3
    assert polyline[-1]["distance_m"] == pytest.approx(math.tau * radius_m, rel=0.03)
    true_altitudes = [
        200 + 50 * vertex["lat"] / DEGREES_PER_METRE / radius_m for vertex in polyline
    ]
    assert [vertex["altitude_m"] for vertex in polyline] == pytest.approx(
        true_altitudes, abs=3
    )


def test_consensus_excludes_outliers_with_sparse_points_or_only_two_recordings(spark):
    """Use straight 10 km routes. In one recording of each, the sixth point is an outlier 20 km off the route."""
    route_specs = {"sparse": (500, 4), "twice": (50, 2), "sparse twice": (1000, 2)}
    rows = [
        {
            "file_name": f"{name} {recording_idx}",
            "lat": 10 + i * spacing_m * DEGREES_PER_METRE,
            "lon": 5
            + (4 * recording_idx + 20_000 * ((recording_idx, i) == (0, 5)))
            * DEGREES_PER_METRE,
            "altitude_m": i * spacing_m / 100,
        }
        for name, (spacing_m, n_recordings) in route_specs.items()
        for recording_idx in range(n_recordings)
        for i in range(10_000 // spacing_m + 1)
    ]
    members = (
        {
            "file_name": f"{name} {recording_idx}",
            "n_cells": 18,
            "route_name": name,
            "route_size": n_recordings,
        }
        for name, (_, n_recordings) in route_specs.items()
        for recording_idx in range(n_recordings)
    )
    consensus_df = consensus_routes(
        points(spark, rows),
        make_df(spark, ROUTE_MEMBER_SCHEMA, members),
        settings=EnrichmentSettings(window=None),
    )
    polylines = brute_force.group_rows(collect_rows(consensus_df), "route_name")
    assert set(polylines) == set(route_specs)
    for polyline in polylines.values():
        assert max(vertex["distance_m"] for vertex in polyline) == pytest.approx(
            10_000, abs=150
        )
        assert all(
            abs(vertex["lon"] - 5) < 15 * DEGREES_PER_METRE for vertex in polyline
        )
        expected = [
            (vertex["lat"] - 10) / DEGREES_PER_METRE / 100 for vertex in polyline
        ]
        assert [vertex["altitude_m"] for vertex in polyline] == pytest.approx(
            expected, abs=0.01
        )
    assert len(polylines["sparse"]) > 85


def test_consensus_covers_every_repeated_route_in_sample_data(spark, sample_dir):
    routes = brute_force.find_habitual_routes(
        read_table_rows(sample_dir, "track_points")
    )
    vertices = collect_rows(maps.consensus_routes(spark, sample_dir))
    assert {row["route_name"] for row in vertices} == {
        row["route_name"] for row in routes if row["route_size"] >= 2
    }
    assert all(
        row["route_size"] / 2 <= row["n_recordings"] <= row["route_size"]
        for row in vertices
    )
