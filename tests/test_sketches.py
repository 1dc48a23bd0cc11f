"""Sketch estimates match the exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from switchback.operators import sketches
from switchback.operators.sketches import PERCENTILES
from switchback.operators.trends import ALL_PERIODS, ALL_TYPES
from switchback.queries.enrichment import ENRICH_POINTS_SQL
from switchback.queries.maps import approx_explored_cells
from switchback.queries.quality import approx_point_quantiles
from tests.brute_force import group_rows, filter_valid_points
from tests.building import at, points
from tests.comparing import collect_rows, run_duckdb_query


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    readings = (
        {
            "activity_short": point["activity_short"],
            "measure": measure,
            "value": point[measure],
        }
        for point in run_duckdb_query(ENRICH_POINTS_SQL, data_dir)
        for measure in ("speed_kmh", "altitude_m")
        if point[measure] is not None
    )
    readings_by_key = group_rows(readings, "activity_short", "measure")
    estimates_by_key = group_rows(
        collect_rows(approx_point_quantiles(spark, data_dir).orderBy("pct")),
        "activity_short",
        "measure",
    )
    assert set(estimates_by_key) == set(readings_by_key)
    for key, rows in estimates_by_key.items():
        values = sorted(reading["value"] for reading in readings_by_key[key])
        assert [(row["pct"], row["n_values"]) for row in rows] == [
            (pct, len(values)) for pct in PERCENTILES
        ]
        assert [row["estimate"] for row in rows] == sorted(
            row["estimate"] for row in rows
        )
        for row in rows:
            assert (
                bisect_left(values, row["estimate"])
                <= (row["pct"] + 0.5) / 100 * len(values) + 1
            )
            assert (
                bisect_right(values, row["estimate"])
                >= (row["pct"] - 0.5) / 100 * len(values) - 1
            )


def test_explored_cell_estimates_are_within_five_percent(spark, data_dir):
    visits = (
        {"activity_short": label, "month_label": month, "cell": point["cell"]}
        for point in filter_valid_points(run_duckdb_query(ENRICH_POINTS_SQL, data_dir))
        if point["date"]
        for label in (point["activity_short"], "")
        for month in (f"{point['date']:%Y-%m}", "all")
    )
    visits_by_key = group_rows(visits, "activity_short", "month_label")
    estimates = collect_rows(approx_explored_cells(spark, data_dir))
    assert len(estimates) == len(visits_by_key)
    for row in estimates:
        group = visits_by_key[row["activity_short"], row["month_label"]]
        assert row["n_points"] == len(group)
        assert row["approx_cells"] == pytest.approx(
            len({visit["cell"] for visit in group}), rel=0.05, abs=2
        )


def test_grand_total_is_zero_without_valid_timestamped_points(spark):
    empty_sketches_df = sketches.build_monthly_cell_sketches(
        points(spark, [{"lat": 45, "lon": 5}, {"lat": 0, "lon": 0, "time": at(0)}])
    )
    assert list(
        map(tuple, sketches.estimate_explored_cells(empty_sketches_df).collect())
    ) == [(ALL_TYPES, ALL_PERIODS, 0, 0)]
