"""Property-based tests of invariants that hold for any stored points, regardless of partitioning."""

from __future__ import annotations

import math
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from switchback.operators.enrich import EnrichmentSettings, enrich_points
from switchback.operators.summary import summarise_enriched_points, summarise_points
from switchback.scratch import materialize
from tests.brute_force import group_rows
from tests.building import at, points
from tests.comparing import assert_same_rows, collect_rows

MEASUREMENT_STRATEGY = st.one_of(
    st.integers(0, 4000).map(lambda tenths: tenths / 10),
    st.sampled_from([None, math.nan, math.inf]),
)
POINT_STRATEGY = st.fixed_dictionaries(
    {
        "file_name": st.sampled_from(
            ["activity.gpx", "activity.gpx", "a.gpx", "A.gpx"]
        ),
        "activity_type": st.sampled_from([None, "", "Ride", "Run"]),
        "lat": MEASUREMENT_STRATEGY,
        "altitude_m": MEASUREMENT_STRATEGY,
        "distance_m": MEASUREMENT_STRATEGY,
        "time": st.one_of(st.none(), st.integers(0, 20)).map(at),
    }
)


@pytest.mark.parametrize("window", [None, 12])
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(POINT_STRATEGY, min_size=120, max_size=150))
def test_enrichment_preserves_all_points_and_is_independent_of_partitioning(
    spark, block_size, window, rows
):
    points_df = points(spark, rows)
    enrichment_settings = EnrichmentSettings(window=window)
    block_size(1000)
    unsplit_rows = collect_rows(
        enrich_points(points_df, enrichment_settings).orderBy("point_idx")
    )
    expected_summary = collect_rows(
        summarise_points(points_df, enrichment_settings, track_ids=True)
    )

    assert len(unsplit_rows) == len(rows)
    for activity_points in group_rows(unsplit_rows, "file_name").values():
        assert [point["point_idx"] for point in activity_points] == list(
            range(len(activity_points))
        )
        assert all(
            a["dplus_cum_m"] <= b["dplus_cum_m"] for a, b in pairwise(activity_points)
        )

    block_size(3)
    split_df = materialize(
        enrich_points(points_df.repartition(5), enrichment_settings), "enriched"
    )
    assert_same_rows(split_df, unsplit_rows)
    assert_same_rows(summarise_enriched_points(split_df), expected_summary)
