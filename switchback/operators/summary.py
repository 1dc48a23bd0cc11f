"""Aggregate points into one row per activity: distance, elevation gain, duration, type and start location.

Cumulative distance resets for each track, so a multi-track file reports the distance of its longest track,
while elevation gain and duration cover all tracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from switchback.functions.labels import normalize_activity
from switchback.functions.sql import Expression, alias_columns
from switchback.functions.units import duration_hours, metres_to_km
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    POINT_POSITION,
    EnrichmentSettings,
    assign_track_ids,
    nullify_non_finite,
    compute_step_metrics,
)
from switchback.operators.ordering import OrderedGroups
from switchback.schemas import SUMMARY, SUMMARY_METRICS


def summarise_enriched_points(enriched: DataFrame) -> DataFrame:
    """Build the activity summary from enriched points."""
    summary = _aggregate(
        enriched,
        ["file_name", "track_id"],
        "point_idx",
        "activity_short",
        total_dplus_m="max(dplus_cum_m)",
    )
    return summary.selectExpr(*SUMMARY)


def summarise_points(
    points: DataFrame,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    *,
    track_ids: bool = False,
    **extra_aggs: Expression,
) -> DataFrame:
    """Build the activity summary directly from stored points, skipping point indexing and running totals.

    `track_id` is opt-in because it requires a global sort of file names. Any `extra_aggs` over the
    columns of `compute_step_metrics` are computed in the same pass.
    """
    steps = compute_step_metrics(points, settings)
    summary = summarise_steps(steps, **extra_aggs)
    if track_ids:
        return assign_track_ids(summary, steps.n_groups).selectExpr(
            *SUMMARY, *extra_aggs
        )
    return summary.selectExpr("file_name", *SUMMARY_METRICS, *extra_aggs)


def summarise_steps(steps: OrderedGroups, **extra_aggs: Expression) -> DataFrame:
    """Aggregate the output of `compute_step_metrics` per activity, computing any `extra_aggs` in the same pass."""
    return _aggregate_points(
        steps.to_frame(), total_dplus_m="sum(dplus_step_m)", **extra_aggs
    )


def summarise_points_without_gain(points: DataFrame) -> DataFrame:
    """Build the summary without gain or `track_id`. No other metric needs adjacent rows, so points are not shuffled."""
    return _aggregate_points(nullify_non_finite(points))


def _aggregate_points(points: DataFrame, **extra_aggs: Expression) -> DataFrame:
    summary = _aggregate(
        points, ["file_name"], POINT_POSITION, "activity_type", **extra_aggs
    )
    return summary.withColumn("activity_type", normalize_activity("activity_type"))


def _aggregate(
    points: DataFrame,
    keys: Sequence[str],
    position: str,
    label: str,
    **extra_aggs: Expression,
) -> DataFrame:
    summary = points.groupBy(*keys).agg(
        *alias_columns(
            total_distance_m="max(distance_m)",
            activity_type=f"min_by({label}, {position})",
            start_time="min(time)",
            end_time="max(time)",
            lat_start=f"min_by(lat, {position}) FILTER (WHERE lat IS NOT NULL)",
            lon_start=f"min_by(lon, {position}) FILTER (WHERE lon IS NOT NULL)",
            **extra_aggs,
        )
    )
    return summary.withColumns(
        {
            "total_distance_km": metres_to_km("total_distance_m"),
            "duration_h": duration_hours("start_time", "end_time"),
        }
    )
