"""Climb detection, elevation profiles and smoothing parameter sweeps, computed from stored points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from switchback.functions.sql import double, alias_columns
from switchback.functions.units import seconds_between
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    index_points,
    compute_step_metrics,
    order_points,
    smooth_altitude,
    smoothing_radius,
)
from switchback.operators.ordering import RunningAggregate
from switchback.operators.pacing import with_progress

MIN_CLIMB_GAIN_M = 20
MIN_CLIMB_LENGTH_M = 300
PROFILE_SPACING_M = 250
SWEEP_WINDOWS = (1, 4, 7, 15)
SWEEP_THRESHOLDS_CM = (0, 40, 80, 200)

_SAMPLES_PER_ARRAY = 10_000


def detect_climbs(
    points: DataFrame,
    min_gain_m: float = MIN_CLIMB_GAIN_M,
    min_length_m: float = MIN_CLIMB_LENGTH_M,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Find segments of non-decreasing smoothed altitude that meet the minimum gain and length."""
    return aggregate_climbs(
        assign_ascent_numbers(points, settings), min_gain_m, min_length_m
    )


def assign_ascent_numbers(
    points: DataFrame, settings: EnrichmentSettings = DEFAULT_ENRICHMENT
) -> DataFrame:
    """Add step metrics, `point_idx`, `progress_cm` and `ascent_no` to each point.

    `ascent_no` increments whenever the altitude change is negative or null.
    """
    steps = index_points(with_progress(compute_step_metrics(points, settings)))
    return steps.accumulate(
        ascent_no=RunningAggregate("sum", "INT((altitude_change_m >= 0) IS NOT TRUE)")
    ).to_frame()


def aggregate_climbs(
    ascent_points: DataFrame,
    min_gain_m: float = MIN_CLIMB_GAIN_M,
    min_length_m: float = MIN_CLIMB_LENGTH_M,
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate the output of `assign_ascent_numbers` into climbs, as in `detect_climbs`.

    `extra_aggs` maps additional output columns to SQL aggregates over each climb's points.
    """
    ascents = ascent_points.groupBy("file_name", "ascent_no").agg(
        *alias_columns(
            start_idx="min(point_idx)",
            end_idx="max(point_idx)",
            length_m="(max(progress_cm) - min(progress_cm)) / 100",
            gain_m="max(altitude_smooth_m) - min(altitude_smooth_m)",
            elapsed_s=seconds_between(
                "min_by(time, point_idx)", "max_by(time, point_idx)"
            ),
            **extra_aggs,
        )
    )
    climbs = ascents.filter(
        f"end_idx > start_idx AND length_m >= {double(min_length_m)} AND round(gain_m, 3) >= {double(min_gain_m)}"
    )
    return climbs.selectExpr(
        "* EXCEPT (ascent_no, elapsed_s)",
        "try_divide(100 * gain_m, length_m) AS grade_pct",
        "elapsed_s",
    )


def elevation_profiles(
    points: DataFrame,
    spacing_m: int = PROFILE_SPACING_M,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Resample each activity's smoothed altitude every `spacing_m` metres using linear interpolation."""
    steps = with_progress(compute_step_metrics(points, settings))
    points_with_altitude = steps.to_frame().filter("altitude_smooth_m IS NOT NULL")
    knots = points_with_altitude.groupBy("file_name", "progress_cm").agg(
        *alias_columns(knot_m="min_by(altitude_smooth_m, struct(time_order, row_no))")
    )
    ordered_knots = steps.regroup(knots, ["file_name"], ["progress_cm"])
    segments = ordered_knots.derive(
        before_cm=ordered_knots.lag("progress_cm"), before_m=ordered_knots.lag("knot_m")
    ).to_frame()

    # Each segment emits the samples in (previous knot, current knot]. Explode in two steps to limit array size.
    spacing_cm = 100 * spacing_m
    samples = (
        segments.selectExpr(
            "*",
            f"(coalesce(before_cm, progress_cm - 1) + {spacing_cm:d}) DIV {spacing_cm:d} AS first_mark",
            f"progress_cm DIV {spacing_cm:d} AS last_mark",
        )
        .filter("first_mark <= last_mark")
        .selectExpr(
            "*",
            f"explode(sequence(first_mark, last_mark, {_SAMPLES_PER_ARRAY})) AS from_mark",
        )
        .selectExpr(
            "*",
            f"explode(sequence(from_mark, least(from_mark + {_SAMPLES_PER_ARRAY - 1}, last_mark))) AS mark",
        )
    )
    sample_cm_sql = f"mark * {spacing_cm:d}"
    return samples.selectExpr(
        "file_name",
        f"mark * {spacing_m:d} AS mark_m",
        f"""IF({sample_cm_sql} = progress_cm, knot_m,
               before_m + (knot_m - before_m) * ({sample_cm_sql} - before_cm) / (progress_cm - before_cm)) AS altitude_m""",
    )


def gain_parameter_sweep(
    points: DataFrame,
    window_sizes: Sequence[int] = SWEEP_WINDOWS,
    thresholds_cm: Sequence[int] = SWEEP_THRESHOLDS_CM,
) -> DataFrame:
    """Compute each activity's elevation gain for every combination of smoothing window and threshold.

    All combinations are computed as columns in one pass over the points; only the per-activity results are
    exploded into rows.
    """
    ordered_points = order_points(
        points, reach=max(map(smoothing_radius, window_sizes)) + 1
    )
    for window_size in window_sizes:
        ordered_points = smooth_altitude(
            ordered_points, window_size, name=f"smooth_{window_size:d}"
        )
    altitude_deltas = ordered_points.derive(
        **{
            f"rise_{w}": f"smooth_{w} - {ordered_points.lag(f'smooth_{w}')}"
            for w in window_sizes
        }
    )

    def build_gain_sql(window_size: int, threshold_cm: int) -> str:
        exceeds_threshold = f"rise_{window_size} > {double(threshold_cm / 100)}"
        return f"""struct({window_size} AS window_size, {threshold_cm:d} AS threshold_cm,
                          sum(IF({exceeds_threshold}, rise_{window_size}, 0)) AS gain_m, count_if({exceeds_threshold}) AS n_rises)"""

    gains_sql = ", ".join(
        build_gain_sql(window_size, threshold)
        for window_size in window_sizes
        for threshold in thresholds_cm
    )
    activity_gains = (
        altitude_deltas.to_frame()
        .groupBy("file_name")
        .agg(*alias_columns(outcomes=f"array({gains_sql})"))
    )
    return activity_gains.selectExpr("file_name", "inline(outcomes)")
