"""Order, index, smooth and label stored points.

An activity is the set of points with the same `file_name`. Its points are ordered by time, nulls last, with
`row_no` breaking ties.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from switchback.functions.dates import DEFAULT_TIME_ZONE, local_date
from switchback.functions.labels import normalize_activity
from switchback.functions.parsing import finite_or_null
from switchback.functions.sql import double
from switchback.functions.units import seconds_between
from switchback.operators.motion import MAX_JUMP_M
from switchback.operators.ordering import (
    OrderedGroups,
    RunningAggregate,
    number_rows,
    order_groups,
)
from switchback.schemas import ENRICHED_POINT, POINT_MEASURES

TIME_ORDER = f"coalesce(unix_micros(time), {2**63 - 1})"
POINT_POSITION = f"struct({TIME_ORDER} AS time_order, row_no)"
"""SQL sort key for the points of an activity, used to find the first or last point without a window."""


@dataclass(frozen=True)
class EnrichmentSettings:
    """Settings for cleaning noisy points.

    Attributes:
        window: Number of points in the rolling median of the altitude. None or fewer than 3 disables
            smoothing, and an even number is rounded up to the next odd one.
        epsilon_m: A smoothed altitude gain between consecutive points counts only if it exceeds this.
        max_jump_m: A step longer than this counts as 0.
        time_zone: Time zone used to derive calendar dates.
    """

    window: int | None = 7
    epsilon_m: float = 0.8
    max_jump_m: float = MAX_JUMP_M
    time_zone: str = DEFAULT_TIME_ZONE


DEFAULT_ENRICHMENT = EnrichmentSettings()


def smoothing_radius(window: int | None) -> int:
    """Return the number of points on each side of a smoothing window's centre."""
    return window // 2 if window is not None and window >= 3 else 0


def nullify_non_finite(points: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the measure columns with null."""
    return points.withColumns(
        {
            name: finite_or_null(name)
            for name in POINT_MEASURES
            if name in points.columns
        }
    )


def order_points(points: DataFrame, reach: int = 1) -> OrderedGroups:
    """Order the points of each activity, supporting lag and lead offsets of up to `reach` points.

    The adjacent-point values needed downstream are computed here in a single window, because each additional
    window would copy every row again.
    """
    with_sort_key = nullify_non_finite(points).selectExpr(
        "*", f"{TIME_ORDER} AS time_order"
    )
    activities = order_groups(
        with_sort_key, ["file_name"], ["time_order", "row_no"], reach
    )
    return activities.derive(
        is_first=f"{activities.lag('time_order')} IS NULL",
        previous_distance_m=activities.lag("distance_m"),
        previous_time=activities.lag("time"),
        next_time=activities.lag("time", -1),
    )


def smooth_altitude(
    activities: OrderedGroups,
    window: int | None = DEFAULT_ENRICHMENT.window,
    name: str = "altitude_smooth_m",
) -> OrderedGroups:
    """Add the centred rolling median of the altitude. It skips nulls, so it also fills short gaps."""
    radius = smoothing_radius(window)
    if not radius:
        return activities.derive(**{name: "altitude_m"})
    # Sorting a few lags runs in generated code, whereas `percentile` would build a hash map for every row.
    # Nulls sort last as infinity. A sentinel infinity is appended, so the first one always gives the non-null count.
    altitude_exprs = (
        f"coalesce({activities.lag('altitude_m', offset)}, DOUBLE('inf'))"
        for offset in range(-radius, radius + 1)
    )
    return (
        activities.derive(
            altitudes=f"sort_array(array({', '.join(altitude_exprs)}, DOUBLE('inf')))"
        )
        .derive(n_altitudes="INT(array_position(altitudes, DOUBLE('inf'))) - 1")
        .derive(
            **{
                name: """CASE WHEN n_altitudes > 0
                    THEN altitudes[(n_altitudes - 1) >> 1] / 2 + altitudes[n_altitudes >> 1] / 2 END"""
            }
        )
        .drop("altitudes", "n_altitudes")
    )


def clean_distance_step(
    activities: OrderedGroups, max_jump_m: float = MAX_JUMP_M
) -> OrderedGroups:
    """Add `distance_step_m`: 0 where the odometer resets or jumps, null where either reading is missing."""
    steps = activities.derive(distance_step_m="distance_m - previous_distance_m")
    return steps.derive(
        distance_step_m=f"IF(distance_step_m < 0 OR distance_step_m > {double(max_jump_m)}, 0, distance_step_m)"
    )


def elevation_gain_step(
    activities: OrderedGroups, epsilon_m: float = DEFAULT_ENRICHMENT.epsilon_m
) -> OrderedGroups:
    """Add `altitude_change_m`, and `dplus_step_m`, which is that change if above `epsilon_m` and otherwise 0."""
    changes = activities.derive(
        altitude_change_m=f"altitude_smooth_m - {activities.lag('altitude_smooth_m')}"
    )
    return changes.derive(
        dplus_step_m=f"IF(altitude_change_m > {double(epsilon_m)}, altitude_change_m, 0)"
    )


def smoothed_elevation_gain(activities: OrderedGroups) -> OrderedGroups:
    """Add `dplus_cum_m`, the running sum of `dplus_step_m` over all tracks of the activity."""
    return activities.accumulate(dplus_cum_m=RunningAggregate("sum", "dplus_step_m"))


def index_points(activities: OrderedGroups) -> OrderedGroups:
    """Add `point_idx`, the zero-based index of the point within its activity."""
    return activities.accumulate(point_idx=RunningAggregate("sum", "INT(NOT is_first)"))


def elapsed_seconds(activities: OrderedGroups) -> OrderedGroups:
    """Add `time_s`: seconds since the start, or `point_idx` if the activity has fewer than two timestamps."""
    # Null timestamps sort last, so the first point's `next_time` already shows whether a second timestamp exists.
    with_start_time = activities.accumulate(
        start_time=RunningAggregate("min", "time"),
        has_clock=RunningAggregate("max", "next_time IS NOT NULL"),
    )
    elapsed = with_start_time.derive(time_s=seconds_between("start_time", "time"))
    return elapsed.derive(time_s="IF(has_clock, time_s, point_idx)")


def assign_track_ids(
    per_activity: DataFrame, n_activities: int | None = None
) -> DataFrame:
    """Add `track_id`, the zero-based rank of `file_name`, to one row per activity. IDs shift if the file set changes."""
    return number_rows(per_activity, ["file_name"], "track_id", at_most=n_activities)


def with_track_ids(activities: OrderedGroups) -> OrderedGroups:
    """Add `track_id` to every point, reusing the file names from the group counts computed during ordering."""
    return activities.attach(
        assign_track_ids(activities.sizes.select("file_name"), activities.n_groups)
    )


def compute_step_metrics(
    points: DataFrame,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    look_back: int = 0,
) -> OrderedGroups:
    """Order points and add the metrics derived from their neighbours, including `step_us` since the previous point.

    This is the shared first stage of enrichment, the summary and the analyses. Spark prunes unused columns.
    Callers that lag the new columns must pass their maximum lag offset as `look_back`.
    """
    activities = order_points(
        points, reach=smoothing_radius(settings.window) + 1 + look_back
    )
    activities = clean_distance_step(
        smooth_altitude(activities, settings.window), settings.max_jump_m
    )
    activities = activities.derive(
        step_us="unix_micros(time) - unix_micros(previous_time)"
    )
    return elevation_gain_step(activities, settings.epsilon_m)


def enrich_points(
    points: DataFrame, settings: EnrichmentSettings = DEFAULT_ENRICHMENT
) -> DataFrame:
    """Return the 18-column enriched table, with one row for every row of `points`."""
    activities = elapsed_seconds(
        smoothed_elevation_gain(index_points(compute_step_metrics(points, settings)))
    )
    labels = {
        "activity_short": normalize_activity("activity_type"),
        "date": local_date("time", settings.time_zone),
    }
    return (
        with_track_ids(activities)
        .to_frame()
        .withColumns(labels)
        .selectExpr(*ENRICHED_POINT)
    )
