"""Distance, raw elevation gain and speed along the tracks of a recording.

Each GPS fix is compared with the previous fix in its segment. Running totals continue across segments and reset
for each track. Fixes are ordered by segment and point index, not by timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import ground_distance
from switchback.functions.parsing import base_name, finite_or_null
from switchback.functions.sensors import sensor_speed, speed_to_kmh
from switchback.functions.sql import double, alias_columns
from switchback.functions.units import round_arithmetic, seconds_between, speed_kmh
from switchback.operators.ordering import OrderedGroups, RunningAggregate, order_groups
from switchback.operators.ranking import exact_median
from switchback.schemas import FIX_KEY, MEASURED_POINT
from switchback.scratch import materialize

# Steps of this length or longer are treated as GPS jumps rather than real movement.
MAX_JUMP_M = 200.0
# Decimal places for stored metrics (centimetre precision for values in metres).
STORED_DECIMALS = 2

TRACK_KEY = ("source_path", "trk_idx")
_TRACK_ORDER = ("seg_idx", "pt_idx")


def zero_if_jump(raw_step: str, max_jump_m: float = MAX_JUMP_M) -> Column:
    """Return the step distance, or 0 if it is null or at least `max_jump_m`."""
    return F.expr(f"IF({raw_step} < {double(max_jump_m)}, {raw_step}, 0)")


def positive_rise(ele: str, previous_ele: str) -> Column:
    """Return the elevation gain in metres since the previous fix, or 0 on a descent or if either value is null."""
    return F.expr(f"greatest({ele} - {previous_ele}, 0)")


def deduplicate_and_order_fixes(fixes: DataFrame) -> OrderedGroups:
    """Deduplicate fixes and group them by track in recorded order. Every column of `fixes` is shuffled."""
    finite_columns = {
        name: finite_or_null(name)
        for name in ("lat", "lon", "ele")
        if name in fixes.columns
    }
    return order_groups(
        fixes.withColumns(finite_columns), TRACK_KEY, _TRACK_ORDER
    ).distinct()


def add_step_distance(
    tracks: OrderedGroups, max_jump_m: float = MAX_JUMP_M
) -> OrderedGroups:
    """Add `raw_step_m` and `step_m`, which is 0 for a GPS jump. The next step is still measured from the outlier."""
    return (
        tracks.derive(
            previous_lat=_lag_in_segment_sql(tracks, "lat"),
            previous_lon=_lag_in_segment_sql(tracks, "lon"),
        )
        .derive(
            raw_step_m=ground_distance("lat", "lon", "previous_lat", "previous_lon")
        )
        .derive(step_m=zero_if_jump("raw_step_m", max_jump_m))
    )


def add_elevation_rise(tracks: OrderedGroups) -> OrderedGroups:
    """Add `rise_m`. No threshold is applied, and gain across missing elevations is not counted."""
    return tracks.derive(
        rise_m=positive_rise("ele", _lag_in_segment_sql(tracks, "ele"))
    )


def add_speed(tracks: OrderedGroups) -> OrderedGroups:
    """Add `derived_kmh`, from `step_m` and elapsed time, and `speed_kmh`, which prefers a non-zero `sensor_kmh`."""
    return (
        tracks.derive(
            step_s=seconds_between(_lag_in_segment_sql(tracks, "time"), "time")
        )
        .derive(derived_kmh=speed_kmh("step_m", "step_s"))
        .derive(speed_kmh="coalesce(nullif(sensor_kmh, 0), derived_kmh, 0)")
    )


def add_cumulative_distance(tracks: OrderedGroups) -> OrderedGroups:
    """Add `distance_m`, the running sum of `step_m`."""
    return tracks.accumulate(distance_m=RunningAggregate("sum", "step_m"))


def add_raw_elevation_gain(tracks: OrderedGroups) -> OrderedGroups:
    """Add `dplus_m_cum`, the running sum of `rise_m`."""
    return tracks.accumulate(dplus_m_cum=RunningAggregate("sum", "rise_m"))


def compute_fix_distances(
    fixes: DataFrame, max_jump_m: float = MAX_JUMP_M
) -> DataFrame:
    """Return the raw step, jump-filtered step and cumulative distance for each distinct fix."""
    tracks = add_step_distance(
        deduplicate_and_order_fixes(fixes.selectExpr(*FIX_KEY, "lat", "lon")),
        max_jump_m,
    )
    return (
        add_cumulative_distance(tracks)
        .to_frame()
        .selectExpr(*FIX_KEY, "raw_step_m", "step_m", "distance_m")
    )


def compute_fix_elevation_gain(fixes: DataFrame) -> DataFrame:
    """Return the unsmoothed per-step and cumulative elevation gain for each distinct fix."""
    tracks = add_elevation_rise(
        deduplicate_and_order_fixes(fixes.selectExpr(*FIX_KEY, "ele"))
    )
    return (
        add_raw_elevation_gain(tracks)
        .to_frame()
        .selectExpr(*FIX_KEY, "rise_m", "dplus_m_cum")
    )


def compute_fix_speeds(fixes: DataFrame, max_jump_m: float = MAX_JUMP_M) -> DataFrame:
    """Return the sensor speed, position-derived speed and effective speed for each distinct fix."""
    tracks = deduplicate_and_order_fixes(
        _extract_sensor_speed(
            fixes.selectExpr(*FIX_KEY, "lat", "lon", "time", "extensions")
        )
    )
    speeds = add_speed(add_step_distance(tracks, max_jump_m))
    return speeds.to_frame().selectExpr(
        *FIX_KEY, "sensor_kmh", "derived_kmh", "speed_kmh"
    )


def measure_points(
    document_fixes: DataFrame, max_jump_m: float = MAX_JUMP_M
) -> DataFrame:
    """Compute metrics for parsed GPX fixes, returning the nine stored point columns and the position in the source."""
    # No skew handling is needed: a track is no larger than its document, which a single task has just parsed.
    tracks = OrderedGroups(
        _extract_sensor_speed(document_fixes), TRACK_KEY, _TRACK_ORDER
    )
    tracks = add_speed(add_elevation_rise(add_step_distance(tracks, max_jump_m)))
    return format_points(
        add_raw_elevation_gain(add_cumulative_distance(tracks)).to_frame()
    )


def format_points(measured_fixes: DataFrame) -> DataFrame:
    """Add `file_name` and round the metrics for storage. Rounding happens only after the totals are computed."""
    rounded_metrics = {
        name: round_arithmetic(name, STORED_DECIMALS)
        for name in ("distance_m", "dplus_m_cum", "speed_kmh")
    }
    output_columns = {
        "file_name": base_name("source_path"),
        "altitude_m": round_arithmetic("ele", STORED_DECIMALS),
        **rounded_metrics,
    }
    return measured_fixes.withColumns(output_columns).selectExpr(*MEASURED_POINT)


def compare_sensor_speeds(speeds: DataFrame) -> DataFrame:
    """Compare sensor speeds with position-derived speeds for each recording that has sensor readings."""
    speeds = materialize(
        speeds.selectExpr("source_path", "sensor_kmh", "derived_kmh"), "speeds"
    )
    is_comparable = "sensor_kmh > 0 AND derived_kmh > 0"
    speed_stats = speeds.groupBy("source_path").agg(
        *alias_columns(
            n_fixes="count(*)",
            n_readings="count(sensor_kmh)",
            n_compared=f"count_if({is_comparable})",
            mean_sensor_kmh=f"avg(sensor_kmh) FILTER (WHERE {is_comparable})",
            mean_derived_kmh=f"avg(derived_kmh) FILTER (WHERE {is_comparable})",
            mean_abs_diff_kmh=f"avg(abs(sensor_kmh - derived_kmh)) FILTER (WHERE {is_comparable})",
        )
    )
    median_ratios = exact_median(
        speeds.filter(is_comparable),
        ["source_path"],
        "sensor_kmh / derived_kmh",
        "median_ratio",
    )
    return speed_stats.filter("n_readings > 0").join(
        median_ratios, "source_path", "left"
    )


def _lag_in_segment_sql(tracks: OrderedGroups, value: str) -> str:
    return f"IF({tracks.lag('seg_idx')} = seg_idx, {tracks.lag(value)}, NULL)"


def _extract_sensor_speed(fixes: DataFrame) -> DataFrame:
    """Replace `extensions` with the parsed `sensor_kmh` to avoid shuffling XML."""
    readings = fixes.withColumn("reading", sensor_speed("extensions"))
    return readings.withColumn("sensor_kmh", speed_to_kmh("reading")).drop(
        "extensions", "reading"
    )
