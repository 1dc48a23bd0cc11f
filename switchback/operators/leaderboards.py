"""Rank athletes by their best time on each detected climb, regardless of which recording it was detected in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.geo import grid_cell, is_valid_position
from switchback.functions.labels import normalize_activity
from switchback.functions.sql import alias_columns
from switchback.operators.athletes import file_owners
from switchback.operators.climbing import aggregate_climbs, assign_ascent_numbers
from switchback.operators.enrich import DEFAULT_ENRICHMENT, EnrichmentSettings
from switchback.operators.joins import add_other_prefix, join_within_radius, salted_join
from switchback.operators.ranking import with_ranks
from switchback.scratch import materialize

ENDPOINT_RADIUS_M = 100
LENGTH_TOLERANCE_PCT = 20

_CLIMB_KEY = ["climb_file", "climb_idx"]
_CLIMB_ACTIVITY_KEY = [*_CLIMB_KEY, "file_name"]


def build_climb_leaderboards(
    points: DataFrame,
    uploads: DataFrame,
    radius_m: float = ENDPOINT_RADIUS_M,
    tolerance_pct: int = LENGTH_TOLERANCE_PCT,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Rank athletes by best time for each climb and activity type, and include their activity counts.

    An attempt passes within `radius_m` of the foot and, strictly later, of the top, having covered the climb's
    length to within `tolerance_pct`. Activities without an owner are excluded. Equal times share a rank.
    """
    if not 0 < tolerance_pct < 100:
        raise ValueError(
            f"The tolerance is a percentage between 0 and 100, got {tolerance_pct}"
        )
    required_columns = (
        "file_name",
        "point_idx",
        "ascent_no",
        "progress_cm",
        "altitude_smooth_m",
        "lat",
        "lon",
        "time",
    )
    ascent_points = materialize(
        assign_ascent_numbers(points, settings).select(
            *required_columns, "activity_type"
        ),
        "ascents",
    )
    activity_type = normalize_activity("activity_type").alias("activity_type")
    activities = ascent_points.filter("point_idx = 0").select(
        "file_name", activity_type
    )
    activities = materialize(
        activities.join(file_owners(uploads), "file_name"), "entrants"
    )
    timed_points = (
        ascent_points.filter("time IS NOT NULL")
        .filter(is_valid_position())
        .join(activities, "file_name", "left_semi")
    )
    timed_points = timed_points.selectExpr(
        "file_name", "lat", "lon", "progress_cm", "unix_micros(time) AS us"
    )

    visits = join_within_radius(
        timed_points,
        materialize(_get_climb_endpoints(ascent_points), "gates"),
        radius_m,
    )
    endpoint_exprs = (
        f"other_{name} AS {name}" for name in (*_CLIMB_KEY, "length_cm", "is_top")
    )
    best_times = _compute_best_times(
        visits.selectExpr("file_name", "progress_cm", "us", *endpoint_exprs),
        tolerance_pct,
    )
    leaderboard_key = [*_CLIMB_KEY, "activity_type"]
    entries = (
        best_times.join(activities, "file_name")
        .groupBy(*leaderboard_key, "athlete_id")
        .agg(*alias_columns(n_activities="count(*)", best_s="min(best_us) / 1e6"))
    )
    return with_ranks(entries, leaderboard_key, "best_s", ["athlete_id"])


def _get_climb_endpoints(ascent_points: DataFrame) -> DataFrame:
    """Return the foot and top of each climb, deduplicating by start and end grid cell and keeping the first."""
    with_cells = ascent_points.select(
        "*", *grid_cell(), is_valid_position().alias("is_usable")
    )
    position_sql = "IF(is_usable, struct(cell_lat, cell_lon, lat, lon), NULL)"
    climbs = aggregate_climbs(
        with_cells,
        foot=f"min_by({position_sql}, point_idx)",
        top=f"max_by({position_sql}, point_idx)",
        length_cm="max(progress_cm) - min(progress_cm)",
    )
    return (
        climbs.filter("foot IS NOT NULL AND top IS NOT NULL")
        .groupBy("foot.cell_lat", "foot.cell_lon", "top.cell_lat", "top.cell_lon")
        .agg(
            *alias_columns(
                first="min(struct(file_name AS climb_file, start_idx AS climb_idx, length_cm, foot, top))"
            )
        )
        .selectExpr("first.*", "explode(array(false, true)) AS is_top")
        .selectExpr("*", "IF(is_top, top, foot) AS gate")
        .select(*_CLIMB_KEY, "length_cm", "is_top", "gate.lat", "gate.lon")
    )


def _compute_best_times(visits: DataFrame, tolerance_pct: int) -> DataFrame:
    """Compute `best_us`, the duration of the fastest attempt, for each climb and activity.

    Visits are joined on bands of `progress_cm` to avoid pairing different laps. While stationary, only the last
    two timestamps at the foot and the first two at the top can matter: the best pair, and a fallback in case
    that pair has zero duration.
    """
    stationary_window = f"PARTITION BY {', '.join(_CLIMB_ACTIVITY_KEY)}, is_top, progress_cm ORDER BY IF(is_top, us, -us)"
    visits = (
        visits.distinct()
        .selectExpr("*", f"row_number() OVER ({stationary_window}) AS place")
        .filter("place <= 2")
    )
    visits = materialize(visits.drop("place"), "visits")
    lower_bound, upper_bound = (
        f"100 * progress_cm + {100 + sign * tolerance_pct:d} * length_cm"
        for sign in (-1, 1)
    )
    band_width = f"({2 * tolerance_pct:d} * length_cm)"
    bands = (
        f"sequence(({lower_bound}) DIV {band_width}, ({upper_bound}) DIV {band_width})"
    )
    foot_visits = visits.filter("NOT is_top").selectExpr(
        "*", f"explode({bands}) AS band"
    )
    top_visits = visits.filter("is_top").selectExpr(
        "*", f"100 * progress_cm DIV {band_width} AS band"
    )
    join_keys = [*_CLIMB_ACTIVITY_KEY, "band"]
    attempts = salted_join(
        foot_visits, add_other_prefix(top_visits, join_keys), join_keys
    )
    attempts = attempts.filter(
        f"other_us > us AND 100 * other_progress_cm BETWEEN {lower_bound} AND {upper_bound}"
    )
    return attempts.groupBy(*_CLIMB_ACTIVITY_KEY).agg(
        *alias_columns(best_us="min(other_us - us)")
    )
