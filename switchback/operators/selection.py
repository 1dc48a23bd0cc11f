"""Filter activities by type, distance, elevation gain and duration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import double, alias_columns
from switchback.operators.ordering import ROW_NUMBER, order_groups
from switchback.scratch import materialize

Range = tuple[float | None, float | None]
"""Inclusive (min, max) bounds. None leaves that side unbounded."""

DEFAULT_ROUTE_COUNT = 30
# Padding added to the maximum of the distance and elevation gain sliders.
SLIDER_HEADROOM = 1

TOTAL_AGGREGATES = {
    "total_km": "coalesce(sum(total_distance_km), 0)",
    "total_dplus_m": "coalesce(sum(total_dplus_m), 0)",
    "total_h": "coalesce(sum(duration_h), 0)",
}
"""SQL aggregates for the total distance, elevation gain and duration of summary rows."""


@dataclass(frozen=True)
class Selection:
    """Explorer filter criteria. `types` lists short labels: None matches all types, and an empty list matches none.

    A null metric fails even an unbounded range, so activities without timestamps are never selected.
    """

    types: Sequence[str] | None = None
    distance_km: Range = (None, None)
    dplus_m: Range = (None, None)
    duration_h: Range = (None, None)


DEFAULT_SELECTION = Selection()


def filter_activity_types(
    summary: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Return the activities of the given types, or all activities if `types` is None."""
    return (
        summary
        if types is None
        else summary.filter(F.col("activity_type").isin(list(types)))
    )


def filter_activities(
    summary: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the activities that match the selection, preserving the input schema."""
    ranges = {
        "total_distance_km": selection.distance_km,
        "total_dplus_m": selection.dplus_m,
        "duration_h": selection.duration_h,
    }
    predicates = (
        _in_range_sql(
            column, *(double(math.nan if bound is None else bound) for bound in bounds)
        )
        for column, bounds in ranges.items()
    )
    return filter_activity_types(summary, selection.types).filter(
        " AND ".join(predicates)
    )


def has_matches(selected: DataFrame) -> bool:
    """Return whether any activities were selected."""
    return not selected.isEmpty()


def activity_types(summary: DataFrame) -> DataFrame:
    """Return the distinct activity types with a zero-based `position` in order of first appearance."""
    return prepare_filters(summary).selectExpr(
        "posexplode(activity_types) AS (position, activity_type)"
    )


def compute_filter_bounds(summary: DataFrame) -> DataFrame:
    """Return one row with the bounds of the three range sliders."""
    return prepare_filters(summary).select(
        "distance_min_km",
        "distance_max_km",
        "dplus_min_m",
        "dplus_max_m",
        "duration_min_h",
        "duration_max_h",
    )


def compute_overall_totals(summary: DataFrame) -> DataFrame:
    """Return one row with the activity count, total distance and total elevation gain."""
    return prepare_filters(summary).select(
        "n_activities", "distance_total_km", "dplus_total_m"
    )


def prepare_filters(summary: DataFrame) -> DataFrame:
    """Return one row with the explorer's initial state: available types, slider bounds and overall totals."""
    columns = {"km": "total_distance_km", "m": "total_dplus_m", "h": "duration_h"}
    stats_by_type = summary.groupBy("activity_type").agg(
        *alias_columns(
            first_name="min(file_name)",
            n="count(*)",
            **{
                f"{agg}_{unit}": f"{agg}({name})"
                for unit, name in columns.items()
                for agg in ("min", "max", "sum")
            },
        )
    )
    return stats_by_type.agg(
        *alias_columns(
            activity_types="sort_array(collect_list(struct(first_name, activity_type))).activity_type",
            distance_min_km="min(min_km)",
            distance_max_km=f"max(max_km) + {SLIDER_HEADROOM}",
            dplus_min_m="min(min_m)",
            dplus_max_m=f"max(max_m) + {SLIDER_HEADROOM}",
            duration_min_h="min(min_h)",
            duration_max_h="max(max_h)",
            n_activities="coalesce(sum(n), 0)",
            distance_total_km="coalesce(sum(sum_km), 0)",
            dplus_total_m="coalesce(sum(sum_m), 0)",
        )
    )


def match_selections(summary: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each saved selection to the activities it matches.

    This is an equi-join on activity type. Every activity also gets a wildcard join key, which matches
    selections whose type list is null.
    """
    keyed_selections = selections.selectExpr(
        "*",
        "explode(coalesce(transform(array_distinct(activity_types), t -> concat('=', t)), array('*'))) AS type_key",
    )
    keyed_activities = summary.selectExpr(
        "*", "explode(array(concat('=', activity_type), '*')) AS type_key"
    )
    predicates = (
        _in_range_sql("total_distance_km", "min_km", "max_km"),
        # Round the elevation gain so accumulated floating-point error does not affect boundary comparisons.
        _in_range_sql("round(total_dplus_m, 6)", "min_dplus_m", "max_dplus_m"),
        _in_range_sql("duration_h", "min_hours", "max_hours"),
    )
    return keyed_activities.join(keyed_selections, "type_key").filter(
        " AND ".join(predicates)
    )


def compute_selection_kpis(summary: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs for every saved selection, including those with no matches."""
    matches = match_selections(summary, selections)
    with_placeholders = matches.unionByName(
        selections.select("selection_id"), allowMissingColumns=True
    )
    return with_placeholders.groupBy("selection_id").agg(
        *alias_columns(
            has_matches="count(file_name) > 0",
            n_activities="count(file_name)",
            n_located="count(lat_start, lon_start)",
            **TOTAL_AGGREGATES,
        )
    )


def get_longest_activities_per_selection(
    summary: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return the top `route_limit` activities by distance for each saved selection."""
    with_limits = selections.withColumn(
        "route_limit", F.expr(f"coalesce(route_limit, {DEFAULT_ROUTE_COUNT})")
    )
    output_cols = ("file_name", "activity_type", "total_distance_km", "total_dplus_m")
    # A selection may match nearly every activity. To limit skew, first take the top N per salt bucket (one per core).
    n_salt_buckets = summary.sparkSession.sparkContext.defaultParallelism
    ranked_by_bucket = match_selections(
        summary, with_limits.filter("route_limit > 0")
    ).selectExpr(
        "selection_id",
        "route_limit",
        *output_cols,
        "-total_distance_km AS shortness",
        f"""row_number() OVER (PARTITION BY selection_id, pmod(hash(file_name), {n_salt_buckets})
                               ORDER BY total_distance_km DESC, file_name) AS place_in_heat""",
    )
    candidates = materialize(
        ranked_by_bucket.filter("place_in_heat <= route_limit"), "finalists"
    )
    ranked = order_groups(
        candidates, ["selection_id"], ["shortness", "file_name"]
    ).accumulate(place=ROW_NUMBER)
    return (
        ranked.to_frame()
        .filter("place <= route_limit")
        .selectExpr("selection_id", "INT(place) AS rank_no", *output_cols)
    )


def _in_range_sql(value_expr: str, min_expr: str, max_expr: str) -> str:
    """Build an inclusive SQL range predicate that treats a null or NaN bound as unbounded."""
    lower_bound = f"coalesce(nanvl({min_expr}, NULL), DOUBLE('-inf'))"
    upper_bound = f"coalesce(nanvl({max_expr}, NULL), DOUBLE('inf'))"
    return f"{value_expr} BETWEEN {lower_bound} AND {upper_bound}"
