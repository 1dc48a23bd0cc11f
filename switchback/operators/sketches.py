"""Approximate point statistics using bounded-size sketches that can be merged across tasks and periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from switchback.functions.dates import DEFAULT_TIME_ZONE, local_month
from switchback.functions.geo import CELL_ID, grid_cell, is_valid_position
from switchback.functions.labels import normalize_activity
from switchback.functions.sql import double, alias_columns
from switchback.operators.enrich import nullify_non_finite
from switchback.operators.trends import ALL_PERIODS, ALL_TYPES

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A cell sketch has 2**14 buckets, which gives a standard error of 0.8 percent in at most 16 kB.
CELL_SKETCH_BITS = 14


def estimate_point_quantiles(
    points: DataFrame,
    measures: Sequence[str] = ("speed_kmh", "altitude_m"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each measure by activity type."""
    fractions_sql = ", ".join(double(pct / 100) for pct in percentiles)
    summaries_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n_values,
                   percentile_approx({name}, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in measures
    )
    return (
        nullify_non_finite(points)
        .groupBy(*alias_columns(activity_short=normalize_activity("activity_type")))
        .agg(*alias_columns(summaries=f"array({summaries_sql})"))
        .selectExpr("activity_short", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "activity_short",
            "measure",
            f"array({', '.join(f'{pct:d}' for pct in percentiles)})[position] AS pct",
            "n_values",
            "estimate",
        )
    )


def build_monthly_cell_sketches(
    points: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return the point count and a HyperLogLog `sketch` of visited grid cells per activity type and month."""
    visits = (
        points.filter(is_valid_position())
        .filter("time IS NOT NULL")
        .select(
            *alias_columns(
                activity_short=normalize_activity("activity_type"),
                month_start=local_month("time", time_zone),
            ),
            *grid_cell(),
        )
    )
    return visits.groupBy("activity_short", "month_start").agg(
        *alias_columns(
            n_points="count(*)", sketch=f"hll_sketch_agg({CELL_ID}, {CELL_SKETCH_BITS})"
        )
    )


def estimate_explored_cells(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells by type and month, with subtotals and a grand total. Filter `sketches` to limit the period."""
    agg_exprs = alias_columns(
        n_points="coalesce(sum(n_points), 0)",
        approx_cells="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    keys = ["activity_short", "month_start"]
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    totals = subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    return totals.selectExpr(
        f"coalesce(activity_short, '{ALL_TYPES}') AS activity_short",
        f"coalesce(left(STRING(month_start), 7), '{ALL_PERIODS}') AS month_label",
        "n_points",
        "approx_cells",
    )
