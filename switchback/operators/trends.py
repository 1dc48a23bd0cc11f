"""Daily, monthly and yearly totals in the local time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.dates import DEFAULT_TIME_ZONE, local_date, local_month
from switchback.functions.labels import normalize_activity
from switchback.functions.sql import alias_columns
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    compute_step_metrics,
)
from switchback.operators.ranking import exact_median
from switchback.operators.selection import TOTAL_AGGREGATES
from switchback.scratch import materialize

# Sentinel type and period values for subtotal and grand total rows. A real activity type is never empty.
ALL_TYPES = ""
ALL_PERIODS = "all"


def compute_totals_by_type_and_year(
    summary: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Compute totals and median and maximum distance by type and start year, with subtotals and a grand total."""
    start_date = local_date("start_time", time_zone).alias("day")
    activities = summary.select(
        "file_name",
        "activity_type",
        "total_distance_km",
        "total_dplus_m",
        "duration_h",
        start_date,
    )
    # Explode each activity into its four grouping sets. Unlike `cube`, this lets the median use the same grouping.
    exploded = materialize(activities, "dated-activities").withColumns(
        {
            "activity_type": F.expr(f"explode(array(activity_type, '{ALL_TYPES}'))"),
            "year_label": F.expr(
                f"explode(array(coalesce(lpad(year(day), 4, '0'), 'none'), '{ALL_PERIODS}'))"
            ),
        }
    )
    keys = ["activity_type", "year_label"]
    # A placeholder row keeps the grand total in the result when there are no activities.
    placeholder = summary.sparkSession.sql(
        f"SELECT '{ALL_TYPES}' AS activity_type, '{ALL_PERIODS}' AS year_label"
    )
    totals = (
        exploded.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_activities="count(file_name)",
                **TOTAL_AGGREGATES,
                longest_km="max(total_distance_km)",
            )
        )
    )
    medians = exact_median(exploded, keys, "total_distance_km", "median_km")
    return totals.join(medians, keys, "left").selectExpr(
        *keys, "n_activities", *TOTAL_AGGREGATES, "median_km", "longest_km"
    )


def compute_daily_totals(
    points: DataFrame, settings: EnrichmentSettings = DEFAULT_ENRICHMENT
) -> DataFrame:
    """Sum distance and gain by local date and type. Steps count towards their end date, so activities split at midnight."""
    steps = compute_step_metrics(points, settings).to_frame().filter("time IS NOT NULL")
    group_cols = alias_columns(
        date=local_date("time", settings.time_zone),
        activity_short=normalize_activity("activity_type"),
    )
    return steps.groupBy(*group_cols).agg(
        *alias_columns(
            n_points="count(*)",
            n_activities="count(DISTINCT file_name)",
            distance_km="coalesce(sum(distance_step_m), 0) / 1000",
            dplus_m="sum(dplus_step_m)",
        )
    )


def compute_monthly_trends(
    summary: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Compute monthly totals per type, zero-filling gaps, with prior-month, prior-year and cumulative distance."""
    monthly_totals = (
        summary.filter("start_time IS NOT NULL")
        .groupBy(
            "activity_type", local_month("start_time", time_zone).alias("active_month")
        )
        .agg(*alias_columns(n_activities="count(*)", **TOTAL_AGGREGATES))
    )
    # Each type now has at most one row per month, so the window partitions stay small.
    months = monthly_totals.selectExpr(
        "*",
        "add_months(lead(active_month) OVER (PARTITION BY activity_type ORDER BY active_month), -1) AS idle_until",
    ).selectExpr(
        "*",
        "explode(sequence(0, INT(coalesce(months_between(idle_until, active_month), 0)))) AS n_later",
    )
    zero_filled = months.selectExpr(
        "activity_type",
        "add_months(active_month, n_later) AS month_start",
        *(
            f"IF(n_later = 0, {name}, 0) AS {name}"
            for name in ("n_activities", *TOTAL_AGGREGATES)
        ),
    )
    month_window = "OVER (PARTITION BY activity_type ORDER BY month_start)"
    return zero_filled.selectExpr(
        "*",
        f"lag(total_km, 1) {month_window} AS prev_month_km",
        f"lag(total_km, 12) {month_window} AS prev_year_km",
        f"sum(total_km) {month_window} AS cumulative_km",
    )
