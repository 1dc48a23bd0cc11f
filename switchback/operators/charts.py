"""KPIs and chart datasets for the explorer page, computed from the selected summary rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from switchback.functions.sql import double, alias_columns
from switchback.functions.units import format_fixed_point
from switchback.operators.selection import TOTAL_AGGREGATES
from switchback.scratch import materialize

HISTOGRAM_BINS = 50

# Display column -> (source column, decimal places).
KPI_TEXTS = {
    "km_text": ("total_km", 1),
    "dplus_text": ("total_dplus_m", 0),
    "hours_text": ("total_h", 1),
}
TOOLTIP_TEXTS = {
    "km_text": ("total_distance_km", 1),
    "dplus_text": ("total_dplus_m", 0),
    "hours_text": ("duration_h", 1),
}


def format_measures(
    df: DataFrame, formats: Mapping[str, tuple[str, int]] = TOOLTIP_TEXTS
) -> DataFrame:
    """Add formatted distance, elevation gain and duration columns. Defaults to the per-activity formats."""
    return df.withColumns(
        {name: format_fixed_point(*spec) for name, spec in formats.items()}
    )


def activity_kpis(activities: DataFrame) -> DataFrame:
    """Return one row with the activity count and the raw and formatted distance, gain and duration totals."""
    kpis = activities.agg(
        *alias_columns(
            n_activities="count(*)", has_matches="count(*) > 0", **TOTAL_AGGREGATES
        )
    )
    return format_measures(kpis, KPI_TEXTS)


def activity_type_counts(activities: DataFrame) -> DataFrame:
    """Return the count, share and rank of each activity type for the pie chart.

    The unpartitioned windows process only one row per type.
    """
    counts = activities.groupBy("activity_type").agg(
        *alias_columns(n_activities="count(*)")
    )
    return counts.selectExpr(
        "*",
        "n_activities / sum(n_activities) OVER () AS share",
        "row_number() OVER (ORDER BY n_activities DESC, activity_type) AS rank_no",
    )


def distance_histogram(
    activities: DataFrame, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count activities in `n_bins` equal-width bins from minimum to maximum distance, omitting empty bins."""
    return _build_histogram(activities, "total_distance_km", "km", n_bins)


def gain_histogram(activities: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count activities in `n_bins` equal-width bins from minimum to maximum gain, omitting empty bins."""
    return _build_histogram(activities, "total_dplus_m", "m", n_bins)


def distance_vs_gain(activities: DataFrame) -> DataFrame:
    """Return one scatter plot point per activity."""
    return activities.select(
        "file_name", "activity_type", "total_distance_km", "total_dplus_m"
    )


def sample_scatter_points(
    activities: DataFrame, downsample_factor: int = 10, per_type: int = 1000
) -> DataFrame:
    """Return a deterministic sample of scatter plot points, stratified by activity type.

    Each type keeps one in `downsample_factor` points, rounded up and capped at `per_type`.
    `weight` is the number of activities each sampled point represents.
    """
    points = materialize(distance_vs_gain(activities), "scatter")
    sample_sizes = points.groupBy("activity_type").agg(
        *alias_columns(
            n="count(*)",
            quota=f"least(ceil(count(*) / {downsample_factor:d}), {per_type:d})",
        )
    )
    # A constant row-number limit lets Spark prune rows in each task before the shuffle.
    candidates = points.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY activity_type ORDER BY sha2(file_name, 256)) AS draw_no",
    ).filter(f"draw_no <= {per_type:d}")
    sampled = candidates.join(sample_sizes, "activity_type").filter("draw_no <= quota")
    return sampled.selectExpr(*points.columns, "n / quota AS weight")


def fit_gain_per_km(activities: DataFrame) -> DataFrame:
    """Fit a least-squares regression of elevation gain on distance for each activity type.

    Coefficients are null unless the type has at least three activities and two distinct distances.
    """
    gain_col = "total_dplus_m"
    distance_col = "total_distance_km"
    regression_stats = activities.groupBy("activity_type").agg(
        *alias_columns(
            n_activities="count(*)",
            has_line=f"count(*) >= 3 AND min({distance_col}) < max({distance_col})",
            level=f"IF(min({gain_col}) = max({gain_col}), min({gain_col}), NULL)",
            slope=f"regr_slope({gain_col}, {distance_col})",
            intercept=f"regr_intercept({gain_col}, {distance_col})",
            fit=f"regr_r2({gain_col}, {distance_col})",
        )
    )
    return regression_stats.selectExpr(
        "activity_type",
        "n_activities",
        "CASE WHEN has_line THEN IF(level IS NULL, slope, 0) END AS slope_m_per_km",
        "CASE WHEN has_line THEN coalesce(level, intercept) END AS intercept_m",
        "CASE WHEN has_line AND level IS NULL THEN fit END AS r_squared",
    )


def _build_histogram(
    activities: DataFrame, measure: str, unit: str, n_bins: int
) -> DataFrame:
    if n_bins < 1:
        raise ValueError(f"A histogram needs at least one bin, got {n_bins}")
    values = materialize(
        activities.selectExpr(f"{measure} AS value").filter("value IS NOT NULL"),
        "histogram",
    )
    min_value, max_value = values.selectExpr(
        "coalesce(min(value), 0)", "coalesce(max(value), 0)"
    ).first()
    min_sql = double(min_value)
    range_sql = double(max_value - min_value)
    # The epsilon keeps boundary values in the upper bin despite floating-point error.
    position_sql = (
        f"coalesce(try_divide({n_bins} * (value - {min_sql}), {range_sql}), 0) + 1e-9"
    )
    counts = values.groupBy(
        *alias_columns(bin=f"INT(least(floor({position_sql}) + 1, {n_bins}))")
    ).count()
    return counts.selectExpr(
        "bin",
        f"{min_sql} + (bin - 1) * {range_sql} / {n_bins} AS lower_{unit}",
        f"{min_sql} + bin * {range_sql} / {n_bins} AS upper_{unit}",
        "count AS n_activities",
    )
