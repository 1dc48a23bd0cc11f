"""Data quality checks for stored points: label usage, recording errors and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import is_valid_position
from switchback.functions.labels import SHORT_LABELS, normalize_activity
from switchback.functions.sql import alias_columns
from switchback.operators.copies import find_duplicates, fingerprint
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    POINT_POSITION,
    EnrichmentSettings,
    nullify_non_finite,
    index_points,
    compute_step_metrics,
    order_points,
)
from switchback.operators.ordering import order_groups
from switchback.schemas import POINT

# An altitude that deviates from the smoothed altitude by more than this counts as a spike.
SPIKE_THRESHOLD_M = 25


def activity_label_usage(points: DataFrame) -> DataFrame:
    """Return each raw label's short label, usage counts and the number of activities whose type it determines."""
    label_counts = points.groupBy(
        "file_name", *alias_columns(raw_label="coalesce(activity_type, '')")
    ).agg(*alias_columns(n_points="count(*)", first_position=f"min({POINT_POSITION})"))
    first_labels = label_counts.groupBy("file_name").agg(
        *alias_columns(raw_label="min_by(raw_label, first_position)", decides="true")
    )
    label_stats = (
        label_counts.unionByName(first_labels, allowMissingColumns=True)
        .groupBy("raw_label")
        .agg(
            *alias_columns(
                n_points="sum(n_points)",
                n_activities="count(first_position)",
                n_deciding="count(decides)",
            )
        )
    )
    return label_stats.select(
        "raw_label",
        *alias_columns(
            activity_short=normalize_activity("raw_label"),
            is_known=F.col("raw_label").isin(*SHORT_LABELS),
        ),
        "n_points",
        "n_activities",
        "n_deciding",
    )


def audit_recording_quality(
    points: DataFrame, settings: EnrichmentSettings = DEFAULT_ENRICHMENT
) -> DataFrame:
    """Count each activity's missing or invalid values, duplicates, time errors, distance resets and altitude spikes."""
    step_metrics = (
        compute_step_metrics(points, settings)
        .to_frame()
        .withColumn("is_usable", is_valid_position())
    )
    value_checks = step_metrics.groupBy("file_name").agg(
        *alias_columns(
            n_points="count(*)",
            n_untimed="count_if(time IS NULL)",
            n_no_altitude="count_if(altitude_m IS NULL)",
            n_bad_position="count_if(NOT is_usable)",
            n_repeated=f"count(*) - count(DISTINCT struct({', '.join(POINT)}))",
            n_altitude_spikes=f"count_if(abs(altitude_m - altitude_smooth_m) > {SPIKE_THRESHOLD_M})",
        )
    )
    row_ordered = order_groups(nullify_non_finite(points), ["file_name"], ["row_no"])
    sequence_checks = (
        row_ordered.derive(
            previous_time=row_ordered.lag("time"),
            previous_m=row_ordered.lag("distance_m"),
        )
        .to_frame()
        .groupBy("file_name")
        .agg(
            *alias_columns(
                n_same_time="count_if(time = previous_time)",
                n_backward_time="count_if(time < previous_time)",
                n_distance_resets="count_if(distance_m < previous_m)",
            )
        )
    )
    return value_checks.join(sequence_checks, "file_name").selectExpr(
        "* EXCEPT (n_altitude_spikes)", "n_altitude_spikes"
    )


def find_duplicate_activities(points: DataFrame) -> DataFrame:
    """Return activities whose full sequence of positions and timestamps also appears under another file name."""
    fingerprints = (
        index_points(order_points(points))
        .to_frame()
        .groupBy("file_name")
        .agg(
            *alias_columns(
                fingerprint=fingerprint("point_idx", "lat", "lon", "time"),
                n_points="count(*)",
                n_located="count(lat, lon)",
            )
        )
    )
    return (
        find_duplicates(fingerprints.filter("n_located > 0"))
        .filter("n_copies > 1")
        .selectExpr(
            "file_name",
            "original AS kept_file_name",
            "file_name = original AS is_kept",
            "n_copies",
            "n_points",
        )
    )
