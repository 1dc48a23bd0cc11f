"""Detect activities that were recorded together, based on proximity in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.dates import period_start
from switchback.functions.geo import is_valid_position
from switchback.functions.sql import alias_columns
from switchback.operators.copies import find_duplicates, fingerprint
from switchback.operators.joins import (
    add_other_prefix,
    self_join_within_radius,
    salted_join,
)
from switchback.scratch import materialize

PROXIMITY_RADIUS_M = 250
MIN_SHARED_MINUTES = 10


def find_shared_outings(
    points: DataFrame,
    radius_m: float = PROXIMITY_RADIUS_M,
    min_minutes: int = MIN_SHARED_MINUTES,
) -> DataFrame:
    """Return pairs of activities that were within `radius_m` of each other in at least `min_minutes` minute buckets.

    Only nearby positions in the same minute are compared. Recordings are deduplicated before the spatial join and
    expanded back to their file names afterwards, so duplicates add output rows without enlarging that join.
    """
    positions = (
        points.filter(is_valid_position())
        .filter("time IS NOT NULL")
        .groupBy("file_name", period_start("time", 60).alias("minute"))
        .agg(*alias_columns(first="min_by(struct(lat, lon), struct(time, row_no))"))
        .selectExpr("file_name", "minute", "first.*")
    )
    positions = materialize(positions, "minute-positions")
    fingerprints = positions.groupBy("file_name").agg(
        *alias_columns(fingerprint=fingerprint("minute", "lat", "lon"))
    )
    canonical_names = find_duplicates(
        fingerprints.filter(f"fingerprint.n >= {min_minutes:d}")
    ).select("file_name", "original")

    deduplicated_positions = positions.join(
        canonical_names.filter("file_name = original"), "file_name"
    ).drop("file_name")
    pair_columns = "original, other_original"
    canonical_pairs = (
        self_join_within_radius(
            deduplicated_positions, radius_m, "original", ["minute"]
        )
        .groupBy(
            *alias_columns(
                original=f"least({pair_columns})",
                other_original=f"greatest({pair_columns})",
            )
        )
        .agg(
            *alias_columns(
                n_minutes="count(*)",
                first_minute="min(minute)",
                last_minute="max(minute)",
            )
        )
        .filter(f"n_minutes >= {min_minutes:d}")
    )
    pairs = salted_join(
        canonical_pairs.join(canonical_names, "original"),
        add_other_prefix(canonical_names),
        ["other_original"],
    )
    return pairs.filter(
        "original < other_original OR file_name < other_file_name"
    ).selectExpr(
        "least(file_name, other_file_name) AS file_a",
        "greatest(file_name, other_file_name) AS file_b",
        "n_minutes",
        "first_minute",
        "last_minute",
    )
