"""Activity type labels and route trace identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps raw device track types to the short labels shown in reports.
SHORT_LABELS = {
    "Ride": "Road",
    "VirtualRide": "Virtual",
    "GravelRide": "Gravel",
    "MountainBikeRide": "MTB",
    "Run": "Run",
    "TrailRun": "Trail",
    "Walk": "Walk",
    "Hike": "Hike",
    "EBikeRide": "E-Bike",
}
DEFAULT_LABEL = "Other"
KNOWN_TYPES = tuple(SHORT_LABELS.values())


def normalize_activity(label: str) -> Column:
    """Map a raw activity type to its short label.

    Matching is case- and whitespace-sensitive. Unknown labels pass through, and null or empty ones become `Other`.
    """
    when_clauses = " ".join(
        f"WHEN '{raw}' THEN '{short}'" for raw, short in SHORT_LABELS.items()
    )
    return F.expr(
        f"CASE coalesce({label}, '') {when_clauses} WHEN '' THEN '{DEFAULT_LABEL}' ELSE {label} END"
    )


def trace_id(file_name: str, track_id: str) -> Column:
    """Build the identifier of a trace on the route map."""
    return F.expr(f"concat({file_name}, '_', CAST({track_id} AS STRING))")
