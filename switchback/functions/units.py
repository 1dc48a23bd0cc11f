"""Unit conversions and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchback.functions.sql import double

KMH_PER_METRE_PER_SECOND = 3.6


def metres_to_km(metres: str) -> Column:
    """Convert metres to kilometres without rounding."""
    return F.expr(f"({metres}) / 1000")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def duration_hours(start: str, end: str) -> Column:
    """Return the elapsed time between two timestamps in hours."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 3.6e9")


def speed_kmh(metres: str, seconds: str) -> Column:
    """Return the average speed in km/h, or null if the duration is not positive."""
    return F.expr(
        f"CASE WHEN {seconds} > 0 THEN ({metres}) / ({seconds}) * {double(KMH_PER_METRE_PER_SECOND)} END"
    )


def round_arithmetic(value: str, decimals: int) -> Column:
    """Round using floating-point arithmetic, avoiding the string and decimal conversions in Spark's `round`."""
    return F.expr(
        f"IF(abs({value}) < {2**52}, rint(({value}) * {10**decimals}) / {10**decimals}, {value})"
    )


def format_fixed_point(value: str, decimals: int) -> Column:
    """Format a number with exactly `decimals` decimal places and no grouping or exponent, regardless of locale."""
    return F.expr(
        f"CASE WHEN {value} IS NOT NULL THEN format_string('%.{decimals:d}f', DOUBLE({value})) END"
    )
