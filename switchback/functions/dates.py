"""Date conversion and truncation for timestamps, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TIME_ZONE = "Europe/Paris"
MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def local_date(timestamp: str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Return the timestamp's date in `time_zone`, accounting for daylight saving time."""
    if not re.fullmatch(r"[\w/+:-]+", time_zone):
        raise ValueError(f"Not the name of a time zone: {time_zone!r}")
    local_micros = f"unix_micros(from_utc_timestamp({timestamp}, '{time_zone}'))"
    return F.expr(
        f"date_from_unix_date(INT({_round_down_sql(local_micros, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY}))"
    )


def local_month(timestamp: str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Return the first day of the timestamp's month in `time_zone`."""
    return F.trunc(local_date(timestamp, time_zone), "month")


def local_week(timestamp: str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Return the Monday of the timestamp's week in `time_zone`."""
    return F.trunc(local_date(timestamp, time_zone), "week")


def period_start(timestamp: str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length UTC interval, such as a minute or an hour."""
    return F.expr(
        f"timestamp_micros({_round_down_sql(f'unix_micros({timestamp})', seconds * MICROS_PER_SECOND)})"
    )


def _round_down_sql(micros: str, unit: int) -> str:
    return f"({micros} - pmod({micros}, {unit:d}))"
