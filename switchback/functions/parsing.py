"""Strict parsing of numbers, timestamps and paths. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DATETIME_PATTERN = r"\A\s*+(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"

# Malformed timestamp suffix written by some exporters: a positive offset followed by Z.
_OFFSET_WITH_Z_PATTERN = r"\+(\d{2}):(\d{2})Z\s*\z"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Spark would sort NaN and +Infinity above every finite value."""
    return F.expr(_finite_or_null_sql(value))


def parse_number(text: str) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding. Units, NaN and decimal commas return null."""
    return F.expr(parse_number_sql(text))


def parse_number_sql(text: str) -> str:
    """Return `parse_number` as a SQL string, for use in the lambda of a higher-order array function."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {_finite_or_null_sql(f'try_cast({text} AS DOUBLE)')} END"


def parse_utc_time(text: str) -> Column:
    """Parse a timestamp, defaulting to UTC when it has no offset.

    The format is `yyyy-mm-dd`, `T` or a space, `hh:mm:ss`, optional fractional seconds, and an optional `Z` or offset.
    """
    return F.expr(rf"""CASE
            WHEN {text} RLIKE r'{_DATETIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\s*+\z' THEN try_cast({text} AS TIMESTAMP)
            WHEN {text} RLIKE r'{_DATETIME_PATTERN}\s*+\z'
                THEN try_cast(regexp_replace({text}, r'(?<=\d)\s*+\z', 'Z') AS TIMESTAMP)
        END""")


def repair_timestamp(text: str) -> Column:
    """Replace a malformed `+hh:mmZ` suffix with `Z`. The offset is discarded, not applied."""
    return F.expr(f"regexp_replace({text}, r'{_OFFSET_WITH_Z_PATTERN}', 'Z')")


def discarded_offset_minutes(text: str) -> Column:
    """Return the offset in minutes that `repair_timestamp` discards, or null if no repair applies."""
    hours, minutes = (
        f"try_cast(regexp_extract({text}, r'{_OFFSET_WITH_Z_PATTERN}', {group}) AS INT)"
        for group in (1, 2)
    )
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_OFFSET_WITH_Z_PATTERN}' THEN {hours} * 60 + {minutes} END"
    )


def decode_utf8(content: str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.expr(f"try_validate_utf8(CAST({content} AS STRING))")


def lacks_noncharacters_sql(text: str) -> str:
    """Build a SQL predicate that rejects text containing U+FFFE or U+FFFF, which XML forbids but `from_xml` accepts."""
    return f"NOT contains({text}, '\ufffe') AND NOT contains({text}, '\uffff')"


def base_name(path: str) -> Column:
    """Return the part of the path after the last slash."""
    return F.expr(f"substring_index({path}, '/', -1)")


def _finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) < DOUBLE('inf') THEN {value} END"
