"""Extract speed sensor readings from a track point's XML extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchback.functions.parsing import lacks_noncharacters_sql, parse_number_sql
from switchback.functions.sql import double
from switchback.functions.units import KMH_PER_METRE_PER_SECOND

# XML tag for speed readings, and the threshold at or above which a reading is treated as km/h rather than m/s.
SPEED_TAG = "velocity_smooth"
MIN_KMH_READING = 50

_WRAPPER_TAG = "switchback.extensions"
_XML_NAME_PATTERN = r"[A-Za-z_][\w.-]*+(?::[A-Za-z_][\w.-]*+)?"
_SPEED_READING_PATTERN = rf"<[^/>]*{SPEED_TAG}[^/>]*+>([^<]*+)"
_PLAIN_TEXT_PATTERN = r"[\w \t\r\n.,:;/+-]*+"
# Matches elements with text-only children and no attributes or entities, which covers nearly all device output.
_SIMPLE_FRAGMENT_PATTERN = rf"\A(?:[ \t\r\n]*+<({_XML_NAME_PATTERN})>(?:[ \t\r\n]*+<({_XML_NAME_PATTERN})>{_PLAIN_TEXT_PATTERN}</\2>)*+[ \t\r\n]*+</\1>)++[ \t\r\n]*+\z"


def sensor_speed(extensions: str) -> Column:
    """Return the last parseable speed among the children of the fragment's top-level elements, in its original unit.

    Simple fragments take a regex fast path. The rest are validated by an XML parser first, since malformed XML
    must yield no readings. `xpath` is unsuitable: it builds a DOM per row and fails the job on unexpected input.
    """
    wrapped = f"concat('<{_WRAPPER_TAG}>', {extensions}, '</{_WRAPPER_TAG}>')"
    is_well_formed = f"""NOT contains({extensions}, '</{_WRAPPER_TAG}') AND {lacks_noncharacters_sql(extensions)}
        AND from_xml({wrapped}, '_corrupt_record STRING')._corrupt_record IS NULL"""
    raw_readings = f"""CASE
        WHEN {extensions} IS NULL OR NOT contains({extensions}, '{SPEED_TAG}') THEN NULL
        WHEN {extensions} RLIKE r'{_SIMPLE_FRAGMENT_PATTERN}' THEN regexp_extract_all({extensions}, r'{_SPEED_READING_PATTERN}')
        WHEN {is_well_formed} THEN transform(
            regexp_extract_all({_second_level_tags_sql(extensions)}, r'{_SPEED_READING_PATTERN}'), raw -> {_unescape_ascii_sql("raw")})
    END"""
    return F.expr(
        f"try_element_at(array_compact(transform({raw_readings}, text -> {parse_number_sql('text')})), -1)"
    )


def speed_to_kmh(reading: str) -> Column:
    """Convert a sensor reading to km/h. Devices don't report the unit, so it is inferred from the magnitude."""
    return F.expr(
        f"IF({reading} < {MIN_KMH_READING}, ({reading}) * {double(KMH_PER_METRE_PER_SECOND)}, {reading})"
    )


def _unescape_ascii_sql(text: str) -> str:
    """Build SQL that unescapes ASCII character references in well-formed XML text. Only ASCII can occur in a number."""
    code_point = """CASE WHEN startswith(part, '&#x') THEN try_cast(conv(btrim(part, '&#x;'), 16, 10) AS INT)
        WHEN startswith(part, '&#') THEN try_cast(btrim(part, '&#;') AS INT) END"""
    parts = f"regexp_extract_all({text}, '&[^;]*+;|[^&]++', 0)"
    return f"array_join(transform({parts}, part -> IF({code_point} < 128, char({code_point}), part)), '')"


def _second_level_tags_sql(fragment: str) -> str:
    """Build SQL that extracts second-level speed start tags and their text from well-formed XML, without attributes."""
    # CDATA that looks like markup or a reference can't be numeric, so replace it with a placeholder bracket.
    cdata_pattern = r"<!\[CDATA\[(?:([^<&]*?)\]|.*?(\]))\]>"
    cleaned_xml = rf"regexp_replace({fragment}, r'(?s)<!--.*?-->|<\?.*?\?>|{cdata_pattern}', '$1$2')"
    without_attributes = rf"""regexp_replace({cleaned_xml}, r'(<[^\s>]++)\s(?:[^>/"\x27]++|"[^"]*+"|\x27[^\x27]*+\x27)*+', '$1')"""
    depth_delta = r"CASE WHEN startswith(tag, '</') THEN -1 WHEN tag RLIKE r'\A[^>]*/>' THEN 0 ELSE 1 END"
    return f"""aggregate(
        regexp_extract_all({without_attributes}, '<[^<]*+', 0),
        struct(0 AS depth, '' AS tags),
        (seen, tag) -> struct(
            seen.depth + {depth_delta} AS depth,
            IF(seen.depth = 1 AND contains(tag, '{SPEED_TAG}'), concat(seen.tags, tag), seen.tags) AS tags)).tags"""
