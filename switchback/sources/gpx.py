"""Read and validate GPX documents, and parse them into GPS fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchback.functions.parsing import (
    decode_utf8,
    lacks_noncharacters_sql,
    parse_number_sql,
    parse_utc_time,
    repair_timestamp,
)
from switchback.functions.sql import evaluate_once, alias_columns
from switchback.sources.folders import list_files, with_content
from switchback.sources.plain_xml import normalize_gpx_xml
from switchback.sources.tables import repartition_if_small

# Read values as strings, because Spark's type conversions are more lenient than GPX allows.
_TRACK_POINT_SCHEMA = (
    "STRUCT<_lat: STRING, _lon: STRING, ele: STRING, time: STRING, extensions: STRING>"
)
_TRACK_SCHEMA = f"STRUCT<type: ARRAY<STRING>, trkseg: ARRAY<STRUCT<trkpt: ARRAY<{_TRACK_POINT_SCHEMA}>>>>"
GPX_SCHEMA = f"gpx ARRAY<STRUCT<trk: ARRAY<{_TRACK_SCHEMA}>>>, _corrupt_record STRING"

# `from_xml` ignores the root element's name and anything after its closing tag. Parse the root inside a
# wrapper element to expose trailing content, and validate the prolog and epilog with these patterns.
_WRAPPER_TAG = "switchback.document"
_MISC = r"(?>\s++|<\?.*?\?>|<!--.*?-->)"
_PROLOG = rf"(?s)\A\uFEFF?{_MISC}*+(?=<gpx[\s/>])"
_EPILOG = rf"(?s)<(?:/gpx\s*+|gpx(?:\s[^<]*?)?/)>{_MISC}*+\z"


def is_gpx_path(path: str) -> Column:
    """Return whether the path ends in `.gpx` (case-insensitive) and contains no hidden folder or file name."""
    return F.expr(rf"{path} RLIKE r'(?i)\.gpx\z' AND NOT {path} RLIKE r'(\A|/)\.'")


def read_gpx_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one document row per file under `folder`. `gpx_xml` is null unless the file is a UTF-8 GPX file."""
    files = with_content(list_files(spark, folder), folder, wanted=is_gpx_path("path"))
    return files.select(
        *alias_columns(
            source_path="path",
            modified_at="modified_at",
            gpx_xml=decode_utf8("content"),
        )
    )


def parse_gpx_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into one row with nested `tracks`, counts and a `status`. Invalid input never raises.

    The status is `skipped` for hidden and non-GPX files, `bad` (with a `reason`) for invalid documents, `empty`
    if there are no track points, and `ok` otherwise. Tracks and counts are null for skipped and bad documents.
    """
    tree = evaluate_once(f"CASE WHEN is_gpx THEN {_parse_xml_sql('plain_xml')} END")
    parsed = (
        repartition_if_small(documents.select("source_path", "gpx_xml"))
        .select(
            "*",
            *alias_columns(
                is_gpx=is_gpx_path("source_path"),
                plain_xml=normalize_gpx_xml("gpx_xml"),
            ),
        )
        .select(
            "source_path",
            "is_gpx",
            *alias_columns(size_bytes="BIGINT(octet_length(gpx_xml))", tree=tree),
        )
    )
    tracks = "coalesce(get(tree.gpx, 0).trk, array())"
    reason = f"""CASE
        WHEN NOT is_gpx THEN NULL
        WHEN size_bytes IS NULL THEN 'no UTF-8 text'
        WHEN tree.gpx IS NULL OR tree._corrupt_record IS NOT NULL OR size(tree.gpx) <> 1
            THEN 'not well-formed XML with the root gpx'
        WHEN exists({tracks}, track -> exists(track.trkseg, segment -> {_has_invalid_number_sql("segment.trkpt")}))
            THEN 'a track point has an unreadable position or elevation'
    END"""

    def sum_sql(array_expr: str, count_expr: str) -> str:
        return (
            f"aggregate({array_expr}, 0L, (n, item) -> n + coalesce({count_expr}, 0))"
        )

    return (
        parsed.select("*", *alias_columns(reason=evaluate_once(reason)))
        .selectExpr(
            "source_path",
            "size_bytes",
            "reason",
            f"IF(is_gpx AND reason IS NULL, {tracks}, NULL) AS tracks",
        )
        .selectExpr(
            "*",
            "BIGINT(array_size(tracks)) AS n_tracks",
            f"{sum_sql('tracks', 'array_size(item.trkseg)')} AS n_segments",
            f"{sum_sql('tracks', sum_sql('item.trkseg', 'array_size(item.trkpt)'))} AS n_points",
            """CASE WHEN reason IS NOT NULL THEN 'bad' WHEN tracks IS NULL THEN 'skipped'
                    WHEN n_points = 0 THEN 'empty' ELSE 'ok' END AS status""",
        )
    )


def select_bad_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents to quarantine, each with its rejection reason."""
    return parsed.filter("status = 'bad'").select("source_path", "size_bytes", "reason")


def explode_gpx_points(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one fix per track point. Empty tracks and segments still consume an index.

    `time_text` is the raw timestamp string, and `time` is the value parsed after repairing its suffix.
    """
    points = (
        parsed.selectExpr("source_path", "posexplode(tracks) AS (trk_idx, track)")
        .selectExpr(
            "source_path",
            "trk_idx",
            "nullif(get(track.type, 0), '') AS activity_type",
            "posexplode(track.trkseg) AS (seg_idx, segment)",
        )
        .selectExpr(
            "* EXCEPT (segment)", "posexplode(segment.trkpt) AS (pt_idx, point)"
        )
        .withColumn("repaired_time", repair_timestamp("point.time"))
    )
    return points.withColumn("time", parse_utc_time("repaired_time")).selectExpr(
        "source_path",
        "trk_idx",
        "seg_idx",
        "pt_idx",
        "activity_type",
        "try_cast(point._lat AS DOUBLE) AS lat",
        "try_cast(point._lon AS DOUBLE) AS lon",
        "try_cast(point.ele AS DOUBLE) AS ele",
        "time",
        "point.time AS time_text",
        "point.extensions",
    )


def _parse_xml_sql(xml: str) -> str:
    """Build SQL that parses the document with `GPX_SCHEMA`, or yields null if its start or end is not valid GPX."""
    wrapped = f"concat(regexp_replace({xml}, r'{_PROLOG}', '$0<{_WRAPPER_TAG}>'), '</{_WRAPPER_TAG}>')"
    return rf"""CASE WHEN {xml} RLIKE r'{_PROLOG}' AND {lacks_noncharacters_sql(xml)}
            AND (endswith({xml}, '</gpx>') OR endswith({xml}, '</gpx>\n') OR {xml} RLIKE r'{_EPILOG}')
        THEN from_xml({wrapped}, '{GPX_SCHEMA}', map('ignoreSurroundingSpaces', 'false')) END"""


def _has_invalid_number_sql(points: str) -> str:
    """Build SQL that checks an array of track points for a non-numeric coordinate or elevation."""
    return rf"""exists({points}, p -> {parse_number_sql("p._lat")} IS NULL OR {parse_number_sql("p._lon")} IS NULL
        OR (p.ele RLIKE r'\S' AND {parse_number_sql("p.ele")} IS NULL))"""
