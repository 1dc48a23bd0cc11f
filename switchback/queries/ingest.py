"""Queries on raw input: ZIP exports, GPX documents and point CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators.motion import measure_points
from switchback.plans import ingest
from switchback.plans.preparation import PreparationPipeline
from switchback.schemas import POINT, POINT_MEASURES
from switchback.scratch import new_scratch_path
from switchback.sources import audits, gpx, point_csv
from switchback.sources.archives import unpack_archives
from switchback.sources.tables import read_table


def extract_gpx_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ZIP exports into a flat GPX store and list its files with their source and checksum."""
    result = ingest.extract_archives(
        read_table(spark, data_dir, "gpx_archives"),
        new_scratch_path(spark, "extraction"),
    )
    return result.table.select(
        "file_name", "archive_id", "member_path", "size_bytes", "sha256"
    )


def audit_gpx_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ZIP export is readable and how many of its GPX files are retained after flattening."""
    return audits.audit_archives(
        unpack_archives(read_table(spark, data_dir, "gpx_archives"))
    )


def archives_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the ZIP exports to the activity summary."""
    return (
        PreparationPipeline(spark, new_scratch_path(spark, "preparation"))
        .run(read_table(spark, data_dir, "gpx_archives"))
        .table
    )


def scan_gpx_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the document tree with its status and track, segment and point counts."""
    return audits.list_documents(_load_parsed_documents(spark, data_dir))


def explode_gpx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid documents into one typed row per track point and quarantine invalid documents."""
    result = ingest.parse_documents(
        read_table(spark, data_dir, "gpx_documents"), new_scratch_path(spark, "parsing")
    )
    return result.table.drop("time_text", "extensions")


def audit_gpx_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, repaired and valid timestamps in each valid document."""
    return audits.audit_timestamps(
        gpx.explode_gpx_points(_load_parsed_documents(spark, data_dir))
    )


def build_point_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-point distance, raw elevation gain and speed for all documents, and write the point CSV."""
    documents = read_table(spark, data_dir, "gpx_documents")
    return ingest.build_point_dataset(
        documents, new_scratch_path(spark, "dataset")
    ).table


def write_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the point dataset to CSV and read it back as enrichment would, with line order as `row_no`."""
    output_dir = new_scratch_path(spark, "dataset")
    ingest.build_point_dataset(read_table(spark, data_dir, "gpx_documents"), output_dir)
    return point_csv.read_points_csv(spark, f"{output_dir}/{ingest.POINTS_CSV}")


def multi_track_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names shared by multiple tracks and the distance their summaries omit as a result."""
    return audits.find_multi_track_activities(
        measure_points(gpx.explode_gpx_points(_load_parsed_documents(spark, data_dir)))
    )


def read_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines into typed points and quarantine rejected lines."""
    return ingest.load_point_csv(
        read_table(spark, data_dir, "point_csv_lines"),
        new_scratch_path(spark, "loading"),
    ).table


def audit_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV line or value that the loader rejects, pads or coerces to null."""
    return audits.audit_csv_records(
        point_csv.split_records(read_table(spark, data_dir, "point_csv_lines"))
    )


def _load_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return gpx.parse_gpx_documents(read_table(spark, data_dir, "gpx_documents"))


_FIELD_NO = {name: position for position, name in enumerate(POINT, start=1)}

_NUMERIC_COLUMNS_SQL = ", ".join(
    rf"""CASE WHEN regexp_full_match(trimmed[{_FIELD_NO[name]}], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(trimmed[{_FIELD_NO[name]}] AS DOUBLE))
         THEN TRY_CAST(trimmed[{_FIELD_NO[name]}] AS DOUBLE) END AS {name}"""
    for name in POINT_MEASURES
)

_CSV_RECORDS_SQL = rf"""
WITH split AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM point_csv_lines WHERE csv_line NOT IN ('', '{",".join(POINT)}')),
padded AS (SELECT *, [regexp_replace(f, '^\s+|\s+$', '', 'g') FOR f IN fields] AS trimmed FROM split)
SELECT line_no, csv_line, fields, trimmed,
    CASE WHEN NOT regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quoting'
         WHEN len(fields) > 9 THEN 'too_many_fields' WHEN fields[1] = '' THEN 'no_file_name' END AS rejection,
    fields[1] AS file_name, nullif(fields[2], '') AS activity_type, {_NUMERIC_COLUMNS_SQL},
    CASE WHEN regexp_full_match(trimmed[9],
                                '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
         THEN timezone('UTC', TRY_CAST(regexp_replace(trimmed[9], '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)) END AS time
FROM padded"""

READ_POINTS_CSV_SQL = f"SELECT line_no, {', '.join(POINT)} FROM ({_CSV_RECORDS_SQL}) WHERE rejection IS NULL"

_BAD_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT line_no, 'bad_{name}', fields[{_FIELD_NO[name]}], false FROM records
        WHERE rejection IS NULL AND {name} IS NULL AND trimmed[{_FIELD_NO[name]}] <> ''"""
    for name in (*POINT_MEASURES, "time")
)

AUDIT_POINTS_CSV_SQL = f"""
WITH records AS ({_CSV_RECORDS_SQL})
SELECT line_no, coalesce(rejection, 'short_line') AS problem, csv_line AS raw_text, rejection IS NOT NULL AS rejected
FROM records WHERE rejection IS NOT NULL OR len(fields) < 9
UNION ALL {_BAD_VALUES_SQL}"""
