"""Audit reports on data skipped, repaired, replaced or lost during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.parsing import base_name, discarded_offset_minutes
from switchback.functions.sql import alias_columns
from switchback.schemas import POINT, POINT_MEASURES
from switchback.scratch import materialize
from switchback.sources.archives import VERSION_ORDER
from switchback.sources.point_csv import field_text, with_typed_fields


def list_documents(parsed_documents: DataFrame) -> DataFrame:
    """Return the name, size, status and element counts of each parsed document."""
    return parsed_documents.withColumn("file_name", base_name("source_path")).select(
        "source_path",
        "file_name",
        "size_bytes",
        "status",
        "n_tracks",
        "n_segments",
        "n_points",
    )


def audit_archives(entries: DataFrame) -> DataFrame:
    """Report each archive's extraction status and how many of its GPX files remain after deduplication."""
    entries = materialize(entries.drop("content", "sha256"), "archive-entries")
    latest_versions = (
        entries.filter("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(*alias_columns(archive_id=f"max_by(archive_id, {VERSION_ORDER})"))
        .selectExpr("archive_id", "true AS is_kept")
    )
    archive_stats = (
        entries.unionByName(latest_versions, allowMissingColumns=True)
        .groupBy("archive_id")
        .agg(
            *alias_columns(
                is_sound="count(damage) = 0",
                n_members="max(n_members)",
                n_gpx="count(file_name)",
                gpx_bytes="coalesce(sum(size_bytes), 0)",
                n_kept="count(is_kept)",
                n_replaced="count(file_name) - count(is_kept)",
            )
        )
    )
    return archive_stats.selectExpr(
        "archive_id",
        "CASE WHEN NOT is_sound THEN 'damaged' WHEN n_gpx = 0 THEN 'no_gpx' ELSE 'ok' END AS status",
        *(
            f"IF(is_sound, {name}, NULL) AS {name}"
            for name in ("n_members", "n_gpx", "gpx_bytes", "n_kept", "n_replaced")
        ),
    )


def audit_timestamps(document_fixes: DataFrame) -> DataFrame:
    """Count missing, invalid, repaired and valid timestamps per document, and report the largest discarded offset."""
    fixes = document_fixes.withColumn(
        "discarded_min", discarded_offset_minutes("time_text")
    )
    has_time_text = r"(time_text RLIKE r'\S') IS TRUE"
    return fixes.groupBy("source_path").agg(
        *alias_columns(
            n_absent=f"count_if(NOT {has_time_text})",
            n_invalid=f"count_if({has_time_text} AND time IS NULL)",
            n_repaired="count_if(time IS NOT NULL AND discarded_min IS NOT NULL)",
            n_valid="count_if(time IS NOT NULL AND discarded_min IS NULL)",
            max_discarded_min="max(IF(time IS NOT NULL, discarded_min, NULL))",
            first_time="min(time)",
            last_time="max(time)",
        )
    )


def find_multi_track_activities(measured_points: DataFrame) -> DataFrame:
    """Find file names with multiple tracks, and return the distance their summary reports and the sum over all tracks."""
    tracks = measured_points.groupBy(
        "file_name", "source_path", "trk_idx", "activity_type"
    ).agg(*alias_columns(length_m="max(distance_m)"))
    activities = tracks.groupBy("file_name").agg(
        *alias_columns(
            n_files="count(DISTINCT source_path)",
            n_tracks="count(*)",
            n_types="count(DISTINCT activity_type)",
            reported_m="max(length_m)",
            summed_m="sum(length_m)",
        )
    )
    return activities.filter("n_tracks >= 2")


def audit_csv_records(records: DataFrame) -> DataFrame:
    """Return one row per rejected line, padded line and non-blank value that parses to null."""

    def issue_sql(condition: str, problem: str, raw_text: str) -> str:
        return f"IF({condition}, struct({problem} AS problem, {raw_text} AS raw_text), NULL)"

    issue_exprs = [
        issue_sql(f"size(fields) < {len(POINT)}", "'short_line'", "csv_line")
    ] + [
        issue_sql(
            rf"{name} IS NULL AND {field_text(name)} RLIKE r'\S'",
            f"'bad_{name}'",
            field_text(name),
        )
        for name in (*POINT_MEASURES, "time")
    ]
    return with_typed_fields(records).selectExpr(
        "line_no",
        f"""inline(IF(rejection IS NULL, array_compact(array({", ".join(issue_exprs)})),
                      array(struct(rejection AS problem, csv_line AS raw_text))))""",
        "rejection IS NOT NULL AS rejected",
    )
