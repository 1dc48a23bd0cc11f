"""Explicit schemas for the input and output tables. Schema inference is never used."""

from __future__ import annotations

Schema = dict[str, str]
"""Mapping of column names to SQL types, in column order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


POINT_MEASURES = ("lat", "lon", "altitude_m", "distance_m", "dplus_m_cum", "speed_kmh")

POINT: Schema = {
    "file_name": "STRING",
    "activity_type": "STRING",
    **dict.fromkeys(POINT_MEASURES, "DOUBLE"),
    "time": "TIMESTAMP",
}

# `dplus_m_cum` above is the raw elevation gain from the source; `dplus_cum_m` here is the smoothed gain.
ENRICHED_POINT: Schema = {
    **POINT,
    "track_id": "BIGINT",
    "point_idx": "BIGINT",
    "altitude_smooth_m": "DOUBLE",
    "distance_step_m": "DOUBLE",
    "dplus_step_m": "DOUBLE",
    "dplus_cum_m": "DOUBLE",
    "time_s": "DOUBLE",
    "activity_short": "STRING",
    "date": "DATE",
}

FIX_KEY: Schema = {
    "source_path": "STRING",
    "trk_idx": "INT",
    "seg_idx": "INT",
    "pt_idx": "INT",
}

MEASURED_POINT: Schema = {**POINT, **FIX_KEY}

SUMMARY_METRICS: Schema = {
    "total_distance_m": "DOUBLE",
    "total_dplus_m": "DOUBLE",
    "activity_type": "STRING",
    "start_time": "TIMESTAMP",
    "end_time": "TIMESTAMP",
    "lat_start": "DOUBLE",
    "lon_start": "DOUBLE",
    "total_distance_km": "DOUBLE",
    "duration_h": "DOUBLE",
}

SUMMARY: Schema = {"file_name": "STRING", "track_id": "BIGINT", **SUMMARY_METRICS}

GPX_FILE: Schema = {
    "file_name": "STRING",
    "archive_id": "BIGINT",
    "uploaded_at": "TIMESTAMP",
    "member_no": "INT",
    "member_path": "STRING",
    "size_bytes": "BIGINT",
    "sha256": "STRING",
    "content": "BINARY",
    "n_versions": "BIGINT",
}

INPUT_TABLES: dict[str, Schema] = {
    "track_points": {"row_no": "BIGINT", **POINT},
    "submitted_points": {"row_no": "BIGINT", **POINT},
    "point_revisions": {
        "row_no": "BIGINT",
        "revision_no": "INT",
        "removed": "BOOLEAN",
        **POINT,
    },
    "point_csv_lines": {"line_no": "BIGINT", "csv_line": "STRING"},
    "gps_fixes": {
        **FIX_KEY,
        "activity_type": "STRING",
        "lat": "DOUBLE",
        "lon": "DOUBLE",
        "ele": "DOUBLE",
        "time": "TIMESTAMP",
        "extensions": "STRING",
        "received_at": "TIMESTAMP",
    },
    "gpx_documents": {
        "source_path": "STRING",
        "modified_at": "TIMESTAMP",
        "gpx_xml": "STRING",
    },
    "gpx_archives": {
        "archive_id": "BIGINT",
        "archive_path": "STRING",
        "uploaded_at": "TIMESTAMP",
        "zip_bytes": "BINARY",
    },
    "activity_uploads": {
        "upload_id": "BIGINT",
        "file_name": "STRING",
        "athlete_id": "BIGINT",
        "uploaded_at": "TIMESTAMP",
    },
    "athletes": {"athlete_id": "BIGINT", "nickname": "STRING", "group_id": "BIGINT"},
    "saved_selections": {
        "selection_id": "BIGINT",
        "activity_types": "ARRAY<STRING>",
        "min_km": "DOUBLE",
        "max_km": "DOUBLE",
        "min_dplus_m": "DOUBLE",
        "max_dplus_m": "DOUBLE",
        "min_hours": "DOUBLE",
        "max_hours": "DOUBLE",
        "route_limit": "INT",
    },
}
