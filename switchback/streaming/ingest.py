"""Streaming ingestion of uploads: ZIP exports, GPX documents and revised point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.sql import alias_columns
from switchback.operators.motion import TRACK_KEY, measure_points
from switchback.plans.ingest import BAD_DOCUMENTS, DAMAGED_ARCHIVES, GPX_FILES, POINTS
from switchback.plans.revisions import SummaryStore
from switchback.schemas import GPX_FILE, MEASURED_POINT
from switchback.scratch import materialize
from switchback.sources.archives import (
    damaged_archives,
    select_gpx_members,
    get_latest_files,
    unpack_archives,
)
from switchback.sources.gpx import (
    select_bad_documents,
    explode_gpx_points,
    parse_gpx_documents,
)
from switchback.sources.versioned import AppendTable, KeyedTable
from switchback.streaming.job import StreamingJob

_MEMBER_KEY = ["archive_id", "member_no"]


class ArchiveExtraction(StreamingJob):
    """Upserts ZIP exports into the GPX store, keeping the latest file per name by upload time, not arrival order.

    File contents are stored separately from the `catalogue`, so deduplication never reads stored content.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        metadata_schema = {
            name: sql_type for name, sql_type in GPX_FILE.items() if name != "content"
        }
        content_schema = {name: GPX_FILE[name] for name in (*_MEMBER_KEY, "content")}
        quarantine_schema = {
            "archive_id": "BIGINT",
            "archive_path": "STRING",
            "uploaded_at": "TIMESTAMP",
            "reason": "STRING",
        }
        key = ["file_name"]
        self.catalogue = KeyedTable(
            spark, f"{store_dir}/{GPX_FILES}", metadata_schema, key, looked_up_by=key
        )
        self.contents = AppendTable(spark, f"{store_dir}/contents", content_schema)
        self.quarantine = AppendTable(
            spark, f"{store_dir}/{DAMAGED_ARCHIVES}", quarantine_schema
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return unpack_archives(stream)

    def apply(self, changes: DataFrame, version: int) -> None:
        members = select_gpx_members(changes)
        existing_files = self.catalogue.read(
            as_of=version - 1, matching=members.select("file_name").distinct()
        )
        latest_files = materialize(
            get_latest_files(existing_files.unionByName(members.drop("content"))),
            "winners",
        )
        self.quarantine.append(damaged_archives(changes), version)
        self.contents.append(
            members.join(latest_files, _MEMBER_KEY, "left_semi"), version
        )
        self.catalogue.upsert(latest_files, version)

    def read(self) -> DataFrame:
        return self.catalogue.read()

    def files(self) -> DataFrame:
        """Return the current files with their `content`."""
        return self.read().join(self.contents.read(), _MEMBER_KEY).selectExpr(*GPX_FILE)


class GpxIngest(StreamingJob):
    """Appends the measured points of incoming GPX documents to a table, and records each document's status."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        quarantine_schema = {
            "source_path": "STRING",
            "size_bytes": "BIGINT",
            "reason": "STRING",
        }
        self.points = AppendTable(spark, f"{store_dir}/{POINTS}", MEASURED_POINT)
        self.quarantine = AppendTable(
            spark, f"{store_dir}/{BAD_DOCUMENTS}", quarantine_schema
        )
        self.documents = AppendTable(
            spark,
            f"{store_dir}/documents",
            {"source_path": "STRING", "status": "STRING"},
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return parse_gpx_documents(stream)

    def apply(self, changes: DataFrame, version: int) -> None:
        self.points.append(measure_points(explode_gpx_points(changes)), version)
        self.quarantine.append(select_bad_documents(changes), version)
        self.documents.append(changes.filter("status <> 'skipped'"), version)

    def read(self) -> DataFrame:
        """Return each document's status, with metrics aggregated from its stored points."""
        max_aggs = {
            name: f"max({name})"
            for name in ("distance_m", "dplus_m_cum", "speed_kmh", "time")
        }
        tracks = (
            self.points.read()
            .groupBy(*TRACK_KEY)
            .agg(*alias_columns(n_points="count(*)", **max_aggs))
        )
        return (
            self.documents.read()
            .join(tracks, "source_path", "left")
            .groupBy("source_path", "status")
            .agg(
                *alias_columns(
                    n_points="coalesce(sum(n_points), 0)",
                    distance_m="coalesce(sum(distance_m), 0)",
                    dplus_m="coalesce(sum(dplus_m_cum), 0)",
                    max_speed_kmh="max(speed_kmh)",
                    last_time="max(time)",
                )
            )
        )


class SummaryUpserts(StreamingJob):
    """Incrementally updates the summary of `points` from a stream of revision rows."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str, points: DataFrame):
        super().__init__(spark, store_dir)
        self.summary = SummaryStore(spark, store_dir)
        self.summary.initialise(points)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, changes: DataFrame, version: int) -> None:
        # The store detects rows it has already processed, so replays are idempotent without a version.
        self.summary.refresh(changes)

    def read(self) -> DataFrame:
        return self.summary.read()
