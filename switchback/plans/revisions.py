"""Incrementally update stored points and their summary as files are re-exported, added and deleted.

A revision is the set of rows sharing a `file_name` and `revision_no`. The highest revision replaces the
whole file, or deletes it if any of its rows is marked `removed`. Batches may arrive out of order, be
delivered more than once, or contain only part of a revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.sql import alias_columns
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    nullify_non_finite,
)
from switchback.operators.summary import summarise_points
from switchback.schemas import POINT, SUMMARY_METRICS
from switchback.scratch import materialize, temporary_tables
from switchback.sources.versioned import SNAPSHOT_INTERVAL, AppendTable, KeyedTable

_START = 0


class PointStore:
    """Merge-on-read point table. Each merge appends new rows in one commit; reads resolve the latest revisions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            **POINT,
            "revision_no": "INT",
            "row_no": "BIGINT",
            "removed": "BOOLEAN",
        }
        self._log = AppendTable(spark, path, schema, bucket_by=["file_name"])

    def initialise(self, points: DataFrame) -> None:
        """Write the baseline points, unless the store is already initialised."""
        self._log.append(
            nullify_non_finite(points).selectExpr(
                "*", "NULL AS revision_no", "false AS removed"
            ),
            _START,
        )

    def merge(self, revisions: DataFrame) -> None:
        """Append a batch of revision rows idempotently, skipping rows that are already stored."""
        dedup_keys = ["row_no", "file_name", "revision_no"]
        existing_rows = self._log.read(
            matching=revisions.select("file_name", "revision_no").distinct()
        )
        new_rows = revisions.dropDuplicates(dedup_keys).join(
            existing_rows, dedup_keys, "left_anti"
        )
        self._log.append(nullify_non_finite(new_rows), self._log.latest_version() + 1)

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Return the current points, optionally limited to `files`. `revision_no` is null for unrevised files."""
        return (
            self._in_force(self._log.read(matching=files))
            .filter("NOT removed")
            .drop("removed")
        )

    def compact(self, beyond_commits: int = 1) -> None:
        """Compact buckets with more than `beyond_commits` commits, keeping current rows and tombstones."""
        with temporary_tables(self._log.spark):
            self._log.compact(beyond_commits, self._in_force)

    def _in_force(self, df: DataFrame) -> DataFrame:
        latest_revisions = (
            df.filter("revision_no IS NOT NULL")
            .groupBy("file_name")
            .agg(*alias_columns(latest="max(struct(revision_no, removed))"))
        )
        return (
            df.join(
                materialize(latest_revisions, "latest-revisions"), "file_name", "left"
            )
            .filter("latest IS NULL OR latest = struct(revision_no, removed)")
            .selectExpr(*self._log.schema)
        )


class SummaryStore:
    """Activity summary keyed by `file_name`. Omits `track_id`, which would change as files are added or deleted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    ):
        self.spark = spark
        self.settings = settings
        schema = {"file_name": "STRING", "revision_no": "INT", **SUMMARY_METRICS}
        self._summary = KeyedTable(
            spark, f"{path}/summary", schema, ["file_name"], looked_up_by=["file_name"]
        )
        # A revision replaces its whole file, so the baseline points do not need to be stored.
        self._revised = PointStore(spark, f"{path}/revised_points")

    def initialise(self, points: DataFrame) -> None:
        """Write the summary of the baseline points, unless the store is already initialised."""
        if self.latest_version() < _START:
            with temporary_tables(self.spark):
                summary = summarise_points(points, self.settings)
                self._summary.upsert(
                    summary.selectExpr("*", "NULL AS revision_no"), _START
                )

    def refresh(self, revisions: DataFrame) -> None:
        """Recompute the summary for only the files in `revisions`. If interrupted, retry with the same batch."""
        with temporary_tables(self.spark):
            self._revised.merge(revisions)
            revised_files = materialize(
                revisions.select("file_name").distinct(), "revised-files"
            )
            points = materialize(self._revised.read(revised_files), "revised-points")
            summary = summarise_points(
                points, self.settings, revision_no="max(revision_no)"
            )
            self._summary.upsert(
                summary, self.latest_version() + 1, delete=revised_files
            )
        self._revised.compact(beyond_commits=SNAPSHOT_INTERVAL)

    def latest_version(self) -> int:
        """Return the current version (the number of refreshes), which can later be passed to `changes`."""
        return self._summary.latest_version()

    def read(self) -> DataFrame:
        """Return the current summary with each file's latest `revision_no`."""
        return self._summary.read()

    def changes(self, since: int = _START) -> DataFrame:
        """Return the summary with each file's `change_kind` since a retained version. Deleted files have null metrics."""
        before = self._summary.read(as_of=since).selectExpr(
            "file_name", "struct(*) AS before"
        )
        after = self.read().selectExpr("*", "struct(*) AS after")
        return after.join(before, "file_name", "full").selectExpr(
            "file_name",
            """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                    WHEN before = after THEN 'kept' ELSE 'updated' END AS change_kind""",
            *SUMMARY_METRICS,
        )
