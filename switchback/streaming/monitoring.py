"""Streaming counts of GPS fixes, by hour and by grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchback.functions.dates import period_start
from switchback.functions.geo import grid_cell, is_valid_position
from switchback.functions.labels import normalize_activity
from switchback.functions.sql import alias_columns
from switchback.functions.units import seconds_between
from switchback.schemas import FIX_KEY, INPUT_TABLES
from switchback.sources.versioned import AppendTable, KeyedTable
from switchback.streaming.job import StreamingJob

LATE_AFTER_S = 600

_COUNTS_SCHEMA = {"n_fixes": "BIGINT", "n_recordings": "BIGINT"}


class UntimedFixes(StreamingJob):
    """Stores fixes with a null timestamp in a separate table, and deduplicates them on read."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.fixes = AppendTable(spark, f"{store_dir}/fixes", INPUT_TABLES["gps_fixes"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter("time IS NULL")

    def apply(self, changes: DataFrame, version: int) -> None:
        self.fixes.append(changes, version)

    def read(self) -> DataFrame:
        return self.fixes.read().dropDuplicates(list(FIX_KEY))


class HourlyFixes(StreamingJob):
    """Maintains fix counts, active recording counts and late-arrival metrics per UTC hour and activity type."""

    def __init__(
        self, spark: SparkSession, store_dir: str, late_after_s: int = LATE_AFTER_S
    ):
        super().__init__(spark, store_dir)
        self.late_after_s = late_after_s
        key = {"hour_start": "TIMESTAMP", "activity_short": "STRING"}
        lateness_schema = {"n_late": "BIGINT", "max_delay_s": "DOUBLE"}
        self.hours = KeyedTable(
            spark,
            f"{store_dir}/hours",
            {**key, **_COUNTS_SCHEMA, **lateness_schema},
            key,
        )
        self.untimed = UntimedFixes(spark, f"{store_dir}/untimed")

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return super().start(stream, every) + self.untimed.start(stream, every)

    def changes(self, stream: DataFrame) -> DataFrame:
        timestamped_fixes = stream.filter("time IS NOT NULL").select(
            *FIX_KEY,
            *alias_columns(
                hour_start=period_start("time", 3600),
                activity_short=normalize_activity("activity_type"),
                delay_s=seconds_between("time", "received_at"),
            ),
        )
        n_late = f"count_if(is_fix AND delay_s > {self.late_after_s:d})"
        return _count_distinct_fixes(
            timestamped_fixes, self.hours.key, n_late=n_late, max_delay_s="max(delay_s)"
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self.hours.upsert(changes, version)

    def read(self) -> DataFrame:
        return self.hours.read()


class LiveHeatmap(StreamingJob):
    """Maintains fix counts, recording counts and first/last seen timestamps per grid cell."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        key = {"cell_lat": "INT", "cell_lon": "INT"}
        time_range_schema = {"first_seen": "TIMESTAMP", "last_seen": "TIMESTAMP"}
        self.cells = KeyedTable(
            spark,
            f"{store_dir}/cells",
            {**key, **_COUNTS_SCHEMA, **time_range_schema},
            key,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        cell_fixes = stream.filter(is_valid_position()).select(
            *FIX_KEY, *grid_cell(), "time"
        )
        return _count_distinct_fixes(
            cell_fixes, self.cells.key, first_seen="min(time)", last_seen="max(time)"
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self.cells.upsert(changes, version)

    def read(self) -> DataFrame:
        return self.cells.read()


def _count_distinct_fixes(
    fixes: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute exact running counts of distinct fixes and recordings per key, along with `extra_aggs`.

    Structured Streaming does not support distinct counts. Instead, each fix is exploded into two rows, one for
    the fix (`is_fix`) and one for its recording, and these are deduplicated before counting. The state holds one
    small entry per distinct row, distributed across tasks, rather than a set that keeps growing for a hot key.
    """
    exploded = fixes.selectExpr(
        "*", "explode(array(true, false)) AS is_fix"
    ).selectExpr("*", "IF(is_fix, struct(trk_idx, seg_idx, pt_idx), NULL) AS fix")
    return (
        exploded.dropDuplicates([*keys, "source_path", "fix"])
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_fixes="count_if(is_fix)",
                n_recordings="count_if(NOT is_fix)",
                **extra_aggs,
            )
        )
    )
