"""Live distance standings for families and clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.parsing import finite_or_null
from switchback.functions.sql import alias_columns
from switchback.functions.units import metres_to_km
from switchback.operators.athletes import file_owners, group_members
from switchback.scratch import materialize
from switchback.sources.versioned import KeyedTable
from switchback.streaming.job import StreamingJob


class GroupStandings(StreamingJob):
    """Maintains each group's totals from a stream of points joined to static upload and athlete tables.

    The streaming state holds each file's running maximum distance. When it changes, the file's row is
    upserted and only the affected group is re-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        uploads: DataFrame,
        athletes: DataFrame,
    ):
        super().__init__(spark, store_dir)
        self.file_groups = file_owners(uploads).join(
            group_members(athletes), "athlete_id"
        )
        activity_schema = {
            "group_id": "BIGINT",
            "file_name": "STRING",
            "athlete_id": "BIGINT",
            "distance_km": "DOUBLE",
        }
        standings_schema = {
            "group_id": "BIGINT",
            "n_athletes": "BIGINT",
            "n_activities": "BIGINT",
            "total_km": "DOUBLE",
            "longest_km": "DOUBLE",
        }
        key = ["group_id", "file_name"]
        self.activities = KeyedTable(
            spark,
            f"{store_dir}/activities",
            activity_schema,
            key,
            looked_up_by=["group_id"],
        )
        self.standings = KeyedTable(
            spark, f"{store_dir}/standings", standings_schema, ["group_id"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        distances = stream.select(
            "file_name", finite_or_null("distance_m").alias("distance_m")
        )
        return distances.groupBy("file_name").agg(
            *alias_columns(distance_km=metres_to_km("coalesce(max(distance_m), 0)"))
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        activity_updates = changes.join(self.file_groups, "file_name")
        self.activities.upsert(activity_updates, version)
        changed_groups = materialize(
            activity_updates.select("group_id").distinct(), "changed-groups"
        )
        standings = (
            self.activities.read(matching=changed_groups)
            .groupBy("group_id")
            .agg(
                *alias_columns(
                    n_athletes="count(DISTINCT athlete_id)",
                    n_activities="count(*)",
                    total_km="sum(distance_km)",
                    longest_km="max(distance_km)",
                )
            )
        )
        self.standings.upsert(standings, version)

    def read(self) -> DataFrame:
        return self.standings.read()
