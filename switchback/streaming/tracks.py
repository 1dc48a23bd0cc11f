"""Streaming track totals and recording sessions that handle late, duplicate and out-of-order GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.dates import MICROS_PER_SECOND, period_start
from switchback.functions.geo import ground_distance
from switchback.functions.parsing import finite_or_null
from switchback.functions.sql import alias_columns
from switchback.functions.units import seconds_between
from switchback.operators.motion import (
    TRACK_KEY,
    zero_if_jump,
    add_elevation_rise,
    add_step_distance,
    positive_rise,
)
from switchback.operators.ordering import OrderedGroups, order_groups
from switchback.schemas import FIX_KEY
from switchback.scratch import materialize
from switchback.sources.versioned import KeyedTable
from switchback.streaming.job import StreamingJob

SESSION_GAP_S = 300

_LEG_KEY = (*TRACK_KEY, "seg_idx", "leg_no")
_ENDPOINT_SCHEMA = "STRUCT<lat: DOUBLE, lon: DOUBLE, ele: DOUBLE>"
_TRACK_TOTALS_SCHEMA = {
    "source_path": "STRING",
    "trk_idx": "INT",
    "n_fixes": "BIGINT",
    "distance_m": "DOUBLE",
    "dplus_m": "DOUBLE",
}
_TIME_RANGE_SCHEMA = {"first_time": "TIMESTAMP", "last_time": "TIMESTAMP"}


class LiveTrackTotals(StreamingJob):
    """Incrementally maintains the distance, raw elevation gain and last position of each track.

    A late fix changes the steps before and after it, so its neighbouring fixes must be available. The state
    store holds them in legs of at most `leg_fixes` consecutive fixes. Only changed legs are recomputed, and a
    track's totals are the sum of its leg totals plus the steps between legs.
    """

    def __init__(self, spark: SparkSession, store_dir: str, leg_fixes: int = 256):
        super().__init__(spark, store_dir)
        self.leg_fixes = leg_fixes
        leg_schema = {
            **_TRACK_TOTALS_SCHEMA,
            **_TIME_RANGE_SCHEMA,
            "seg_idx": "INT",
            "leg_no": "BIGINT",
            "head": _ENDPOINT_SCHEMA,
            "tail": _ENDPOINT_SCHEMA,
        }
        track_schema = {
            **_TRACK_TOTALS_SCHEMA,
            "last_lat": "DOUBLE",
            "last_lon": "DOUBLE",
            **_TIME_RANGE_SCHEMA,
        }
        self.legs = KeyedTable(
            spark, f"{store_dir}/legs", leg_schema, _LEG_KEY, looked_up_by=TRACK_KEY
        )
        self.totals = KeyedTable(
            spark, f"{store_dir}/track_totals", track_schema, TRACK_KEY
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withColumns(
                {name: finite_or_null(name) for name in ("lat", "lon", "ele")}
            )
            .groupBy(
                *TRACK_KEY,
                "seg_idx",
                *alias_columns(leg_no=f"floor(pt_idx / {self.leg_fixes:d})"),
            )
            .agg(
                *alias_columns(fixes="collect_set(struct(pt_idx, lat, lon, ele, time))")
            )
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self.legs.upsert(_aggregate_legs(changes), version)
        changed_tracks = materialize(
            changes.select(*TRACK_KEY).distinct(), "changed-tracks"
        )
        self.totals.upsert(
            _merge_leg_totals(
                materialize(self.legs.read(matching=changed_tracks), "legs")
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class RecordingSessions(StreamingJob):
    """Incrementally sessionizes each recording, splitting on gaps longer than `gap_s` seconds.

    Spark's session windows close once the watermark passes, but here an arbitrarily late fix may merge two
    sessions. New fixes are therefore treated as intervals and merged with the recording's stored sessions.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str, gap_s: int = SESSION_GAP_S):
        super().__init__(spark, store_dir)
        self.gap_s = gap_s
        session_schema = {
            "source_path": "STRING",
            "session_start": "TIMESTAMP",
            "session_end": "TIMESTAMP",
            "n_fixes": "BIGINT",
        }
        key_columns = ["source_path", "session_start"]
        self.sessions = KeyedTable(
            spark,
            f"{store_dir}/sessions",
            session_schema,
            key_columns,
            looked_up_by=["source_path"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("time IS NOT NULL")
            .selectExpr(*FIX_KEY, "time")
            .dropDuplicates(list(FIX_KEY))
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        # Pre-aggregate into time buckets of `gap_s` seconds: fixes in the same bucket always share a session.
        new_intervals = changes.groupBy(
            "source_path", period_start("time", self.gap_s)
        ).agg(
            *alias_columns(
                session_start="min(time)", session_end="max(time)", n_fixes="count(*)"
            )
        )
        stored_sessions = self.sessions.read(
            as_of=version - 1, matching=changes.select("source_path").distinct()
        )
        intervals = stored_sessions.selectExpr("*", "false AS is_new").union(
            new_intervals.selectExpr(*stored_sessions.columns, "true")
        )

        # A recording has at most two intervals per bucket, so its duration bounds the window partition size.
        window_spec = "PARTITION BY source_path ORDER BY session_start, is_new"
        prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        is_within_gap = f"unix_micros(session_start) - unix_micros(reached) <= {self.gap_s * MICROS_PER_SECOND:d}"
        sessionized = intervals.selectExpr(
            "*", f"{prev_max_end} AS reached"
        ).selectExpr(
            "*",
            f"max(IF({is_within_gap}, NULL, session_start)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS merged_start",
        )
        sessionized = materialize(sessionized, "intervals")
        merged_sessions = sessionized.groupBy(
            "source_path", *alias_columns(session_start="merged_start")
        ).agg(
            *alias_columns(
                session_end="max(session_end)",
                n_fixes="sum(n_fixes)",
                is_changed="any(is_new)",
            )
        )
        superseded_sessions = sessionized.filter(
            "NOT is_new AND session_start <> merged_start"
        )
        self.sessions.upsert(
            merged_sessions.filter("is_changed"), version, delete=superseded_sessions
        )

    def read(self) -> DataFrame:
        sessions = self.sessions.read().withColumn(
            "duration_s", seconds_between("session_start", "session_end")
        )
        return sessions.select(
            "source_path", "session_start", "session_end", "duration_s", "n_fixes"
        )


def _aggregate_legs(legs: DataFrame) -> DataFrame:
    fixes = OrderedGroups(
        legs.selectExpr(*_LEG_KEY, "inline(fixes)"), _LEG_KEY, ["pt_idx"]
    ).distinct()
    return (
        add_elevation_rise(add_step_distance(fixes))
        .to_frame()
        .groupBy(*_LEG_KEY)
        .agg(
            *alias_columns(
                n_fixes="count(*)",
                distance_m="sum(step_m)",
                dplus_m="sum(rise_m)",
                first_time="min(time)",
                last_time="max(time)",
                head="min_by(struct(lat, lon, ele), pt_idx)",
                tail="max_by(struct(lat, lon, ele), pt_idx)",
            )
        )
    )


def _merge_leg_totals(legs: DataFrame) -> DataFrame:
    tracks = order_groups(legs, TRACK_KEY, ["seg_idx", "leg_no"])
    with_boundary_steps = (
        tracks.derive(
            before=f"IF({tracks.lag('seg_idx')} = seg_idx, {tracks.lag('tail')}, NULL)"
        )
        .derive(
            raw_step_m=ground_distance(
                "head.lat", "head.lon", "before.lat", "before.lon"
            )
        )
        .derive(
            step_m=zero_if_jump("raw_step_m"),
            rise_m=positive_rise("head.ele", "before.ele"),
        )
    )
    last_position = "max_by(tail, struct(seg_idx, leg_no))"
    return (
        with_boundary_steps.to_frame()
        .groupBy(*TRACK_KEY)
        .agg(
            *alias_columns(
                n_fixes="sum(n_fixes)",
                distance_m="sum(step_m + distance_m)",
                dplus_m="sum(rise_m + dplus_m)",
                last_lat=f"{last_position}.lat",
                last_lon=f"{last_position}.lon",
                first_time="min(first_time)",
                last_time="max(last_time)",
            )
        )
    )
