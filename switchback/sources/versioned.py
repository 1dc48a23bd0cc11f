"""Versioned, log-structured Parquet tables for upserts and streaming sinks.

Each commit writes only the changed rows to a new folder, and becomes visible once its marker file is written.
Nothing is rewritten in place, so an interrupted write leaves the table at its last commit. Writes are
idempotent: a replayed micro-batch is skipped if its version is already committed. Each table has a single writer.

Tables used for key lookups are hash-bucketed. A lookup reads only the buckets containing its keys, and
only buckets that have accumulated many commits are compacted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.sql import alias_columns
from switchback.schemas import Schema, to_ddl
from switchback.sources import filesystem

SNAPSHOT_INTERVAL = 32
RETAINED_VERSIONS = 32
# Bucket count for new tables. Capped at 512 because a marker's file name encodes its commit's buckets as a bitmask.
BUCKETS_SETTING = "spark.switchback.tableBuckets"
DEFAULT_BUCKETS, MAX_BUCKETS = 16, 512

_COMMIT_MARKER_DIR = "_committed"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_BUCKET_COLUMN = "bucket_no"


class _Commit(NamedTuple):
    version: int
    kind: str
    n_buckets: int
    folders: dict[int, str]


class AppendTable:
    """An append-only table, optionally bucketed by the `bucket_by` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        bucket_by: Sequence[str] = (),
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.bucket_by = list(bucket_by)
        self.kept_versions = kept_versions
        self._own_folders = filesystem.ManagedFolders(spark)
        self._expired: set[str] = set()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def append(self, df: DataFrame, version: int) -> None:
        """Commit `df` as `version`, unless that version or a later one is already committed."""
        if version > self.latest_version():
            self._write(df, version, _CHANGES)

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of version `as_of`, optionally filtered by a semi join with `matching`.

        Versions more than `kept_versions` behind the latest may have been deleted, in which case reading them fails.
        """
        if matching is None:
            return self._read(as_of)
        n_buckets, buckets = self._n_buckets(), None
        if n_buckets > 1 and set(self.bucket_by) <= set(matching.columns):
            buckets = matching.selectExpr(
                f"collect_set({self._bucket_of(n_buckets)})"
            ).first()[0]
        return self._read(as_of, buckets).join(matching, matching.columns, "left_semi")

    def compact(
        self, beyond_commits: int, build_snapshot: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact each bucket with more than `beyond_commits` live commits, using `build_snapshot` to merge its rows.

        Afterwards, delete the expired folders written by this instance.
        """
        to_compact = [
            bucket
            for bucket, folders in self._live_folders(None).items()
            if len(folders) > beyond_commits
        ]
        if not to_compact:
            return
        self._write(
            build_snapshot(self._read(None, to_compact)),
            self.latest_version(),
            _SNAPSHOT,
            to_compact,
        )
        for folder in set(self.expired_folders()) - self._expired:
            self._own_folders.remove(folder)
            self._expired.add(folder)

    def expired_folders(self) -> list[str]:
        """Return the folders no retained version references. The table's owner must delete those from earlier runs."""
        cutoff = self.latest_version() - self.kept_versions
        live = {
            folder
            for folders in self._live_folders(cutoff).values()
            for folder in folders
        }
        candidates = (
            folder
            for commit in self._commits()
            if commit.version <= cutoff
            for folder in commit.folders.values()
        )
        return [folder for folder in candidates if folder not in live]

    def _read(
        self, as_of: int | None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        live = self._live_folders(as_of)
        folders = [
            folder
            for bucket in (live if buckets is None else buckets)
            for folder in live[bucket]
        ]
        if not folders:
            return self.spark.createDataFrame([], to_ddl(self.schema)).limit(0)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        replaced_buckets: Collection[int] = (),
    ) -> None:
        folder = self._own_folders.make(f"{self.path}/{version:010d}-{kind}")
        n_buckets = self._n_buckets()
        marker = f"{self.path}/{_COMMIT_MARKER_DIR}/{folder.rpartition('/')[2]}"
        typed = df.selectExpr(
            *(f"{self._typed(column)} AS {column}" for column in self.schema)
        )
        if n_buckets == 1:
            typed.write.parquet(folder, mode="append")
            filesystem.touch(self.spark, marker)
            return
        bucketed = typed.selectExpr(
            "*", f"{self._bucket_of(n_buckets)} AS {_BUCKET_COLUMN}"
        ).hint("rebalance", _BUCKET_COLUMN)
        bucketed.write.parquet(folder, mode="append", partitionBy=_BUCKET_COLUMN)
        # A replaced bucket may now be empty, but it still needs a partition folder.
        for bucket in replaced_buckets:
            filesystem.make_folder(self.spark, f"{folder}/{_BUCKET_COLUMN}={bucket}")
        written_buckets = (
            name.partition("=")[2]
            for name in filesystem.list_folder_names(self.spark, folder)
        )
        filesystem.touch(
            self.spark,
            f"{marker}-{n_buckets:x}-{sum(1 << int(b) for b in written_buckets if b):x}",
        )

    def _typed(self, column: str) -> str:
        return f"CAST({column} AS {self.schema[column]})"

    def _bucket_of(self, n_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(map(self._typed, self.bucket_by))}), {n_buckets})"

    def _n_buckets(self) -> int:
        """Return the bucket count, which cannot change after the first commit."""
        if commits := self._commits():
            return commits[0].n_buckets
        configured = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return min(configured, MAX_BUCKETS) if self.bucket_by else 1

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in filesystem.list_folder_names(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}"
        ):
            version, kind, name, *bucketing = marker.split("-")
            n_buckets, folders = 1, {0: f"{self.path}/{version}-{kind}-{name}"}
            if bucketing:
                n_buckets, mask = (int(hex_value, 16) for hex_value in bucketing)
                folders = {
                    b: f"{folders[0]}/{_BUCKET_COLUMN}={b}"
                    for b in range(n_buckets)
                    if mask >> b & 1
                }
            commits.append(_Commit(int(version), kind, n_buckets, folders))
        return commits

    def _live_folders(self, as_of: int | None) -> dict[int, list[str]]:
        """Map each bucket to the folders of its latest snapshot and subsequent changes."""
        live = defaultdict(list)
        for commit in self._commits():
            if as_of is None or commit.version <= as_of:
                for bucket, folder in commit.folders.items():
                    if commit.kind == _SNAPSHOT:
                        live[bucket].clear()
                    live[bucket].append(folder)
        return live


class KeyedTable:
    """A merge-on-read table with one row per key, where later commits update or delete earlier rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        *,
        looked_up_by: Sequence[str] = (),
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.schema = schema
        self.key = list(key)
        self.snapshot_every = snapshot_every
        log_schema = {**schema, "version": "BIGINT", "is_present": "BOOLEAN"}
        self._log = AppendTable(spark, path, log_schema, looked_up_by, kept_versions)

    def expired_folders(self) -> list[str]:
        """See `AppendTable.expired_folders`."""
        return self._log.expired_folders()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return self._log.latest_version()

    def upsert(
        self, df: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in `delete` and then upsert `df`, in a single commit."""
        changes = self._stamped(df, version)
        if delete is not None:
            tombstones = delete.selectExpr(
                *self.key, f"{version:d} AS version", "false AS is_present"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._log.append(changes, version)
        self._log.compact(
            self.snapshot_every,
            lambda log: self._stamped(self._in_force(log), self.latest_version()),
        )

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of version `as_of`. `matching` filters rows on some or all of the key columns."""
        return self._in_force(self._log.read(as_of, matching))

    def _in_force(self, log: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema if name not in self.key]
        latest = f"max_by(struct({', '.join([*value_columns, 'is_present'])}), 2 * version + INT(is_present))"
        return (
            log.groupBy(*self.key)
            .agg(*alias_columns(latest=latest))
            .filter("latest.is_present")
            .selectExpr(
                *(
                    name if name in self.key else f"latest.{name}"
                    for name in self.schema
                )
            )
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            *self.schema, f"{version:d} AS version", "true AS is_present"
        )
