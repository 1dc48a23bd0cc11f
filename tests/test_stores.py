"""Tests for table upserts, idempotency and crash recovery, and for the shared scratch directory."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from switchback import scratch
from switchback.plans.revisions import PointStore, SummaryStore
from switchback.queries.enrichment import (
    MERGE_POINT_REVISIONS_SQL,
    REFRESH_ACTIVITY_SUMMARY_SQL,
)
from switchback.sources import filesystem
from switchback.sources.tables import read_tables, store_table
from switchback.sources.versioned import BUCKETS_SETTING, KeyedTable
from tests.building import make_df
from tests.comparing import assert_same_rows, run_duckdb_query

SCHEMA = {"key": "STRING", "v": "INT"}


def entries(spark, **items: int | None):
    return make_df(
        spark, SCHEMA, ({"key": key, "v": value} for key, value in items.items())
    )


def test_later_commits_replace_and_delete_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    assert table.read().isEmpty()
    table.upsert(entries(spark, a=1, b=1, c=1), 0)
    table.upsert(entries(spark, a=None), 1, delete=entries(spark, a=0, b=0))
    table.upsert(entries(spark, a=99), 1)
    table.upsert(entries(spark, d=3), 2)
    table.upsert(entries(spark, c=4), 3)
    assert dict(table.read().collect()) == {"a": None, "c": 4, "d": 3}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert dict(table.read(as_of=0).collect()) == {"a": 1, "b": 1, "c": 1}
    assert dict(
        table.read(matching=entries(spark, b=0, c=0).select("key")).collect()
    ) == {"c": 4}


def test_lookup_and_compaction_touch_only_the_matching_bucket(
    spark, tmp_path, configure
):
    def extract_buckets(paths) -> set[str]:
        return {re.search(r"bucket_no=\d+", str(path))[0] for path in paths}

    configure(BUCKETS_SETTING, 8)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2, looked_up_by=["key"]
    )
    initial_values = {f"k{i}": i for i in range(200)}
    table.upsert(entries(spark, **initial_values), 0)
    configure(BUCKETS_SETTING, 5)
    table.upsert(entries(spark, k7=-1), 1)
    table.upsert(entries(spark, k7=-2), 2)
    matched_df = table.read(matching=entries(spark, k7=0).select("key"))
    assert dict(matched_df.collect()) == {"k7": -2}
    assert (
        len(extract_buckets(matched_df.inputFiles())) == 1
        and len(extract_buckets(table.read().inputFiles())) == 8
    )
    assert extract_buckets(
        tmp_path.glob("*-snapshot-*/bucket_no=*")
    ) == extract_buckets(matched_df.inputFiles())
    assert dict(table.read().collect()) == initial_values | {"k7": -2}


def test_expired_folders_are_deleted_for_current_run_and_listed_for_earlier_runs(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        key_cols = ["key"]
        return KeyedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            key_cols,
            snapshot_every=1,
            looked_up_by=key_cols,
            kept_versions=1,
        )

    open_table().upsert(entries(spark, a=0), 0)
    table = open_table()
    table.upsert(entries(spark, a=1), 1)
    table.upsert(entries(spark, a=2), 2)
    table.upsert(entries(spark), 3, delete=entries(spark, a=0))
    remaining_dirs = sorted(tmp_path.glob("*/bucket_no=*"))
    assert [path.parent.name[9:-33] for path in remaining_dirs] == [
        "0-changes",
        "2-snapshot",
        "3-changes",
        "3-snapshot",
    ]
    assert [
        path for path in remaining_dirs if str(path) in table.expired_folders()
    ] == remaining_dirs[:1]
    assert table.read().isEmpty() and dict(table.read(as_of=2).collect()) == {"a": 2}


def test_write_without_commit_marker_is_never_visible(
    spark, tmp_path, stop_before_commit
):
    table = KeyedTable(spark, str(tmp_path / "numbers"), SCHEMA, ["key"])
    table.upsert(entries(spark, a=1), 0)
    with stop_before_commit("numbers"):
        table.upsert(entries(spark, a=2, b=2), 1)
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(entries(spark, a=3), 1)
    assert dict(table.read().collect()) == {"a": 3}


def test_merge_handles_out_of_order_and_duplicate_revisions_across_batches(
    spark, odd_dir, tmp_path
):
    points_df, revisions_df = read_tables(
        spark, odd_dir, "track_points", "point_revisions"
    )
    store = PointStore(spark, str(tmp_path))
    store.initialise(points_df)
    store.merge(revisions_df.filter("revision_no > 0 AND (removed OR row_no % 2 = 0)"))
    store.compact()
    store.merge(revisions_df.filter("NOT removed"))
    store.initialise(points_df)
    store.merge(revisions_df.filter("revision_no = 0"))
    assert_same_rows(store.read(), run_duckdb_query(MERGE_POINT_REVISIONS_SQL, odd_dir))


def test_summary_refresh_is_crash_safe_and_idempotent(
    spark, odd_dir, tmp_path, stop_before_commit
):
    points_df, revisions_df = read_tables(
        spark, odd_dir, "track_points", "point_revisions"
    )
    store = SummaryStore(spark, str(tmp_path))
    store.initialise(points_df)
    with stop_before_commit("summary"):
        store.refresh(revisions_df)
    store.refresh(revisions_df)
    assert_same_rows(
        store.changes(), run_duckdb_query(REFRESH_ACTIVITY_SUMMARY_SQL, odd_dir)
    )
    refreshed_version = store.latest_version()
    store.refresh(revisions_df)
    assert (
        store.changes(since=refreshed_version).filter("change_kind <> 'kept'").isEmpty()
    )


def test_store_table_refuses_to_overwrite_non_table_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            store_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cleanup_deletes_only_temporary_tables(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary_tables(spark):
        temp_file = scratch.materialize(spark.range(3), "dropped").inputFiles()[0]
    assert not filesystem.exists(spark, temp_file)
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    mock_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=mock_context
    )
    assert scratch.new_scratch_path(mock_spark, "x").startswith(
        "hdfs://shared/switchback-app/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=mock_context), "x"
        )
