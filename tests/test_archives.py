"""Tests for ingesting ZIP exports into the GPX store and building the activity summary."""

from __future__ import annotations

import os
import tracemalloc
import zipfile

import pytest

from switchback.operators.enrich import EnrichmentSettings
from switchback.operators.motion import measure_points
from switchback.plans import preparation
from switchback.queries import ingest as queries
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL
from switchback.schemas import FIX_KEY
from switchback.scratch import materialize
from switchback.sources.archives import (
    _unpack_batches,
    select_gpx_members,
    get_latest_members,
    read_gpx_archives,
    unpack_archives,
)
from switchback.sources.filesystem import qualify_path
from switchback.sources.gpx import explode_gpx_points, parse_gpx_documents
from tests import brute_force
from tests.building import (
    make_arrow_table,
    append_to_table,
    make_df,
    numbered,
    make_zip,
)
from tests.comparing import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    values,
)
from tests.odd_files import EDGE_CASE_ARCHIVES


@pytest.fixture(scope="module")
def archives(sample_dir) -> list[dict]:
    return [
        {**row, "archive_id": -1 - row["archive_id"]}
        for row in read_table_rows(sample_dir, "gpx_archives")
    ] + EDGE_CASE_ARCHIVES


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, archives) -> str:
    tables_dir = tmp_path_factory.mktemp("archives")
    append_to_table(tables_dir, "gpx_archives", archives)
    return str(tables_dir)


def test_extract_keeps_latest_member_per_file_name(spark, data_dir, archives):
    expected = select_columns(
        brute_force.build_gpx_store(archives),
        "file_name",
        "archive_id",
        "member_path",
        "size_bytes",
        "sha256",
    )
    assert_same_rows(queries.extract_gpx_archives(spark, data_dir), expected)


def test_audit_accounts_for_every_member(spark, data_dir, archives):
    assert_same_rows(
        queries.audit_gpx_archives(spark, data_dir),
        brute_force.audit_archives(archives),
    )


def test_unpacking_peak_memory_is_a_fraction_of_batch_size():
    zip_bytes = make_zip(("a.gpx", "x" * 100_000))
    (batch,) = make_arrow_table(
        "gpx_archives", [{"zip_bytes": zip_bytes}] * 300
    ).to_batches()
    tracemalloc.start()
    try:
        n_entries = sum(map(len, _unpack_batches(iter([batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_entries == 600
    assert peak_bytes < batch.nbytes / 10


def test_unpack_archives_limits_arrow_batch_size(spark, monkeypatch):
    def unpack_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 8 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from _unpack_batches(iter([batch]))

    monkeypatch.setattr(
        "switchback.sources.archives._unpack_batches", unpack_with_size_limit
    )
    rows = numbered(
        [{"zip_bytes": make_zip(("a.gpx", "x" * 500_000))}] * 100, "archive_id"
    )
    assert (
        select_gpx_members(
            unpack_archives(make_df(spark.newSession(), "gpx_archives", rows))
        ).count()
        == 100
    )


def test_get_latest_members_does_not_shuffle_content(spark, capsys):
    entries_df = materialize(
        unpack_archives(make_df(spark, "gpx_archives", EDGE_CASE_ARCHIVES)), "entries"
    )
    get_latest_members(select_gpx_members(entries_df)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./inbox", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert qualify_path(spark, "/inbox/exports") == "viewfs://shared/inbox/exports"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_archives_to_summary_uses_latest_version_of_each_file(
    spark, data_dir, archives, tmp_path
):
    gpx_store = brute_force.build_gpx_store(archives)
    xml_by_file = {
        row["file_name"]: row["content"].decode(errors="replace") for row in gpx_store
    }
    documents = [
        {"source_path": name, "gpx_xml": text}
        for name, text in xml_by_file.items()
        if "\ufffd" not in text
    ]
    points_df = measure_points(
        explode_gpx_points(
            parse_gpx_documents(make_df(spark, "gpx_documents", documents))
        )
    )
    append_to_table(
        tmp_path, "track_points", numbered(collect_rows(points_df.orderBy(*FIX_KEY)))
    )
    assert_same_rows(
        queries.archives_to_summary(spark, data_dir),
        run_duckdb_query(ACTIVITY_SUMMARY_SQL, str(tmp_path)),
    )


def test_preparation_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path, monkeypatch
):
    def get_skipped_stages(result) -> list[str]:
        return [
            stage for stage, metrics in result.metrics.items() if metrics.get("skipped")
        ]

    def fail_after_partial_write(points, output_dir, settings):
        original_store_enriched(points.limit(2), output_dir, settings)
        raise InterruptedError

    archives_df = make_df(spark, "gpx_archives", EDGE_CASE_ARCHIVES)
    original_store_enriched = preparation.store_enriched
    pipeline = preparation.PreparationPipeline(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "store_enriched", fail_after_partial_write)
        pipeline.run(archives_df)
    with pytest.raises(FileNotFoundError, match="has not finished"):
        pipeline.summarise()

    resumed_result = pipeline.run(archives_df)
    summary_rows = collect_rows(resumed_result.table)
    assert get_skipped_stages(resumed_result) == ["extract", "build_points"]
    assert sorted(row["file_name"] for row in summary_rows) == [
        "B.GPX",
        "_é.gpx",
        "a.gpx",
        "b.gpx",
        "d.gpx",
        "tie.gpx",
    ]
    rerun_result = pipeline.run(archives_df)
    assert len(get_skipped_stages(rerun_result)) == 4
    assert_same_rows(rerun_result.table, summary_rows)

    high_epsilon_result = preparation.PreparationPipeline(
        spark, str(tmp_path), EnrichmentSettings(epsilon_m=50)
    ).run(archives_df)
    assert get_skipped_stages(high_epsilon_result) == ["extract", "build_points"]
    assert set(values(high_epsilon_result.table, "total_dplus_m")) == {0}
    assert (
        "skipped" not in pipeline.extract(archives_df.filter("archive_id > 1")).metrics
    )
