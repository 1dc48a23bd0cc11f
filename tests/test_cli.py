"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from switchback import cli
from tests.building import make_short_ride_gpx, make_zip


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI job on paths under `tmp_path` and returns the printed metrics."""

    def run_job(job: str, source: str, target: str, *options: str) -> dict:
        cli.main([job, str(tmp_path / source), str(tmp_path / target), *options])
        return json.loads(capsys.readouterr().out)

    return run_job


def test_individual_stages_build_report_from_archives(spark, tmp_path, run):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/export.zip").write_bytes(
        make_zip(
            ("x/long.gpx", make_short_ride_gpx(20)),
            ("short.gpx", make_short_ride_gpx(2)),
        )
    )
    assert (
        run("extract", "inbox", "store", "--files-dir", str(tmp_path / "gpx"))[
            "n_files"
        ]
        == 2
    )
    assert run("points", "gpx", "store", "--strict")["n_points"] == 22
    assert (
        run("enrich", "store/points_csv", "store", "--format", "csv", "--window", "3")[
            "n_rejected"
        ]
        == 0
    )
    run("summarise", "store/enriched_csv", "store", "--format", "csv")
    selection_args = ("--types", "Road", "--distance-km", "1", "5")
    assert run("report", "store", "page", "--format", "csv", *selection_args) == {
        "n_selected": 1
    }
    assert spark.read.parquet(str(tmp_path / "page/route_points")).count() == 20


def test_query_result_is_written_under_query_name(spark, odd_dir, tmp_path, run):
    metrics = run("query", odd_dir, "results", "activity_label_usage")
    assert (
        spark.read.parquet(str(tmp_path / "results/activity_label_usage")).count()
        == metrics["n_rows"]
        > 0
    )


def test_stream_rerun_preserves_output_table(odd_dir, run):
    first_run_metrics = run("stream", odd_dir, "store", "standings")
    assert first_run_metrics["n_rows"] > 0
    assert run("stream", odd_dir, "store", "standings") == first_run_metrics


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="Cannot find the enriched table"):
        run("summarise", "nowhere", "store")
