"""Physical plan checks for the queries that process the most data."""

from __future__ import annotations

import re

import pytest

from switchback.operators import ordering
from switchback.operators.copies import find_duplicates
from switchback.operators.enrich import enrich_points
from switchback.queries import athletes, efforts, explorer, fixes, maps
from switchback.scratch import materialize
from switchback.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        explorer.distance_vs_gain,
        efforts.moving_time,
        efforts.kilometre_splits,
        efforts.best_efforts,
        efforts.detect_climbs,
        efforts.elevation_profiles,
        efforts.gain_parameter_sweep,
        maps.viewport_routes,
        fixes.fix_distances,
        fixes.fix_speeds,
    ],
)
def test_query_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, plan, query
):
    plan_text = plan(query(spark, sample_dir))
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (1, 1)
    assert "Python" not in plan_text


def test_enrichment_shares_one_sort_across_three_windows(spark, sample_dir, plan):
    plan_text = plan(enrich_points(read_table(spark, sample_dir, "track_points")))
    assert re.findall(r"\) (Window|Sort)\nInput .*row_no", plan_text) == [
        "Sort",
        "Window",
        "Window",
        "Window",
    ]


def test_unused_steps_and_columns_are_pruned(spark, sample_dir, plan):
    plan_text = plan(efforts.moving_time(spark, sample_dir))
    assert (
        "ReadSchema: struct<row_no:bigint,file_name:string,distance_m:double,time:timestamp>"
        in plan_text
    )


@pytest.mark.usefixtures("small_blocks")
def test_split_enrichment_scans_three_times_and_shuffles_each_point_once(
    spark, odd_dir, plan, configure, monkeypatch
):
    def record_plan_and_materialize(df, label):
        plans.append(plan(df))
        return materialize(df, label)

    plans = []
    monkeypatch.setattr(ordering, "materialize", record_plan_and_materialize)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans.append(plan(enrich_points(read_table(spark, odd_dir, "track_points"))))
    plan_text = "".join(plans)
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<row_no:bigint,.*,time:timestamp>", plan_text
            )
        )
        == 3
    )
    split_exchange, unsplit_exchange = re.findall(
        r"\) Exchange\nInput .*altitude_m.*\nArguments: (.*)", plan_text
    )
    assert "_block" in split_exchange and "_block" not in unsplit_exchange
    assert len(re.findall(r"\) Window\nInput .*altitude_m.*_block", plan_text)) == 3


def test_hot_key_uses_skew_join_when_lookup_cannot_be_broadcast(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kB")
    activities_df = spark.range(30_000).selectExpr(
        "STRING(id) AS file_name", "least(id, 100) AS fingerprint"
    )
    duplicates_df = find_duplicates(activities_df)
    assert sum(row.n_copies > 1 for row in duplicates_df.collect()) == 29_900
    assert "skew=true" in plan(duplicates_df)


def test_saved_selections_are_matched_by_an_equi_join(spark, sample_dir, plan):
    assert not re.search(
        "NestedLoop|Cartesian", plan(explorer.selection_kpis(spark, sample_dir))
    )


def test_top_n_limits_are_applied_before_the_shuffle(spark, sample_dir, plan):
    assert (
        count("TakeOrderedAndProject", plan(explorer.start_markers(spark, sample_dir)))
        == 1
    )
    for query in (athletes.group_leaderboard, explorer.sample_scatter_points):
        assert re.search(
            r"WindowGroupLimit\n.*\nArguments: .*Partial",
            plan(query(spark, sample_dir)),
        )
