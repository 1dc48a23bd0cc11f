"""Window functions over split groups match unsplit windows, and block sizes stay bounded."""

from __future__ import annotations

import random
import statistics

import pytest

from switchback.operators import ordering
from switchback.operators.ordering import (
    ROW_NUMBER,
    OrderedGroups,
    RunningAggregate,
    number_rows,
    order_groups,
)
from switchback.operators.ranking import exact_median, rank_top_n, with_ranks
from tests.brute_force import group_rows
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows, values

SCHEMA = {"key": "STRING", "tick": "BIGINT", "id": "BIGINT", "v": "DOUBLE"}
ORDER = ["tick", "id"]


def make_skewed_rows(n: int) -> list[dict]:
    """Generate skewed rows: about half share one hot key, and most of those share the same tick."""
    rng = random.Random(n)
    return [
        {
            "key": rng.choice(["hot", "hot", "hot", "warm", None, f"cold {i % 50}"]),
            "tick": rng.choice([5, 5, 5, None, rng.randrange(-100, 100)]),
            "id": i,
            "v": rng.choice([None, 1, rng.randrange(-500, 500)]),
        }
        for i in range(n)
    ]


def apply_window_functions(groups: OrderedGroups, offset: int):
    lagged = groups.derive(
        before=groups.lag("id", offset), after=groups.lag("id", -offset)
    )
    aggregated = lagged.accumulate(
        n=ROW_NUMBER, total=RunningAggregate("sum", "v")
    ).accumulate(least=RunningAggregate("min", groups.lag("v")))
    return (
        aggregated.derive(half="total / 2")
        .accumulate(peak=RunningAggregate("max", "half"))
        .to_frame()
    )


@pytest.mark.parametrize(
    ("keys", "block", "reach"),
    [(["key"], 4, 1), (["key"], 20, 9), (["key"], 400, 3), ([], 300, 2)],
)
def test_split_groups_match_unsplit_windows(spark, block_size, keys, block, reach):
    df = make_df(spark, SCHEMA, make_skewed_rows(3000))
    block_size(block)
    groups = order_groups(df, keys, ORDER, reach)
    assert groups.is_split
    assert_same_rows(
        apply_window_functions(groups, reach),
        apply_window_functions(OrderedGroups(df, keys, ORDER), reach),
    )


def test_block_sizes_stay_bounded_with_tied_timestamps(spark, block_size):
    block_size(2000)
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id DIV 100)) AS key", "0L AS tick", "id"
    )
    groups = order_groups(df, ["key"], ORDER, reach=4)
    blocks = collect_rows(
        groups.rows.unionByName(groups.blocks).groupBy("key", "_block").count()
    )
    assert max(block["count"] for block in blocks) < 3000
    assert sum(block["count"] for block in blocks) < 93_000
    assert {block["_block"] for block in blocks if block["key"] != "hot"} == {0}


@pytest.mark.parametrize("keys", [["key"], []])
def test_oversized_sample_is_also_split(spark, block_size, monkeypatch, keys):
    samples, original_fences = [], ordering._fences
    monkeypatch.setattr(
        ordering,
        "_fences",
        lambda sample, *args: samples.append(sample) or original_fences(sample, *args),
    )
    block_size(512)
    df = spark.range(45_000).selectExpr(
        "IF(id % 3 > 0, 'hot', STRING(id DIV 100)) AS key",
        "nullif(id % 7, 0) AS tick",
        "id",
        "DOUBLE(id % 11) AS v",
    )
    groups = order_groups(df, keys, ORDER, reach=3)
    assert [sample.is_split for sample in samples] == [False, True]
    for split_groups in (samples[-1], groups):
        assert (
            split_groups.blocks.groupBy(*keys, "_block")
            .count()
            .filter("count > 1000")
            .isEmpty()
        )
    actual, expected = (
        apply_window_functions(grouped, 3).toArrow().sort_by("id")
        for grouped in (groups, OrderedGroups(df, keys, ORDER))
    )
    assert actual.to_pydict() == expected.to_pydict()


def test_small_groups_and_empty_input_are_not_split(spark):
    assert not order_groups(
        make_df(spark, SCHEMA, make_skewed_rows(100)), ["key"], ORDER
    ).is_split
    assert apply_window_functions(
        order_groups(make_df(spark, SCHEMA, []), ["key"], ORDER), 1
    ).isEmpty()


@pytest.mark.usefixtures("small_blocks")
def test_distinct_removes_duplicate_rows(spark):
    rows = [row for row in make_skewed_rows(400) if row["key"]]
    groups = order_groups(
        make_df(spark, SCHEMA, rows * 2 + rows[:1] * 500), ["key"], ORDER
    ).distinct()
    assert_same_rows(
        apply_window_functions(groups, 1),
        apply_window_functions(
            OrderedGroups(make_df(spark, SCHEMA, rows), ["key"], ORDER), 1
        ),
    )


@pytest.mark.usefixtures("small_blocks")
def test_names_are_numbered_in_code_point_order(spark):
    names = [
        f"{letter}{i}"
        for letter in ["a", "Z", "é", "e\u0301", "ｚ", "🚲", "_"]
        for i in range(20)
    ]
    ranked_df = number_rows(
        make_df(spark, {"name": "STRING"}, ({"name": name} for name in names)),
        ["name"],
        "position",
    )
    assert_same_rows(
        ranked_df,
        [{"name": name, "position": i} for i, name in enumerate(sorted(names))],
    )


@pytest.mark.usefixtures("small_blocks")
def test_medians_are_exact(spark):
    rows = [row for row in make_skewed_rows(1500) if row["key"]]
    groups = group_rows((row for row in rows if row["v"] is not None), "key")
    expected = [
        {"key": key, "middle": float(statistics.median(row["v"] for row in group))}
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_median(make_df(spark, SCHEMA, rows), ["key"], "v", "middle"), expected
    )


@pytest.mark.parametrize("block", [40, 5000])
def test_ties_share_a_rank_across_blocks(spark, block_size, block):
    block_size(block)
    df = make_df(spark, SCHEMA, make_skewed_rows(1500))
    expected_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY v) AS rank_no"
    )
    ranked_df = with_ranks(df, ["key"], "v", ["id"])
    assert ranked_df.dtypes == expected_df.dtypes
    assert_same_rows(ranked_df, expected_df)


def test_top_n_accepts_only_non_negative_limits(spark):
    df = make_df(
        spark,
        SCHEMA,
        [{"id": 1, "v": 5}, {"id": 2, "v": None}, {"id": 3, "v": 9}, {"id": 0, "v": 5}],
    )
    assert values(rank_top_n(df, 99, "v", ["id"]), "id", "rank_no") == [3, 0, 1, 2]
    assert rank_top_n(df, 0, "v", ["id"]).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        rank_top_n(df, -1, "v", ["id"])


def test_top_n_split_into_blocks_matches_single_task_result(spark, block_size, capsys):
    df = make_df(spark, SCHEMA, make_skewed_rows(900))
    expected = collect_rows(rank_top_n(df, 800, "v", ["id"]))
    block_size(50)
    split_df = rank_top_n(df, 800, "v", ["id"])
    split_df.explain()
    assert "TakeOrdered" not in capsys.readouterr().out and split_df.dtypes[-1] == (
        "rank_no",
        "int",
    )
    assert_same_rows(split_df, expected)
