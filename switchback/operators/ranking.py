"""Skew-aware top-k, rank, mode and exact median operators that avoid loading a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.operators.ordering import (
    ROW_NUMBER,
    RunningAggregate,
    get_block_rows,
    number_rows,
    order_groups,
)
from switchback.scratch import materialize


def rank_top_n(
    df: DataFrame, n: int, metric: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows by descending `metric`, with a 1-based `rank_no`.

    For small `n`, each task emits at most `n` rows. If `n` is too large for one task, rows are numbered in blocks.
    """
    if n < 0:
        raise ValueError(f"The number of rows to keep cannot be negative, got {n}")
    if n > get_block_rows(df.sparkSession):
        with_sort_keys = df.selectExpr(
            "*", f"{metric} IS NULL AS _unmeasured", f"-{metric} AS _falling"
        )
        ranked = number_rows(
            with_sort_keys, ["_unmeasured", "_falling", *tie_breakers], "_place"
        ).filter(f"_place < {n:d}")
        return ranked.selectExpr(*df.columns, "INT(_place + 1) AS rank_no")
    order = [F.desc(metric), *tie_breakers]
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], value: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `rank_no` by ascending `value` within each group. Ties share a rank and leave a gap (1, 1, 3).

    `tie_breakers` must uniquely order tied rows, so that even a large set of ties can be split into blocks.
    """
    groups = order_groups(materialize(df, "ranked"), keys, [value, *tie_breakers])
    numbered = groups.derive(_tied=f"{value} <=> {groups.lag(value)}").accumulate(
        _place=ROW_NUMBER
    )
    ranked = numbered.derive(_place="IF(_tied, 1, _place)").accumulate(
        rank_no=RunningAggregate("max", "INT(_place)")
    )
    return ranked.to_frame().select(*df.columns, "rank_no")


def most_frequent_sql(label_col: str, count_col: str) -> str:
    """Return a SQL aggregate for the most frequent label, choosing the minimum on ties. Expects one row per label."""
    return f"min(struct(-{count_col} AS rarity, {label_col} AS label)).label"


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle pair. All-null groups are omitted.

    Ranks the distinct values, because Spark's built-in `median` holds all of a group's values in one task's memory.
    """
    counts = (
        df.selectExpr(*keys, f"{value} AS value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .count()
    )
    counts = materialize(counts, "value-counts")
    ranked = (
        order_groups(counts, keys, ["value"])
        .accumulate(last_rank=RunningAggregate("sum", "count"))
        .attach(counts.groupBy(*keys).agg(*alias_columns(n_values="sum(count)")))
        .to_frame()
    )
    middle_values = ranked.filter(
        "n_values BETWEEN 2 * (last_rank - count) AND 2 * last_rank"
    )
    return middle_values.groupBy(*keys).agg(
        *alias_columns(**{output_col: "avg(value)"})
    )
