"""Batch Douglas-Peucker splits for long spans that repeat the same lap.

With identical laps the farthest point is in the first lap, so each split removes one lap from the front and leaves
a span with the same last point. Its first point, or head, cycles through a few positions. For a given head, the
next split is at the first vertex whose distance no later vertex exceeds. Each block of the span can therefore
precompute its splits for every possible entry head, and a sequential scan of the blocks selects the actual entries.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from switchback.functions.sql import alias_columns
from switchback.operators.ordering import RunningAggregate, get_block_rows, order_groups
from switchback.scratch import materialize

# A span is identified by the `point_idx` of its first vertex.
SPAN_KEY = ["file_name", "piece_no", "span"]

_BLOCK_KEY = [*SPAN_KEY, "block"]
_BLOCK_KEY_DDL = "file_name STRING, piece_no BIGINT, span BIGINT, block BIGINT"
_UNKNOWN_HEAD = -1


def split_laps(vertex_distances: DataFrame, tolerance_mm: int) -> DataFrame:
    """Assign vertices to new spans, splitting repeatedly while each split leads to one of the known `heads`.

    `mm` holds a vertex's distance from the chord for each head; the first head is the current one.
    """
    vertices = vertex_distances.selectExpr(
        *SPAN_KEY,
        f"vertex.point_idx DIV {get_block_rows(vertex_distances.sparkSession)} AS block",
        "vertex",
        "mm",
        "array_position(heads, struct(vertex.x, vertex.y)) - 1 AS head_no",
    )
    vertices = materialize(vertices, "laps").selectExpr("*", "vertex.point_idx")
    later_blocks_window = f"""PARTITION BY {", ".join(SPAN_KEY)}, pos ORDER BY block DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    thresholds = (
        vertices.selectExpr(*_BLOCK_KEY, "posexplode(mm)")
        .groupBy(*_BLOCK_KEY, "pos")
        .agg(*alias_columns(farthest="max(col)"))
        .selectExpr(
            "*",
            f"greatest(max(farthest) OVER ({later_blocks_window}), {tolerance_mm + 1}) AS bar",
        )
        .groupBy(*_BLOCK_KEY)
        .agg(*alias_columns(bars="sort_array(collect_list(struct(pos, bar))).bar"))
    )
    candidates = vertices.drop("vertex").join(
        materialize(thresholds, "lap-bars"), _BLOCK_KEY
    )
    candidates = candidates.where(
        "array_contains(zip_with(mm, bars, (own, bar) -> own >= bar), true)"
    )
    transitions = candidates.groupBy(*_BLOCK_KEY).applyInPandas(
        _compute_block_transitions,
        f"{_BLOCK_KEY_DDL}, entry INT, exit INT, pivots ARRAY<BIGINT>",
    )
    transitions = materialize(transitions, "lap-options")
    selected_entries = (
        transitions.drop("pivots")
        .groupBy(*SPAN_KEY)
        .applyInPandas(_resolve_block_entries, f"{_BLOCK_KEY_DDL}, entry INT")
    )
    pivots = transitions.join(selected_entries, [*_BLOCK_KEY, "entry"]).selectExpr(
        *SPAN_KEY, "explode(pivots) AS point_idx"
    )

    with_pivots = vertices.select(*SPAN_KEY, "point_idx", "vertex").join(
        pivots.selectExpr("*", "point_idx AS pivot"), [*SPAN_KEY, "point_idx"], "left"
    )
    spans = order_groups(
        materialize(with_pivots, "lap-pivots"), SPAN_KEY, ["point_idx"]
    )
    spans = spans.accumulate(
        last_pivot=RunningAggregate("max", spans.lag("pivot"))
    ).to_frame()
    span_ids_sql = "array_compact(array(coalesce(last_pivot, span), pivot))"
    return spans.selectExpr(
        "file_name", "piece_no", f"explode({span_ids_sql}) AS span", "vertex"
    )


def _compute_block_transitions(block: tuple, contenders: pd.DataFrame) -> pd.DataFrame:
    """Compute the block's exit head and split points for each possible entry head."""
    contenders = contenders.sort_values("point_idx")
    distances_mm = np.stack(contenders.mm)
    head_indices = contenders.head_no.tolist()
    is_suffix_max = (
        distances_mm == np.maximum.accumulate(distances_mm[::-1])[::-1]
    ) & (distances_mm >= contenders.bars.iloc[0])
    suffix_max_rows = [
        np.flatnonzero(head_mask).tolist() for head_mask in is_suffix_max.T
    ]
    transitions = []
    for entry_head in range(len(suffix_max_rows)):
        head, pivot_rows = entry_head, [-1]
        while head != _UNKNOWN_HEAD and (
            next_idx := bisect_right(suffix_max_rows[head], pivot_rows[-1])
        ) < len(suffix_max_rows[head]):
            pivot_rows.append(suffix_max_rows[head][next_idx])
            head = head_indices[pivot_rows[-1]]
        transitions.append(
            (*block, entry_head, head, contenders.point_idx.to_numpy()[pivot_rows[1:]])
        )
    return pd.DataFrame(transitions)


def _resolve_block_entries(options: pd.DataFrame) -> pd.DataFrame:
    """Select each block's entry head by following one span's transitions from its current head."""
    head, last_block, selected_rows = 0, -1, []
    for transition in options.sort_values("block").itertuples():
        if transition.block > last_block and transition.entry == head:
            head = transition.exit
            last_block = transition.block
            selected_rows.append(transition.Index)
    return options.loc[selected_rows].drop(columns="exit")
