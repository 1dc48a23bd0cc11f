"""Skew-aware window computations over groups that may be too large for a single task.

A regular window sends each group to one task, and a device's default file name can account for a third of all
points. `order_groups` therefore computes group sizes first. If no group is large, regular windows are used.
Otherwise each large group is range-partitioned into blocks at sampled split points, and windows run per
block:

* Each block includes overlap rows from the adjacent blocks, so lags and leads are exact.
* Running totals are offset by the totals of the preceding blocks, aggregated to one row per block.

In that case the input is scanned three times: once to count and sample it, once for the large groups, and once
for the unsplit groups. Every row is shuffled and windowed once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchback.functions.sql import Expression, column, alias_columns
from switchback.scratch import materialize

BLOCK_ROWS_SETTING = "spark.switchback.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Caps the block count to bound broadcast sizes. Blocks grow beyond the configured size to stay within the cap.
_MAX_BLOCKS = 100_000
_SAMPLES_PER_BLOCK = 128
_BLOCKS_PER_TASK = 10


def get_block_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is worth splitting across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should hold in memory at once."""
    return _BLOCKS_PER_TASK * get_block_rows(spark)


class RunningAggregate(NamedTuple):
    """An aggregate of `value` from the first row of a group to the current row. Nulls are ignored."""

    function: Literal["sum", "min", "max"]
    value: str

    def combine(self, left: str, right: str) -> str:
        """Return SQL that merges the partial aggregates of two consecutive row ranges."""
        if self.function == "sum":
            return f"coalesce({left} + {right}, {left}, {right})"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


ROW_NUMBER = RunningAggregate("sum", "1")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted in ascending order by the `order` columns.

    Create instances with `order_groups`, or use the constructor if the groups are known to be small. The `order`
    columns must uniquely identify each row within a group.

    Attributes:
        rows: The rows of the unsplit groups.
        sizes: The keys and row `count` of every group, if computed.
        n_groups: The number of groups, if computed.
        largest: The row count of the largest group, if computed.
        fences: The block boundaries of the split groups, if any.
        blocks: The rows of the split groups with their `_block` number. Overlap copies are flagged by `_margin`.
        pending: Running aggregates that have been requested but not yet computed.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sizes: DataFrame | None = None
    n_groups: int | None = None
    largest: int | None = None
    fences: DataFrame | None = None
    blocks: DataFrame | None = None
    pending: Mapping[str, RunningAggregate] = field(default_factory=dict)

    @property
    def is_split(self) -> bool:
        """Whether any group was large enough to be split into blocks."""
        return self.fences is not None

    def lag(self, value: str, offset: int = 1) -> str:
        """Return SQL that lags `value` by `offset` rows. A negative offset gives a lead.

        The total offset, including chained lags, must not exceed the `reach` passed to `order_groups`. A running
        aggregate cannot be lagged; accumulate the lagged value instead.
        """
        return f"lag({value}, {offset}) OVER ({self._window})" if offset else value

    def derive(self, **expressions: Expression) -> OrderedGroups:
        """Add or replace columns using expressions over the current row and `lag` values."""
        columns = {name: column(expression) for name, expression in expressions.items()}
        return self._settle()._map(lambda rows: rows.withColumns(columns))

    def drop(self, *names: str) -> OrderedGroups:
        """Drop intermediate columns so they are not materialized with the rows of large groups."""
        return self._settle()._map(lambda rows: rows.drop(*names))

    def accumulate(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates. Consecutive calls share one pass, so their aggregates cannot depend on each other."""
        return replace(self, pending={**self.pending, **aggregates})

    def distinct(self) -> OrderedGroups:
        """Remove duplicate rows."""
        # For small groups, one shuffle by key serves both deduplication and the windows. For split groups, the
        # duplicates themselves may cause the skew, so remove them before they are shuffled to a single task.
        return self._map(
            lambda rows: (
                rows if self.is_split else rows.repartition(*self.keys)
            ).distinct()
        )

    def attach(self, per_group: DataFrame) -> OrderedGroups:
        """Inner-join a table with at most one row per group, without shuffling a large group to a single task."""
        computed = self._settle()
        joined = replace(computed, rows=computed.rows.join(per_group, list(self.keys)))
        if not self.is_split:
            return joined
        # Both broadcasts hold at most two rows per split point.
        block_ids = self.fences.selectExpr(
            *self.keys, "explode(sequence(1L, size(_fences) DIV 3 + 1)) AS _block"
        )
        per_block = per_group.join(F.broadcast(block_ids), list(self.keys))
        return replace(
            joined, blocks=computed.blocks.join(F.broadcast(per_block), self._partition)
        )

    def to_frame(self) -> DataFrame:
        """Return all rows as a DataFrame with the columns added so far, excluding overlap copies."""
        computed = self._settle()
        if not self.is_split:
            return computed.rows
        return computed.rows.unionByName(computed.blocks.filter("NOT _margin")).drop(
            "_block", "_margin"
        )

    def regroup(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 1
    ) -> OrderedGroups:
        """Group and order rows derived from these groups. The new groups must be of similar size or smaller."""
        if not self.is_split:
            return OrderedGroups(rows, keys, order)
        return order_groups(materialize(rows, "regrouped"), keys, order, reach)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, "_block"] if self.is_split else list(self.keys)

    @property
    def _window(self) -> str:
        return _window(self._partition, self.order)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return replace(
            self,
            rows=transform(self.rows),
            blocks=transform(self.blocks) if self.is_split else None,
        )

    def _settle(self) -> OrderedGroups:
        """Compute the pending running aggregates."""
        if not self.pending:
            return self
        # Mask overlap rows to avoid double counting.
        mask_template = "IF(_margin, NULL, {})" if self.is_split else "{}"
        values = {
            name: F.expr(mask_template.format(agg.value))
            for name, agg in self.pending.items()
        }
        running_window = f"{self._window} ROWS UNBOUNDED PRECEDING"
        totals = {
            name: F.expr(f"{agg.function}({name}) OVER ({running_window})")
            for name, agg in self.pending.items()
        }
        computed = self._map(lambda rows: rows.withColumns(values).withColumns(totals))
        return replace(
            computed,
            blocks=self._carry_over(computed.blocks) if self.is_split else None,
            pending={},
        )

    def _carry_over(self, blocks: DataFrame) -> DataFrame:
        """Convert per-block running aggregates into running aggregates over the whole group."""
        blocks = materialize(blocks, "blocks")
        sort_key = f"struct({', '.join(self.order)})"
        prior_window = f"{_window(self.keys, ['_block'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        # One row per block, so the broadcast size is bounded by the number of split points.
        block_offsets = (
            blocks.groupBy(*self._partition)
            .agg(
                *alias_columns(
                    **{name: f"max_by({name}, {sort_key})" for name in self.pending}
                )
            )
            .selectExpr(
                *self._partition,
                *(
                    f"{agg.function}({name}) OVER ({prior_window}) AS _before_{name}"
                    for name, agg in self.pending.items()
                ),
            )
        )
        return (
            blocks.join(F.broadcast(block_offsets), self._partition)
            .withColumns(
                {
                    name: F.expr(agg.combine(f"_before_{name}", name))
                    for name, agg in self.pending.items()
                }
            )
            .select(*blocks.columns)
        )


def order_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int = 1,
    *,
    seed: int = 0,
) -> OrderedGroups:
    """Prepare `rows` for windows that look at most `reach` rows back or ahead. Empty `keys` means a single group.

    Group sizes are computed eagerly, and the result may scan `rows` twice more, so the input should be
    materialized. `seed` affects the split points but never the result.
    """
    spark, reach = rows.sparkSession, max(reach, 1)
    stride = max(min(_SAMPLES_PER_BLOCK, get_block_rows(spark)), 4 * reach)
    rows_per_sample = max(get_block_rows(spark) // stride, 1)
    sizes, sample = _count_and_sample(rows, keys, order, rows_per_sample, seed)
    n_groups, n_rows, max_group_rows = sizes.selectExpr(
        "count(*)", "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    groups = OrderedGroups(rows, keys, order, sizes, n_groups, max_group_rows)
    scale_factor = max(math.ceil(n_rows / _MAX_BLOCKS / get_block_rows(spark)), 1)
    target_block_rows = scale_factor * get_block_rows(spark)
    # Splitting requires extra passes, which are not worthwhile for a group within one core's share of the rows.
    split_threshold = max(
        target_block_rows,
        min(n_rows // spark.sparkContext.defaultParallelism, get_max_task_rows(spark)),
    )
    if max_group_rows <= split_threshold:
        return groups

    sample = sample.filter(
        f"pmod(hash(_position), {scale_factor}) = 0"
    ).withColumnRenamed("_position", "_sampled")
    if keys:
        # Safe to broadcast: the number of groups above the threshold is bounded by the block count.
        sample = sample.join(
            F.broadcast(sizes.filter(f"count > {split_threshold}")),
            list(keys),
            "left_semi",
        )
    if (
        rows_per_sample > 1
        and max_group_rows > rows_per_sample * scale_factor * get_max_task_rows(spark)
    ):
        # Even the sample of the largest group is too large for one task, so split it recursively.
        samples = order_groups(
            materialize(sample, "sample"), keys, ["_sampled"], reach, seed=seed + 1
        )
    else:
        samples = OrderedGroups(sample, keys, ["_sampled"])
    # Allow twice the expected number of split points. Omitting one only makes a block larger.
    cuts_per_group = 2 * math.ceil(max_group_rows / target_block_rows)
    boundaries = _fences(samples, reach, stride, cuts_per_group)
    unsplit_rows = (
        rows.join(F.broadcast(boundaries.select(*keys)), list(keys), "left_anti")
        if keys
        else rows.limit(0)
    )
    return replace(
        groups,
        rows=unsplit_rows.selectExpr("*", "0L AS _block", "false AS _margin"),
        fences=boundaries,
        blocks=_assign_blocks(rows, keys, order, boundaries, 3 * cuts_per_group),
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, at_most: int | None = None
) -> DataFrame:
    """Add a global 0-based row number by `order`. A small upper bound on the row count, `at_most`, saves two passes."""
    if at_most is not None and at_most <= get_block_rows(rows.sparkSession):
        groups = OrderedGroups(rows, [], order)
    else:
        groups = order_groups(materialize(rows, "numbered"), [], order)
    return (
        groups.accumulate(**{name: ROW_NUMBER})
        .derive(**{name: f"{name} - 1"})
        .to_frame()
    )


def _window(partition_keys: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_keys)} " if partition_keys else ""
    )
    return f"{partition_by}ORDER BY {', '.join(order)}"


def _count_and_sample(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_sample: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each group's row `count` and a sample of distinct rows (keys and `_position`) from a single scan.

    Sampling is hash-based, so it is deterministic across task retries.
    """
    is_sampled = (
        f"pmod(xxhash64({seed:d}, {', '.join([*keys, *order])}), {rows_per_sample}) = 0"
    )
    entries = f"IF({is_sampled}, array(NULL, struct({', '.join(order)})), array(NULL))"
    counts = (
        rows.selectExpr(*keys, f"explode({entries}) AS _position")
        .groupBy(*keys, "_position")
        .count()
    )
    counts = materialize(counts, "census")
    return counts.filter("_position IS NULL").drop("_position"), counts.filter(
        "_position IS NOT NULL"
    ).drop("count")


def _fences(
    samples: OrderedGroups, reach: int, stride: int, cuts_per_group: int
) -> DataFrame:
    """Return each large group's sorted block boundaries, three per split: overlap start, split point and overlap end.

    The sample is a subset of the input, so an overlap of `reach` sampled rows spans at least `reach` input rows.
    """
    keys = samples.keys
    split_points = (
        samples.derive(
            _cut=f"array({samples.lag('_sampled', reach)}, _sampled, {samples.lag('_sampled', -reach)})"
        )
        .accumulate(_sample_no=ROW_NUMBER)
        .to_frame()
        .filter(
            f"_sample_no % {stride} = 0 AND _sample_no <= {stride * cuts_per_group} AND _cut[2] IS NOT NULL"
        )
        .orderBy("_sample_no", *keys)
        .limit(2 * _MAX_BLOCKS)
    )
    boundaries = split_points.groupBy(*keys).agg(
        *alias_columns(_fences="sort_array(flatten(collect_list(_cut)))")
    )
    return materialize(boundaries, "fences")


def _assign_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fences: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign a 1-based `_block` to rows of split groups, copying overlap rows to the adjacent block as `_margin`."""
    if keys:
        split_rows = rows.join(F.broadcast(fences), list(keys))
    else:
        split_rows = rows.withColumn("_fences", fences.scalar())

    # Binary search for the number of boundaries at or before the row, unrolled so that it runs in generated code.
    # Casting once and setting bits keeps that code small enough for the JVM to compile, even at maximum depth.
    sort_key = F.struct(*order).cast(fences.schema["_fences"].dataType.elementType)
    split_rows = split_rows.select("*", *alias_columns(_position=sort_key, _passed="0"))
    for bit in reversed(range(max_boundaries.bit_length())):
        search_step = f"IF(get(_fences, _passed | {2**bit - 1}) <= _position, _passed | {2**bit}, _passed)"
        split_rows = split_rows.withColumn("_passed", F.expr(search_step))

    # Overlap rows before a split point are copied to the next block, and those at or after it to the previous block.
    block_shifts = "CASE _passed % 3 WHEN 1 THEN array(0, 1) WHEN 2 THEN array(0, -1) ELSE array(0) END"
    return split_rows.selectExpr(
        *rows.columns,
        "explode(array((_passed + 4) DIV 3)) AS _home",
        f"explode({block_shifts}) AS _shift",
    ).selectExpr(*rows.columns, "_home + _shift AS _block", "_shift <> 0 AS _margin")
