"""Read CSV records from parallel file splits, preserving record order and multiline quoted fields.

Spark's `multiLine` mode would read each file in a single task, and an unmatched quote would consume the rest of it.

The files are read twice. The first pass produces one summary row per split, used to compute its line number offset
and whether it starts inside a record. The second merges multiline records within each split. Only the lines of
records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from switchback.functions.sql import alias_columns
from switchback.operators.ordering import (
    OrderedGroups,
    RunningAggregate,
    order_groups,
    get_max_task_rows,
)
from switchback.scratch import materialize, temporary_setting
from switchback.sources.csv_splits import (
    LINE,
    MAY_CLOSE,
    MAY_OPEN,
    ODD,
    OUTLINE,
    join_within_splits,
    outline_splits,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_STARTS_INSIDE_QUOTES = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'
_QUOTING = f"""TINYINT(IF(contains(value, '"') AND (length(value) - length(replace(value, '"'))) % 2 = 1,
    {ODD} + {MAY_OPEN} * INT(value RLIKE r'{_ENDS_INSIDE_QUOTES}')
        + {MAY_CLOSE} * INT(value RLIKE r'{_STARTS_INSIDE_QUOTES}'), 0))"""
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields, or returns null if its quoting violates RFC 4180."""
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return rf"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
        WHEN {record} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'
            THEN transform(regexp_extract_all(concat({record}, ','), r'({_FIELD}),'), field -> {unquoted})
    END"""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return `file`, `line_no` and `csv_line` for every record in a file or folder tree.

    Lines are numbered from 1 across all files in path order, and a record takes the number of its first line. Line
    breaks inside quotes are preserved. A line with an unclosed quote is treated as a separate record.
    """
    max_lines = get_max_task_rows(spark)
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "BINARY(value) AS line",
        f"{_QUOTING} AS quoting",
    )
    # Both passes need identical split boundaries. By default, Spark derives them from the current core count.
    min_splits = spark.conf.get(
        _MIN_SPLITS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with temporary_setting(spark, _MIN_SPLITS_SETTING, min_splits):
        splits = _compute_split_offsets(text, max_lines)
        boundary_records = materialize(
            _crossing_records(splits, max_lines), "csv-crossings"
        )
        split_metadata = splits.join(boundary_records, ["file", "split"], "left")
        # One row per split, like the split list the driver already holds. A broadcast join preserves line order.
        annotated_lines = text.join(
            F.broadcast(split_metadata), ["file", "split"], "left"
        )
        annotated_lines = annotated_lines.select(
            *text.columns, "start_no", "n_lines", "closing_no"
        )
        lines = annotated_lines.mapInArrow(
            partial(join_within_splits, max_lines), from_arrow_schema(LINE)
        )
        lines = materialize(
            lines.selectExpr("file", "line_no", "STRING(line) AS line"), "csv-lines"
        )
    if not boundary_records.isEmpty():
        lines = _join_across_splits(lines, boundary_records)
    strip_trailing_cr = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return lines.selectExpr("file", "line_no", f"{strip_trailing_cr} AS csv_line")


def _compute_split_offsets(text: DataFrame, max_lines: int) -> DataFrame:
    """Return one summary row per split, with its first line number in `start_no`."""
    summaries = text.drop("line").mapInArrow(
        partial(outline_splits, max_lines), from_arrow_schema(OUTLINE)
    )
    # Spark pads part numbers to five digits, so lexicographic ordering breaks at part 100,000.
    sort_key = r"regexp_replace(file, r'/part-(\d{5})-', '/part-0$1-') AS turn"
    splits = order_groups(
        materialize(summaries.selectExpr("*", sort_key), "splits"),
        [],
        ["turn", "split"],
    )
    return (
        splits.accumulate(end_no=RunningAggregate("sum", "n_lines"))
        .derive(start_no="end_no - n_lines + 1")
        .to_frame()
    )


def _crossing_records(splits: DataFrame, max_lines: int) -> DataFrame:
    """Return `opening_no` and `closing_no` for each record that spans splits, keyed by the split it ends in."""
    by_file = OrderedGroups(splits.where("n_odd > 0"), ["file"], ["split"])
    bounds = by_file.derive(
        opening_no=by_file.lag("start_no + last_odd"), closing_no="start_no + first_odd"
    )
    may_close = f"{by_file.lag('last_may_open')} AND first_may_close AND closing_no - opening_no < {max_lines}"
    bounds = (
        bounds.derive(may_close=may_close)
        .accumulate(n=RunningAggregate("sum", "n_odd"))
        .derive(n="n - n_odd")
    )
    # A run of lines with odd quote counts alternately opens and closes records, and can span any number of splits.
    run_start = "IF(may_close AND last_row_start = 0, NULL, n + last_row_start)"
    bounds = bounds.derive(opens_row=by_file.lag(run_start)).accumulate(
        row_start=RunningAggregate("max", "opens_row")
    )
    boundary_records = bounds.to_frame().where("may_close AND (n - row_start) % 2 = 1")
    return boundary_records.select("file", "split", "opening_no", "closing_no")


def _join_across_splits(lines: DataFrame, boundary_records: DataFrame) -> DataFrame:
    """Merge the lines of each record that spans multiple splits into a single row."""
    line_mapping = boundary_records.selectExpr(
        "opening_no", "explode(sequence(opening_no, closing_no)) AS line_no"
    )
    line_mapping = materialize(line_mapping, "csv-parts")
    merged_records = (
        lines.join(line_mapping, "line_no")
        .groupBy("file", *alias_columns(line_no="opening_no"))
        .agg(
            *alias_columns(
                line=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
            )
        )
    )
    return lines.join(line_mapping, "line_no", "left_anti").unionByName(
        materialize(merged_records, "csv-records")
    )
