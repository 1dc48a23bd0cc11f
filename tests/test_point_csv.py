"""Point CSV and the enriched table as files. The broken lines are made up for the tests."""

from __future__ import annotations

import random

import pytest

from switchback.operators.enrich import enrich_points
from switchback.operators.ordering import get_max_task_rows
from switchback.operators.summary import summarise_enriched_points
from switchback.sources import csv_records
from switchback.sources.audits import audit_csv_records
from switchback.sources.csv_records import read_records
from tests.building import at, make_df, numbered, points
from tests.comparing import collect_rows, values


def make_csv_lines_df(spark, *lines):
    return make_df(
        spark,
        "point_csv_lines",
        numbered(({"csv_line": line} for line in lines), "line_no"),
    )


@pytest.mark.usefixtures("small_blocks")
def test_line_order_is_preserved_across_files_and_blocks(spark, tmp_path, configure):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "part-99999-a.csv").write_text("\n".join(lines[:2000]))
    (tmp_path / "part-100000-a.csv").write_text("\r\n".join(lines[2000:]) + "\r\n")
    configure("spark.sql.files.maxPartitionBytes", 700)
    actual = collect_rows(
        read_records(spark, str(tmp_path)).drop("file").orderBy("line_no")
    )
    assert actual == numbered(({"csv_line": line} for line in lines), "line_no")


@pytest.mark.parametrize(("n_splits", "batch_rows"), [(120, 2), (1, 7), (1, 10_000)])
def test_multiline_quoted_records_match_sequential_parsing(
    spark, tmp_path, configure, block_size, n_splits, batch_rows
):
    block_size(1)
    opening_lines = ['a,"b', '",', 'é,"']
    closing_lines = ['b",c', '",', 'é,"']
    balanced_lines = ["", "a,b", '"a"', "long" * 8]
    rng = random.Random(1)
    max_lines = get_max_task_rows(spark)
    expected = {}
    line_offset = 0
    for file_idx, choices in enumerate(
        [
            ['",'],
            [*opening_lines, *closing_lines, 'a"b', ""],
            [*opening_lines, *closing_lines, *balanced_lines * 8],
        ]
    ):
        lines = rng.choices(choices, k=151)
        (tmp_path / f"{file_idx}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
        record_start = None
        for line_no, line in enumerate(lines, start=line_offset + 1):
            expected[line_no] = line
            if (
                record_start
                and line in closing_lines
                and line_no - record_start < max_lines
            ):
                expected[record_start] = "\n".join(
                    [expected.pop(i) for i in range(record_start, line_no + 1)]
                )
                record_start = None
            elif line not in balanced_lines:
                record_start = line_no if line in opening_lines else None
        line_offset += len(lines)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.files.minPartitionNum", n_splits)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    actual = read_records(spark, str(tmp_path)).select("line_no", "csv_line").collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_raises_if_file_changes_during_read(spark, tmp_path, monkeypatch):
    def modify_file_and_delegate(*args):
        path.write_text("a,b,c\n")
        return original_crossing_records(*args)

    path = tmp_path / "points.csv"
    original_crossing_records = csv_records._crossing_records
    path.write_text("a\nb\nc\n")
    monkeypatch.setattr(csv_records, "_crossing_records", modify_file_and_delegate)
    with pytest.raises(Exception, match="points.csv changed while it was read"):
        read_records(spark, str(path))
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
