"""Check each query against its published schema and, where one exists, its reference SQL definition."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from switchback.operators.ordering import BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS
from switchback.queries import catalogue
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query
from tests.odd_tables import SMALL_BLOCK_ROWS

QUERIES = catalogue()
DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (definition := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
# Use a small block size for the edge-case tables so that groups are also split across blocks.
BLOCK_ROWS = {"sample_dir": DEFAULT_BLOCK_ROWS, "odd_dir": SMALL_BLOCK_ROWS}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a dict of futures holding the schema and rows of each selected test case.

    Query planning dominates the run time, so several queries run concurrently.
    """

    def run_query(name: str, data_dir: str, block_rows: int) -> tuple[str, list[dict]]:
        session = spark.newSession()
        session.conf.set(BLOCK_ROWS_SETTING, block_rows)
        result_df = QUERIES[name](session, data_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    # Run streaming queries serially, because PySpark's setup for the first `foreachBatch` is not thread-safe.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for params in (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ):
        name, tables = params["name"], params.get("tables", "sample_dir")
        if (name, tables) in futures:
            continue
        pool = stream_pool if name.startswith("stream_") else batch_pool
        futures[name, tables] = pool.submit(
            run_query, name, request.getfixturevalue(tables), BLOCK_ROWS[tables]
        )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("tables", BLOCK_ROWS)
def test_query_matches_sql_definition(request, results, name, tables):
    expected = run_duckdb_query(DEFINITIONS[name], request.getfixturevalue(tables))
    assert expected
    assert_same_rows(results[name, tables].result()[1], expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_schema(results, name):
    assert results[name, "sample_dir"].result()[0] == EXPECTED_COLUMNS[name]
