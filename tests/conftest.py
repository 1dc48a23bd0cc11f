from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from switchback.operators.ordering import BLOCK_ROWS_SETTING
from switchback.session import build_session
from switchback.sources import filesystem
from switchback.sources.versioned import BUCKETS_SETTING
from tests.odd_tables import SMALL_BLOCK_ROWS, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        BUCKETS_SETTING: "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from both UTC and Paris to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # On inputs this small, the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small input tables consisting mostly of edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session setting until the end of the test."""
    original_settings = {}

    def override_setting(name: str, value) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def block_size(configure):
    """Return a function that sets this test's row-count threshold for splitting groups into blocks."""
    return lambda n_rows: configure(BLOCK_ROWS_SETTING, n_rows)


@pytest.fixture
def small_blocks(block_size):
    """Lower the block size so small inputs exercise the code paths used for very large groups on a cluster."""
    block_size(SMALL_BLOCK_ROWS)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a job failure between a table's write and its commit."""
    original_touch = filesystem.touch

    @contextmanager
    def inject_commit_failure(table_name: str):
        def touch_or_fail(spark, path):
            if f"/{table_name}/" in path:
                raise InterruptedError("stopped by the test")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "touch", touch_or_fail)
            yield

    return inject_commit_failure
