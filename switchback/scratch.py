"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from switchback.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. An application's paths share a parent folder."""
    parent = _temporary_folder.get() or _get_application_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Drop the intermediate tables created in this context on exit. Write any results before exiting."""
    with filesystem.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    The result is computed once, survives executor loss and has its lineage truncated. Spark also gets accurate
    size statistics: in a join it is broadcast only if small, and otherwise shuffled so that adaptive query
    execution can split skewed partitions. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _get_application_folder(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark)}/switchback-{spark.sparkContext.applicationId}"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback folder for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="switchback-", ignore_cleanup_errors=True)
