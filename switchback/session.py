"""SparkSession setup with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. In particular, the jobs support any session time zone and ANSI mode on or off.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has the column statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording Python call sites costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs generate far more than the default 100 classes, and evicted classes need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# The JVM and the Python worker each hold two copies of an Arrow batch. Spark's default batch size is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("switchback").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    The setting is not restored afterwards, because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
