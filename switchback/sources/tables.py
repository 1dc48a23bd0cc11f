"""Batch and streaming access to Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from switchback.schemas import INPUT_TABLES, Schema, to_ddl
from switchback.sources import filesystem


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, description: str
) -> DataFrame:
    """Read a Parquet table. `description` identifies it in the error raised if the path is missing."""
    filesystem.require_exists(spark, path, description)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name], f"the table {name}"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up files added to its folder, regardless of their age."""
    path = f"{data_dir}/{name}.parquet"
    filesystem.require_exists(spark, path, f"the table {name}")
    # The file source requires a folder or a glob, so match a single file with a one-alternative glob.
    source = (
        path if filesystem.is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    # By default Spark ignores files over a week older than the newest one it has seen, which would skip backfills.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="3650000d"
    ).parquet(source)


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows`, and return a DataFrame that reads it back."""
    filesystem.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.selectExpr(*rows.columns) if partition_by else stored


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a micro-batch or small scan to parallelize expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.isStreaming or df.rdd.getNumPartitions() <= parallelism
        else df
    )
