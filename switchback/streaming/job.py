"""Base class for streaming jobs: checkpointing, state store setup, and one table version per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchback.scratch import new_scratch_path, temporary_tables

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that maintains its tables and checkpoint under `store_dir`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables that already committed that
    version skip it and the others apply it, which gives exactly-once semantics.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation whose output is passed to `apply`."""

    @abstractmethod
    def apply(self, changes: DataFrame, version: int) -> None:
        """Commit the output of one micro-batch to the tables as `version`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored result."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Process all new data and stop, or keep running if `every` gives a trigger interval such as "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return [
                writer.foreachBatch(self._on_batch).start(
                    checkpointLocation=f"{self.store_dir}/checkpoint"
                )
            ]

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, block until it finishes or any of its queries fails, and return the stored result."""
        queries = running = self.start(stream, every)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch once and read it back outside the stream's session, where adaptive execution is disabled.
        with temporary_tables(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.apply(self.spark.read.schema(batch.schema).parquet(path), batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session is configured otherwise, since state grows unbounded without a watermark."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
