"""Base class for streaming jobs: table storage, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ranksmith.runtime.scratch import checkpoint, clears_checkpoints
from ranksmith.runtime.session import default_settings, session_settings

_STREAM_DEFAULTS = {
    # Deduplication state is unbounded, so keep it off-heap in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint in a single directory, ``store``.

    Micro-batch ``b`` writes version ``b + 1`` of each table and reads only earlier versions;
    version 0 is the initial state. Commits are idempotent, so a batch that is replayed after
    a restart performs only the writes that it had not finished.
    """

    event_id: str | None = None
    """If set, events are deduplicated on this column with no watermark, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._store = store

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``; without one, process the available events and stop."""
        deduplicated_df = (
            events_df
            if self.event_id is None
            else events_df.dropDuplicates([self.event_id])
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = deduplicated_df.writeStream.foreachBatch(self._on_batch).trigger(
            **trigger
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": self._spark.sparkContext.defaultParallelism
        }
        with default_settings(self._spark, _STREAM_DEFAULTS | shuffle_settings):
            return writer.option(
                "checkpointLocation", f"{self._store}/checkpoint"
            ).start()

    def run(self, events_df: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, wait for it to terminate and return its result."""
        self.start(events_df, interval).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables for one micro-batch of events."""

    @clears_checkpoints
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming queries run without adaptive query execution, but the batch queries started here benefit from it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
        ):
            # Evaluating a batch updates the deduplication state, so it must be evaluated exactly once.
            self.apply(
                batch_df if self.event_id is None else checkpoint(batch_df),
                batch_id + 1,
            )
