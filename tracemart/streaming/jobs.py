"""Base classes that define the streaming job lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracemart.session import set_defaults
from tracemart.sources.scratch import scratch_scope
from tracemart.streaming.sinks import UpsertTable

# These jobs accept arbitrarily late data, so no watermark bounds their state. Use RocksDB to keep it off the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that write a stream of ``updates`` in micro-batches to ``location`` on shared storage.

    The checkpoint is stored there too, so a new job with the same location resumes
    where the previous one stopped.
    """

    def __init__(self, updates: DataFrame, location: str) -> None:
        self.spark = updates.sparkSession
        self.updates = updates
        self.location = location

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updates. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def _store_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``.

        If ``every`` is omitted, the query processes all available input and stops.
        """
        set_defaults(self.spark, _STATE_STORE_CONFIG)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._store_and_tidy_up)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """Upserts the output of a streaming aggregation grouped by ``keys`` into a table."""

    def __init__(self, updates: DataFrame, location: str, keys: Sequence[str]) -> None:
        super().__init__(updates, location)
        self.table = UpsertTable(self.spark, f"{location}/table", updates.schema, keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
