"""Base class and shared configuration for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakegraph.plans.workspace import scratch
from stakegraph.session import default_settings

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint under one ``output`` directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are idempotent
    per batch label, so processing is exactly-once even if the job stopped between writes to two tables.
    """

    def __init__(self, output: str) -> None:
        self._progress = f"{output}/progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally, using its own state store."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers every ``interval`` until it is stopped."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress)
        )
        with default_settings(stream.sparkSession, STATE_STORE_CONF):
            return writer.foreachBatch(self._process).trigger(**trigger).start()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch():
            self.update(batch, f"batch{batch_id}")
