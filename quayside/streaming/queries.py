"""Start streaming queries with shared checkpoint, trigger and state store settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.scratch import new_scratch_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with a checkpoint location and an optional trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and stops.
    Restarting it with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def once(cls, spark: SparkSession) -> StreamRunner:
        """Create a one-off runner that reads all input, using a new checkpoint in the shared scratch folder."""
        return cls(new_scratch_path(spark, "stream"))

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, using the RocksDB state store unless a provider is already configured.

        Late rows must not be dropped, so state never expires and is kept off-heap.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        if spark.conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )
        return self.start(stream.sparkSession, writer)
