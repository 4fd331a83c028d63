"""Base class and state store settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State never expires, so it is kept on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``. Restart with the same root to resume."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query. Keyword arguments set the trigger, for example ``processingTime="1 minute"``."""
        writer = (
            self._transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        # A query copies the session's settings when it starts.
        with _default_settings(stream.sparkSession, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return ``result``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def _transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that run before ``_store``."""
        return stream

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new or updated rows. Must be idempotent, since a restart can replay the batch."""


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
