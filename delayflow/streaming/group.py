"""Start and manage a service's streaming queries as a group."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from delayflow.sources import files
from delayflow.sources.keyed import KeyedTable
from delayflow.sources.stores import BatchId, Store

DEFAULT_TRIGGER_INTERVAL = "10 seconds"

# Default to the RocksDB state store so that state can exceed executor memory. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.05
_settings_lock = threading.Lock()


class StreamGroup:
    """Queries that fail and stop together, each with its own checkpoint under ``checkpoint_path``.

    A micro-batch is triggered every ``interval``. With ``interval=None``, queries process the available data
    and terminate. Exiting the ``with`` block stops them all.
    """

    def __init__(
        self, checkpoint_path: str, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> None:
        self.checkpoint_path = checkpoint_path
        self.interval = interval
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries:
            query.stop()

    def append(self, name: str, df: DataFrame, store: Store) -> None:
        """Append a stream to a store using its native streaming sink."""
        if not files.exists(df.sparkSession, f"{self.checkpoint_path}/{name}"):
            store.check_open_to_new_stream()
        self._start(name, df.sparkSession, store.write_stream(df))

    def upsert(self, name: str, df: DataFrame, table: KeyedTable) -> None:
        """Upsert a stream's new rows, or the changed rows of a streaming aggregate, into a keyed table."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: table.upsert(batch)
        )
        self._start(name, df.sparkSession, writer)

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, BatchId], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID."""

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch, BatchId(query_id, batch_number))

        self._start(name, df.sparkSession, df.writeStream.foreachBatch(process_batch))

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as any of them fails."""
        running = self.queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]

    def hand_over(self) -> None:
        """Wait for upstream queries when using the ``availableNow`` trigger.

        Call before starting a query that reads their output, so that it does not terminate early.
        """
        if self.interval is None:
            self.wait()

    def _start(self, name: str, spark: SparkSession, writer: DataStreamWriter) -> None:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(spark, STATE_STORE_SETTINGS):
            self.queries.append(
                writer.start(checkpointLocation=f"{self.checkpoint_path}/{name}")
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys so that a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def with_optional_watermark(
    df: DataFrame, event_time_col: str, watermark_delay: str | None
) -> DataFrame:
    """Apply a watermark if ``watermark_delay`` is set, evicting old state at the cost of dropping late rows.

    Without a watermark, state is retained indefinitely and late rows are never dropped.
    """
    return df.withWatermark(event_time_col, watermark_delay) if watermark_delay else df
