"""Start streaming queries and await their termination."""

from __future__ import annotations

import math
import signal
import time
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtally.session import default_settings, is_single_process
from feedtally.sources.logs import Log, StartingOffsets
from feedtally.sources.scratch import new_scratch_path
from feedtally.sources.tables import Table

# Receives a micro-batch and an idempotency key that stays the same if the batch is replayed.
BatchHandler = Callable[[DataFrame, str], object]

# Word count state holds the vocabulary of every open window, which exceeds the heap at scale.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in state would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, starting offset and trigger settings for a streaming job.

    Attributes:
        progress_dir: shared checkpoint directory for the job's offsets and state. A job restarted
            with the same directory resumes where it stopped.
        start: starting offsets, used only on the first run.
        trigger_seconds: the trigger interval; None processes all available data and stops.
    """

    progress_dir: str
    start: StartingOffsets = "latest"
    trigger_seconds: float | None = 15

    @classmethod
    def one_off(cls, spark: SparkSession) -> StreamRun:
        """Create a run that processes the whole log and stops, using a new scratch checkpoint."""
        return cls(new_scratch_path(spark, "progress"), "earliest", None)

    def subscribe(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log as a stream, starting from this run's offsets."""
        return log.subscribe(spark, self.start, self.progress_dir)

    def launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, checkpointed in the `name` subdirectory of `progress_dir`."""
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        checkpoint_dir = f"{self.progress_dir}/{name}"
        # Active query names must be unique within a session, which may run several jobs.
        query_name = f"{name}-{zlib.crc32(checkpoint_dir.encode()):08x}"
        return (
            writer.queryName(query_name)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def upstream(self, query: StreamingQuery) -> StreamingQuery:
        """Return an upstream query, first waiting for it to finish in an `availableNow` run."""
        if self.trigger_seconds is None:
            await_all(query)
        return query

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids reset with a new checkpoint, so prefix its query id to keep keys unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        with default_settings(
            stream.sparkSession, _get_state_store_settings(stream.sparkSession)
        ):
            return self.launch(
                name,
                stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            )

    def into_table(
        self, table: Table, stream: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch to `table`."""
        return self.for_each_batch(
            table.spec.name,
            stream,
            lambda df, batch_key: write_once(table, df, batch_key),
            output_mode,
        )


def write_once(table: Table, batch_df: DataFrame, batch_key: str) -> None:
    """Write a micro-batch of a stateful stream idempotently.

    A batch already written before a crash is still evaluated, so that Spark commits its state.
    """
    if not table.write(batch_df, batch_key):
        batch_df.write.save(format="noop", mode="append")


def await_all(*queries: StreamingQuery, timeout: float | None = None) -> bool:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Returns False if some are still running after `timeout` seconds.
    """
    deadline = math.inf if timeout is None else time.monotonic() + timeout
    with stopped_on_error(list(queries)) as active_queries:
        while active_queries and time.monotonic() < deadline:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.5)
            ]
    return not active_queries


def run_until_stopped(
    *queries: StreamingQuery,
    refresh: Callable[[], None] | None = None,
    refresh_seconds: float = 10,
) -> None:
    """Wait like `await_all`, but shut the queries down cleanly on SIGINT or SIGTERM.

    `refresh` is called periodically while they run. This function must run on the main thread.
    """
    stop_requested = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_requested.set()) for sig in signals
    }
    try:
        next_refresh = time.monotonic() + refresh_seconds
        while not stop_requested.is_set() and not await_all(*queries, timeout=1):
            if refresh and time.monotonic() >= next_refresh:
                next_refresh = time.monotonic() + refresh_seconds
                refresh()
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
        for query in queries:
            query.stop()


@contextmanager
def stopped_on_error(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all `queries` if the block raises, so that no job is left partially running."""
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings, with one shuffle partition per core in local mode.

    Each shuffle partition opens its own state store, and a single machine needs only one per core.
    """
    if not is_single_process(spark):
        return _ROCKSDB_STATE_SETTINGS
    cores = str(spark.sparkContext.defaultParallelism)
    return {**_ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": cores}
