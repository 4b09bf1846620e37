"""Append-only logs of JSON payloads: the raw feed and the message log.

Every backend is read with the same schema: `msg_id`, `logged_at` and `payload`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedtally.sources.scratch import exists

StartingOffsets = Literal["latest", "earliest"]

# Up to this many backlog files are pruned by path, unopened. Larger backlogs use an anti join.
SKIPPED_BY_NAME = 10_000


class Log(Protocol):
    """The interface that jobs use to read and write a log."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the log's current contents as a batch."""

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets, progress_dir: str
    ) -> DataFrame:
        """Read the log as a stream. `start` applies only if `progress_dir` has no checkpoint."""

    def writer(self, payloads_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream's `payload` column, without message keys."""

    def identify(self, batch: DataFrame) -> DataFrame:
        """Ensure `msg_id` is unique in a batch that has one row per log entry."""


def with_unique_ids(rows: DataFrame) -> DataFrame:
    """Give each duplicate after the first a new `msg_id`, hashed from its ID and copy number."""
    counts_df = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    numbered_df = counts_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    unique_id = F.when(F.col("_copy") == 1, F.col("msg_id")).otherwise(
        F.xxhash64("msg_id", "_copy")
    )
    return numbered_df.withColumn("msg_id", unique_id).select(rows.columns)


@dataclass(frozen=True)
class FileLog:
    """An append-only directory of JSON Lines (`text`) files or Parquet files in the log schema.

    JSON lines have no IDs or timestamps. `logged_at` is the file's modification time, and duplicate
    lines in a file share an ID until `identify` is applied. `min_partitions` raises parallelism for
    logs with few files. `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source.
    """

    path: str
    format: Literal["text", "parquet"] = "text"
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._entries(
            spark.read.load(self.path, self.format, self._schema, **self.options)
        )

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets, progress_dir: str
    ) -> DataFrame:
        # By default, Spark ignores new files timestamped over a week before the newest file.
        options = {"maxFileAge": "36500d", **self.options}
        stream_df = spark.readStream.load(
            self.path, self.format, self._schema, **options
        )
        backlog_df = self._backlog(spark, start, f"{progress_dir}/start_position")
        skipped_paths = [path for (path,) in backlog_df.take(SKIPPED_BY_NAME + 1)]
        file_path = F.col("_metadata.file_path")
        if len(skipped_paths) > SKIPPED_BY_NAME:
            stream_df = stream_df.select("*", "_metadata").join(
                backlog_df, file_path == backlog_df.file, "left_anti"
            )
        elif skipped_paths:
            stream_df = stream_df.where(~file_path.isin(skipped_paths))
        return self._entries(stream_df)

    def identify(self, batch: DataFrame) -> DataFrame:
        return with_unique_ids(batch) if self.format == "text" else batch

    def writer(self, payloads_df: DataFrame) -> DataStreamWriter:
        entries_df = payloads_df.select(
            F.xxhash64(F.uuid()).alias("msg_id"),
            F.current_timestamp().alias("logged_at"),
            "payload",
        )
        return (
            self._stored(entries_df)
            .writeStream.format(self.format)
            .option("path", self.path)
        )

    def append(self, entries_df: DataFrame) -> None:
        """Append a batch of entries that already match the log schema."""
        self._stored(entries_df).write.save(self.path, self.format, mode="append")

    @property
    def _schema(self) -> str:
        if self.format == "text":
            return "payload STRING"
        return "msg_id BIGINT, logged_at TIMESTAMP, payload STRING"

    def _stored(self, entries_df: DataFrame) -> DataFrame:
        if self.format == "text":
            return entries_df.select("payload")
        return entries_df.select("msg_id", "logged_at", "payload")

    def _entries(self, df: DataFrame) -> DataFrame:
        if self.format == "text":
            df = df.select(
                F.xxhash64("_metadata.file_path", "payload").alias("msg_id"),
                F.col("_metadata.file_modification_time").alias("logged_at"),
                "payload",
            )
        return df.repartition(self.min_partitions) if self.min_partitions else df

    def _backlog(
        self, spark: SparkSession, start: StartingOffsets, saved_at: str
    ) -> DataFrame:
        """Return each `file` skipped on the consumer's first run. A null row marks a saved list."""
        reader = spark.read.schema("file STRING")
        if not exists(spark, saved_at) or reader.parquet(saved_at).isEmpty():
            files_df = spark.sql("SELECT CAST(NULL AS STRING) AS file")
            if start == "latest":
                listing_df = spark.read.load(self.path, "binaryFile", **self.options)
                files_df = files_df.union(listing_df.select("_metadata.file_path"))
            files_df.coalesce(1).write.parquet(saved_at, mode="append")
        return reader.parquet(saved_at).dropna()


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector, which receives `options`."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.entries(
            spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets, progress_dir: str
    ) -> DataFrame:
        return self.entries(
            spark.readStream.load(format="kafka", **self.source_options(start))
        )

    def writer(self, payloads_df: DataFrame) -> DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        records_df = payloads_df.select(F.col("payload").alias("value"))
        return records_df.writeStream.format("kafka").options(**options)

    def identify(self, batch: DataFrame) -> DataFrame:
        return batch

    def source_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the Kafka source options. Checkpointed offsets take precedence over `start`."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": start,
            **self.options,
        }

    @staticmethod
    def entries(records_df: DataFrame) -> DataFrame:
        """Map Kafka records to log entries. `msg_id` packs the offset above a 16-bit partition."""
        return records_df.select(
            (F.shiftleft("offset", 16) + F.col("partition")).alias("msg_id"),
            F.col("timestamp").alias("logged_at"),
            F.col("value").cast("string").alias("payload"),
        )


def open_log(address: str) -> Log:
    """Open the log at `kafka://SERVERS/TOPIC`, `parquet:FOLDER` or a JSON Lines directory.

    Spark source options may be appended as a query string: `?maxOffsetsPerTrigger=5000000&...`.
    """
    location, separator, query = address.rpartition("?")
    options = dict(parse_qsl(query)) if separator else {}
    if not options:
        location = address
    if location.startswith("kafka://"):
        servers, _, topic = location.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError(f"expected kafka://SERVERS/TOPIC, got {location!r}")
        return KafkaLog(servers, topic, options)
    if location.startswith("parquet:"):
        return FileLog(location.removeprefix("parquet:"), "parquet", options=options)
    return FileLog(location, options=options)
