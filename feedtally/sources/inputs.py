"""Input sources for the built-in jobs: a Parquet archive or a live deployment."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import JobDateDefaults, TimeRange, utc_now
from feedtally.operators import facts
from feedtally.operators.events import clean_events_without_text, prefilter_posts
from feedtally.sources.loading import load_messages
from feedtally.sources.logs import FileLog, Log
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import (
    BLOCKLIST,
    DIMENSIONS,
    EVENT_FACTS,
    FACT_TABLES,
    POSTS,
    TERM_FACTS,
    Warehouse,
)
from feedtally.vocabulary import STANDARD_LABELS, WORD

SCHEMAS = {
    "feed_frames": "frame_id BIGINT, received_at TIMESTAMP, payload STRING",
    "topic_messages": "msg_id BIGINT, logged_at TIMESTAMP, payload STRING",
    "stored_posts": (
        "event_id BIGINT, event_ts TIMESTAMP, ingest_ts TIMESTAMP, event_type STRING, "
        "author STRING, lang STRING, content_type STRING, text STRING"
    ),
    "blocklist": "term STRING, term_scope STRING",
    **dict.fromkeys(STANDARD_LABELS, "code STRING, label STRING"),
}

# An archive is a static snapshot, so its job dates are fixed. These match the sample archives.
SAMPLE_CALENDAR = JobDateDefaults(
    period=TimeRange.parse("2025-03-17T22:00/2025-03-18T01:00"),
    post_period=TimeRange.parse("2025-03-14T21:00/2025-03-15T00:00"),
    today=date(2025, 3, 14),
)


class Inputs(ABC):
    """Interface to the tables in `SCHEMAS`, the facts aggregated from them, and both logs."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a plain scan of the named table."""

    @abstractmethod
    def calendar(self) -> JobDateDefaults:
        """Return the default dates for jobs that run on these inputs."""

    @abstractmethod
    def feed_log(self) -> Log:
        """Return the raw feed as a `Log` that streams can subscribe to."""

    @abstractmethod
    def message_log(self) -> Log:
        """Return the message log as a `Log` that streams can subscribe to."""

    @abstractmethod
    def event_facts(self) -> DataFrame:
        """Return event counts by window, event type, language and content type."""

    @abstractmethod
    def term_facts(self, kind: str, period: TimeRange) -> DataFrame:
        """Return the period's word, hashtag or domain facts, as the processing job stores them."""

    @abstractmethod
    def stored_facts(self) -> dict[str, DataFrame]:
        """Read all four fact tables from storage, keyed by name."""

    @abstractmethod
    def target(self) -> Warehouse:
        """Return the warehouse that derived tables are written to."""

    def frames(self) -> DataFrame:
        """Read the raw feed."""
        return self._for_parsing("feed_frames")

    def messages(self) -> DataFrame:
        """Read the message log."""
        return self._for_parsing("topic_messages")

    def events(self) -> DataFrame:
        """Return the valid events in the message log, without their text."""
        return clean_events_without_text(self.messages())

    def posts(self) -> DataFrame:
        """Read the stored posts for text-processing jobs."""
        return self._for_parsing("stored_posts")

    def blocklist(self) -> DataFrame:
        """Read the operator-maintained blocklist."""
        return self.table("blocklist")

    def dimensions(self) -> dict[str, DataFrame]:
        """Read the three label dimension tables, keyed by name."""
        return {name: self.table(name) for name in STANDARD_LABELS}

    def _for_parsing(self, name: str) -> DataFrame:
        return self.table(name)


@dataclass(frozen=True)
class Archive(Inputs):
    """A read-only directory that stores each table as a `<name>.parquet` file or subdirectory.

    An archive has no fact tables, so facts are aggregated from its message log.
    """

    spark: SparkSession
    folder: str
    taken: JobDateDefaults = SAMPLE_CALENDAR

    def calendar(self) -> JobDateDefaults:
        return self.taken

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feed_log(self) -> Log:
        return self._log("feed_frames")

    def message_log(self) -> Log:
        return self._log("topic_messages")

    def event_facts(self) -> DataFrame:
        return facts.event_facts(self.events())

    def term_facts(self, kind: str, period: TimeRange) -> DataFrame:
        # Earlier posts fall outside the period's windows and do not affect when those close.
        posts_df = prefilter_posts(kind, self.messages()).where(
            F.col("event_ts") >= period.start
        )
        facts_df = (
            facts.build_closed_word_facts(posts_df)
            if kind == WORD
            else facts.term_facts(posts_df, kind)
        )
        return facts.filter_by_period(facts_df, period)

    def stored_facts(self) -> dict[str, DataFrame]:
        warehouse = self.target()
        load_messages(warehouse, self.messages(), FACT_TABLES)
        return warehouse.read(FACT_TABLES)

    def target(self) -> Warehouse:
        return Warehouse.scratch(self.spark)

    def _log(self, name: str) -> FileLog:
        # The streaming file source rejects a single file path but accepts a glob matching one.
        glob = f"{self.folder}/{{{name}.parquet}}"
        return FileLog(glob, "parquet", self._tasks_wanted(self.table(name)))

    def _for_parsing(self, name: str) -> DataFrame:
        df = self.table(name)
        num_partitions = self._tasks_wanted(df)
        return df.repartition(num_partitions) if num_partitions else df

    def _tasks_wanted(self, df: DataFrame) -> int | None:
        """Return the core count if the scan has too few splits to use half the cores, else None."""
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            len(df.inputFiles()) < cores and 2 * df.rdd.getNumPartitions() < cores
        )
        return cores if needs_repartition else None


@dataclass(frozen=True)
class LiveInputs(Inputs):
    """Inputs from a live deployment: its warehouse and, for jobs that need them, its logs.

    Facts are read from the stored fact tables, and derived tables go to the same warehouse.
    """

    warehouse: Warehouse
    feed: Log | None = None
    log: Log | None = None
    clock: Callable[[], datetime] = utc_now

    def calendar(self) -> JobDateDefaults:
        return JobDateDefaults.at(self.clock())

    def table(self, name: str) -> DataFrame:
        if name == "feed_frames":
            entries_df = self.feed_log().read(self.warehouse.spark)
            return entries_df.withColumnsRenamed(
                {"msg_id": "frame_id", "logged_at": "received_at"}
            )
        if name == "topic_messages":
            return self.message_log().read(self.warehouse.spark)
        return self._stored(
            {"stored_posts": POSTS, "blocklist": BLOCKLIST, **DIMENSIONS}[name]
        )

    def feed_log(self) -> Log:
        if self.feed is None:
            raise ValueError("this job reads the raw feed, but none was given")
        return self.feed

    def message_log(self) -> Log:
        if self.log is None:
            raise ValueError("this job reads the message log, but none was given")
        return self.log

    def event_facts(self) -> DataFrame:
        return self._stored(EVENT_FACTS)

    def term_facts(self, kind: str, period: TimeRange) -> DataFrame:
        return facts.filter_by_period(self._stored(TERM_FACTS[kind]), period)

    def stored_facts(self) -> dict[str, DataFrame]:
        return self.warehouse.read(FACT_TABLES)

    def target(self) -> Warehouse:
        return self.warehouse

    def _stored(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read().drop("fact_id")


# An archive directory path or an existing `Inputs` instance.
Source = str | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Resolve `source` to an `Inputs` instance, treating a string as an archive path."""
    return source if isinstance(source, Inputs) else Archive(spark, source)
