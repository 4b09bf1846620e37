"""Processing job that updates the posts table and the four fact tables from one message stream.

Each table is written by a separate query, so each fact table has its own watermark, advanced only
by the rows it counts, and each query resumes independently.

The queries either read the log directly, which minimizes latency, or share an upstream query that
parses the log into Parquet files, which minimizes cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.operators.dimensions import build_time_dimension
from feedtally.operators.events import (
    clean_events,
    clean_posts,
    clean_events_without_text,
    prefilter_posts,
    select_posts,
)
from feedtally.operators.facts import event_facts, keep_top_words, term_facts
from feedtally.sources.database import Database
from feedtally.sources.logs import Log
from feedtally.sources.publishing import publish, publish_lookup
from feedtally.sources.scratch import exists, new_scratch_path
from feedtally.sources.tables import Table, TableSpec
from feedtally.sources.warehouse import (
    DIM_TIME,
    EVENT_FACTS,
    EXPIRING_TABLES,
    LOOKUP_TABLES,
    OUTPUT_TABLES,
    POSTS,
    TERM_FACTS,
    Warehouse,
    oldest_retained_day,
)
from feedtally.streaming.collector import start_collector
from feedtally.streaming.runner import StreamRun, stopped_on_error, write_once
from feedtally.vocabulary import WORD

_TERM_KINDS = {spec.name: kind for kind, spec in TERM_FACTS.items()}

# Checkpoint name of the shared query that parses the log for all outputs.
_PARSING_QUERY_NAME = "events"


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Processing:
    """Configuration for the processing job.

    Attributes:
        tables: the output tables to populate.
        retention_days: days before today to retain posts and word facts; None disables expiry.
        database: optional external database. Every written batch is upserted into it, along with
            any changes to the labels or the blocklist.
        today: returns the current date, used for retention.
        events_dir: optional shared staging directory. If set, the log is read and parsed into it
            once, and each output reads the columns it needs from there. It must not change while
            the same checkpoint directory is in use.
        files_per_batch: number of files a batch of facts writes per day partition. Defaults to one
            per shuffle partition, which produces many small files on a large cluster.
    """

    warehouse: Warehouse
    tables: Sequence[TableSpec] = OUTPUT_TABLES
    rules: CountingRules = DEFAULT_RULES
    retention_days: int | None = None
    database: Database | None = None
    today: Callable[[], date] = utc_today
    events_dir: str | None = None
    files_per_batch: int | None = None

    @classmethod
    def one_off(
        cls, warehouse: Warehouse, tables: Sequence[TableSpec] = OUTPUT_TABLES
    ) -> Self:
        """Create a backfill job in which multiple outputs share a single read of the log."""
        events_dir = (
            new_scratch_path(warehouse.spark, "events") if len(tables) > 1 else None
        )
        return cls(warehouse, tables, events_dir=events_dir)

    def start(self, log: Log, run: StreamRun) -> list[StreamingQuery]:
        """Start the output queries. Pass the result to `await_all` to stop the job if any fails."""
        self._check_same_route(run)
        messages = run.subscribe(self.warehouse.spark, log)
        if self.database:
            publish(self.warehouse, self.database, LOOKUP_TABLES)
            for spec in (*self.tables, DIM_TIME):
                self.database.create(self.warehouse.spark, spec)
        with stopped_on_error([]) as queries:
            if self.events_dir:
                parsing_query, shared_events = _start_shared_event_stream(
                    messages, self.events_dir, run
                )
                queries.append(parsing_query)
            for spec in self.tables:
                events = (
                    shared_events
                    if self.events_dir
                    else _select_events_for_table(spec, messages)
                )
                queries.append(self._start_output(spec, events, log, run))
        return queries

    def start_with_collector(
        self, feed: Log, log: Log, run: StreamRun
    ) -> list[StreamingQuery]:
        """Start the collector and this job, which communicate only through the message log.

        `run.start` applies to the feed; every message the collector publishes is processed.
        """
        collector_run = replace(run, progress_dir=f"{run.progress_dir}/collector")
        processing_run = replace(
            run, progress_dir=f"{run.progress_dir}/processing", start="earliest"
        )
        collector = run.upstream(
            start_collector(self.warehouse.spark, feed, log, collector_run)
        )
        with stopped_on_error([collector]):
            return [collector, *self.start(log, processing_run)]

    def _check_same_route(self, run: StreamRun) -> None:
        """Reject toggling `events_dir` on an existing checkpoint, which would double-count."""

        def has_checkpoint(name: str) -> bool:
            return exists(self.warehouse.spark, f"{run.progress_dir}/{name}")

        is_resumed = any(has_checkpoint(spec.name) for spec in self.tables)
        if is_resumed and has_checkpoint(_PARSING_QUERY_NAME) != bool(self.events_dir):
            raise ValueError(
                f"events_dir cannot be turned on or off for {run.progress_dir}"
            )

    def _start_output(
        self, spec: TableSpec, events: DataFrame, log: Log, run: StreamRun
    ) -> StreamingQuery:
        if spec == POSTS:
            stream = select_posts(events)
            output_mode = "append"
        elif spec == EVENT_FACTS:
            stream = event_facts(events, self.rules)
            output_mode = "update"
        else:
            kind = _TERM_KINDS[spec.name]
            stream = term_facts(select_posts(events), kind, self.rules)
            # Emit word counts once their window closes, because only final counts can be ranked.
            output_mode = "append" if kind == WORD else "update"
        sink = _Sink(self, self.warehouse.table(spec), log)
        return run.for_each_batch(spec.name, stream, sink, output_mode)


def _start_shared_event_stream(
    messages: DataFrame, events_dir: str, run: StreamRun
) -> tuple[StreamingQuery, DataFrame]:
    """Start parsing messages into `events_dir`, and return the query and its output stream."""
    events = clean_events(messages, keep=["msg_id"])
    # Retention bounds the file sink's metadata log; readers skip files this old anyway.
    writer = events.writeStream.format("parquet").options(
        path=events_dir, retention="7d"
    )
    parsing_query = run.upstream(run.launch(_PARSING_QUERY_NAME, writer))
    return parsing_query, messages.sparkSession.readStream.schema(
        events.schema
    ).parquet(events_dir)


def _select_events_for_table(spec: TableSpec, messages: DataFrame) -> DataFrame:
    """Return the table's input events, prefiltering to avoid parsing most other messages."""
    if spec == EVENT_FACTS:
        return clean_events_without_text(messages)
    if spec == POSTS:
        return clean_posts(messages, keep=["msg_id"])
    return prefilter_posts(_TERM_KINDS[spec.name], messages)


@dataclass
class _Sink:
    """Writes micro-batches to one table and applies retention on the first batch of each day."""

    job: Processing
    table: Table
    log: Log
    expired_on: date | None = field(default=None, init=False)

    def __call__(self, rows: DataFrame, batch: str) -> None:
        job, spec = self.job, self.table.spec
        if spec == TERM_FACTS[WORD]:
            rows = keep_top_words(rows, job.rules)
        if spec == POSTS:
            rows = self.log.identify(rows)
        elif job.files_per_batch:
            rows = rows.repartition(job.files_per_batch)
        write_once(self.table, rows, batch)
        if job.database:
            # Read the batch back so that a replay upserts the rows that were originally written.
            written_rows = self.table.read_batch(batch)
            job.database.upsert(spec, written_rows)
            if spec == EVENT_FACTS:
                job.database.upsert(DIM_TIME, build_time_dimension(written_rows))
            if spec == job.tables[0]:
                for lookup in LOOKUP_TABLES:
                    publish_lookup(job.warehouse, job.database, lookup)
        if job.retention_days is not None and spec in EXPIRING_TABLES:
            self._expire_daily()

    def _expire_daily(self) -> None:
        today = self.job.today()
        if today == self.expired_on:
            return
        cutoff = oldest_retained_day(today, self.job.retention_days)
        self.table.expire(cutoff)
        if self.job.database:
            self.job.database.expire(self.table.spark, self.table.spec, cutoff)
        self.expired_on = today
