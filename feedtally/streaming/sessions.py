"""Sessionize events by author.

Spark's session windows emit a session only after it closes. This job also stores open sessions, by
merging each micro-batch into the adjacent or overlapping stored sessions. The result is exact for
arbitrarily late events, including those that bridge two existing sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    time_bucket_index,
    utc_day,
)
from feedtally.operators.events import clean_events_without_text
from feedtally.operators.joins import broadcast_if_small
from feedtally.session import cached
from feedtally.sources.logs import Log
from feedtally.sources.tables import Table, TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.lookback import build_lookback_filter
from feedtally.streaming.runner import StreamRun
from feedtally.vocabulary import POST

# Sessions are partitioned by end time, so even a months-long session is in a recent partition.
# Only those that an undated event could extend stay in the epoch partition, regardless of length.
# When a session's key changes, the old row is overwritten with a tombstone (zero events).
SESSIONS = TableSpec(
    "author_sessions",
    {
        "author": "string",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "events": "bigint",
        "posts": "bigint",
        "filed_at": "timestamp",
    },
    key=("author", "filed_at"),
    day_of="filed_at",
)


def start_sessions(
    warehouse: Warehouse, log: Log, run: StreamRun, gap_seconds: int = 30 * MINUTE
) -> StreamingQuery:
    """Maintain the sessions table. Inactivity longer than `gap_seconds` starts a new session."""
    table = warehouse.table(SESSIONS)
    events = clean_events_without_text(run.subscribe(warehouse.spark, log))

    def process_batch(batch_events: DataFrame, batch_key: str) -> None:
        with cached(_build_session_fragments(batch_events, gap_seconds)) as fragments:
            adjacent_sessions = _read_adjacent_sessions(table, fragments, gap_seconds)
            table.write(
                _compute_session_updates(fragments, adjacent_sessions, gap_seconds),
                batch_key,
            )

    actions = events.select("author", "event_ts", "event_type")
    return run.for_each_batch(SESSIONS.name, actions, process_batch)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including those that are still open."""
    return (
        warehouse.table(SESSIONS)
        .read()
        .where(F.col("events") > 0)
        .drop("day", "filed_at")
    )


def _build_session_fragments(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events by author and `gap_seconds` bucket, which cannot span two sessions.

    This leaves only a few dozen rows per author per day to sort, regardless of event volume.
    """
    return (
        events.groupBy(
            "author", time_bucket_index("event_ts", gap_seconds).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == POST).alias("posts"),
        )
        .drop("slot")
    )


def _read_adjacent_sessions(
    table: Table, fragments: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read the stored sessions that the fragments might extend.

    Scans only the epoch partitions and those from the batch's earliest dated event onward. Other
    authors' sessions, and those that ended too early to extend, are filtered out before the merge.
    """
    dated_by_author = fragments.where(F.unix_micros("first_ts") > 0).groupBy("author")
    key_bounds = dated_by_author.agg(
        (F.min(F.unix_micros("first_ts")) - gap_seconds * MICROS_PER_SECOND).alias(
            "since_us"
        )
    )
    lookback_filter = build_lookback_filter(
        key_bounds, "author", "filed_at", by_day=True
    )
    authors = broadcast_if_small(fragments.select("author"))
    cutoff_ts = _undated_session_cutoff(gap_seconds)

    def filter_candidates(df: DataFrame) -> DataFrame:
        epoch_sessions = df.where(
            (F.col("day") <= utc_day(cutoff_ts)) & (F.col("filed_at") <= cutoff_ts)
        )
        recent_sessions = lookback_filter(df.where(F.col("filed_at") > cutoff_ts))
        return recent_sessions.unionByName(
            epoch_sessions.join(authors, "author", "left_semi")
        )

    return (
        table.read(filter_candidates).where(F.col("events") > 0).drop("day", "filed_at")
    )


def _undated_session_cutoff(gap_seconds: int) -> Column:
    """Return the latest session start that a fragment starting at or before the epoch can reach."""
    return F.timestamp_seconds(F.lit(2 * gap_seconds))


def _partition_timestamp(gap_seconds: int) -> Column:
    cutoff_ts = _undated_session_cutoff(gap_seconds)
    return F.least("last_ts", F.when(F.col("first_ts") <= cutoff_ts, cutoff_ts))


def _compute_session_updates(
    fragments: DataFrame, existing: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus zero-count tombstones for their superseded keys."""
    author_window = Window.partitionBy("author").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_ts") <= add_seconds(prev_max_ts, gap_seconds)
    sessionized = (
        fragments.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .withColumn(
            "opened_at", F.when(is_within_gap, None).otherwise(F.col("first_ts"))
        )
        .withColumn("session", F.max("opened_at").over(author_window))
    )
    # Stored sessions merge only through a fragment, so this collects at most two keys per fragment.
    stored_keys = F.collect_list(
        F.when(~F.col("is_new"), _partition_timestamp(gap_seconds))
    )
    sessions = sessionized.groupBy("author", "session").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("posts").alias("posts"),
        F.max("is_new").alias("has_new"),
        stored_keys.alias("stored_keys"),
    )
    upsert_keys = F.array_union(
        "stored_keys", F.array(_partition_timestamp(gap_seconds))
    )
    is_current = (F.col("filed_at") == _partition_timestamp(gap_seconds)).cast("int")
    return (
        sessions.where("has_new")
        .withColumnRenamed("session", "first_ts")
        .withColumn("filed_at", F.explode(upsert_keys))
        .withColumns({name: F.col(name) * is_current for name in ("events", "posts")})
    )
