"""Join likes to recent posts in the raw feed.

Each post and like is buffered once in a table for as long as a match may still arrive. Each
micro-batch is joined with the buffered rows for its post URIs. Unlike a stateful stream-stream
join, this can detect hot keys (viral posts) and salt their likes across as many tasks as needed,
and an outlier timestamp cannot advance a watermark and cause other frames to be dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    utc_day,
)
from feedtally.operators.feed import SUBJECT_SCHEMA, post_uri, parse_create_events
from feedtally.operators.joins import HotKeySalter, lookup_join
from feedtally.session import cached
from feedtally.sources.logs import Log
from feedtally.sources.tables import Table, TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.lookback import build_lookback_filter
from feedtally.streaming.runner import StreamRun
from feedtally.vocabulary import LIKE

EARLY_LIKES = TableSpec(
    "early_likes",
    {
        "post_uri": "string",
        "posted_at": "timestamp",
        "liker": "string",
        "liked_at": "timestamp",
    },
    day_of="posted_at",
)

# `liker` is null for posts. Rows are partitioned by arrival time, which determines their expiry.
PENDING_ACTIONS = TableSpec(
    "early_likes_waiting",
    {
        "post_uri": "string",
        "liker": "string",
        "acted_at": "timestamp",
        "logged_at": "timestamp",
    },
    day_of="logged_at",
)


def start_early_likes(
    warehouse: Warehouse,
    feed: Log,
    run: StreamRun,
    within_seconds: int = 10 * MINUTE,
    lateness_seconds: int = DAY,
) -> StreamingQuery:
    """Append likes that occur within `within_seconds` of their post, without duplicates.

    The post and the like may arrive in either order, up to `lateness_seconds` late.
    """
    pending_table = warehouse.table(PENDING_ACTIONS)
    output_table = warehouse.table(EARLY_LIKES)

    def process_batch(actions: DataFrame, batch_key: str) -> None:
        pending_table.write(actions, batch_key)
        batch_df = pending_table.read_batch(batch_key)
        _append_matches(
            batch_df,
            pending_table,
            output_table,
            within_seconds * MICROS_PER_SECOND,
            batch_key,
        )
        cutoff_ts = add_seconds(F.min("logged_at"), -lateness_seconds - within_seconds)
        if cutoff_day := batch_df.agg(utc_day(cutoff_ts)).first()[0]:
            pending_table.expire(cutoff_day)

    frames = run.subscribe(warehouse.spark, feed)
    return run.for_each_batch(
        EARLY_LIKES.name, _parse_posts_and_likes(frames), process_batch
    )


def _parse_posts_and_likes(frames: DataFrame) -> DataFrame:
    is_like = F.col("tipo") == LIKE
    events = parse_create_events(frames, SUBJECT_SCHEMA).where(
        "time_us > 0 AND did IS NOT NULL"
    )
    return events.select(
        F.when(is_like, F.col("record.subject.uri"))
        .otherwise(post_uri())
        .alias("post_uri"),
        F.when(is_like, F.col("did")).alias("liker"),
        F.timestamp_micros("time_us").alias("acted_at"),
        F.coalesce("logged_at", F.current_timestamp()).alias("logged_at"),
    ).where(F.col("post_uri").isNotNull())


def _append_matches(
    batch_df: DataFrame,
    pending_table: Table,
    output_table: Table,
    max_delay_us: int,
    batch_key: str,
) -> None:
    """Append post-like pairs with at least one side in this batch, skipping existing pairs."""
    earliest_us = F.min(F.unix_micros("acted_at")) - max_delay_us
    with cached(
        batch_df.groupBy("post_uri").agg(earliest_us.alias("since_us"))
    ) as key_bounds:
        buffered = pending_table.read(
            build_lookback_filter(key_bounds, "post_uri", "acted_at")
        )
        new_post_likes = lookup_join(
            _select_likes(buffered), _select_posts(batch_df), ["post_uri"], "left_semi"
        )
        with cached(_select_likes(batch_df).union(new_post_likes).distinct()) as likes:
            pairs = HotKeySalter.of(likes, ["post_uri"]).join(
                likes, _select_posts(buffered), ["post_uri"]
            )
            delay_us = F.unix_micros("liked_at") - F.unix_micros("posted_at")
            existing = output_table.read(
                build_lookback_filter(key_bounds, "post_uri", "liked_at")
            )
            early_likes = pairs.where(delay_us.between(0, max_delay_us))
            output_table.write(
                early_likes.join(existing, list(EARLY_LIKES.columns), "left_anti"),
                batch_key,
            )


def _select_posts(actions: DataFrame) -> DataFrame:
    posts = actions.where(F.col("liker").isNull())
    return posts.select("post_uri", F.col("acted_at").alias("posted_at")).distinct()


def _select_likes(actions: DataFrame) -> DataFrame:
    likes = actions.where(F.col("liker").isNotNull())
    return likes.select("post_uri", "liker", F.col("acted_at").alias("liked_at"))
