"""Emit an alert when a hashtag reaches a threshold of distinct authors.

State is bounded: only the first few adopters of each hashtag are stored, regardless of popularity.
Each micro-batch ranks its adoptions together with the stored adopters of the same hashtags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.operators.events import prefilter_posts
from feedtally.operators.joins import broadcast_if_small
from feedtally.operators.ranking import top_per_group
from feedtally.operators.terms import extract_distinct_hashtags
from feedtally.sources.logs import Log
from feedtally.sources.scratch import Scratch
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.runner import StreamRun
from feedtally.vocabulary import HASHTAG

ALERTS = TableSpec(
    "hashtag_takeoffs",
    {"hashtag": "string", "first_seen": "timestamp", "takeoff_at": "timestamp"},
    day_of="takeoff_at",
)
FIRST_ADOPTERS = TableSpec(
    "hashtag_first_adopters",
    {"hashtag": "string", "author": "string", "adopted_at": "timestamp"},
)


def start_takeoff_alerts(
    warehouse: Warehouse, log: Log, run: StreamRun, adopters_needed: int = 5
) -> StreamingQuery:
    """Append one alert per hashtag when it reaches `adopters_needed` distinct authors.

    An author's adoption time is the log ingestion time of their first post with the hashtag.
    """
    alerts_table = warehouse.table(ALERTS)
    adopters_table = warehouse.table(FIRST_ADOPTERS)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        adoptions = batch_df.groupBy(HASHTAG, "author").agg(
            F.min("logged_at").alias("adopted_at")
        )
        with Scratch(warehouse.spark) as scratch:
            incoming = scratch.table(_select_first_adopters(adoptions, adopters_needed))
            hashtags = broadcast_if_small(incoming.select(HASHTAG))
            existing = adopters_table.read().join(hashtags, HASHTAG, "left_semi")
            first_adopters = scratch.table(
                _merge_known_adopters(incoming, existing, adopters_needed)
            )
            # Write alerts first: once the adopters are stored, a retry would not emit the alerts.
            alerts_table.write(
                _detect_takeoffs(first_adopters, adopters_needed), batch_key
            )
            adopters_table.write(first_adopters.where("is_new"), batch_key)

    posts = prefilter_posts(
        HASHTAG, run.subscribe(warehouse.spark, log), keep=["logged_at"]
    )
    occurrences = extract_distinct_hashtags(posts).select(
        HASHTAG, "author", "logged_at"
    )
    return run.for_each_batch(ALERTS.name, occurrences, process_batch)


def _select_first_adopters(adoptions: DataFrame, limit: int) -> DataFrame:
    return top_per_group(adoptions, [HASHTAG], ["adopted_at", "author"], limit).drop(
        "place"
    )


def _merge_known_adopters(
    incoming: DataFrame, existing: DataFrame, threshold: int
) -> DataFrame:
    """Return the first adopters of hashtags previously below `threshold`, with an `is_new` flag."""
    author_counts = existing.groupBy(HASHTAG).agg(
        F.count_distinct("author").alias("authors")
    )
    combined = incoming.withColumn("is_new", F.lit(True)).union(
        existing.withColumn("is_new", F.lit(False))
    )
    pending = combined.join(
        author_counts.where(F.col("authors") >= threshold), HASHTAG, "left_anti"
    )
    earliest = F.min(F.struct("adopted_at", "is_new")).alias("earliest")
    adoptions = pending.groupBy(HASHTAG, "author").agg(earliest)
    return _select_first_adopters(
        adoptions.select(HASHTAG, "author", "earliest.*"), threshold
    )


def _detect_takeoffs(first_adopters: DataFrame, threshold: int) -> DataFrame:
    adoption_stats = first_adopters.groupBy(HASHTAG).agg(
        F.min("adopted_at").alias("first_seen"),
        F.max("adopted_at").alias("takeoff_at"),
        F.count("*").alias("adopters"),
    )
    return adoption_stats.where(F.col("adopters") == threshold)
