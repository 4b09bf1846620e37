"""Collector job that ingests the raw feed into the message log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtally.operators.feed import frames_to_messages
from feedtally.sources.logs import Log
from feedtally.streaming.runner import StreamRun


def start_collector(
    spark: SparkSession, feed: Log, target: Log, run: StreamRun
) -> StreamingQuery:
    """Publish one flat JSON message for each new post, like, repost and follow in the feed.

    All other frames, including malformed ones, are dropped. Messages are not deduplicated.
    """
    messages = frames_to_messages(run.subscribe(spark, feed))
    return run.launch("messages", target.writer(messages))
