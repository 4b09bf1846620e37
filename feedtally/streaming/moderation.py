"""A moderation queue of incoming posts that contain a blocked term."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.operators.blocklist import match_blocklist
from feedtally.operators.events import clean_posts
from feedtally.operators.terms import extract_all_occurrences
from feedtally.sources.logs import Log
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.runner import StreamRun

MODERATION_QUEUE = TableSpec(
    "moderation_queue",
    {
        "msg_id": "bigint",
        "kind": "string",
        "found": "string",
        "event_ts": "timestamp",
        "author": "string",
    },
    day_of="event_ts",
)


def start_moderation_queue(
    warehouse: Warehouse, log: Log, run: StreamRun, blocklist: Callable[[], DataFrame]
) -> StreamingQuery:
    """Append one row per blocked word, hashtag or domain in each post, regardless of lateness.

    `blocklist` is called for every batch, so changes take effect without a restart.
    """
    table = warehouse.table(MODERATION_QUEUE)
    posts = clean_posts(run.subscribe(warehouse.spark, log), keep=["msg_id"])

    def process_batch(batch_posts: DataFrame, batch_key: str) -> None:
        matches = match_blocklist(
            extract_all_occurrences(log.identify(batch_posts)), blocklist()
        )
        entries = matches.select(
            "msg_id", "kind", F.col("term").alias("found"), "event_ts", "author"
        )
        # A message never spans batches, so deduplication needs no streaming state.
        table.write(entries.distinct(), batch_key)

    return run.for_each_batch(MODERATION_QUEUE.name, posts, process_batch)
