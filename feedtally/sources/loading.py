"""Batch jobs that backfill warehouse tables from historical data, without streaming state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.functions.text import language_or_undetermined
from feedtally.functions.times import time_bucket_index
from feedtally.operators.events import clean_events, select_posts
from feedtally.operators.facts import (
    build_closed_word_facts,
    event_facts,
    term_facts,
    build_top_word_facts,
)
from feedtally.session import run_concurrently
from feedtally.sources.logs import with_unique_ids
from feedtally.sources.scratch import materialize
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import OUTPUT_TABLES, POSTS, TERM_FACTS, Warehouse
from feedtally.vocabulary import DOMAIN, HASHTAG, TERM_KINDS, WORD


def load_messages(
    warehouse: Warehouse,
    messages_df: DataFrame,
    tables: Sequence[TableSpec] = OUTPUT_TABLES,
    rules: CountingRules = DEFAULT_RULES,
) -> None:
    """Write the output the processing job would produce with `messages_df` as its backlog.

    The JSON is parsed once for all tables. Every day the messages cover is overwritten, so the
    input must contain the full history of those days. Post IDs are stable across reloads.
    """
    parsed_df = clean_events(messages_df, keep=["msg_id"])
    events_df = materialize(
        parsed_df if POSTS in tables else parsed_df.drop("msg_id", "author")
    )
    posts_df = select_posts(events_df)
    builders = {
        "posts": lambda: with_unique_ids(posts_df),
        "event_facts": lambda: event_facts(events_df, rules),
        "word_facts": lambda: build_closed_word_facts(posts_df, rules),
        "hashtag_facts": lambda: term_facts(posts_df, HASHTAG, rules),
        "domain_facts": lambda: term_facts(posts_df, DOMAIN, rules),
    }

    def rebuild_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(builders[spec.name]())

    run_concurrently(warehouse.spark, rebuild_table, tables)


def backfill_term_facts(
    warehouse: Warehouse,
    posts_df: DataFrame,
    kinds: Sequence[str] = TERM_KINDS,
    rules: CountingRules = DEFAULT_RULES,
) -> None:
    """Rebuild the term facts for the days covered by the given stored posts.

    All windows are treated as closed, and late posts that the stream dropped are included.
    """
    tables = {kind: warehouse.table(TERM_FACTS[kind]) for kind in kinds}
    # The days are only needed to drop existing facts, so an initial backfill skips this scan.
    days = (
        get_partition_days(posts_df)
        if any(table.partitions() for table in tables.values())
        else []
    )
    window_counts_df = posts_df.groupBy(
        time_bucket_index("event_ts", rules.window_seconds)
    ).agg(F.count("*").alias("posts"))

    def rebuild_table(kind: str) -> None:
        tables[kind].replace(
            recompute_term_facts(posts_df, kind, rules, window_counts_df), days
        )

    run_concurrently(warehouse.spark, rebuild_table, kinds)


def recompute_term_facts(
    posts_df: DataFrame,
    kind: str,
    rules: CountingRules = DEFAULT_RULES,
    window_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute term facts from stored posts, treating all windows as closed.

    `window_counts_df` optionally supplies the `posts` count per window to `build_top_word_facts`.
    """
    text_df = posts_df.select("event_ts", language_or_undetermined(), "text")
    return (
        build_top_word_facts(text_df, rules, window_counts_df)
        if kind == WORD
        else term_facts(text_df, kind, rules)
    )


def get_partition_days(posts_df: DataFrame) -> list[date]:
    """Return the distinct `day` partition values of the given posts."""
    return [day for (day,) in posts_df.select(POSTS.day()).distinct().collect()]
