"""Streaming jobs that read a log from the beginning into empty tables and stop once caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics import inventory
from feedtally.operators.events import clean_events_without_text
from feedtally.operators.facts import count_per_window
from feedtally.sources.inputs import Inputs, Source, open_inputs
from feedtally.sources.replay import replay_daily
from feedtally.sources.scratch import materialize
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import (
    EVENT_FACTS,
    OUTPUT_TABLES,
    POSTS,
    TERM_FACTS,
    Warehouse,
)
from feedtally.streaming.early_likes import EARLY_LIKES, start_early_likes
from feedtally.streaming.leaderboard import read_leaderboard, start_leaderboard
from feedtally.streaming.moderation import MODERATION_QUEUE, start_moderation_queue
from feedtally.streaming.processing import Processing
from feedtally.streaming.repeats import DISTINCT_EVENTS, start_distinct_events
from feedtally.streaming.runner import StreamRun, await_all
from feedtally.streaming.sessions import read_sessions, start_sessions
from feedtally.streaming.takeoff import ALERTS, start_takeoff_alerts
from feedtally.vocabulary import DOMAIN, HASHTAG, WORD


def stream_all_outputs(spark: SparkSession, source: Source) -> DataFrame:
    """Run the processing job and return row counts per window for its five output tables."""
    return inventory.summarize_by_window(
        _run_processing(spark, source, *OUTPUT_TABLES).read(OUTPUT_TABLES)
    )


def stream_pipeline(spark: SparkSession, source: Source) -> DataFrame:
    """Run the processing job and summarize its five output tables by day."""
    return inventory.summarize_by_day(
        _run_processing(spark, source, *OUTPUT_TABLES).read(OUTPUT_TABLES)
    )


def stream_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the posts written by the stream, excluding the generated ID and ingest time."""
    return (
        _run_processing(spark, source, POSTS)
        .table(POSTS)
        .read()
        .drop("event_id", "ingest_ts")
    )


def stream_event_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored running counts per window, event type, language and content type."""
    return _read_table(_run_processing(spark, source, EVENT_FACTS), EVENT_FACTS)


def stream_word_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored top 50 words per language for each closed window."""
    return _read_table(
        _run_processing(spark, source, TERM_FACTS[WORD]), TERM_FACTS[WORD]
    )


def stream_hashtag_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored running counts per window, language and hashtag."""
    return _read_table(
        _run_processing(spark, source, TERM_FACTS[HASHTAG]), TERM_FACTS[HASHTAG]
    )


def stream_domain_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored running counts per window, language and link domain."""
    return _read_table(
        _run_processing(spark, source, TERM_FACTS[DOMAIN]), TERM_FACTS[DOMAIN]
    )


def stream_late_data(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches and return event facts, excluding late events for closed windows."""
    return _read_table(
        _run_daily_processing(spark, source, EVENT_FACTS), EVENT_FACTS
    ).drop("window_end")


def stream_running_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches and return all running hashtag counts, including superseded versions."""
    table = _run_daily_processing(spark, source, TERM_FACTS[HASHTAG]).table(
        TERM_FACTS[HASHTAG]
    )
    return table.read_versions().select(*table.spec.key, "cnt")


def stream_final_top_words(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches and return word facts. Windows open at midnight are ranked next day."""
    return _read_table(
        _run_daily_processing(spark, source, TERM_FACTS[WORD]), TERM_FACTS[WORD]
    )


def reconcile_late_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches and reconcile posts with event facts to find uncounted late posts."""
    tables = _run_daily_processing(spark, source, POSTS, EVENT_FACTS).read(
        [POSTS, EVENT_FACTS]
    )
    return inventory.reconcile_post_counts(tables[POSTS.name], tables[EVENT_FACTS.name])


def compact_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches, compact posts and event facts, and report rows and versions per day."""
    specs = (POSTS, EVENT_FACTS)
    warehouse = _run_daily_processing(spark, source, *specs)

    def get_storage_stats(suffix: str) -> DataFrame:
        daily_stats = inventory.summarize_storage(
            [warehouse.table(spec) for spec in specs]
        )
        return daily_stats.toDF(
            "table_name", "day", f"versions_{suffix}", f"rows_{suffix}"
        )

    stats_before = materialize(get_storage_stats("before"))
    warehouse.compact()
    return stats_before.join(get_storage_stats("after"), ["table_name", "day"], "full")


def scan_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Stream raw message log entries into a table partitioned by arrival day."""
    inputs, warehouse, run = _set_up_job(spark, source)
    entries = run.subscribe(spark, inputs.message_log())
    spec = TableSpec.like("raw_messages", entries, day_of="logged_at")
    await_all(run.into_table(warehouse.table(spec), entries))
    return _read_table(warehouse, spec)


def stream_tumbling_window(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per tumbling window, appending each final count when its window closes."""
    inputs, warehouse, run = _set_up_job(spark, source)
    totals = count_per_window(
        clean_events_without_text(run.subscribe(spark, inputs.message_log())), []
    )
    spec = TableSpec.like("window_totals", totals, day_of="window_start")
    await_all(run.into_table(warehouse.table(spec), totals))
    return _read_table(warehouse, spec)


def stream_distinct_events(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per window and type, deduplicating redelivered messages."""
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(start_distinct_events(warehouse, inputs.message_log(), run))
    return _read_table(warehouse, DISTINCT_EVENTS)


def stream_sliding_hashtags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 15 unblocked hashtags per five-minute window, sliding every minute."""
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(start_leaderboard(warehouse, inputs.message_log(), run, inputs.blocklist))
    return read_leaderboard(warehouse)


def stream_author_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each account's activity, splitting on gaps of more than 30 minutes."""
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(start_sessions(warehouse, inputs.message_log(), run))
    return read_sessions(warehouse)


def stream_early_likes(spark: SparkSession, source: Source) -> DataFrame:
    """Match posts in the raw feed to the likes received in their first ten minutes."""
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(start_early_likes(warehouse, inputs.feed_log(), run))
    return _read_table(warehouse, EARLY_LIKES)


def stream_blocked_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the moderation queue from each blocked word, hashtag and domain in incoming posts."""
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(
        start_moderation_queue(warehouse, inputs.message_log(), run, inputs.blocklist)
    )
    return _read_table(warehouse, MODERATION_QUEUE)


def stream_hashtag_takeoff(spark: SparkSession, source: Source) -> DataFrame:
    """Replay daily batches and return alerts for hashtags that reach five distinct authors."""
    inputs, warehouse, run = _set_up_job(spark, source)
    for log in replay_daily(inputs.messages()):
        await_all(start_takeoff_alerts(warehouse, log, run))
    return _read_table(warehouse, ALERTS)


def _set_up_job(
    spark: SparkSession, source: Source
) -> tuple[Inputs, Warehouse, StreamRun]:
    return (
        open_inputs(spark, source),
        Warehouse.scratch(spark),
        StreamRun.one_off(spark),
    )


def _run_processing(
    spark: SparkSession, source: Source, *tables: TableSpec
) -> Warehouse:
    inputs, warehouse, run = _set_up_job(spark, source)
    await_all(*Processing.one_off(warehouse, tables).start(inputs.message_log(), run))
    return warehouse


def _run_daily_processing(
    spark: SparkSession, source: Source, *tables: TableSpec
) -> Warehouse:
    inputs, warehouse, run = _set_up_job(spark, source)
    job = Processing.one_off(warehouse, tables)
    for log in replay_daily(inputs.messages()):
        await_all(*job.start(log, run))
    return warehouse


def _read_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.table(spec).read().drop("fact_id", "day")
