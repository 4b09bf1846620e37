"""Data quality audits and repair jobs for the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics import capacity, moderation, quality
from feedtally.operators.events import (
    clean_events,
    clean_events_without_text,
    select_rejected_messages,
)
from feedtally.sources.inputs import Source, open_inputs
from feedtally.sources.tables import TableSpec


def feed_reject_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count all raw frames by hour and outcome: accepted, or the reason for rejection."""
    return quality.frame_outcomes(open_inputs(spark, source).frames())


def message_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Write invalid messages and their rejection reasons to a quarantine table and read it back."""
    inputs = open_inputs(spark, source)
    rejected = select_rejected_messages(inputs.messages()).select(
        "msg_id", "logged_at", "reason", "payload"
    )
    spec = TableSpec.like("quarantine", rejected, day_of="logged_at")
    return inputs.target().store(spec, rejected).drop("day")


def repair_replayed_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Write a deduplicated posts table and return the retained rows with their copy counts."""
    inputs = open_inputs(spark, source)
    deduplicated = quality.without_replays(inputs.table("stored_posts"), by_day=True)
    spec = TableSpec.like("repaired_posts", deduplicated.drop("day"), day_of="event_ts")
    repaired = inputs.target().store(spec, deduplicated, laid_out=True)
    return repaired.select("event_id", "ingest_ts", "day", "copies")


def lateness_sizing(spark: SparkSession, source: Source) -> DataFrame:
    """Count the late events that each of seven watermark delays (zero to one hour) would drop."""
    messages = open_inputs(spark, source).messages()
    return quality.losses_by_lateness(
        clean_events_without_text(messages, keep=["logged_at"])
    )


def state_sizing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily peak number of streaming state rows for each fact table."""
    return capacity.compute_peak_state_size(
        clean_events(open_inputs(spark, source).messages())
    )


def feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find collector outages: gaps of at least five minutes with no events."""
    return quality.outages(open_inputs(spark, source).events())


def unknown_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Count events for each code that has no label in the dimension tables."""
    inputs = open_inputs(spark, source)
    return quality.unlabelled_codes(inputs.events(), inputs.dimensions())


def top_words_truncation_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each word's undercount from storing only the top 50 words per window."""
    return quality.word_truncation_loss(open_inputs(spark, source).posts())


def blocklist_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report what each blocklist entry filters out, including entries with no matches."""
    inputs = open_inputs(spark, source)
    return moderation.compute_blocklist_impact(inputs.posts(), inputs.blocklist())


def blocklist_escapes(spark: SparkSession, source: Source) -> DataFrame:
    """Find links to blocked hosts that bypass the filter using a port, user info or punctuation."""
    inputs = open_inputs(spark, source)
    return moderation.find_blocklist_bypasses(inputs.posts(), inputs.blocklist())
