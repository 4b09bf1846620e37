"""Plans that clean the message log into events and expose the output of each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import events
from feedtally.operators.feed import COMMON_FIELDS, POST_FIELDS
from feedtally.sources.inputs import Source, open_inputs


def decode_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each message's six fields, with `langs` as JSON. All are null if parsing fails."""
    decoded = events.decode_messages(open_inputs(spark, source).messages())
    projected = decoded.select("msg_id", *COMMON_FIELDS, *POST_FIELDS)
    return projected.withColumn("langs", F.to_json("langs"))


def derive_event_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's arrival time and event time. Invalid event times are null."""
    return _read_timestamped_messages(spark, source).select(
        "msg_id", "logged_at", "event_ts"
    )


def validate_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the required fields, dropping messages that are missing any of them."""
    return _read_valid_events(spark, source).select("msg_id", "tipo", "did", "event_ts")


def normalize_language(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's first language tag and its normalized language code."""
    normalized = events.normalize_language(_read_valid_events(spark, source))
    return normalized.select(
        "msg_id", "tipo", F.get("langs", 0).alias("first_tag"), "lang"
    )


def classify_content(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's embed type and the content type derived from it."""
    classified = events.classify_content(_read_valid_events(spark, source))
    return classified.select("msg_id", "tipo", "embed_tipo", "content_type")


def clean_events(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the full message log to typed events with language and content type."""
    return events.clean_events(open_inputs(spark, source).messages(), keep=["msg_id"])


def select_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events that are written to the posts table."""
    return events.clean_posts(open_inputs(spark, source).messages(), keep=["msg_id"])


def select_text_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the posts used for word, hashtag and domain extraction."""
    return events.select_text_posts(select_posts(spark, source))


def _read_timestamped_messages(spark: SparkSession, source: Source) -> DataFrame:
    return events.derive_event_time(
        events.decode_messages(open_inputs(spark, source).messages())
    )


def _read_valid_events(spark: SparkSession, source: Source) -> DataFrame:
    return events.validate_events(_read_timestamped_messages(spark, source))
