"""Plans that run the collector and expose the output of each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import feed
from feedtally.operators.events import MESSAGE_FIELDS, decode_messages
from feedtally.sources.inputs import Source, open_inputs
from feedtally.sources.logs import FileLog
from feedtally.sources.scratch import new_scratch_path
from feedtally.streaming.collector import start_collector
from feedtally.streaming.runner import StreamRun, await_all
from feedtally.vocabulary import COLLECTIONS


def scan_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unmodified raw frames for the four tracked collections."""
    frames = open_inputs(spark, source).frames()
    envelopes = feed.parse_envelopes(frames, record="")
    return envelopes.where(F.col("collection").isin(*COLLECTIONS.values())).select(
        frames.columns
    )


def parse_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the header fields of every frame that is a JSON object."""
    envelopes = feed.parse_envelopes(open_inputs(spark, source).frames(), record="")
    return envelopes.where("is_object").drop(
        "received_at", "payload", "is_object", "record"
    )


def keep_creates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header fields of frames that create a record."""
    return feed.keep_creates(parse_envelopes(spark, source))


def map_event_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header fields and event type of frames that the collector publishes."""
    return feed.map_event_type(keep_creates(spark, source))


def flatten_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the feed into messages in batch mode, with `langs` as JSON."""
    messages = feed.flatten_envelopes(
        feed.parse_create_events(open_inputs(spark, source).frames())
    )
    return messages.withColumn("langs", F.to_json("langs"))


def collect_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the feed into a new message log and read the messages back, with `langs` as JSON."""
    fields = {**MESSAGE_FIELDS, "langs": "STRING"}
    return decode_messages(_run_collector(spark, source), fields).select(*fields)


def publish_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Run the collector and count messages by type and JSON keys to check the wire format."""
    field_names = F.array_join(F.json_object_keys("payload"), ",").alias("fields")
    messages = decode_messages(_run_collector(spark, source))
    return messages.groupBy("tipo", field_names).agg(F.count("*").alias("messages"))


def _run_collector(spark: SparkSession, source: Source) -> DataFrame:
    source = open_inputs(spark, source).feed_log()
    message_log = FileLog(new_scratch_path(spark, "log"))
    await_all(start_collector(spark, source, message_log, StreamRun.one_off(spark)))
    return message_log.read(spark)
