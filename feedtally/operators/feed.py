"""Flatten the raw feed's nested envelopes into messages for the message log.

Every transform accepts a batch or streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import MICROS_PER_SECOND
from feedtally.operators.payloads import parse_payloads
from feedtally.vocabulary import COLLECTIONS, POST

# Partial commit record schemas. Jobs declare only the fields they read; the parser skips the rest.
CONTENT_SCHEMA = "text STRING, langs ARRAY<VARIANT>, embed STRUCT<`$type` STRING>"
REPLY_SCHEMA = "reply STRUCT<parent STRUCT<uri STRING>>"
SUBJECT_SCHEMA = "subject STRUCT<uri STRING>"

COMMON_FIELDS = ("tipo", "did", "timestamp")
POST_FIELDS = ("texto", "langs", "embed_tipo")


def parse_envelopes(
    frames: DataFrame, record: str = CONTENT_SCHEMA, did: str = "STRING"
) -> DataFrame:
    """Add `is_object`, `kind`, `did`, `time_us`, `operation`, `collection`, `rkey` and `record`.

    The `record` and `did` arguments give the DDL for those fields. A missing or invalid `time_us`
    defaults to 0.
    """
    commit_schema = (
        f"operation STRING, collection STRING, rkey STRING, record STRUCT<{record}>"
    )
    envelope_schema = (
        f"kind STRING, did {did}, time_us BIGINT, commit STRUCT<{commit_schema}>"
    )
    return parse_payloads(frames, envelope_schema).select(
        *frames.columns,
        F.col("doc").isNotNull().alias("is_object"),
        "doc.kind",
        "doc.did",
        F.coalesce("doc.time_us", F.lit(0)).alias("time_us"),
        "doc.commit.*",
    )


def keep_commits(envelopes: DataFrame, *operations: str) -> DataFrame:
    """Filter to commit envelopes with one of the given operations."""
    return envelopes.where(
        (F.col("kind") == "commit") & F.col("operation").isin(*operations)
    )


def keep_creates(envelopes: DataFrame) -> DataFrame:
    """Filter to envelopes that create a record. Updates and deletes never affect counts."""
    return keep_commits(envelopes, "create")


def map_event_type(envelopes: DataFrame) -> DataFrame:
    """Add the event type as `tipo`, and drop collections that are not counted."""
    type_by_collection = F.map_from_arrays(
        F.lit(list(COLLECTIONS.values())), F.lit(list(COLLECTIONS))
    )
    return envelopes.where(F.col("collection").isin(*COLLECTIONS.values())).withColumn(
        "tipo", type_by_collection[F.col("collection")]
    )


def flatten_envelopes(typed: DataFrame) -> DataFrame:
    """Select the six message fields from typed envelopes. The last three are null for non-posts."""
    record = F.when(F.col("tipo") == POST, F.col("record"))
    return typed.select(
        "tipo",
        "did",
        (F.col("time_us") / MICROS_PER_SECOND).alias("timestamp"),
        record["text"].alias("texto"),
        record["langs"].alias("langs"),
        record["embed"]["$type"].alias("embed_tipo"),
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize each message to a JSON `payload`.

    Posts have six fields and other messages have three. Null fields are included.
    """

    def as_json(*fields: str) -> Column:
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    payload = F.when(F.col("tipo") == POST, as_json(*COMMON_FIELDS, *POST_FIELDS))
    return messages.select(payload.otherwise(as_json(*COMMON_FIELDS)).alias("payload"))


def parse_create_events(frames: DataFrame, record: str = CONTENT_SCHEMA) -> DataFrame:
    """Parse frames and keep those that create a post, like, repost or follow, adding `tipo`."""
    return (
        parse_envelopes(frames, record)
        .transform(keep_creates)
        .transform(map_event_type)
    )


def frames_to_messages(frames: DataFrame) -> DataFrame:
    """Run the collector's full transform from raw frames to encoded messages."""
    return (
        parse_create_events(frames)
        .transform(flatten_envelopes)
        .transform(encode_messages)
    )


def post_uri() -> Column:
    """Build the URI of an envelope's post, or null for other records and incomplete posts."""
    uri = F.concat(F.lit("at://"), "did", F.lit(f"/{COLLECTIONS[POST]}/"), "rkey")
    return F.when(F.col("collection") == COLLECTIONS[POST], uri)
