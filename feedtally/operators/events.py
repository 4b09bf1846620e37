"""Parse the message log's JSON payloads into typed, validated events.

Every transform accepts a batch or streaming DataFrame, and none requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import from_epoch_seconds
from feedtally.operators.payloads import (
    parse_payloads,
    prefilter_by_character,
    prefilter_by_string,
)
from feedtally.vocabulary import (
    CONTENT_BY_EMBED,
    DOMAIN,
    HASHTAG,
    NOT_APPLICABLE,
    PLAIN_TEXT,
    POST,
    UNDETERMINED,
)

# The wire format of the message log.
MESSAGE_FIELDS = {
    "tipo": "STRING",
    "did": "STRING",
    "timestamp": "DOUBLE",
    "texto": "STRING",
    "langs": "ARRAY<STRING>",
    "embed_tipo": "STRING",
}

EVENT_COLUMNS = ("event_ts", "event_type", "author", "lang", "content_type", "text")


def decode_messages(
    messages: DataFrame, fields: Mapping[str, str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add the message fields and an `is_object` flag indicating whether the payload parsed."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    return parse_payloads(messages, schema).select(
        *messages.columns, F.col("doc").isNotNull().alias("is_object"), "doc.*"
    )


def derive_event_time(decoded: DataFrame) -> DataFrame:
    """Add `event_ts`, which is null if the message timestamp is missing or invalid."""
    return decoded.withColumn("event_ts", from_epoch_seconds(F.col("timestamp")))


def validate_events(timed: DataFrame) -> DataFrame:
    """Keep messages that have a type, an author and a timestamp. Nothing else is validated."""
    return timed.where(_rejection_reason().isNull())


def normalize_language(messages: DataFrame) -> DataFrame:
    """Add `lang`: a post's first language tag, lowercased and without its region."""
    lang_code = F.lower(F.substring_index(F.get("langs", 0), "-", 1))
    return messages.withColumn(
        "lang", _code_if_post(F.coalesce(lang_code, F.lit(UNDETERMINED)))
    )


def classify_content(messages: DataFrame) -> DataFrame:
    """Add `content_type`, derived from the post's embed type."""
    matches = [
        F.when(F.col("embed_tipo").contains(substring), code)
        for substring, code in CONTENT_BY_EMBED.items()
    ]
    return messages.withColumn(
        "content_type", _code_if_post(F.coalesce(*matches, F.lit(PLAIN_TEXT)))
    )


def clean_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid message: the source columns in `keep`, then `EVENT_COLUMNS`.

    Messages are not deduplicated. NUL characters are stripped from the text because many databases
    reject them.
    """
    text = F.replace("texto", F.lit("\0")).alias("text")
    return _to_events(decode_messages(messages), keep, text)


def clean_events_without_text(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `clean_events` rows without `text`, so the parser can skip decoding it."""
    fields = {name: dtype for name, dtype in MESSAGE_FIELDS.items() if name != "texto"}
    return _to_events(decode_messages(messages, fields), keep)


def select_posts(events: DataFrame) -> DataFrame:
    """Filter events to posts, with or without text."""
    return events.where(F.col("event_type") == POST)


def select_text_posts(events: DataFrame) -> DataFrame:
    """Filter events to posts with non-null text for term extraction."""
    return select_posts(events).where(F.col("text").isNotNull())


def clean_posts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the posts from `clean_events`, prefiltering to avoid parsing most other messages."""
    return select_posts(clean_events(prefilter_by_string(messages, POST), keep))


def prefilter_posts(
    kind: str, messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all `clean_posts` rows containing a term of this kind. May include false positives."""
    marker = {HASHTAG: "#", DOMAIN: "/"}.get(kind)
    return clean_posts(
        prefilter_by_character(messages, marker) if marker else messages, keep
    )


def select_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean_events` drops, unchanged, with a rejection `reason`."""
    with_event_time = derive_event_time(decode_messages(messages))
    with_reason = with_event_time.select(
        *messages.columns, _rejection_reason().alias("reason")
    )
    return with_reason.where(F.col("reason").isNotNull())


def _to_events(
    decoded: DataFrame, keep: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return (
        decoded.transform(derive_event_time)
        .transform(validate_events)
        .transform(normalize_language)
        .transform(classify_content)
        .select(
            *keep,
            "event_ts",
            F.col("tipo").alias("event_type"),
            F.col("did").alias("author"),
            "lang",
            "content_type",
            *extra_cols,
        )
    )


def _rejection_reason() -> Column:
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("tipo").isNull(), "no_type")
        .when(F.col("did").isNull(), "no_author")
        .when(F.col("event_ts").isNull(), "bad_time")
    )


def _code_if_post(code: Column) -> Column:
    return F.when(F.col("tipo") == POST, code).otherwise(NOT_APPLICABLE)
