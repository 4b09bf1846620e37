"""Resolve "not modified" captures in a web archive to their original content.

When a server responds with 304, the crawler stores only the response headers. The content comes
from the latest earlier full response for the same canonical URL, provided the validators match
(RFC 9111, section 4.3.4). The as-of join uses only URLs and timestamps and is range-partitioned, so
it tolerates any amount of URL skew. Payloads are joined only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.rows import named_struct, with_fields
from feedtally.llm.urls import canonicalize_url
from feedtally.llm.warc import get_header
from feedtally.operators.joins import skew_join
from feedtally.operators.running import with_preceding_max
from feedtally.sources.scratch import Scratch, materialize

# Headers that a 304 may update. None of them describes the stored payload or the connection.
UPDATABLE_HEADERS = (
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "validator_mismatch"
UNVERIFIED = "unverified"


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture in `records`, the output of `parse_records`.

    These captures are revisits with the server-not-modified profile and responses with status 304.
    Each is matched to the latest strictly earlier, untruncated response with status 200, breaking
    ties by the highest record id. Adds `original_id`, `original_at` and `outcome`:

    * "resolved": `status`, `payload` and `headers` are taken from the original, with any
      `updatable_headers` present in the capture overriding the original's;
    * "no_original": no original exists, or the capture has no usable URL or timestamp;
    * "validator_mismatch": the capture's ETag, Last-Modified or referenced record id (the first
      present, in that order) does not match the original's;
    * "unverified": the capture has none of these, but the original has a validator.

    Unresolved captures keep their status and headers, and have a null payload. Duplicate captures
    produce duplicate rows, duplicate responses have no effect, and empty input gives empty output.
    Other columns pass through, unless their names collide with an added column.
    """
    is_response = F.col("record_type") == "response"
    is_full = is_response & (F.col("status") == 200) & ~F.col("truncated")
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").rlike(
        "server-not-modified"
    )
    is_capture = is_revisit | (is_response & (F.col("status") == 304))
    payload_key = F.struct(
        F.xxhash64("record_id", "url").alias("id"), F.xxhash64("payload").alias("hash")
    )
    original = F.struct(
        "record_id", "captured_at", "status", "headers", payload_key.alias("body")
    )

    with Scratch(records.sparkSession) as scratch:
        index_df = scratch.table(
            records.where(is_full | is_capture).select(
                F.monotonically_increasing_id().alias("row"),
                canonicalize_url(F.col("url")).alias("address"),
                F.unix_micros("captured_at").alias("time"),
                F.when(is_full, original).alias("original"),
                F.when(is_capture, F.struct("*")).alias("capture"),
            )
        )
        classified_df = materialize(
            _classify_revisits(
                _asof_join_originals(scratch, index_df), updatable_headers
            )
        )

    payloads_df = (
        records.where(is_full)
        .select(payload_key.alias("body"), "payload")
        .dropDuplicates(["body"])
    )
    resolved_df = skew_join(
        classified_df.where(F.col("body").isNotNull()), payloads_df, ["body"]
    )
    unresolved_df = classified_df.where(F.col("body").isNull())
    result_df = resolved_df.unionByName(unresolved_df, allowMissingColumns=True)
    capture = F.col("capture").withField("payload", F.col("payload"))
    for name in classified_df.schema["verdict"].dataType.names:
        capture = capture.withField(name, F.col("verdict")[name])
    return result_df.select(capture.alias("capture")).select("capture.*")


def _asof_join_originals(scratch: Scratch, index_df: DataFrame) -> DataFrame:
    """As-of join each `capture` to the latest earlier `original`, or null if there is none."""
    is_full = F.col("original.status").isNotNull()
    candidate = F.when(
        is_full, F.struct("time", "original.record_id", "original.body.hash", "row")
    )
    timeline_df = index_df.where(
        F.col("address").isNotNull() & F.col("time").isNotNull()
    ).select(
        "row", "address", "time", is_full.alias("is_full"), candidate.alias("offer")
    )
    order_cols = ["time", "is_full", "row"]
    latest_df = with_preceding_max(
        scratch, timeline_df, "address", order_cols, "offer", "latest"
    )
    pairs_df = latest_df.where(~F.col("is_full")).select(
        "row", F.col("latest.row").alias("source")
    )
    originals_df = index_df.where(is_full).select(
        F.col("row").alias("source"), "original"
    )
    matched_df = skew_join(scratch.table(pairs_df.dropna()), originals_df, ["source"])
    return (
        index_df.where(~is_full)
        .select("row", "capture")
        .join(matched_df, "row", "left")
    )


def _classify_revisits(
    pairs_df: DataFrame, updatable_headers: Sequence[str]
) -> DataFrame:
    """Compute each capture's `verdict` and, if resolved, its payload join key `body`."""
    new_headers = F.col("capture.headers")
    stored_headers = F.col("original.headers")
    validated_df = with_fields(
        pairs_df,
        named_struct({"agree": _validators_match(new_headers, stored_headers)}),
    )
    is_resolved = F.col("original").isNotNull() & F.col("agree")
    outcome = (
        F.when(F.col("original").isNull(), NO_ORIGINAL)
        .when(F.col("agree"), RESOLVED)
        .when(~F.col("agree"), MISMATCH)
        .otherwise(UNVERIFIED)
    )
    result_fields = {
        "status": F.when(is_resolved, F.col("original.status")).otherwise(
            F.col("capture.status")
        ),
        "headers": F.when(
            is_resolved, _merged(stored_headers, new_headers, updatable_headers)
        ).otherwise(new_headers),
        "original_id": F.col("original.record_id"),
        "original_at": F.col("original.captured_at"),
        "outcome": outcome,
    }
    payload_key = F.when(is_resolved, F.col("original.body")).alias("body")
    return validated_df.select(
        "row", "capture", named_struct(result_fields).alias("verdict"), payload_key
    )


def _validators_match(new_headers: Column, stored_headers: Column) -> Column:
    """Return whether the capture's validators match the original's, or null if undetermined.

    A strong ETag matches only the same strong ETag. A weak ETag matches either form.
    """
    etag = get_header(new_headers, "ETag")
    stored_etag = get_header(stored_headers, "ETag")
    date = get_header(new_headers, "Last-Modified")
    stored_date = get_header(stored_headers, "Last-Modified")
    refers_to = F.col("capture.refers_to")
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    return (
        F.when(etag.isNotNull(), etag_matches)
        .when(date.isNotNull(), date.eqNullSafe(stored_date))
        .when(refers_to.isNotNull(), refers_to.eqNullSafe(F.col("original.record_id")))
        .when(stored_etag.isNull() & stored_date.isNull(), True)
    )


def _merged(
    stored_headers: Column, new_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    def get_name(header: Column) -> Column:
        return F.lower(header["name"])

    allowed_names = [name.lower() for name in updatable_headers]
    updates = F.filter(
        F.coalesce(new_headers, F.array()),
        lambda header: get_name(header).isin(allowed_names),
    )
    unchanged = F.filter(
        stored_headers,
        lambda old: ~F.exists(updates, lambda new: get_name(new) == get_name(old)),
    )
    return F.concat(F.coalesce(unchanged, F.array()), updates)
