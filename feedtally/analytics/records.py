"""Current record state and post engagement, derived from the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.feed import (
    REPLY_SCHEMA,
    SUBJECT_SCHEMA,
    keep_commits,
    parse_envelopes,
    post_uri,
    parse_create_events,
)
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.vocabulary import LIKE, POST, REPOST

# In ascending precedence: when timestamps tie, the operation later in this list wins.
OPERATIONS = ("create", "update", "delete")

# The latest change per record. Deletes are kept as tombstones so late older changes can't undo them.
RECORDS = TableSpec(
    "records",
    {
        "did": "string",
        "collection": "string",
        "rkey": "string",
        "operation": "string",
        "time_us": "bigint",
        "text": "string",
        "finality": "int",
        "frame_id": "bigint",
    },
    key=("did", "collection", "rkey"),
    newest_by=("time_us", "finality", "frame_id"),
)


def extract_record_changes(frames: DataFrame) -> DataFrame:
    """Parse create, update and delete frames into `RECORDS` rows with a `received_at` column."""
    commits_df = keep_commits(parse_envelopes(frames, "text STRING"), *OPERATIONS)
    precedence = F.array_position(F.lit(list(OPERATIONS)), F.col("operation"))
    return (
        commits_df.dropna(subset=list(RECORDS.key))
        .withColumns({"text": F.col("record.text"), "finality": precedence})
        .select("received_at", *RECORDS.columns)
    )


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert the output of `extract_record_changes` into the records table.

    The merge is idempotent and order-independent. The table itself resolves each key to its latest
    change, so the merge never has to read it.
    """
    value_cols = [name for name in RECORDS.columns if name not in RECORDS.key]
    latest_change = F.max_by(F.struct(*value_cols), F.struct(*RECORDS.newest_by)).alias(
        "last"
    )
    latest_df = (
        changes.groupBy(*RECORDS.key).agg(latest_change).select(*RECORDS.key, "last.*")
    )
    warehouse.table(RECORDS).write(latest_df)


def read_active_records(warehouse: Warehouse) -> DataFrame:
    """Return the records whose latest change is not a delete."""
    records_df = warehouse.table(RECORDS).read()
    return records_df.where(F.col("operation") != "delete").drop("finality", "frame_id")


def compute_post_engagement(frames: DataFrame) -> DataFrame:
    """Count the distinct likers, reposters and replies for each post in the feed.

    A post and its reactions are keyed by the same URI, so two aggregations replace three joins.
    The first groups by URI and actor, which spreads a viral post across tasks to avoid skew.
    """

    def build_interaction(uri: Column, role: Column, actor: Column) -> Column:
        return F.struct(uri.alias("post_uri"), role.alias("role"), actor.alias("actor"))

    def get_post_field(col_name: str) -> Column:
        return F.min(F.when(F.col("role") == POST, F.col(col_name)))

    subject_uri = F.when(F.col("tipo").isin(LIKE, REPOST), F.col("record.subject.uri"))
    interactions = F.array(
        build_interaction(post_uri(), F.lit(POST), F.col("did")),
        build_interaction(F.col("record.reply.parent.uri"), F.lit("reply"), post_uri()),
        build_interaction(subject_uri, F.col("tipo"), F.col("did")),
    )
    return (
        parse_create_events(frames, f"{REPLY_SCHEMA}, {SUBJECT_SCHEMA}")
        .select(F.inline(interactions), "time_us")
        .dropna()
        .groupBy("post_uri", "role", "actor")
        .agg(F.min("time_us").alias("time_us"))
        .groupBy("post_uri")
        .agg(
            get_post_field("actor").alias("author"),
            F.timestamp_micros(get_post_field("time_us")).alias("posted_at"),
            F.count_if(F.col("role") == LIKE).alias("likers"),
            F.count_if(F.col("role") == REPOST).alias("reposters"),
            F.count_if(F.col("role") == "reply").alias("replies"),
        )
        .where(F.col("author").isNotNull())
    )
