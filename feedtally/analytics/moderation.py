"""Blocklist effectiveness reports: impact per entry and filter bypasses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.text import extract_host
from feedtally.operators.blocklist import (
    match_blocklist,
    get_valid_entries,
    remove_blocked,
)
from feedtally.operators.terms import extract_all_occurrences, extract_occurrences
from feedtally.vocabulary import DOMAIN


def compute_blocklist_impact(posts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count the occurrences, posts and authors each entry matches. Unmatched entries get zeros."""
    matches_df = match_blocklist(
        extract_all_occurrences(posts.select("event_id", "author", "text")), blocklist
    )
    impact_df = (
        matches_df.groupBy("entry", "entry_scope", "author", "event_id")
        .agg(F.count("*").alias("occurrences"))
        .groupBy(F.col("entry").alias("term"), F.col("entry_scope").alias("term_scope"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("posts"),
            F.count_distinct("author").alias("authors"),
        )
    )
    return (
        get_valid_entries(blocklist)
        .join(impact_df, ["term", "term_scope"], "left")
        .fillna(0)
    )


def find_blocklist_bypasses(posts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Find domains that pass the filter as written although their normalized host is blocked."""
    counts_df = (
        extract_occurrences(posts, DOMAIN)
        .groupBy(DOMAIN)
        .agg(F.count("*").alias("cnt"))
    )
    hosts_df = remove_blocked(counts_df, blocklist, DOMAIN).select(
        F.col(DOMAIN).alias("as_written"),
        extract_host(F.col(DOMAIN)).alias(DOMAIN),
        "cnt",
    )
    return (
        match_blocklist(hosts_df, blocklist, DOMAIN)
        .groupBy(F.col("as_written").alias(DOMAIN), F.col(DOMAIN).alias("host"))
        .agg(
            F.max_by("entry", F.length("entry")).alias("term"),
            F.max("cnt").alias("cnt"),
        )
    )
