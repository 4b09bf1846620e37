"""Summary statistics for the posts and fact tables, for monitoring and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.functions.times import floor_time
from feedtally.operators.events import select_posts
from feedtally.operators.facts import event_facts
from feedtally.sources.tables import Table
from feedtally.sources.warehouse import OUTPUT_TABLES, POSTS

# The text column whose length is summed to check for truncation.
_TEXT_COLUMN_BY_TABLE = {
    "posts": "text",
    "event_facts": "event_type",
    "word_facts": "word",
    "hashtag_facts": "hashtag",
    "domain_facts": "domain",
}


def summarize_by_window(
    tables: Mapping[str, DataFrame], rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the row count and sum of counts per table and window. Each post counts as one."""
    window_start = floor_time("time", rules.window_seconds).alias("window_start")
    return (
        _union_tables(tables)
        .groupBy("table_name", window_start)
        .agg(F.count("*").alias("n_rows"), F.sum("cnt").alias("total"))
    )


def summarize_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, sum of counts and total text length per table and day."""
    return (
        _union_tables(tables)
        .groupBy("table_name", "day")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("cnt").alias("total"),
            F.zeroifnull(F.sum("chars")).alias("chars"),
        )
    )


def summarize_storage(tables: Sequence[Table]) -> DataFrame:
    """Count the versions and stored rows that must be merged on read, per table and day."""
    summary_dfs = [
        table.read_versions()
        .groupBy(F.lit(table.spec.name).alias("table_name"), "day")
        .agg(
            F.count_distinct("version").alias("versions"),
            F.count("*").alias("stored_rows"),
        )
        for table in tables
    ]
    return reduce(DataFrame.union, summary_dfs)


def reconcile_post_counts(
    posts: DataFrame, stored_facts: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the fact keys whose count differs from the number of stored posts.

    Late posts are stored but not counted, so this shows how many the watermark dropped.
    """
    join_keys = ["window_start", "lang", "content_type"]
    post_counts_df = event_facts(posts, rules).select(
        *join_keys, F.col("cnt").alias("stored")
    )
    fact_counts_df = select_posts(stored_facts).select(
        *join_keys, F.col("cnt").alias("counted")
    )
    return (
        post_counts_df.join(fact_counts_df, join_keys, "full")
        .fillna(0)
        .where(F.col("stored") != F.col("counted"))
    )


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    aligned_dfs = [
        tables[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.day_of).alias("time"),
            "day",
            (F.lit(1) if spec == POSTS else F.col("cnt")).alias("cnt"),
            F.length(_TEXT_COLUMN_BY_TABLE[spec.name]).alias("chars"),
        )
        for spec in OUTPUT_TABLES
        if spec.name in tables
    ]
    return reduce(DataFrame.union, aligned_dfs)
