"""Dashboard queries: ten panels computed from the fact tables, plus the latest posts.

Facts are aggregated before any join, so each code or term is joined only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import TimeRange
from feedtally.operators.blocklist import remove_blocked
from feedtally.operators.dimensions import label_content_type, label_language
from feedtally.operators.events import select_posts
from feedtally.operators.facts import filter_by_period, sum_facts
from feedtally.operators.ranking import rank_totals, top_n
from feedtally.vocabulary import EVENT_TYPES, TERM_KINDS


def activity_totals(event_facts: DataFrame, period: TimeRange) -> DataFrame:
    """Return one row of five totals: all events, then each known event type.

    A total is null if no events match.
    """
    totals_by_type = [
        F.sum(F.when(F.col("event_type") == event_type, F.col("cnt"))).alias(
            f"total_{event_type}s"
        )
        for event_type in EVENT_TYPES
    ]
    return filter_by_period(event_facts, period).agg(
        F.sum("cnt").alias("total_events"), *totals_by_type
    )


def posts_by_language(
    event_facts: DataFrame, languages: DataFrame, period: TimeRange, limit: int = 10
) -> DataFrame:
    """Return the top language labels by post count, combining codes that share a label."""
    counts_by_code = sum_facts(
        select_posts(filter_by_period(event_facts, period)), "lang"
    )
    return rank_totals(
        sum_facts(label_language(counts_by_code, languages), "label"), "label", limit
    )


def posts_by_content_type(
    event_facts: DataFrame, content_types: DataFrame, period: TimeRange
) -> DataFrame:
    """Return each content type label's post count and percentage of all labelled posts."""
    counts_by_code = sum_facts(
        select_posts(filter_by_period(event_facts, period)), "content_type"
    )
    counts_by_label = sum_facts(
        label_content_type(counts_by_code, content_types), "label"
    )
    # collect_list is safe here because there are only five content types.
    sorted_labels = F.sort_array(
        F.collect_list(F.struct(-F.col("cnt"), "label", "cnt"))
    )
    return (
        counts_by_label.agg(sorted_labels.alias("labels"), F.sum("cnt").alias("total"))
        .select(F.posexplode("labels"), "total")
        .selectExpr(
            "pos + 1 AS place", "col.label", "col.cnt", "100D * col.cnt / total AS pct"
        )
    )


def top_terms(
    term_facts: DataFrame,
    kind: str,
    blocklist: DataFrame,
    period: TimeRange,
    hide_blocked: bool = True,
    limit: int = 15,
) -> DataFrame:
    """Return the most frequent words, hashtags or domains across all languages."""
    totals = sum_facts(filter_by_period(term_facts, period), kind)
    if hide_blocked:
        totals = remove_blocked(totals, blocklist, kind)
    return rank_totals(totals, kind, limit)


def latest_posts(posts: DataFrame, period: TimeRange, limit: int = 100) -> DataFrame:
    """Return the latest posts in the period, newest first."""
    period_posts = filter_by_period(posts, period, "event_ts").select(
        "event_id", "event_ts", "author", "lang", "content_type", "text"
    )
    return top_n(period_posts, ["event_ts", "event_id"], limit, ascending=False)


def build_dashboard(
    tables: Mapping[str, DataFrame], period: TimeRange, hide_blocked: bool = True
) -> DataFrame:
    """Build all ten panels as (`panel`, `place`, `item`, `cnt`) rows.

    `tables` must contain the four fact tables, `dim_language`, `dim_content_type` and `blocklist`.
    """
    return build_event_panels(tables, period).union(
        build_term_panels(tables, period, hide_blocked)
    )


def build_event_panels(tables: Mapping[str, DataFrame], period: TimeRange) -> DataFrame:
    """Build the seven event panels, which are not affected by the blocklist."""
    event_facts = tables["event_facts"]
    totals = activity_totals(event_facts, period)
    total_panels = totals.unpivot([], totals.columns, "panel", "cnt").select(
        "panel",
        F.lit(1).alias("place"),
        F.lit(None).cast("string").alias("item"),
        "cnt",
    )
    language_counts = posts_by_language(event_facts, tables["dim_language"], period)
    content_counts = posts_by_content_type(
        event_facts, tables["dim_content_type"], period
    ).drop("pct")
    rankings = {
        "posts_by_language": language_counts,
        "posts_by_content_type": content_counts,
    }
    return total_panels.union(_union_panels(rankings))


def build_term_panels(
    tables: Mapping[str, DataFrame], period: TimeRange, hide_blocked: bool = True
) -> DataFrame:
    """Build the word, hashtag and domain panels."""

    def rank_terms(kind: str) -> DataFrame:
        return top_terms(
            tables[f"{kind}_facts"], kind, tables["blocklist"], period, hide_blocked
        )

    return _union_panels({f"top_{kind}s": rank_terms(kind) for kind in TERM_KINDS})


def _union_panels(rankings: Mapping[str, DataFrame]) -> DataFrame:
    panel_dfs = [
        ranking.select(F.lit(panel), "*") for panel, ranking in rankings.items()
    ]
    return reduce(DataFrame.union, panel_dfs).toDF("panel", "place", "item", "cnt")
