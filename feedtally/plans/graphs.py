"""Reports on the follow graph, reply threads and the hashtag graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics.trends import count_hashtag_cooccurrences, build_hashtag_sets
from feedtally.graph import follows, suggestions
from feedtally.graph.communities import communities
from feedtally.graph.components import components
from feedtally.graph.pagerank import pagerank
from feedtally.graph.threads import extract_reply_parents, threads
from feedtally.sources.inputs import Source, open_inputs


def follower_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return follower, following and mutual follow counts for each account."""
    return follows.compute_degrees(_read_follow_edges(spark, source))


def follow_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """For each account, suggest the ten accounts most often followed by its followees."""
    return suggestions.follow_suggestions(_read_follow_edges(spark, source))


def follow_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's PageRank, iterating to convergence with damping factor 0.85."""
    return pagerank(_read_follow_edges(spark, source))


def follow_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's connected component and the component's size."""
    return components(_read_follow_edges(spark, source))


def follow_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hop count from the most followed account to every account it can reach."""
    return follows.reach_of_most_followed(_read_follow_edges(spark, source))


def reply_threads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the thread root, reply depth and thread size for each post."""
    return threads(extract_reply_parents(open_inputs(spark, source).frames()))


def hashtag_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph."""
    edges = count_hashtag_cooccurrences(
        build_hashtag_sets(open_inputs(spark, source).posts())
    )
    return communities(edges).withColumnRenamed("node", "hashtag")


def _read_follow_edges(spark: SparkSession, source: Source) -> DataFrame:
    return follows.extract_follow_edges(open_inputs(spark, source).frames())
