"""Edge extraction, account degrees and reachability for the follow graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.feed import keep_creates, parse_envelopes
from feedtally.operators.joins import ROWS_PER_LANE, HotKeySalter
from feedtally.operators.payloads import prefilter_by_string
from feedtally.sources.scratch import Scratch, materialize
from feedtally.vocabulary import COLLECTIONS, FOLLOW

# The search expands multiple levels per job while the frontier has at most this many accounts.
SMALL_FRONTIER_THRESHOLD = 1_000
MAX_HOPS_PER_JOB = 16


def extract_follow_edges(raw_feed: DataFrame) -> DataFrame:
    """Extract distinct (`follower`, `followed`) pairs from create events, excluding self-follows."""

    def string_or_null(col_name: str) -> Column:
        return F.when(
            F.schema_of_variant(col_name) == "STRING", F.col(col_name).cast("string")
        )

    candidates = prefilter_by_string(raw_feed, COLLECTIONS[FOLLOW])
    return (
        keep_creates(
            parse_envelopes(candidates, record="subject VARIANT", did="VARIANT")
        )
        .where(F.col("collection") == COLLECTIONS[FOLLOW])
        .select(
            string_or_null("did").alias("follower"),
            string_or_null("record.subject").alias("followed"),
        )
        .where(F.col("follower") != F.col("followed"))
        .distinct()
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count `followers` (in-degree), `followed` (out-degree) and `mutuals` per `account`."""

    def build_endpoint(account_col: str, other_col: str) -> Column:
        is_outgoing = F.lit(account_col == "follower").alias("outward")
        return F.struct(
            F.col(account_col).alias("account"),
            F.col(other_col).alias("other"),
            is_outgoing,
        )

    return (
        edges.select(
            F.inline(
                F.array(
                    build_endpoint("follower", "followed"),
                    build_endpoint("followed", "follower"),
                )
            )
        )
        .groupBy("account", "other")
        .agg(
            F.bool_or("outward").alias("follows"),
            F.bool_or(~F.col("outward")).alias("is_followed"),
        )
        .groupBy("account")
        .agg(
            F.count_if("is_followed").alias("followers"),
            F.count_if("follows").alias("followed"),
            F.count_if(F.col("follows") & F.col("is_followed")).alias("mutuals"),
        )
    )


def reach_of_most_followed(edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from the most followed account to each reachable account.

    Runs a breadth-first search over reversed edges, from followed to follower. Edges from visited
    accounts are pruned, so each job reads less than the last. Small frontiers are expanded by
    multiple levels per job.
    """
    with Scratch(edges.sparkSession) as scratch:
        checkpoint = scratch.table(edges)
        follower_counts = (
            checkpoint.groupBy("followed").count().orderBy(F.desc("count"), "followed")
        )
        frontier = scratch.table(
            follower_counts.limit(1).select("followed", F.lit(0).alias("hops"))
        )
        origin = F.lit(next((row.followed for row in frontier.collect()), ""))
        edges = checkpoint.where(F.col("follower") != origin)
        visited_batches, hops = [frontier], 0
        while (frontier_size := frontier.count()) and (num_edges := edges.count()):
            # Most graphs fan out within a few levels, so only increase the stride with depth.
            stride = (
                min(hops // 2 + 1, MAX_HOPS_PER_JOB)
                if frontier_size <= SMALL_FRONTIER_THRESHOLD
                else 1
            )
            salter = (
                HotKeySalter.of(edges, ["followed"])
                if num_edges > ROWS_PER_LANE
                else HotKeySalter()
            )
            newly_visited = _expand_frontier(
                frontier, edges, salter, range(hops, hops + stride)
            )
            visited_batches.append(scratch.table(newly_visited, at_most=num_edges))
            remaining_edges = edges.join(
                visited_batches[-1].toDF("follower", "hops"), "follower", "left_anti"
            )
            edges = scratch.table(remaining_edges, at_most=num_edges)
            scratch.release(checkpoint)
            checkpoint, hops = edges, hops + stride
            frontier = visited_batches[-1].where(F.col("hops") == hops)
        visited = reduce(DataFrame.union, visited_batches).select(
            "followed", origin, "hops"
        )
        return materialize(visited.toDF("account", "origin", "hops"))


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, salter: HotKeySalter, levels: range
) -> DataFrame:
    """Expand the frontier by one hop per level and return the newly visited accounts."""
    visited = frontier
    for level in levels:
        neighbours = salter.join(
            edges.withColumn("hops", F.lit(level)), visited, visited.columns, "right"
        )
        endpoint_hops = F.stack(
            F.lit(2), "followed", "hops", "follower", F.col("hops") + 1
        )
        candidates = neighbours.select(endpoint_hops.alias("followed", "hops")).dropna()
        visited = candidates.groupBy("followed").agg(F.min("hops").alias("hops"))
    return visited.where(F.col("hops") > levels.start)
