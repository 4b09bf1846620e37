"""Community detection using synchronous, weighted label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.rows import symmetric_pairs
from feedtally.operators.joins import repeated_join, skew_join
from feedtally.sources.scratch import Scratch, materialize

ITERATIONS_PER_JOB = 5


def communities(links: DataFrame, votes: int = 10) -> DataFrame:
    """Return each `node`'s `community` and its `members` count from (node, node, weight) edges.

    Runs `votes` synchronous iterations. Each node adopts the label with the highest total weight
    among its neighbours, breaking ties by smallest label. Each node also gets a self-loop with
    its maximum edge weight, which prevents two nodes from swapping labels indefinitely.
    """
    with Scratch(links.sparkSession) as scratch:
        checkpoint = scratch.table(links.toDF("voter", "node", "weight"))
        directed_edges = checkpoint.select(symmetric_pairs("voter", "node"), "weight")
        self_loops = (
            directed_edges.groupBy("node").agg(F.max("weight")).select("node", "*")
        )
        labels = directed_edges.select(
            "node", F.col("node").alias("community")
        ).distinct()
        with repeated_join(
            scratch.table(directed_edges.union(self_loops)), ["voter"]
        ) as join_edges:
            for iteration in range(1, votes + 1):
                labels = _select_top_communities(
                    join_edges(labels.toDF("voter", "community"))
                )
                if iteration % ITERATIONS_PER_JOB == 0 or iteration == votes:
                    labels = scratch.table(labels)
                    scratch.release(checkpoint)
                    checkpoint = labels
        community_sizes = labels.groupBy("community").agg(F.count("*").alias("members"))
        labels_with_sizes = skew_join(labels, community_sizes, ["community"])
        return materialize(labels_with_sizes.select("node", "community", "members"))


def _select_top_communities(weighted_labels: DataFrame) -> DataFrame:
    """Select the `community` with the highest total weight for each `node`."""
    return (
        weighted_labels.groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(
            F.min(F.struct(-F.col("weight"), "community"))["community"].alias(
                "community"
            )
        )
    )
