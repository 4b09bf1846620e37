"""Assign integer ids to a graph's accounts, for jobs that shuffle each edge many times.

Integer ids are a quarter of the size of account names, and far cheaper to hash, compare and sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.operators.joins import HotKeySalter
from feedtally.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class IndexedGraph:
    """A graph with integer ids, stored as materialized account and edge tables.

    Ids are not consecutive, but preserve account name order, so tie-breaking is unchanged.

    Attributes:
        accounts: each `account` with its `id`, `in_degree` and `out_degree`.
        edges: the ids of `follower` and `followed`, and the follower's `out_degree`.
    """

    accounts: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> IndexedGraph:
        """Build an indexed graph from a DataFrame of distinct (`follower`, `followed`) pairs."""
        with Scratch(edges.sparkSession) as scratch:
            raw_edges = scratch.table(edges)
            accounts = materialize(_compute_account_degrees(raw_edges))
            salter = HotKeySalter.of(
                accounts, ["account"], size=F.greatest("in_degree", "out_degree")
            )
            sources = accounts.selectExpr(
                "account AS follower", "id AS source", "out_degree"
            )
            targets = accounts.selectExpr("account AS followed", "id AS target")
            edges_with_ids = salter.join(
                salter.join(raw_edges, sources, ["follower"]), targets, ["followed"]
            )
            indexed_edges = edges_with_ids.selectExpr(
                "source AS follower", "target AS followed", "out_degree"
            )
            return cls(accounts, materialize(indexed_edges))


def _compute_account_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.unpivot([], ["follower", "followed"], "end", "account")
        .groupBy("account")
        .agg(
            F.count_if(F.col("end") == "followed").alias("in_degree"),
            F.count_if(F.col("end") == "follower").alias("out_degree"),
        )
        # Sort by a unique column so ids are deterministic across task retries.
        .orderBy("account")
        .withColumn("id", F.monotonically_increasing_id())
    )
