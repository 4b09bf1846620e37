"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. The graph shrinks geometrically, so even a long chain needs only a logarithmic
number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.rows import symmetric_pairs
from feedtally.operators.joins import ROWS_PER_LANE, HotKeySalter, skew_join
from feedtally.sources.scratch import Scratch, materialize


def components(edges: DataFrame) -> DataFrame:
    """Return each `account` with its `component` and the component's size in `members`.

    A component is identified by its minimum account.
    """
    roots = find_connected_components(edges).toDF("account", "root")
    component_stats = roots.groupBy("root").agg(
        F.min("account").alias("component"), F.count("*").alias("members")
    )
    return skew_join(roots, component_stats, ["root"]).select(
        "account", "component", "members"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in an undirected edge list to `root`, its component's representative."""
    with Scratch(edges.sparkSession) as scratch:
        current_edges = scratch.table(edges.toDF("node", "other"))
        contractions = []
        while (num_edges := current_edges.count()) or not contractions:
            representatives, contracted_edges = _contract_graph(
                scratch, current_edges, num_edges, seed=len(contractions)
            )
            contractions.append((representatives.select("node", "leader"), num_edges))
            scratch.release(current_edges)
            current_edges = contracted_edges

        roots, _ = contractions.pop()
        for representatives, num_edges in reversed(contractions):
            representative_roots = roots.toDF("leader", "root")
            nodes_with_roots = skew_join(
                representatives, representative_roots, ["leader"], "left", 2 * num_edges
            )
            roots = nodes_with_roots.select("node", F.coalesce("root", "leader"))
        return materialize(roots.toDF("node", "root"))


def _contract_graph(
    scratch: Scratch, edges: DataFrame, num_edges: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's representative and the edges between distinct representatives."""

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("name"),
        )

    min_hash_node = F.min(F.least(hash_sort_key("node"), hash_sort_key("other")))
    representatives = scratch.table(
        edges.select(symmetric_pairs("node", "other"))
        .groupBy("node")
        .agg(min_hash_node["name"].alias("leader"), F.count("*").alias("degree")),
        at_most=2 * num_edges,
    )
    salter = (
        HotKeySalter.of(representatives, ["node"], size="degree")
        if num_edges > ROWS_PER_LANE
        else HotKeySalter()
    )
    for endpoint in ("node", "other"):
        edges = salter.join(
            edges,
            representatives.drop("degree").toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
        )
    endpoint_cols = ("node_leader", "other_leader")
    contracted_edges = (
        edges.select(
            F.least(*endpoint_cols).alias("node"),
            F.greatest(*endpoint_cols).alias("other"),
        )
        .where(F.col("node") != F.col("other"))
        .distinct()
    )
    return representatives, scratch.table(contracted_edges, at_most=num_edges)
