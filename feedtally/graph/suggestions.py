"""Follow suggestions: the accounts most often followed by those an account already follows.

Enumerating every two-hop path is quadratic at a hub, an account with high in-degree and out-degree.
Paths through hubs are instead counted by equivalence class, regardless of the number of hubs:

* Accounts that follow the same hubs form a `circle`, and candidates followed by the same hubs form
  a `tier`. The paths through hubs reduce to one count per (circle, tier) pair.
* All accounts in a circle rank the candidates reached through hubs identically, so they share one
  shortlist. Any other candidate needs a path through a non-hub account to outrank those on it.
* The rare account that already follows nearly all of its shortlist falls back to full enumeration.

The result is exact for every account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.graph.numbering import IndexedGraph
from feedtally.operators.joins import HotKeySalter, lookup_join, skew_join
from feedtally.operators.ranking import top_per_group
from feedtally.sources.scratch import Scratch, materialize

SHORTLIST_MULTIPLIER = 4

_PAIR_KEY = ["account", "candidate"]


def follow_suggestions(
    edges: DataFrame, limit: int = 10, hub_degree: int = 100
) -> DataFrame:
    """Return the top candidates each `account` does not follow yet, by two-hop path count (`via`).

    A hub has at least as many paths per edge as an account whose in-degree and out-degree both
    equal `hub_degree`. This threshold affects only the query plan, never the result.
    """
    graph = IndexedGraph.of(edges)
    with Scratch(edges.sparkSession) as scratch:
        top_candidates = materialize(
            _get_top_candidates(scratch, graph, limit, hub_degree)
        )
    names = graph.accounts.select("id", "account")
    # Popular candidates skew the candidate join key, whereas each account has only a few rows.
    return (
        skew_join(
            top_candidates, names.toDF("candidate", "candidate_name"), ["candidate"]
        )
        .join(names.toDF("account", "account_name"), "account")
        .selectExpr(
            "account_name AS account", "place", "candidate_name AS candidate", "via"
        )
    )


def _get_top_candidates(
    scratch: Scratch, graph: IndexedGraph, limit: int, hub_degree: int
) -> DataFrame:
    edges = graph.edges.select("follower", "followed")
    accounts = graph.accounts.select(
        F.col("id").alias("account"), "in_degree", "out_degree"
    )
    salter = HotKeySalter.of(
        accounts, ["account"], size=F.expr("(in_degree + 1) * (out_degree + 1)")
    )
    is_hub = f"2 * in_degree * out_degree >= {hub_degree} * (in_degree + out_degree)"
    hubs = accounts.where(is_hub).select("account")
    if hubs.isEmpty():
        path_counts = (
            _paths(edges, edges, salter)
            .groupBy(_PAIR_KEY)
            .agg(F.count("*").alias("via"))
        )
    else:
        path_counts = _count_paths_with_hub_pruning(scratch, edges, hubs, salter, limit)
    order = [F.desc("via"), "candidate"]
    return top_per_group(
        _exclude_self_and_followed(path_counts, edges), ["account"], order, limit
    )


def _paths(first_steps: DataFrame, edges: DataFrame, hot: HotKeySalter) -> DataFrame:
    first_hops = first_steps.selectExpr("follower AS account", "followed AS middle")
    return hot.join(first_hops, edges.toDF("middle", "candidate"), ["middle"]).select(
        _PAIR_KEY
    )


def _exclude_self_and_followed(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    non_self_pairs = pairs.where(F.col("account") != F.col("candidate"))
    return non_self_pairs.join(edges.toDF(*_PAIR_KEY), _PAIR_KEY, "left_anti")


def _count_paths_with_hub_pruning(
    scratch: Scratch, edges: DataFrame, hubs: DataFrame, hot: HotKeySalter, limit: int
) -> DataFrame:
    """Compute `via` for every pair that could rank in the top `limit`, pruning most hub paths."""

    def filter_edges_by_hub(endpoint: str, how: str = "left_semi") -> DataFrame:
        return lookup_join(edges, hubs.toDF(endpoint), [endpoint], how)

    edges_to_hubs = filter_edges_by_hub("followed")
    circles, circle_hubs = _group_by_hub_set(
        scratch, edges_to_hubs.select("follower", "followed")
    )
    tiers, tier_hubs = _group_by_hub_set(
        scratch, filter_edges_by_hub("follower").select("followed", "follower")
    )
    circles = circles.toDF("account", "circle")
    tiers = tiers.toDF("candidate", "tier")
    hub_paths = hot.join(
        circle_hubs.toDF("circle", "hub"), tier_hubs.toDF("tier", "hub"), ["hub"]
    )
    hub_counts = scratch.table(
        hub_paths.groupBy("circle", "tier").agg(F.count("*").alias("hubs"))
    )

    length = SHORTLIST_MULTIPLIER * limit
    shortlists = lookup_join(
        circles, scratch.table(_build_shortlists(hub_counts, tiers, length)), ["circle"]
    )
    with_enough_candidates = (
        _exclude_self_and_followed(shortlists, edges)
        .groupBy("account")
        .count()
        .where(F.col("count") >= limit)
    )
    fallback_accounts = shortlists.where(F.col("place") == length).join(
        with_enough_candidates, "account", "left_anti"
    )
    prunable_accounts = scratch.table(
        circles.join(fallback_accounts, "account", "left_anti")
    )

    fallback_edges = edges_to_hubs.join(
        prunable_accounts.toDF("follower", "circle"), "follower", "left_anti"
    )
    enumerated_paths = _paths(
        filter_edges_by_hub("followed", "left_anti").unionByName(fallback_edges),
        edges,
        hot,
    )
    shortlisted = shortlists.join(prunable_accounts, "account", "left_semi").select(
        *_PAIR_KEY, F.lit(0)
    )
    pairs = enumerated_paths.withColumn("via", F.lit(1)).union(shortlisted)
    pairs = pairs.groupBy(_PAIR_KEY).agg(F.sum("via").alias("via"))
    pairs = hot.join(
        hot.join(pairs, prunable_accounts, ["account"], "left"),
        tiers,
        ["candidate"],
        "left",
    )
    pairs = lookup_join(pairs, hub_counts, ["circle", "tier"], "left")
    return pairs.select(*_PAIR_KEY, (F.col("via") + F.zeroifnull("hubs")).alias("via"))


def _group_by_hub_set(
    scratch: Scratch, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build (member, class) and (class, hub) mappings from (member, hub) links.

    Members with the same set of hubs form one class, identified by its smallest member id.
    """
    hubs = F.sort_array(F.collect_list("hub")).alias("hubs")
    members = scratch.table(links.toDF("member", "hub").groupBy("member").agg(hubs))
    classes = scratch.table(members.groupBy("hubs").agg(F.min("member").alias("class")))
    member_classes = lookup_join(members, classes, ["hubs"]).select("member", "class")
    return scratch.table(member_classes), classes.select("class", F.explode("hubs"))


def _build_shortlists(
    hub_counts: DataFrame, tiers: DataFrame, length: int
) -> DataFrame:
    """Return the top `length` candidates per `circle`, ranked by how many of its hubs follow them.

    Candidates within a tier always tie, so only those with the lowest ids can qualify. A tier's id
    is its lowest candidate id, so the top candidates always belong to the top tiers.
    """
    tier_candidates = top_per_group(tiers, ["tier"], ["candidate"], length).drop(
        "place"
    )
    top_tiers = top_per_group(
        hub_counts, ["circle"], [F.desc("hubs"), "tier"], length
    ).drop("place")
    candidates = top_tiers.join(tier_candidates, "tier")
    ranked = top_per_group(
        candidates, ["circle"], [F.desc("hubs"), "candidate"], length
    )
    return ranked.select("circle", "place", "candidate")
