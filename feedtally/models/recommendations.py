"""Hashtag recommendations from association rules of the form "authors who use #a also use #b".

A rule's confidence is #b's share of all hashtag co-occurrences with #a. An author's score for #b is
the maximum, over all rules, of the confidence times the author's number of posts with #a.
Popularity is the lowest-priority fallback and backfills the lists of authors with few candidates.

Each hashtag's rules are scanned in descending order of confidence, stopping once the next rule
cannot enter the author's top k. No later rule can rank higher, so the result is exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.analytics.trends import build_hashtag_sets
from feedtally.operators.blocklist import remove_blocked
from feedtally.operators.cooccurrence import count_cooccurrences
from feedtally.operators.joins import HotKeySalter, broadcast_if_small, skew_join
from feedtally.operators.ranking import top_per_group
from feedtally.operators.running import with_preceding_sum
from feedtally.sources.scratch import Scratch, materialize
from feedtally.vocabulary import HASHTAG

# Smoothing prior that down-weights the rules of hashtags with few co-occurrences.
PRIOR_PAIRS = 30

# Placeholder antecedent for popularity rules. Every author is treated as having used it once.
_WILDCARD = ""

_AUTHOR_HASHTAG_KEY = ["author", HASHTAG]
_USAGE_COLUMNS = ["author", "used", "count"]


def recommend_hashtags(
    posts: DataFrame, blocklist: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the top `limit` unused hashtags for each author who has used an unblocked hashtag.

    An author gets fewer recommendations only if no unused hashtags remain.
    """
    with Scratch(posts.sparkSession) as scratch:
        hashtag_sets = build_hashtag_sets(posts, "author")
        counts = (
            hashtag_sets.withColumn(HASHTAG, F.explode("hashtags"))
            .groupBy(_AUTHOR_HASHTAG_KEY)
            .count()
        )
        usage = scratch.table(remove_blocked(counts, blocklist, HASHTAG))
        rules = _rank_rules(
            scratch,
            _build_association_rules(scratch, hashtag_sets, blocklist).union(
                _build_popularity_rules(usage)
            ),
        )
        recommendations = _select_top_candidates(scratch, usage, rules, limit)
        return materialize(recommendations.select("author", "place", HASHTAG))


def _build_association_rules(
    scratch: Scratch, hashtag_sets: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Build rules with the antecedent `used`, an unblocked consequent `hashtag` and `strength`."""
    cooccurrences = count_cooccurrences(
        hashtag_sets, "hashtags", "hashtags", F.col("a") != F.col("b"), at_least=1
    )
    pairs = scratch.table(cooccurrences.toDF("used", HASHTAG, "cnt"))
    totals = pairs.groupBy("used").agg(F.sum("cnt").alias("total"))
    confidence = (F.col("cnt") / (F.col("total") + PRIOR_PAIRS)).alias("strength")
    rules = skew_join(pairs, totals, ["used"]).select("used", HASHTAG, confidence)
    return remove_blocked(rules, blocklist, HASHTAG)


def _build_popularity_rules(usage: DataFrame) -> DataFrame:
    """Build fallback rules ordered by author count, with negative strengths so they rank last."""
    strength = (-1 / F.count("*")).alias("strength")
    return usage.groupBy(F.lit(_WILDCARD).alias("used"), HASHTAG).agg(strength)


def _rank_rules(scratch: Scratch, rules: DataFrame) -> DataFrame:
    """Materialize the rules with `ahead`, their zero-based rank by strength per antecedent."""
    sortable = scratch.table(
        rules.withColumns({"weakness": -F.col("strength"), "one": F.lit(1)})
    )
    ranked = with_preceding_sum(
        scratch, sortable, "used", ["weakness", HASHTAG], "one", "ahead"
    )
    return scratch.table(ranked.drop("weakness", "one"))


def _select_top_candidates(
    scratch: Scratch, usage: DataFrame, rules: DataFrame, limit: int
) -> DataFrame:
    """Return each author's top unused hashtags with their `score` and `place`.

    Candidates are shuffled once, by author, and only the resulting top-k lists are materialized.
    """
    wildcard_usage = (
        usage.select("author").distinct().select("author", F.lit(_WILDCARD), F.lit(1))
    )
    active_usage = scratch.table(usage.toDF(*_USAGE_COLUMNS).union(wildcard_usage))
    author_salter, hashtag_salter = (
        HotKeySalter.of(active_usage, [key]) for key in ("author", "used")
    )
    score = (F.col("count") * F.col("strength")).alias("score")
    # Mark already used hashtags with an infinite score, which survives the max aggregation.
    already_used = usage.select(*_AUTHOR_HASHTAG_KEY, F.lit(math.inf).alias("score"))
    results = []
    carryover = already_used
    start_rank = 0
    end_rank = 2 * limit
    while not results or not active_usage.isEmpty():
        rule_batch = rules.where(F.col("ahead").between(start_rank, end_rank - 1))
        candidates = hashtag_salter.join(active_usage, rule_batch, ["used"]).select(
            *_AUTHOR_HASHTAG_KEY, score
        )
        salted = author_salter.deal(candidates.union(carryover), ["author"], by=HASHTAG)
        top_k = scratch.table(_build_top_k_lists(salted, limit))

        next_candidates = hashtag_salter.join(
            active_usage, rules.where(F.col("ahead") == end_rank), ["used"]
        )
        improvable = _filter_improvable_authors(
            next_candidates.select("*", score), top_k, author_salter, limit
        )
        active_usage, start_rank, end_rank = (
            scratch.table(improvable),
            end_rank,
            8 * end_rank,
        )
        active_authors = broadcast_if_small(
            scratch.table(active_usage.select("author").distinct())
        )
        results.append(top_k.join(active_authors, "author", "left_anti"))
        carryover = already_used.union(top_k.drop("place")).join(
            active_authors, "author", "left_semi"
        )
    return reduce(DataFrame.union, results)


def _build_top_k_lists(salted: DataFrame, limit: int) -> DataFrame:
    """Select the top unused hashtags in two stages: per author and salt, then per author."""
    order = [F.desc("score"), HASHTAG]
    scores = salted.groupBy(*_AUTHOR_HASHTAG_KEY, "_lane").agg(
        F.max("score").alias("score")
    )
    unused = scores.where(F.col("score") < math.inf)
    top_per_salt = top_per_group(unused, ["author", "_lane"], order, limit)
    return top_per_group(
        top_per_salt.select(*_AUTHOR_HASHTAG_KEY, "score"), ["author"], order, limit
    )


def _filter_improvable_authors(
    next_candidates: DataFrame, top_k: DataFrame, salter: HotKeySalter, limit: int
) -> DataFrame:
    """Keep usage rows where the top-k list is not full or the next candidate outranks its last."""
    sort_key = F.struct((-F.col("score")).alias("weakness"), HASHTAG)
    cutoffs = top_k.where(F.col("place") == limit).select(
        "author", sort_key.alias("last")
    )
    joined = salter.join(next_candidates, cutoffs, ["author"], "left")
    return joined.where(F.coalesce(sort_key < F.col("last"), F.lit(limit > 0))).select(
        _USAGE_COLUMNS
    )
