"""Count term co-occurrences within posts.

Pairs are generated from each post's own arrays rather than by joining on term or author. This
avoids skew: a term found in a third of all posts costs no more per post than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.joins import skew_join

# Posts that would generate more pairs than this are pruned and split across tasks.
COMBINATIONS_PER_ROW = 10_000


def count_posts_per_term(posts: DataFrame, terms_col: str, name: str) -> DataFrame:
    """Return each term, as `name`, with the number of `posts` that contain it in `terms_col`."""
    exploded = posts.select(F.explode(terms_col).alias(name))
    return exploded.groupBy(name).agg(F.count("*").alias("posts"))


def count_cooccurrences(
    posts: DataFrame, left_col: str, right_col: str, pair_filter: Column, at_least: int
) -> DataFrame:
    """Return `a`, `b` and `posts_both` for term pairs that co-occur in `at_least` or more posts.

    `posts` must be materialized, with arrays of distinct terms in `left_col` and `right_col`.
    `pair_filter` is applied to every pair of `a` from the left array and `b` from the right.
    """
    term_arrays = posts.select(
        F.col(left_col).alias("lefts"), F.col(right_col).alias("rights")
    )
    is_oversized = _pair_count() > COMBINATIONS_PER_ROW
    baskets = term_arrays.where(~is_oversized).withColumn("copies", F.lit(1))
    if not term_arrays.where(is_oversized).isEmpty():
        baskets = baskets.union(
            _prune_and_split_posts(
                term_arrays.where(is_oversized), term_arrays, at_least
            )
        )
    return (
        baskets.withColumn("a", F.explode("lefts"))
        .withColumn("b", F.explode("rights"))
        .where(pair_filter)
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("posts_both"))
        .where(F.col("posts_both") >= at_least)
    )


def _pair_count() -> Column:
    return F.size("lefts").cast("bigint") * F.size("rights")


def _prune_and_split_posts(
    oversized_posts: DataFrame, all_posts: DataFrame, at_least: int
) -> DataFrame:
    """Prune and split oversized posts without losing any qualifying pair.

    Identical posts are deduplicated with a count, terms below the minimum support are dropped, and
    the remaining left-hand terms are hash-bucketed across tasks.
    """
    deduplicated = oversized_posts.groupBy("lefts", "rights").agg(
        F.count("*").alias("copies")
    )
    deduplicated = deduplicated.withColumn(
        "post", F.sha2(F.to_json(F.struct("lefts", "rights")), 256)
    )

    def get_frequent_terms(terms_col: str) -> DataFrame:
        terms = deduplicated.select(
            "post", "copies", F.explode(terms_col).alias("term")
        )
        frequent_terms = count_posts_per_term(all_posts, terms_col, "term").where(
            F.col("posts") >= at_least
        )
        return skew_join(terms, frequent_terms, ["term"], "left_semi")

    right_terms = (
        get_frequent_terms("rights")
        .groupBy("post")
        .agg(F.collect_list("term").alias("rights"))
    )
    num_partitions = int(
        oversized_posts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_terms = (
        get_frequent_terms("lefts")
        .groupBy("post", "copies", F.pmod(F.hash("term"), num_partitions).alias("lane"))
        .agg(F.collect_list("term").alias("lefts"))
    )
    return (
        left_terms.join(right_terms, "post")
        .repartition(num_partitions)
        .select("lefts", "rights", "copies")
    )
