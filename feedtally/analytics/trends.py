"""Content analytics over stored posts: top terms, trending hashtags and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import text
from feedtally.functions.rows import evaluate_once
from feedtally.functions.times import HOUR, floor_time, utc_day
from feedtally.operators.blocklist import remove_blocked
from feedtally.operators.cooccurrence import count_posts_per_term, count_cooccurrences
from feedtally.operators.joins import HotKeySalter
from feedtally.operators.ranking import top_per_group
from feedtally.operators.terms import (
    extract_all_occurrences,
    count_within_posts,
    extract_distinct_hashtags,
    extract_occurrences,
    remove_stopwords,
)
from feedtally.sources.scratch import materialize
from feedtally.vocabulary import DOMAIN, HASHTAG, WORD


def count_words_by_language(posts: DataFrame) -> DataFrame:
    """Count occurrences and posts per language and word, excluding stopwords."""
    per_post_counts_df = count_within_posts(
        posts.select(text.language_or_undetermined(), "text"), WORD
    )
    return (
        remove_stopwords(per_post_counts_df)
        .groupBy("lang", WORD)
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("posts"))
    )


def get_top_terms_by_day(
    posts: DataFrame, blocklist: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the most frequent unblocked words, hashtags and domains per day and language."""
    with_day_df = posts.select(
        utc_day("event_ts").alias("day"), text.language_or_undetermined(), "text"
    )
    group_cols = ["day", "lang", "kind"]
    counts_df = (
        extract_all_occurrences(with_day_df)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("cnt"))
    )
    top_terms_df = top_per_group(
        remove_blocked(counts_df, blocklist), group_cols, [F.desc("cnt"), "term"], limit
    )
    return top_terms_df.select(*group_cols, "place", "term", "cnt")


def find_trending_hashtags(
    posts: DataFrame, blocklist: DataFrame, limit: int = 15
) -> DataFrame:
    """Return each day's unblocked hashtags with the most growth over the previous calendar day."""
    counts_df = (
        extract_occurrences(posts, HASHTAG)
        .groupBy(utc_day("event_ts").alias("day"), HASHTAG)
        .agg(F.count("*").alias("cnt"))
    )
    prev_day_window = (
        Window.partitionBy(HASHTAG).orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    growth_df = (
        remove_blocked(counts_df, blocklist, HASHTAG)
        .withColumn("prev_cnt", F.zeroifnull(F.sum("cnt").over(prev_day_window)))
        .where(F.col("cnt") > F.col("prev_cnt"))
        .withColumn("growth", (F.col("cnt") + 1) / (F.col("prev_cnt") + 1))
    )
    trending_df = top_per_group(
        growth_df, ["day"], [F.desc("growth"), F.desc("cnt"), HASHTAG], limit
    )
    return trending_df.select("day", "place", HASHTAG, "cnt", "prev_cnt", "growth")


def build_hashtag_sets(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the distinct `hashtags` of each post, dropping posts that have none."""
    distinct_hashtags = F.array_distinct(text.hashtags(F.col("text")))
    hashtag_sets_df = posts.select(
        *extra_cols, evaluate_once(distinct_hashtags).alias("hashtags")
    )
    return materialize(hashtag_sets_df.where(F.size("hashtags") > 0))


def count_hashtag_cooccurrences(
    hashtag_sets: DataFrame, min_posts: int = 2
) -> DataFrame:
    """Return `a`, `b` and `posts_both` for hashtags that co-occur in at least `min_posts` posts."""
    return count_cooccurrences(
        hashtag_sets, "hashtags", "hashtags", F.col("a") < F.col("b"), min_posts
    )


def compute_hashtag_lift(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Compute lift per hashtag pair: observed co-occurrences over those expected if independent."""
    hashtag_sets_df = build_hashtag_sets(posts)
    post_counts_df = materialize(
        count_posts_per_term(hashtag_sets_df, "hashtags", HASHTAG).where(
            F.col("posts") >= min_posts
        )
    )
    salter = HotKeySalter.of(post_counts_df, [HASHTAG], size="posts")
    pairs_df = count_hashtag_cooccurrences(hashtag_sets_df, min_posts).toDF(
        "hashtag_a", "hashtag_b", "posts_both"
    )
    for side in "ab":
        pairs_df = salter.join(
            pairs_df,
            post_counts_df.toDF(f"hashtag_{side}", f"posts_{side}"),
            [f"hashtag_{side}"],
        )
    numerator = F.col("posts_both").cast("double") * hashtag_sets_df.count()
    lift = numerator / (F.col("posts_a").cast("double") * F.col("posts_b"))
    return pairs_df.select(
        "hashtag_a", "hashtag_b", "posts_both", "posts_a", "posts_b", lift.alias("lift")
    )


def summarize_hashtag_history(posts: DataFrame) -> DataFrame:
    """Summarize each hashtag's usage, including its first author, peak hour and last-seen time."""
    hourly_df = (
        extract_distinct_hashtags(posts)
        .groupBy(HASHTAG, floor_time("event_ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("posts"),
            F.min(F.struct("event_ts", "author")).alias("first"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return hourly_df.groupBy(HASHTAG).agg(
        F.sum("posts").alias("posts"),
        F.min("first")["event_ts"].alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first")["author"].alias("first_author"),
        F.count("*").alias("active_hours"),
        F.min_by("hour", F.struct(-F.col("posts"), "hour")).alias("peak_hour"),
        F.max("posts").alias("peak_posts"),
    )


def find_distinctive_words(
    posts: DataFrame, limit: int = 10, min_posts: int = 2
) -> DataFrame:
    """For each hashtag, find the words that are frequent in its posts and rare elsewhere."""
    terms_df = materialize(
        posts.select(
            F.array_distinct(text.hashtags(F.col("text"))).alias("hashtags"),
            text.extract_content_words(F.col("text")).alias("words"),
        )
    )
    post_counts_df = materialize(
        count_posts_per_term(terms_df, "words", WORD).where(F.col("posts") >= min_posts)
    )
    pairs_df = count_cooccurrences(
        terms_df, "hashtags", "words", F.col("a") != F.col("b"), min_posts
    )
    pair_count = F.col("posts_both").cast("double")
    scored_df = (
        HotKeySalter.of(post_counts_df, [WORD], size="posts")
        .join(
            pairs_df.toDF(HASHTAG, WORD, "posts_both"),
            post_counts_df.toDF(WORD, "word_posts"),
            [WORD],
        )
        .withColumn("score", pair_count * pair_count / F.col("word_posts"))
    )
    top_words_df = top_per_group(scored_df, [HASHTAG], [F.desc("score"), WORD], limit)
    return top_words_df.select(
        HASHTAG, "place", WORD, "posts_both", "word_posts", "score"
    )


def compute_domain_concentration(posts: DataFrame) -> DataFrame:
    """Return each domain's distinct author count and its top author's share of links."""
    author_counts_df = (
        extract_occurrences(posts, DOMAIN)
        .groupBy(DOMAIN, "author")
        .agg(F.count("*").alias("cnt"))
    )
    return author_counts_df.groupBy(DOMAIN).agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("authors"),
        F.min_by("author", F.struct(-F.col("cnt"), "author")).alias("top_author"),
        (F.max("cnt") / F.sum("cnt")).alias("top_share"),
    )
