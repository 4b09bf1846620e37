"""Approximate analytics using Spark's built-in mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.text import language_or_undetermined
from feedtally.functions.times import HOUR, floor_time, has_valid_timestamp, utc_day
from feedtally.operators.ranking import rank_totals
from feedtally.operators.terms import extract_occurrences
from feedtally.sources.scratch import materialize
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.vocabulary import HASHTAG, WORD

# Distinct-count sketches have 2**14 entries, for a standard error of about 0.8%.
LOG2_SKETCH_SIZE = 14

# Groups that span every task are pre-merged in this many salt buckets before the final merge.
MERGE_SALT_BUCKETS = 256

DAILY_AUDIENCES = TableSpec(
    "hashtag_audiences",
    {"hashtag": "string", "day_start": "timestamp", "sketch": "binary"},
    key=("hashtag", "day_start"),
    day_of="day_start",
)


def estimate_active_authors(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct authors per hour and event type.

    A theta sketch's estimate depends only on the set of authors, not on order or duplicates.
    """
    return (
        events.withColumns(
            {"hour_start": floor_time("event_ts", HOUR), "lane": _merge_salt()}
        )
        .groupBy("hour_start", "event_type", "lane")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg(_author_hash(), LOG2_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("hour_start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", LOG2_SKETCH_SIZE)
            ).alias("authors"),
        )
    )


def build_daily_audience_sketches(posts: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of authors (at most 16 KB) per hashtag and day."""
    return (
        extract_occurrences(posts, HASHTAG)
        .groupBy(HASHTAG, floor_time("event_ts", 24 * HOUR).alias("day_start"))
        .agg(F.hll_sketch_agg(_author_hash(), LOG2_SKETCH_SIZE).alias("sketch"))
    )


def upsert_audience_sketches(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Merge the posts' authors into the stored daily sketches and return the full table.

    Sketches are merged rather than overwritten, so reprocessing a post is idempotent and a
    late-arriving post cannot erase a day whose other posts have expired.
    """
    table = warehouse.table(DAILY_AUDIENCES)
    join_keys = list(DAILY_AUDIENCES.key)
    audiences_df = build_daily_audience_sketches(posts)
    if table.partitions():
        existing_df = table.read().select(*join_keys, F.col("sketch").alias("known"))
        merged_sketch = F.coalesce(F.hll_union("sketch", "known"), "sketch")
        table.write(
            audiences_df.join(existing_df, join_keys, "left").withColumn(
                "sketch", merged_sketch
            )
        )
    else:
        table.replace(audiences_df)
    return table.read()


def estimate_weekly_reach(audiences: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct authors per hashtag from the daily sketches."""
    week_window = (
        Window.partitionBy(HASHTAG).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return audiences.withColumn("day", utc_day("day_start")).select(
        HASHTAG,
        "day",
        F.hll_sketch_estimate("sketch").alias("day_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_authors"
        ),
    )


def find_heavy_hitter_words(
    posts: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the words that make up at least `min_share` of their language's word occurrences.

    All such words are reported, and none below `min_share - error`. A frequent-items sketch of
    `7 / error` words overestimates each count by at most `error / 2` of the language's total.
    """
    threshold = min_share - error / 2
    max_items_tracked = F.lit(math.ceil(7 / error))
    k = F.lit(math.ceil(1 / (min_share - error)))
    words_df = extract_occurrences(
        posts.select(language_or_undetermined(), "text"), WORD
    )
    sketches_df = (
        words_df.withColumn("lane", _merge_salt())
        .groupBy("lang", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(WORD), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lang_total"),
        )
        .groupBy("lang")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("lang_total").alias("lang_total"),
        )
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    estimates_df = sketches_df.select(
        "lang", F.inline(top_words).alias(WORD, "est_cnt"), "lang_total"
    )
    return estimates_df.where(F.col("est_cnt") >= F.col("lang_total") * threshold)


def compute_ingest_lag(posts: DataFrame) -> DataFrame:
    """Compute percentiles of event-to-ingestion lag, in microseconds, per ingestion day.

    Each percentile is a lag observed that day, with a normalized rank error of about 0.01%.
    The KLL sketch stores integers, so large lags lose no precision.
    """
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    percentiles = (50, 95, 99)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(lag_us, 32_768), ranks
    )
    return (
        posts.where(has_valid_timestamp())
        .groupBy(utc_day("ingest_ts").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            *(
                estimates[index].alias(f"p{percentile}_us")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(lag_us).alias("max_us"),
        )
    )


def estimate_audience_overlap(posts: DataFrame, top_n: int = 100) -> DataFrame:
    """Estimate the Jaccard similarity of the author sets for each pair of the `top_n` hashtags.

    Each hashtag's authors are aggregated into one theta sketch of at most 128 KB. Only these
    sketches are joined, so the cost of the pairwise join does not grow with the input.
    """
    occurrences_df = materialize(
        extract_occurrences(posts, HASHTAG).select(
            HASHTAG, _author_hash().alias("author")
        )
    )
    totals_df = occurrences_df.groupBy(HASHTAG).agg(F.count("*").alias("cnt"))
    top_hashtags_df = F.broadcast(rank_totals(totals_df, HASHTAG, top_n))
    audiences_df = materialize(
        occurrences_df.join(top_hashtags_df, HASHTAG)
        .withColumn("lane", _merge_salt())
        .groupBy("place", HASHTAG, "lane")
        .agg(F.theta_sketch_agg("author", LOG2_SKETCH_SIZE).alias("sketch"))
        .groupBy("place", HASHTAG)
        .agg(F.theta_union_agg("sketch", LOG2_SKETCH_SIZE).alias("sketch"))
    )
    # Size the union to hold both sketches so it samples at the same rate as their intersection.
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "other_sketch", LOG2_SKETCH_SIZE + 1)
    )
    return (
        audiences_df.where(F.col("place") > 1)
        .withColumn("other_place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
        .join(audiences_df.toDF("other_place", "other", "other_sketch"), "other_place")
        .select(
            F.least(HASHTAG, "other").alias("hashtag_a"),
            F.greatest(HASHTAG, "other").alias("hashtag_b"),
            (intersection_size / union_size).alias("overlap"),
        )
    )


def _author_hash() -> Column:
    """Hash the author to an integer, because the sketches ignore empty strings."""
    return F.xxhash64("author")


def _merge_salt() -> Column:
    return F.spark_partition_id() % MERGE_SALT_BUCKETS
