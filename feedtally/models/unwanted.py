"""Score posts by their textual similarity to posts that match the blocklist."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import as_utc
from feedtally.functions.text import domains, hashtags, words
from feedtally.models.hashed import sum_weights_by_bucket, make_scorer, hash_features
from feedtally.operators.blocklist import match_blocklist
from feedtally.sources.scratch import materialize
from feedtally.vocabulary import DOMAIN, HASHTAG, TERM_KINDS, WORD

BUCKETS = 2**20

# Smoothing: each word gets this many pseudo-posts, split between the classes at the base rate.
PRIOR_POSTS = 10


def score_posts(
    posts: DataFrame, blocklist: DataFrame, train_before: datetime
) -> DataFrame:
    """Return `event_id`, `flagged` and a 0-1 `score` for text posts at or after `train_before`.

    A post is flagged if it has a blocked hashtag or domain. Naive Bayes is trained to predict that
    label from the other words of earlier posts, so it also detects posts with no blocked terms.
    """
    text_posts = posts.where(F.col("text").isNotNull())
    labelled = materialize(_build_labelled_features(text_posts, blocklist))
    is_training = F.col("event_ts") < as_utc(train_before)
    train_df = labelled.where(is_training)

    label = F.col("flagged").cast("int")
    flagged_counts, clean_counts = sum_weights_by_bucket(
        train_df, [label, 1 - label], BUCKETS
    )
    base_rate = (flagged_counts.sum() + 1) / (
        flagged_counts.sum() + clean_counts.sum() + 2
    )
    log_ratios = np.log(
        (flagged_counts / base_rate + PRIOR_POSTS)
        / (clean_counts / (1 - base_rate) + PRIOR_POSTS)
    )
    num_flagged, num_clean = train_df.agg(
        F.count_if("flagged"), F.count_if(~F.col("flagged"))
    ).first()

    # Words in a post are highly correlated, so damp the summed log-likelihood ratios by length.
    log_ratio_sum = make_scorer(posts.sparkSession, log_ratios[np.newaxis])("features")[
        0
    ]
    log_odds = math.log((num_flagged + 1) / (num_clean + 1)) + log_ratio_sum / F.sqrt(
        F.size("features") + 1
    )
    score = 1 / (1 + F.exp(-log_odds))
    return labelled.where(~is_training).select(
        "event_id", "flagged", score.alias("score")
    )


def _build_labelled_features(posts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each post's label and hashed word features, excluding hashtags and blocked words."""
    terms = materialize(
        posts.select(
            "event_id",
            "event_ts",
            F.array_distinct(words(F.col("text"), skip=("http", "#"))).alias(WORD),
            hashtags(F.col("text")).alias(HASHTAG),
            domains(F.col("text")).alias(DOMAIN),
        )
    )
    terms_by_kind = terms.unpivot("event_id", list(TERM_KINDS), "kind", "terms")
    exploded_terms = terms_by_kind.select(
        "event_id", "kind", F.explode("terms").alias("term")
    )
    matches = (
        match_blocklist(exploded_terms, blocklist)
        .groupBy("event_id")
        .agg(
            F.bool_or(F.col("kind") != WORD).alias("flagged"),
            F.collect_set(F.when(F.col("kind") == WORD, F.col("term"))).alias("listed"),
        )
    )
    allowed_words = F.array_except(WORD, F.coalesce("listed", F.array()))
    return terms.join(matches, "event_id", "left").select(
        "event_id",
        "event_ts",
        F.coalesce("flagged", F.lit(False)).alias("flagged"),
        F.sort_array(hash_features(allowed_words, BUCKETS)).alias("features"),
    )
