"""Language identification from post text."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.config import as_utc
from feedtally.functions.rows import evaluate_once
from feedtally.functions.text import words
from feedtally.models.hashed import argmax, make_scorer, hash_features
from feedtally.operators.terms import extract_occurrences
from feedtally.vocabulary import WORD

# With at most 26 * 26 two-letter labels, the model cannot exceed 90 MB and is usually about 3 MB.
BUCKETS = 2**15
SMOOTHING = 0.05


def predict_languages(posts: DataFrame, train_before: datetime) -> DataFrame:
    """Return `event_id`, `lang` and `predicted` for each non-training post that contains words.

    Trains multinomial naive Bayes on posts before `train_before` that have a two-letter language
    code. Features are words and character bigrams; the bigrams handle out-of-vocabulary words.
    """
    is_training = F.col("lang").rlike(r"\A[a-z]{2}\z") & (
        F.col("event_ts") < as_utc(train_before)
    )
    labels, log_likelihoods = _train_naive_bayes(posts.where(is_training))
    inference_posts = (
        posts.where(~is_training.eqNullSafe(True))
        .select("event_id", "lang", evaluate_once(words(F.col("text"))).alias("words"))
        .where(F.size("words") > 0)
    )
    if not labels:
        return inference_posts.select(
            "event_id", "lang", F.lit(None).cast("string").alias("predicted")
        )
    scored = inference_posts.withColumn(
        "scores", make_scorer(posts.sparkSession, log_likelihoods)(_hashed_features())
    )
    return scored.select(
        "event_id", "lang", F.lit(labels)[argmax("scores")].alias("predicted")
    )


def _hashed_features() -> Column:
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    char_bigrams = F.regexp_extract_all(padded_text, F.lit("(?=(..))."), 1)
    return hash_features(F.concat("words", char_bigrams), BUCKETS)


def _train_naive_bayes(training_posts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the labels and a label-by-bucket matrix of log-likelihoods.

    Word counts are aggregated first, so bigrams are extracted only once per language and word.
    """
    word_counts = (
        extract_occurrences(training_posts, WORD, stopwords=())
        .groupBy("lang", WORD)
        .count()
    )
    bucket_counts = (
        word_counts.withColumn("words", F.array(WORD))
        .withColumn("bucket", F.explode(_hashed_features()))
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    labels, label_indices = np.unique(
        bucket_counts["lang"].to_numpy().astype(str), return_inverse=True
    )
    counts = np.full((len(labels), BUCKETS), SMOOTHING)
    counts[label_indices, bucket_counts["bucket"].to_numpy()] += bucket_counts[
        "count"
    ].to_numpy()
    return labels.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True))
