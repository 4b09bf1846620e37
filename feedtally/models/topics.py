"""Per-language topic modelling with a mixture of unigrams fitted by expectation-maximisation (EM).

Each short post is assumed to have a single topic, with its remaining words drawn from the
language's background distribution. All languages are fitted together. The model is a distributed
table with one row per language and word, so it scales with the data and is never collected.

Posts are packed once into single-language blocks and cached. Each EM iteration shuffles only the
blocks' per-word counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once
from feedtally.functions.text import extract_content_words, language_or_undetermined
from feedtally.functions.times import utc_day
from feedtally.operators.blocks import (
    as_lists,
    flatten_lists,
    list_lengths,
    cogroup_blocks,
    apply_per_block,
    resident_blocks,
)
from feedtally.operators.joins import lookup_join
from feedtally.operators.ranking import top_per_group
from feedtally.sources.scratch import Scratch, materialize

# Fraction of a post's words drawn from its topic rather than the background distribution.
TOPICAL_SHARE = 0.4

# Additive smoothing: each topic's pseudo-count for every word in its language.
PRIOR_USES = 0.1

# Approximate maximum number of words per block when splitting a language's posts.
WORDS_PER_BLOCK = 4_000_000

PASSES_PER_JOB = 4

_PACKED_BLOCK_SCHEMA = (
    "block LONG, language LONG, vocabulary LONG, keys ARRAY<LONG>, uses ARRAY<INT>, "
    "sizes ARRAY<INT>, ids ARRAY<LONG>, guesses ARRAY<INT>"
)
_COUNTS_SCHEMA = (
    "block LONG, language LONG, key LONG, posts LONG, expected ARRAY<DOUBLE>"
)


def summarize_daily_topics(
    posts: DataFrame, topics: int = 8, passes: int = 8, leading_words: int = 10
) -> DataFrame:
    """Return `posts`, their daily `share` and `leading_words` per `lang`, `topic` and `day`.

    Every post with at least one word is assigned a topic, in every language. Topics may be empty.
    """
    assignments = assign_topics(posts, topics, passes)
    daily_counts = (
        assignments.groupBy("lang", "topic", utc_day("event_ts").alias("day"))
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "share",
            F.col("posts") / F.sum("posts").over(Window.partitionBy("lang", "day")),
        )
    )
    return daily_counts.join(
        _get_top_topic_words(assignments, leading_words), ["lang", "topic"]
    )


def assign_topics(posts: DataFrame, topics: int = 8, passes: int = 8) -> DataFrame:
    """Assign the most likely topic to each post that has words.

    Returns `event_id`, `event_ts`, `lang`, `words` and `topic`.
    """
    words = evaluate_once(extract_content_words(F.col("text"))).alias("words")
    tokenised = posts.select("event_id", "event_ts", language_or_undetermined(), words)
    with Scratch(posts.sparkSession) as scratch:
        with_ids = tokenised.withColumn("post", F.monotonically_increasing_id())
        docs, num_partitions = _assign_blocks(
            scratch, scratch.table(with_ids).where(F.size("words") > 0)
        )
        initial_topic = F.pmod(F.hash("words"), topics).alias("guess")
        language_key = F.xxhash64("lang").alias("language")
        word_keys = _word_keys().alias("keys")
        encoded = docs.select(
            "block", language_key, "vocabulary", "post", word_keys, initial_topic
        )
        with resident_blocks(
            apply_per_block(encoded, num_partitions, _pack_block, _PACKED_BLOCK_SCHEMA),
            num_partitions,
        ) as cogroup_cached:
            # An empty model makes the first iteration use the initial topic assignments.
            model = posts.sparkSession.createDataFrame([], _COUNTS_SCHEMA)
            for iteration in range(1, passes + 1):
                counts = cogroup_cached(
                    model,
                    partial(_compute_expected_counts, topics=topics),
                    _COUNTS_SCHEMA,
                )
                model = _aggregate_block_counts(counts, topics)
                if iteration % PASSES_PER_JOB == 0 and iteration < passes:
                    model = scratch.table(model)
            predict = partial(_predict_block_topics, topics=topics)
            predictions = cogroup_cached(
                model, predict, "block LONG, ids ARRAY<LONG>, topics ARRAY<INT>"
            )
            partitioned = docs.select("block", "post", *tokenised.columns).repartition(
                num_partitions, "block"
            )
            schema = (
                ", ".join(f"{name} {dtype}" for name, dtype in tokenised.dtypes)
                + ", topic INT"
            )
            return materialize(
                cogroup_blocks(
                    partitioned, predictions, num_partitions, _attach_topics, schema
                )
            )


def _word_keys() -> Column:
    return F.transform("words", lambda word: F.xxhash64("lang", word))


def _assign_blocks(scratch: Scratch, docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the posts with `block` and per-language `vocabulary` size, and the partition count."""
    language_stats = scratch.table(
        docs.select("lang", F.explode(_word_keys()).alias("key"))
        .groupBy("lang")
        .agg(F.count("*").alias("size"), F.count_distinct("key").alias("vocabulary"))
    )
    total_words = language_stats.agg(F.zeroifnull(F.sum("size"))).first()[0]
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        2 * total_words // WORDS_PER_BLOCK,
    )
    block_index = F.pmod(F.hash("post"), F.ceil(F.col("size") / WORDS_PER_BLOCK))
    with_stats = lookup_join(docs, language_stats, ["lang"])
    return (
        with_stats.withColumn("block", F.xxhash64("lang", block_index)),
        num_partitions,
    )


def _pack_block(posts: pa.Table) -> pa.Table:
    """Dictionary-encode a block as one row, where `uses` indexes into the distinct word `keys`."""
    posts = posts.sort_by("post")
    encoded = pa.array(flatten_lists(posts["keys"])).dictionary_encode()
    return pa.table(
        {
            **{name: posts[name][:1] for name in ("block", "language", "vocabulary")},
            "keys": as_lists(encoded.dictionary),
            "uses": as_lists(encoded.indices),
            "sizes": as_lists(list_lengths(posts["keys"])),
            "ids": as_lists(posts["post"].to_numpy()),
            "guesses": as_lists(posts["guess"].to_numpy()),
        }
    )


def _compute_expected_counts(block: pa.Table, model: pa.Table, topics: int) -> pa.Table:
    """Compute the `posts` count and `expected` count per topic for each word `key` (E-step).

    A final row with a null key holds totals over all words, including those pruned from the model.
    """
    keys, word_indices, post_lengths = (
        flatten_lists(block[name]) for name in ("keys", "uses", "sizes")
    )
    scores = _score_topics(block, model, topics)
    likelihoods = np.exp(scores - scores.max(axis=0))
    posteriors = likelihoods / likelihoods.sum(axis=0)
    expected = np.stack(
        [
            np.bincount(word_indices, np.repeat(posterior, post_lengths))
            for posterior in posteriors
        ],
        axis=1,
    )
    output_indices = (
        _get_word_indices(block, model.drop_null())
        if len(model)
        else np.arange(len(keys))
    )
    counts = np.append(expected[output_indices], expected.sum(axis=0))
    return pa.table(
        {
            **{
                name: pa.repeat(block[name][0], len(output_indices) + 1)
                for name in ("block", "language")
            },
            "key": pa.concat_arrays(
                [pa.array(keys[output_indices]), pa.nulls(1, pa.int64())]
            ),
            "posts": np.append(
                np.bincount(word_indices)[output_indices], len(post_lengths)
            ),
            "expected": as_lists(counts, np.arange(0, len(counts), topics)),
        }
    )


def _aggregate_block_counts(counts: DataFrame, topics: int) -> DataFrame:
    """Return language-wide counts for each block's words, pruning words found in only one post."""
    word_window = Window.partitionBy("language", "key")
    topic_sums = (
        F.sum(F.col("expected")[topic]).over(word_window) for topic in range(topics)
    )
    post_count = F.sum("posts").over(word_window).alias("posts")
    totals = counts.select(
        "block", "key", post_count, F.array(*topic_sums).alias("expected")
    )
    return totals.where(F.isnull("key") | (F.col("posts") > 1))


def _score_topics(block: pa.Table, model: pa.Table, topics: int) -> np.ndarray:
    """Score each (topic, post) pair in a block by summing the log lifts of the post's words."""
    if not len(model):
        return np.where(
            np.arange(topics)[:, None] == flatten_lists(block["guesses"]), 0.0, -50.0
        )
    word_indices = flatten_lists(block["uses"])
    post_lengths = flatten_lists(block["sizes"])
    topic_totals = flatten_lists(model.filter(pc.is_null(model["key"]))["expected"])
    smoothed_totals = topic_totals + PRIOR_USES * block["vocabulary"][0].as_py()
    words = model.drop_null()
    log_lifts = np.zeros((topics, len(block["keys"][0])))
    log_lifts[:, _get_word_indices(block, words)] = _compute_log_lifts(
        words, smoothed_totals
    ).T
    offsets = np.cumsum(post_lengths) - post_lengths
    return np.stack(
        [
            np.add.reduceat(topic_lifts[word_indices], offsets)
            for topic_lifts in log_lifts
        ]
    )


def _compute_log_lifts(words: pa.Table, topic_totals: np.ndarray) -> np.ndarray:
    """Compute each word's log lift in a topic's posts over the language's background distribution.

    To keep a post from reinforcing its own topic, each word is weighted by the leave-one-out
    factor `1 - 1 / posts`.
    """
    smoothed = (
        flatten_lists(words["expected"]).reshape(-1, len(topic_totals)) + PRIOR_USES
    )
    background_probs = smoothed.sum(axis=1, keepdims=True) / topic_totals.sum()
    weights = 1 - 1 / words["posts"].to_numpy()[:, None]
    return weights * np.log1p(
        TOPICAL_SHARE * (smoothed / topic_totals / background_probs - 1)
    )


def _get_word_indices(block: pa.Table, words: pa.Table) -> np.ndarray:
    return pc.index_in(words["key"], block["keys"][0].values).to_numpy()


def _predict_block_topics(block: pa.Table, model: pa.Table, topics: int) -> pa.Table:
    predictions = _score_topics(block, model, topics).argmax(axis=0).astype(np.int32)
    return block.select(["block", "ids"]).append_column("topics", as_lists(predictions))


def _attach_topics(posts: pa.Table, chosen: pa.Table) -> pa.Table:
    post_indices = np.searchsorted(
        flatten_lists(chosen["ids"]), posts["post"].to_numpy()
    )
    columns = {name: posts[name] for name in ("event_id", "event_ts", "lang", "words")}
    if posts["event_ts"].type.tz:
        # Spark passes timestamps in the session time zone but requires UTC in the result.
        columns["event_ts"] = posts["event_ts"].cast(pa.timestamp("us", "UTC"))
    return pa.table({**columns, "topic": flatten_lists(chosen["topics"])[post_indices]})


def _get_top_topic_words(assignments: DataFrame, limit: int) -> DataFrame:
    """Return the words that are frequent in each topic and rare in the language's other topics."""
    counts = assignments.select("lang", "topic", F.explode("words").alias("word"))
    counts = counts.groupBy("lang", "topic", "word").count()
    word_total = F.sum("count").over(Window.partitionBy("lang", "word"))
    weighted = counts.withColumn(
        "weight", F.col("count") * F.pow(F.col("count") / word_total, 2)
    )
    top_words = top_per_group(
        weighted, ["lang", "topic"], [F.desc("weight"), "word"], limit
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("lang", "topic").agg(
        F.array_join(sorted_words, " ").alias("leading_words")
    )
