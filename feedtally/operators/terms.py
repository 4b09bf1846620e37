"""Explode posts into one row per term. Each operator replaces `text` and keeps the other columns.

All operators accept batch or streaming DataFrames, and none requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import text
from feedtally.functions.rows import evaluate_once
from feedtally.vocabulary import DOMAIN, HASHTAG, STOPWORDS, WORD

# Tokens are filtered to words after the explode, where the predicate benefits from codegen.
_TERM_EXTRACTORS = {WORD: text.tokens, HASHTAG: text.hashtags, DOMAIN: text.domains}


def extract_occurrences(
    posts: DataFrame, kind: str, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Return one row per countable occurrence of a `kind` of term, in a column of that name."""
    occurrences = _explode_terms(posts, _TERM_EXTRACTORS[kind](F.col("text")), kind)
    return (
        occurrences.where(_is_countable(WORD, stopwords))
        if kind == WORD
        else occurrences
    )


def extract_all_occurrences(
    posts: DataFrame, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Extract word, hashtag and domain occurrences in one pass, as `kind` and `term` columns."""
    term_arrays = [extract(F.col("text")) for extract in _TERM_EXTRACTORS.values()]
    terms_by_kind = F.map_from_arrays(
        F.lit(list(_TERM_EXTRACTORS)), F.array(*term_arrays)
    )
    occurrences = (
        posts.select("*", F.explode(terms_by_kind).alias("kind", "terms"))
        .withColumn("term", F.explode("terms"))
        .drop("text", "terms")
    )
    return occurrences.where((F.col("kind") != WORD) | _is_countable("term", stopwords))


def remove_stopwords(
    words: DataFrame, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Drop the rows whose `word` is a stopword."""
    return words.where(~F.col(WORD).isin(list(stopwords)))


def extract_distinct_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and `hashtag`, deduplicating hashtags within each post."""
    return _explode_terms(
        posts, F.array_distinct(text.hashtags(F.col("text"))), HASHTAG
    )


def count_within_posts(posts: DataFrame, kind: str) -> DataFrame:
    """Return one row per post and term, with the term frequency as `cnt`. Includes stopwords.

    Run-length encoding each post's sorted terms avoids shuffling every token.
    """
    passthrough_cols = [name for name in posts.columns if name != "text"]
    terms = F.col("terms")
    positions = F.transform(terms, lambda _, position: position)
    run_starts = F.filter(
        positions, lambda i: ~terms[i].eqNullSafe(F.get(terms, i - 1))
    )
    run_end = F.coalesce(F.get("starts", F.col("run") + 1), F.size(terms))
    term_counts = (
        posts.withColumn(
            "terms", evaluate_once(F.sort_array(_TERM_EXTRACTORS[kind](F.col("text"))))
        )
        .withColumn("starts", evaluate_once(run_starts))
        .select("*", F.posexplode("starts").alias("run", "start"))
        .select(
            *passthrough_cols,
            terms[F.col("start")].alias(kind),
            (run_end - F.col("start")).cast("bigint").alias("cnt"),
        )
    )
    return term_counts.where(text.is_word(F.col(WORD))) if kind == WORD else term_counts


def _is_countable(token_col: str, stopwords: Sequence[str]) -> Column:
    return text.is_word(F.col(token_col)) & ~F.col(token_col).isin(list(stopwords))


def _explode_terms(posts: DataFrame, terms: Column, output_col: str) -> DataFrame:
    return posts.withColumn(output_col, F.explode(terms)).drop("text")
