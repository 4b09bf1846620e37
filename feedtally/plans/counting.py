"""Batch plans that extract terms from stored posts and aggregate the message log into facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics.trends import count_words_by_language
from feedtally.operators import facts
from feedtally.operators.dimensions import build_time_dimension
from feedtally.operators.events import clean_posts, prefilter_posts
from feedtally.operators.terms import extract_all_occurrences, count_within_posts
from feedtally.sources.inputs import Source, open_inputs
from feedtally.vocabulary import DOMAIN, HASHTAG, WORD


def extract_words(spark: SparkSession, source: Source) -> DataFrame:
    """Count word occurrences in each stored post, including stopwords."""
    return _count_terms_per_post(spark, source, WORD)


def extract_hashtags(spark: SparkSession, source: Source) -> DataFrame:
    """Count hashtag occurrences in each stored post."""
    return _count_terms_per_post(spark, source, HASHTAG)


def extract_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count link domain occurrences in each stored post."""
    return _count_terms_per_post(spark, source, DOMAIN)


def remove_stopwords(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences and posts per language and word, excluding stopwords."""
    return count_words_by_language(open_inputs(spark, source).posts())


def event_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per window, event type, language and content type."""
    return open_inputs(spark, source).event_facts()


def term_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences per window, language, kind and term.

    Covers all three kinds in one pass, without top-N truncation.
    """
    occurrences = extract_all_occurrences(
        clean_posts(open_inputs(spark, source).messages())
    )
    return facts.count_per_window(occurrences, ["lang", "kind", "term"])


def word_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences per window, language and word, before top-N truncation."""
    return _build_term_facts(spark, source, WORD)


def hashtag_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences per window, language and hashtag."""
    return _build_term_facts(spark, source, HASHTAG)


def domain_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences per window, language and link domain."""
    return _build_term_facts(spark, source, DOMAIN)


def top_n_per_window(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 50 most frequent words per window and language."""
    return facts.keep_top_words(word_facts(spark, source))


def sum_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the event facts by event type across all windows."""
    return facts.sum_facts(event_facts(spark, source), "event_type")


def dim_time(spark: SparkSession, source: Source) -> DataFrame:
    """Build the time dimension (date, hour, weekday, part of day) for every window with events."""
    return build_time_dimension(event_facts(spark, source))


def _count_terms_per_post(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    return count_within_posts(
        open_inputs(spark, source).posts().select("event_id", "text"), kind
    )


def _build_term_facts(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    return facts.term_facts(
        prefilter_posts(kind, open_inputs(spark, source).messages()), kind
    )
