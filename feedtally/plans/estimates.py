"""Sketch-based approximate reports with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics import sketches
from feedtally.sources.inputs import Source, open_inputs


def approx_active_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct active accounts per hour and event type."""
    return sketches.estimate_active_authors(open_inputs(spark, source).events())


def approx_hashtag_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert a sketch per hashtag and day, then estimate daily and weekly distinct authors.

    The estimates use only the stored sketches.
    """
    inputs = open_inputs(spark, source)
    return sketches.estimate_weekly_reach(
        sketches.upsert_audience_sketches(inputs.target(), inputs.posts())
    )


def approx_heavy_words(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: words with at least 0.5% of their language's occurrences, within 0.1%."""
    return sketches.find_heavy_hitter_words(open_inputs(spark, source).posts())


def approx_ingest_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily percentiles of the lag between a post's event time and ingestion time."""
    return sketches.compute_ingest_lag(open_inputs(spark, source).table("stored_posts"))


def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the pairwise author overlap among the 100 most used hashtags."""
    return sketches.estimate_audience_overlap(open_inputs(spark, source).posts())
