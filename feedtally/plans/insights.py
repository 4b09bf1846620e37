"""Reports on activity, trends, authors and records that supplement the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.analytics import activity, authors, records, trends
from feedtally.sources.inputs import Source, open_inputs
from feedtally.sources.replay import split_by_day
from feedtally.sources.tables import TableSpec


def star_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count events by weekday, part of day and the labels of all three dimensions."""
    inputs = open_inputs(spark, source)
    return activity.count_events_by_time_and_labels(
        inputs.event_facts(), inputs.dimensions()
    )


def activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up event facts by minute, hour and day, then store the result and read it back."""
    inputs = open_inputs(spark, source)
    rollup_df = activity.roll_up_event_facts(inputs.event_facts())
    spec = TableSpec.like(
        "activity_rollup", rollup_df, activity.ROLLUP_KEY, day_of="period_start"
    )
    return inputs.target().store(spec, rollup_df).drop("day")


def activity_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each minute's activity with its trailing hour and flag spikes."""
    return activity.detect_spikes(open_inputs(spark, source).event_facts())


def language_content_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of post and distinct author counts by day, language and content type."""
    return activity.build_post_cube(open_inputs(spark, source).table("stored_posts"))


def daily_top_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 15 unblocked words, hashtags and domains per day and language."""
    inputs = open_inputs(spark, source)
    return trends.get_top_terms_by_day(inputs.posts(), inputs.blocklist())


def trending_hashtags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's top 15 unblocked hashtags by day-over-day growth."""
    inputs = open_inputs(spark, source)
    return trends.find_trending_hashtags(inputs.posts(), inputs.blocklist())


def hashtag_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lift for hashtag pairs that co-occur in at least two posts."""
    return trends.compute_hashtag_lift(open_inputs(spark, source).posts())


def hashtag_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hashtag's first author, peak time and last-seen time."""
    return trends.summarize_hashtag_history(open_inputs(spark, source).posts())


def hashtag_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most distinctive words in each hashtag's posts."""
    return trends.find_distinctive_words(open_inputs(spark, source).posts())


def domain_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether each domain is shared widely or mostly by a single account."""
    return trends.compute_domain_concentration(open_inputs(spark, source).posts())


def author_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Build one activity profile per account."""
    return authors.build_author_profiles(open_inputs(spark, source).events())


def author_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily posting retention for author cohorts grouped by first-seen day."""
    return authors.compute_cohort_retention(
        open_inputs(spark, source).table("stored_posts")
    )


def burst_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Detect likely automated accounts: those with five or more actions within one minute."""
    return authors.detect_bursts(open_inputs(spark, source).events())


def coordinated_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect campaigns in which three or more accounts post the same text within minutes."""
    return authors.detect_campaigns(open_inputs(spark, source).table("stored_posts"))


def post_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Count the likers, reposters and replies for each post in the feed."""
    return records.compute_post_engagement(open_inputs(spark, source).frames())


def current_records(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the feed's changes into a table in daily batches and return the active records."""
    inputs = open_inputs(spark, source)
    warehouse = inputs.target()
    for changes in split_by_day(
        records.extract_record_changes(inputs.frames()), "received_at"
    ):
        records.merge_changes(warehouse, changes)
    return records.read_active_records(warehouse)
