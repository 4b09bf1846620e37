"""Models trained on earlier posts and applied to the rest.

If `train_before` is omitted, the last three days are held out (two for the forecast).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import as_utc
from feedtally.models.forecast import forecast_posts
from feedtally.models.language import predict_languages
from feedtally.models.recommendations import recommend_hashtags
from feedtally.models.related_words import find_blocklist_candidates
from feedtally.models.segments import segment_authors
from feedtally.models.topics import summarize_daily_topics
from feedtally.models.unwanted import score_posts
from feedtally.sources.inputs import Source, open_inputs


def predict_language(
    spark: SparkSession, source: Source, train_before: datetime | None = None
) -> DataFrame:
    """Train on language-tagged posts and predict the language of untagged or held-out posts."""
    inputs = open_inputs(spark, source)
    return predict_languages(
        inputs.posts(), train_before or inputs.calendar().days_back(2)
    )


def unwanted_post_scores(
    spark: SparkSession, source: Source, train_before: datetime | None = None
) -> DataFrame:
    """Score each held-out post by its similarity to earlier posts that match the blocklist."""
    inputs = open_inputs(spark, source)
    train_before = train_before or inputs.calendar().days_back(2)
    return score_posts(inputs.posts(), inputs.blocklist(), train_before)


def activity_forecast(
    spark: SparkSession, source: Source, train_before: datetime | None = None
) -> DataFrame:
    """Forecast two days of hourly posts per language from the prior twelve, alongside actuals."""
    inputs = open_inputs(spark, source)
    train_before = train_before or inputs.calendar().days_back(1)
    return forecast_posts(inputs.table("stored_posts"), train_before)


def author_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts into four segments by their mix of posts, likes, reposts and follows."""
    return segment_authors(open_inputs(spark, source).events())


def hashtag_recommendations(
    spark: SparkSession, source: Source, train_before: datetime | None = None
) -> DataFrame:
    """Recommend ten unblocked hashtags that each author had not used before the cutoff."""
    inputs = open_inputs(spark, source)
    train_before = train_before or inputs.calendar().days_back(2)
    training_posts = inputs.posts().where(F.col("event_ts") < as_utc(train_before))
    return recommend_hashtags(training_posts, inputs.blocklist())


def post_topics(spark: SparkSession, source: Source, topics: int = 8) -> DataFrame:
    """Return each language's topics with their top words and daily share of posts."""
    return summarize_daily_topics(open_inputs(spark, source).posts(), topics)


def related_words(spark: SparkSession, source: Source, span: int = 4) -> DataFrame:
    """Find blocklist candidates: the unlisted words most similar in usage to each blocked word."""
    inputs = open_inputs(spark, source)
    return find_blocklist_candidates(inputs.posts(), inputs.blocklist(), span=span)
