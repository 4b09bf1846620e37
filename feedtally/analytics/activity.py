"""Activity aggregations by time and dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.text import language_or_undetermined
from feedtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    time_bucket_index,
    utc_day,
)
from feedtally.operators.dimensions import (
    label_content_type,
    label_event_type,
    label_language,
    time_attributes,
)
from feedtally.operators.facts import EVENT_DIMENSIONS, sum_facts
from feedtally.vocabulary import PLAIN_TEXT

GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
ROLLUP_KEY = ("grain", "period_start", *EVENT_DIMENSIONS)


def count_events_by_time_and_labels(
    event_facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count events by weekday, part of day and the labels of all three dimensions."""
    with_time_df = event_facts.withColumns(time_attributes("window_start"))
    labelled_df = (
        sum_facts(with_time_df, "weekday_num", "day_part", *EVENT_DIMENSIONS)
        .transform(label_event_type, dimensions["dim_event_type"], "event_label")
        .transform(label_language, dimensions["dim_language"], "language_label")
        .transform(label_content_type, dimensions["dim_content_type"], "content_label")
    )
    return sum_facts(
        labelled_df,
        "weekday_num",
        "day_part",
        "event_label",
        "language_label",
        "content_label",
    )


def roll_up_event_facts(event_facts: DataFrame) -> DataFrame:
    """Roll up facts to minute, hour and day grains, with each period's peak window count."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in GRAIN_SECONDS.items()
    ]
    return (
        event_facts.select(F.inline(F.array(*periods)), *EVENT_DIMENSIONS, "cnt")
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("cnt").alias("cnt"), F.max("cnt").alias("peak_cnt"))
    )


def detect_spikes(
    event_facts: DataFrame,
    trailing_minutes: int = 60,
    spike_factor: int = 3,
    min_events: int = 10,
) -> DataFrame:
    """Flag spikes by comparing each minute's count per event type with its trailing average.

    The timeline is partitioned into blocks that are processed in parallel. Minutes near the end
    of a block are replicated into the next block, which needs them for its first baselines.
    """
    block_minutes = 24 * trailing_minutes
    current_block = F.floor(F.col("minute") / block_minutes)
    last_block = F.floor((F.col("minute") + trailing_minutes) / block_minutes)
    block_window = Window.partitionBy("event_type", "block").orderBy("minute")
    trailing_sum = F.zeroifnull(
        F.sum("cnt").over(block_window.rangeBetween(-trailing_minutes, -1))
    )
    exceeds_threshold = (
        F.col("cnt") * trailing_minutes > F.col("trailing") * spike_factor
    )
    with_minute_df = event_facts.withColumn(
        "minute", time_bucket_index("window_start", MINUTE)
    )
    return (
        sum_facts(with_minute_df, "event_type", "minute")
        .withColumn("block", F.explode(F.sequence(current_block, last_block)))
        .withColumn("trailing", trailing_sum)
        .where(F.col("block") == current_block)
        .select(
            "event_type",
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
            "cnt",
            (F.col("trailing") / trailing_minutes).alias("baseline"),
            ((F.col("cnt") >= min_events) & exceeds_threshold).alias("is_spike"),
        )
    )


def build_post_cube(posts: DataFrame) -> DataFrame:
    """Count posts and distinct authors by day, language and content type; null means "all".

    Posts are pre-aggregated per author to reduce the input to the cube's eightfold expansion.
    """
    author_counts_df = posts.groupBy(
        utc_day("event_ts").alias("day"),
        language_or_undetermined(),
        F.coalesce("content_type", F.lit(PLAIN_TEXT)).alias("content_type"),
        "author",
    ).agg(F.count("*").alias("posts"))
    return author_counts_df.cube("day", "lang", "content_type").agg(
        F.sum("posts").alias("posts"), F.count_distinct("author").alias("authors")
    )
