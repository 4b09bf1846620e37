"""Author analytics: profiles, cohort retention, bursts and coordinated posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.ids import fingerprint
from feedtally.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    has_valid_timestamp,
    time_bucket_index,
    utc_day,
)
from feedtally.operators.events import select_posts
from feedtally.operators.facts import sum_facts
from feedtally.operators.joins import HotKeySalter
from feedtally.sources.scratch import materialize
from feedtally.vocabulary import EVENT_TYPES, UNDETERMINED


def build_author_profiles(events: DataFrame) -> DataFrame:
    """Return each author's event counts, first and last activity, active days and main language."""
    daily_df = materialize(
        events.groupBy(
            "author", "event_type", "lang", utc_day("event_ts").alias("day")
        ).agg(
            F.count("*").alias("cnt"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    event_type_aggs = [
        F.sum(F.when(F.col("event_type") == name, F.col("cnt")).otherwise(0)).alias(
            f"{name}s"
        )
        for name in EVENT_TYPES
    ]
    totals_df = daily_df.groupBy("author").agg(
        F.sum("cnt").alias("events"),
        *event_type_aggs,
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("day").alias("active_days"),
    )
    lang_counts_df = sum_facts(
        select_posts(daily_df).where(F.col("lang") != UNDETERMINED), "author", "lang"
    )
    main_lang_df = lang_counts_df.groupBy("author").agg(
        F.min_by("lang", F.struct(-F.col("cnt"), "lang")).alias("main_lang")
    )
    return totals_df.join(main_lang_df, "author", "left")


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of authors grouped by the day of their first post."""
    activity_df = posts.where(has_valid_timestamp()).select(
        "author", utc_day("event_ts").alias("day")
    )
    return (
        activity_df.distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("author")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("authors"))
        # Every author in a cohort is active on day 0, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("authors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("share", F.col("authors") / F.col("cohort_size"))
    )


def detect_bursts(
    events: DataFrame, window_seconds: int = MINUTE, min_actions: int = 5
) -> DataFrame:
    """Find authors with at least `min_actions` distinct actions in any sliding window.

    Time is bucketed into slots of `window_seconds`. A window starting at some offset into a slot
    covers that slot's actions from the offset onward and the next slot's actions before the offset.
    Two running sums per author and slot therefore give every window's count. This avoids a
    self-join and limits each sort to two slots of an author's actions.
    """
    action_counts_df = (
        events.where(has_valid_timestamp())
        .groupBy("author", "event_ts")
        .agg(F.count_distinct("event_type").alias("actions"))
    )
    is_current_slot = F.col("slots_back") == 0
    replicated_df = action_counts_df.withColumn(
        "slots_back", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "slot": time_bucket_index("event_ts", window_seconds) - F.col("slots_back"),
            "offset": F.pmod(
                F.unix_micros("event_ts"), window_seconds * MICROS_PER_SECOND
            ),
            "own": F.when(is_current_slot, F.col("actions")).otherwise(0),
            "next": F.when(is_current_slot, 0).otherwise(F.col("actions")),
        }
    )
    slot_window = Window.partitionBy("author", "slot").orderBy("offset", "slots_back")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    running_delta = F.zeroifnull(
        F.sum(F.col("next") - F.col("own")).over(preceding_window)
    )
    return (
        replicated_df.withColumn(
            "load", F.sum("own").over(full_slot_window) + running_delta
        )
        .where(is_current_slot)
        .groupBy("author")
        .agg(
            F.sum("actions").alias("actions"),
            F.max("load").alias("peak_actions"),
            F.min_by("event_ts", F.struct(-F.col("load"), "event_ts")).alias(
                "peak_start"
            ),
        )
        .where(F.col("peak_actions") >= min_actions)
    )


def detect_campaigns(
    posts: DataFrame,
    gap_seconds: int = 10 * MINUTE,
    min_authors: int = 3,
    min_length: int = 20,
) -> DataFrame:
    """Find runs of identical text posted by several authors with no gap over `gap_seconds`.

    Posts are aggregated by fingerprint and `gap_seconds` time slot before sessionizing, so even a
    very frequent text leaves only one row per slot to sort. Only runs with at least `min_authors`
    posts are joined back to the posts.
    """
    join_keys = ["fingerprint", "slot"]
    fingerprinted_df = posts.where(F.length("text") >= min_length).select(
        F.unhex(fingerprint(posts, ["text"])).alias("fingerprint"),
        time_bucket_index("event_ts", gap_seconds).alias("slot"),
        "event_ts",
        "author",
        "text",
        # The salt is derived from row content, and copies of a replayed post differ only by id.
        "event_id",
    )
    fingerprint_window = Window.partitionBy("fingerprint").orderBy("slot")
    is_same_run = F.col("first_ts") <= add_seconds(
        F.lag("last_ts").over(fingerprint_window), gap_seconds
    )
    candidates_df = materialize(
        fingerprinted_df.groupBy(join_keys)
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("posts"),
        )
        .withColumn("opened_at", F.when(is_same_run, None).otherwise(F.col("first_ts")))
        .withColumn("run_start", F.max("opened_at").over(fingerprint_window))
        .withColumn(
            "in_run",
            F.sum("posts").over(Window.partitionBy("fingerprint", "run_start")),
        )
        .where(F.col("in_run") >= min_authors)
        .select(*join_keys, "run_start", "posts")
    )
    return (
        HotKeySalter.of(candidates_df, join_keys, size="posts")
        .join(fingerprinted_df, candidates_df.drop("posts"), join_keys)
        .groupBy("text", "run_start")
        .agg(
            F.max("event_ts").alias("run_end"),
            F.count("*").alias("posts"),
            F.count_distinct("author").alias("authors"),
        )
        .where(F.col("authors") >= min_authors)
    )
