"""Count events and terms per event-time window, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.config import DEFAULT_RULES, CountingRules, TimeRange
from feedtally.functions.times import add_seconds, floor_time, time_bucket_index
from feedtally.operators import joins
from feedtally.operators.ranking import top_per_group
from feedtally.operators.terms import extract_occurrences
from feedtally.sources.scratch import Scratch, materialize
from feedtally.vocabulary import WORD

EVENT_DIMENSIONS = ("event_type", "lang", "content_type")

# Target number of posts per task when counting and ranking words.
POSTS_PER_TASK = 50_000


def with_watermark_column(events: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add the watermarked column `clock_ts`, which controls state eviction.

    It equals `event_ts`, except that null and pre-1970 timestamps are clamped to one millisecond
    after the epoch. A new stream's watermark starts at the epoch and would otherwise treat those
    events as late before any other data had arrived.
    """
    clamped_ts = F.greatest("event_ts", F.timestamp_millis(F.lit(1)))
    return events.withColumn("clock_ts", clamped_ts).withWatermark(
        "clock_ts", f"{lateness_seconds} seconds"
    )


def count_per_window(
    rows: DataFrame,
    keys: Sequence[str],
    rules: CountingRules = DEFAULT_RULES,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Count rows per window and key, returning `window_start`, `window_end`, the keys and `cnt`.

    Uses tumbling windows unless `slide_seconds` is set. Streaming input is watermarked if it is
    not already, so state for closed windows is evicted.
    """
    duration = rules.window_seconds
    slide = slide_seconds or rules.window_seconds
    if rows.isStreaming and "clock_ts" not in rows.columns:
        rows = with_watermark_column(rows, rules.lateness_seconds)
    ts_col = "clock_ts" if rows.isStreaming else "event_ts"
    group_cols = [F.window(ts_col, f"{duration} seconds", f"{slide} seconds"), *keys]
    start = F.col("window.start")
    if rows.isStreaming:
        group_cols.append(
            (
                time_bucket_index("event_ts", slide) - time_bucket_index(ts_col, slide)
            ).alias("slides_off_clock")
        )
        start = add_seconds(start, F.col("slides_off_clock") * slide)
    return (
        rows.groupBy(*group_cols)
        .agg(F.count("*").alias("cnt"))
        .select(
            start.alias("window_start"),
            add_seconds(start, duration).alias("window_end"),
            *keys,
            "cnt",
        )
    )


def event_facts(events: DataFrame, rules: CountingRules = DEFAULT_RULES) -> DataFrame:
    """Count events per window, event type, language and content type."""
    return count_per_window(events, EVENT_DIMENSIONS, rules)


def term_facts(
    posts: DataFrame, kind: str, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Count occurrences per window, language and word, hashtag or domain, with no top-N limit."""
    return count_per_window(
        extract_occurrences(posts, kind, rules.stopwords), ["lang", kind], rules
    )


def keep_top_words(
    word_counts: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the most frequent words per window and language. The input counts must be complete."""
    order_by = [F.desc("cnt"), WORD]
    top_words = top_per_group(
        word_counts, ["window_start", "lang"], order_by, rules.words_per_window
    )
    return top_words.drop("place")


def build_top_word_facts(
    posts: DataFrame,
    rules: CountingRules = DEFAULT_RULES,
    window_counts: DataFrame | None = None,
) -> DataFrame:
    """Count the most frequent words per window and language in a materialized table of posts.

    Shuffles posts rather than exploded words, scaling the partition count with the number of
    posts. Each task counts and ranks whole windows; only hot windows are split across tasks.

    If `posts` counts per window are already available, pass them as `window_counts` to avoid an
    extra scan. They affect only the partitioning, never the result.
    """
    regular_counts, hot_counts = _count_words(posts, rules, window_counts)
    top_words = keep_top_words(regular_counts, rules)
    if hot_counts is not None:
        top_words = top_words.union(keep_top_words(hot_counts, rules))
    end = add_seconds("window_start", rules.window_seconds).alias("window_end")
    return top_words.select("window_start", end, "lang", WORD, "cnt")


def compute_word_totals(
    posts: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each word's full `true_cnt` and the `stored_cnt` that `build_top_word_facts` retains.

    Both totals are derived from the same word count.
    """
    regular_counts, hot_counts = _count_words(posts, rules)
    rank_window = Window.partitionBy("window_start", "lang").orderBy(
        F.desc("cnt"), WORD
    )
    is_top_word = F.row_number().over(rank_window) <= rules.words_per_window
    counts = regular_counts.select(
        WORD, "cnt", F.when(is_top_word, F.col("cnt")).otherwise(0).alias("kept")
    )
    if hot_counts is not None:
        # Running row_number over a hot window would shuffle all its words to a single task.
        top_words = keep_top_words(hot_counts, rules).select(WORD, F.lit(0), "cnt")
        counts = counts.union(hot_counts.select(WORD, "cnt", F.lit(0))).union(top_words)
    totals = F.sum("cnt").alias("true_cnt"), F.sum("kept").alias("stored_cnt")
    return counts.groupBy(WORD).agg(*totals)


def _count_words(
    posts: DataFrame, rules: CountingRules, window_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return full word counts for windows that fit in one task, and for hot windows (or None)."""
    group_cols = ["window_start", "lang"]
    start = floor_time("event_ts", rules.window_seconds).alias("window_start")
    texts = posts.where(F.isnotnull("event_ts")).select(start, "lang", "text")
    if window_counts is None:
        total_posts = max_window_posts = texts.count()
    else:
        total_posts, max_window_posts = (
            window_counts.agg(F.sum("posts"), F.max("posts")).fillna(0).first()
        )
    num_partitions = max(
        posts.sparkSession.sparkContext.defaultParallelism,
        1 + total_posts // POSTS_PER_TASK,
    )
    salter = (
        joins.HotKeySalter.of(texts, group_cols)
        if max_window_posts > joins.ROWS_PER_LANE
        else joins.HotKeySalter()
    )

    def count_occurrences(partitioned: DataFrame) -> DataFrame:
        words = extract_occurrences(partitioned, WORD, rules.stopwords)
        return words.groupBy(*group_cols, WORD).agg(F.count("*").alias("cnt"))

    regular_posts, hot_posts = salter.separate(texts, group_cols)
    hot_counts = (
        None
        if hot_posts is None
        else count_occurrences(hot_posts.repartition(num_partitions))
    )
    return (
        count_occurrences(regular_posts.repartition(num_partitions, *group_cols)),
        hot_counts,
    )


def build_closed_word_facts(
    posts: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute in batch the word facts a stream would have written after exactly these posts.

    The latest windows are excluded because they are still open and could receive more words.
    """
    with Scratch(posts.sparkSession) as scratch:
        texts = scratch.table(posts.select("event_ts", "lang", "text"))
        top_words = materialize(build_top_word_facts(texts, rules))
    latest_ts = top_words.agg(F.max("window_start")).scalar()
    if rules.lateness_seconds % rules.window_seconds:
        # Here a window closes partway through another, so the latest word's exact time matters.
        latest_words = extract_occurrences(
            posts.where(F.col("event_ts") >= latest_ts), WORD, rules.stopwords
        )
        latest_ts = latest_words.agg(F.max("event_ts")).scalar()
    return top_words.where(
        add_seconds("window_end", rules.lateness_seconds) <= latest_ts
    )


def filter_by_period(
    rows: DataFrame, period: TimeRange, time: str = "window_start"
) -> DataFrame:
    """Filter rows to the period, with partition pruning for tables partitioned by `day`."""
    rows = rows.where(F.col(time).between(period.start, period.end))
    if "day" in rows.columns:
        rows = rows.where(F.col("day").between(period.start.date(), period.end.date()))
    return rows


def sum_facts(facts: DataFrame, *by: str) -> DataFrame:
    """Sum `cnt` across windows, grouped by the `by` columns."""
    return facts.groupBy(*by).agg(F.sum("cnt").alias("cnt"))
