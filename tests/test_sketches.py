"""Estimates stay within their documented error bounds, even when the sketches are at capacity."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedtally.analytics import sketches
from feedtally.plans import estimates
from feedtally.plans.definitions import load_definition
from tests.support import DAY, T0, rows, run_sql

HASHTAG_OCCURRENCES_SQL = (
    f"(SELECT * FROM ({load_definition('post_terms')}) WHERE kind = 'hashtag')"
)


def query_exact_values(archive_dir, query):
    """Run a query and return a dict of its last column, keyed by the remaining columns."""
    table = run_sql(archive_dir, query)
    return {
        row[:-1]: row[-1]
        for row in zip(*(column.to_pylist() for column in table.columns))
    }


def approx_count(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def generate_posts_df(spark, num_posts, author_col, text_col, offset_seconds=0):
    """Generate posts across several partitions from column expressions over the row `id`."""
    event_ts = F.timestamp_seconds(F.lit(offset_seconds) + int(T0.timestamp()))
    return spark.range(num_posts, numPartitions=5).select(
        event_ts.alias("event_ts"),
        F.lit("post").alias("event_type"),
        F.lit("en").alias("lang"),
        author_col.cast("string").alias("author"),
        text_col.alias("text"),
    )


def test_active_authors(spark, archive_dir):
    result_df = estimates.approx_active_authors(spark, archive_dir)
    result_df = result_df.withColumn("hour", F.unix_seconds("hour_start") / 3600)
    query_template = f"""SELECT floor(epoch(event_ts) / 3600), event_type, %s
                  FROM ({load_definition("events")}) GROUP BY ALL"""
    actual = rows(result_df, "hour", "event_type", "events", "authors")
    assert {row[:2]: row[2] for row in actual} == query_exact_values(
        archive_dir, query_template.replace("%s", "count(*)")
    )
    exact_author_counts = query_exact_values(
        archive_dir, query_template.replace("%s", "count(DISTINCT author)")
    )
    assert {row[:2]: row[3] for row in actual} == approx_count(exact_author_counts)
    assert min(row[3] for row in actual) == 1


def test_active_authors_ignores_duplicates_at_high_cardinality(spark):
    posts_df = generate_posts_df(spark, 200_000, F.col("id"), F.lit(""))
    (baseline,) = rows(sketches.estimate_active_authors(posts_df), "authors")
    assert baseline == approx_count((200_000,))
    assert rows(
        sketches.estimate_active_authors(posts_df.union(posts_df).repartition(3)),
        "authors",
    ) == [baseline]


def test_hashtag_reach(spark, archive_dir):
    actual = rows(estimates.approx_hashtag_reach(spark, archive_dir))
    for column_index, lookback_days in [(2, 0), (3, 6)]:
        query = f"""
            SELECT used.term, used.day, count(DISTINCT author)
            FROM (SELECT DISTINCT term, day FROM {HASHTAG_OCCURRENCES_SQL}) AS used JOIN {HASHTAG_OCCURRENCES_SQL} AS use
              ON use.term = used.term AND use.day BETWEEN used.day - {lookback_days} AND used.day
            GROUP BY ALL"""
        assert {row[:2]: row[column_index] for row in actual} == approx_count(
            query_exact_values(archive_dir, query)
        )


def test_reach_uses_compact_sketches_at_high_cardinality(spark):
    day = F.col("id") % 9
    author_index = F.floor(F.col("id") / 9)
    posts_df = generate_posts_df(
        spark, 9 * 40_000, author_index + 10_000 * day, F.lit("#tag"), day * DAY
    )
    sketches_df = sketches.build_daily_audience_sketches(posts_df)
    assert max(rows(sketches_df.select(F.length("sketch")))) < (17_000,)
    reach_df = sketches.estimate_weekly_reach(sketches_df).orderBy("day")
    assert [count for (count,) in rows(reach_df, "week_authors")] == approx_count(
        [40_000 + 10_000 * min(days, 6) for days in range(9)]
    )


def assert_heavy_hitters(actual, exact_counts):
    totals = {lang: 0 for lang, _ in exact_counts}
    for (lang, _), count in exact_counts.items():
        totals[lang] += count
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    }
    for lang, word, estimate, total in actual:
        assert total == totals[lang] and exact_counts[lang, word] >= 0.004 * total
        assert abs(estimate - exact_counts[lang, word]) <= 0.001 * total


def test_heavy_hitter_words(spark, archive_dir):
    terms_sql = load_definition("post_terms")
    query = f"SELECT lang, term, count(*) FROM ({terms_sql}) WHERE kind = 'word' GROUP BY ALL"
    assert_heavy_hitters(
        rows(estimates.approx_heavy_words(spark, archive_dir)),
        query_exact_values(archive_dir, query),
    )


def test_heavy_hitter_words_when_vocabulary_exceeds_sketch_capacity(spark):
    frequent_word_id = F.floor(F.sqrt(F.col("id") % 25_000))
    word_id = F.when(F.col("id") % 2 == 0, frequent_word_id).otherwise(F.col("id"))
    text_col = F.concat(
        F.lit("xx"), F.translate(word_id.cast("string"), "0123456789", "abcdefghij")
    )
    posts_df = generate_posts_df(spark, 200_000, F.lit("ann"), text_col)
    exact_counts = {
        row[:2]: row[2] for row in rows(posts_df.groupBy("lang", "text").count())
    }
    actual = rows(sketches.find_heavy_hitter_words(posts_df))
    assert actual
    assert_heavy_hitters(actual, exact_counts)


def test_ingest_lag(spark, archive_dir):
    query = f"""SELECT ingest_ts::DATE, list_sort(list(epoch_us(ingest_ts) - epoch_us(event_ts)))
                FROM ({load_definition("posts")}) WHERE epoch_us(event_ts) > 0 GROUP BY ALL"""
    lags_by_day = query_exact_values(archive_dir, query)
    actual = rows(estimates.approx_ingest_lag(spark, archive_dir))
    assert len(actual) == len(lags_by_day)
    for day, num_posts, *percentiles, max_lag in actual:
        lags = lags_by_day[(day,)]
        assert (num_posts, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == estimate]
            assert (
                min(abs(rank - quantile * num_posts) for rank in ranks)
                <= 0.001 * num_posts + 1
            )


def test_audience_overlap(spark, archive_dir):
    query = f"""SELECT term, list(author) FROM {HASHTAG_OCCURRENCES_SQL}
                GROUP BY term ORDER BY count(*) DESC, term LIMIT 100"""
    audiences = {
        tag: set(authors)
        for (tag,), authors in query_exact_values(archive_dir, query).items()
    }
    expected = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(sorted(audiences), 2)
    }
    actual = rows(estimates.approx_audience_overlap(spark, archive_dir))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=0.005)


def test_audience_overlap_at_high_cardinality(spark):
    step_by_tag = {"all": 1, "also": 1, "half": 2, "third": 3, "few": 1000}
    tag_cols = [
        F.when(F.col("id") % step == 0, f"#{tag}") for tag, step in step_by_tag.items()
    ]
    posts_df = generate_posts_df(
        spark, 300_000, F.col("id"), F.concat_ws(" ", *tag_cols)
    )
    overlap = {
        row[:2]: row[2] for row in rows(sketches.estimate_audience_overlap(posts_df))
    }
    assert len(overlap) == 10 and overlap["all", "also"] == 1
    assert [
        overlap["all", "half"],
        overlap["half", "third"],
        overlap["few", "half"],
    ] == pytest.approx([1 / 2, 1 / 4, 1 / 500], abs=0.015)


def test_lag_beyond_double_precision_is_reported_exactly(spark):
    lag = -(2**57) - 1
    posts_df = spark.range(1).selectExpr(
        f"timestamp_micros({1 - lag}) AS event_ts", "timestamp_micros(1) AS ingest_ts"
    )
    assert rows(sketches.compute_ingest_lag(posts_df).drop("day")) == [
        (1, lag, lag, lag, lag)
    ]
