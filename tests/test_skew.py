"""Skew handling for hot keys and very long posts returns the same rows as the default code paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedtally.analytics import activity, authors, trends
from feedtally.operators import cooccurrence, joins, timeline
from feedtally.operators.joins import (
    HotKeySalter,
    broadcast_if_small,
    repeated_join,
    skew_join,
)
from tests.support import (
    at,
    collect_multiset,
    make_df,
    get_physical_plan,
    rows,
    stored_posts,
)


@pytest.fixture
def busy(spark):
    """Return a skewed DataFrame: a third of the rows share one key and a third have null keys."""
    keys = [["hot", None, f"cold{i}"][i % 3] for i in range(300)]
    return make_df(spark, "key STRING, number INT", zip(keys, range(300), strict=True))


@pytest.fixture
def other(spark):
    records = [("hot", 1), ("hot", 2), ("cold2", 3), ("unused", 4), (None, 5)]
    return make_df(spark, "key STRING, value INT", records)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(busy, other, how, low_limits):
    assert collect_multiset(skew_join(busy, other, ["key"], how)) == collect_multiset(
        busy.join(other, ["key"], how)
    )


def test_hot_key_is_spread_across_salt_buckets(busy, low_limits):
    bucket_counts = collect_multiset(
        HotKeySalter.of(busy, ["key"]).partition(busy, ["key"]), "key", "_lane"
    )
    assert max(bucket_counts.values()) < 30


def test_skew_join_skips_salting_without_hot_keys(busy, other):
    assert "_lane" not in get_physical_plan(skew_join(busy, other, ["key"]))


def test_repeated_join_matches_plain_join(busy, other, low_limits):
    with repeated_join(busy, ["key"]) as join:
        assert (
            collect_multiset(join(other))
            == collect_multiset(join(other))
            == collect_multiset(busy.join(other, "key"))
        )


def test_broadcast_hint_respects_row_threshold(busy, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 300)
    assert broadcast_if_small(busy) is not busy
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 299)
    assert broadcast_if_small(busy) is busy


def test_table_over_byte_threshold_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.is_small(make_df(spark, "term STRING", [("x" * 400,), (None,)]))
    assert not joins.is_small(make_df(spark, "term STRING", [("語" * 400,)]))


def test_hashtag_lift_counts_all_pairs_in_long_posts(spark, monkeypatch, low_limits):
    monkeypatch.setattr(cooccurrence, "COMBINATIONS_PER_ROW", 20)
    rng = random.Random(2)
    tags = [f"t{i}" for i in range(40)]
    tag_sets = [
        {"hot", *rng.sample(tags, rng.choice([0, 1, 2, 12]))} for _ in range(40)
    ]
    tag_sets += [set(tags[:9])] * 3 + [{"t1", "t2", *(f"rare{i}" for i in range(30))}]
    posts_df = stored_posts(
        spark, [(0, "a", "en", "#" + " #".join(tag_set)) for tag_set in tag_sets]
    )

    tag_counts = Counter(tag for tag_set in tag_sets for tag in tag_set)
    pair_counts = Counter(
        pair for tag_set in tag_sets for pair in combinations(sorted(tag_set), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            tag_counts[a],
            tag_counts[b],
            count * len(tag_sets) / (tag_counts[a] * tag_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert sorted(rows(trends.compute_hashtag_lift(posts_df))) == sorted(expected)


def test_hot_text_is_sessionized_into_campaigns(spark, low_limits):
    text = "the same campaign text again"
    post_times = [*range(0, 3000, 10), 3590, 4190.5, 4191, 4192]
    posts_df = stored_posts(
        spark,
        [(seconds, f"a{i % 7}", "en", text) for i, seconds in enumerate(post_times)],
    )
    assert sorted(rows(authors.detect_campaigns(posts_df))) == [
        (text, at(0), at(3590), 301, 7),
        (text, at(4190.5), at(4192), 3, 3),
    ]


def test_duplicate_posts_are_spread_across_salt_buckets(spark, low_limits, monkeypatch):
    original_join = HotKeySalter.join
    bucket_counts = Counter()

    def spy_on_join(salter, skewed_df, other_df, join_keys):
        bucket_counts.update(
            collect_multiset(salter.partition(skewed_df, join_keys), "_lane")
        )
        return original_join(salter, skewed_df, other_df, join_keys)

    monkeypatch.setattr(HotKeySalter, "join", spy_on_join)
    text = "the same campaign text again"
    posts_df = stored_posts(
        spark, [(0, author, "en", text) for author in "a" * 200 + "bc"]
    )
    assert rows(authors.detect_campaigns(posts_df)) == [(text, at(0), at(0), 202, 3)]
    assert max(bucket_counts.values()) < 60


def test_bursts_match_brute_force_sliding_window_counts(spark):
    rng = random.Random(3)
    actions = [
        (rng.choice("aaabc"), rng.choice(["like", "post"]), rng.randrange(1200) / 2)
        for _ in range(400)
    ]
    events_df = make_df(
        spark,
        "author STRING, event_type STRING, event_ts TIMESTAMP",
        [(author, event_type, at(seconds)) for author, event_type, seconds in actions],
    )
    expected = []
    for author in "abc":
        times = sorted(
            seconds
            for event_author, _, seconds in set(actions)
            if event_author == author
        )
        window_counts = [
            sum(start <= time < start + 60 for time in times) for start in times
        ]
        expected.append(
            (
                author,
                len(times),
                max(window_counts),
                at(times[window_counts.index(max(window_counts))]),
            )
        )
    assert sorted(rows(authors.detect_bursts(events_df))) == expected


def test_spike_baselines_span_block_boundaries(spark):
    rng = random.Random(4)
    counts = {minute: rng.randrange(1, 40) for minute in rng.sample(range(400), 250)}
    facts_df = make_df(
        spark,
        "window_start TIMESTAMP, event_type STRING, cnt BIGINT",
        [(at(60 * minute), "like", count) for minute, count in counts.items()],
    )
    expected = [
        (at(60 * minute), sum(counts.get(minute - lag, 0) for lag in (1, 2, 3)) / 3)
        for minute in sorted(counts)
    ]
    spikes_df = activity.detect_spikes(facts_df, trailing_minutes=3)
    assert sorted(rows(spikes_df, "minute_start", "baseline")) == expected


def test_running_max_spans_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(timeline, "SLOTS_PER_BLOCK", 7)
    rng = random.Random(5)
    values = {
        slot: rng.randrange(slot, slot + 60) for slot in rng.sample(range(-99, 99), 50)
    }
    slots_df = make_df(spark, "slot BIGINT, value BIGINT", values.items())
    result_df = timeline.with_preceding_slot_max(
        slots_df, "slot", "value", "seen"
    ).orderBy(F.col("slot"))
    assert rows(result_df, "seen") == [
        (
            max(
                (value for other_slot, value in values.items() if other_slot < slot),
                default=None,
            ),
        )
        for slot in sorted(values)
    ]
