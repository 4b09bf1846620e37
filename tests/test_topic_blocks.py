"""Tests that topic fitting does not shuffle the posts on every pass, using synthetic posts."""

from __future__ import annotations

from feedtally.models import topics
from tests.support import collect_multiset, rows, stored_posts, traffic
from tests.test_models import generate_topic_posts


def test_passes_shuffle_vocabulary_instead_of_posts(spark):
    posts_df = stored_posts(spark, generate_topic_posts(3000))
    with traffic(spark) as metrics:
        assignments_df = topics.assign_topics(posts_df, passes=3)
    assert assignments_df.count() == 3000
    assert 0 < metrics["shuffled"] < 3 * 3000


def test_topic_assignments_are_independent_of_block_size(spark, monkeypatch):
    edge_cases = [
        (0, "a", "en", "oven unheard"),
        (0, "a", "en", "lonely"),
        (0, "a", None, "untagged"),
    ]
    posts_df = stored_posts(spark, [*generate_topic_posts(200), *edge_cases])
    expected = collect_multiset(
        topics.assign_topics(posts_df, passes=2), "event_id", "topic"
    )
    monkeypatch.setattr(topics, "WORDS_PER_BLOCK", 300)
    assert (
        collect_multiset(topics.assign_topics(posts_df, passes=2), "event_id", "topic")
        == expected
    )


def test_posts_without_words_produce_no_topics(spark):
    assert (
        rows(
            topics.summarize_daily_topics(
                stored_posts(spark, [(0, "a", "en", "1")]), passes=1
            )
        )
        == []
    )
