"""Tests for counting and ranking each window's words in a single task, using synthetic posts."""

from __future__ import annotations

import pytest

from feedtally import CountingRules
from feedtally.operators import facts
from tests.support import collect_multiset, get_physical_plan, rows, stored_posts

WORDS = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
RULES = CountingRules(words_per_window=15)


@pytest.fixture
def posts(spark):
    return stored_posts(
        spark, [(30 * i, "a", None, " ".join(WORDS)) for i in range(500)]
    )


def test_partition_count_scales_with_post_count(posts, monkeypatch):
    monkeypatch.setattr(facts, "POSTS_PER_TASK", 10)
    assert facts.build_top_word_facts(posts).rdd.getNumPartitions() >= 50


def test_skewed_windows_match_reference_ranking(spark, low_limits):
    texts = [" ".join(WORDS[i % 7 :]) for i in range(40)]
    hot_window_posts = [
        (-1, "a", lang, text) for text in texts for lang in ("en", None)
    ]
    sparse_posts = [(11 * i, "a", None, text) for i, text in enumerate([*texts, None])]
    posts_df = stored_posts(spark, hot_window_posts + sparse_posts)
    expected_df = facts.keep_top_words(facts.term_facts(posts_df, "word", RULES), RULES)
    assert collect_multiset(
        facts.build_top_word_facts(posts_df, RULES)
    ) == collect_multiset(expected_df)


def test_word_totals_tokenize_posts_once(posts):
    assert (
        get_physical_plan(facts.compute_word_totals(posts, RULES)).count("Generate ")
        == 1
    )
