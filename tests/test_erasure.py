"""Tests for the I/O and shuffle cost of account erasure. All accounts and posts are synthetic."""

from __future__ import annotations

import pytest

from feedtally.operators import joins
from feedtally.sources.erasure import erase_accounts
from feedtally.sources.loading import backfill_term_facts, recompute_term_facts
from feedtally.sources.scratch import materialize
from feedtally.sources.warehouse import POSTS, TERM_FACTS
from tests.support import (
    DAY,
    collect_multiset,
    make_df,
    rows,
    stages_run,
    stored_posts,
    traffic,
)


@pytest.fixture
def remaining(spark, warehouse):
    posts = [
        (0, "gone", "en", "loud"),
        (1, "ann", "en", "quiet"),
        *[(60, "ann", "en", "")] * 1000,
    ]
    return collect_multiset(
        warehouse.store(POSTS, stored_posts(spark, posts)).where("author = 'ann'")
    )


def test_remaining_posts_are_written_once_and_never_shuffled(
    spark, warehouse, remaining
):
    with traffic(spark) as row_counts:
        erase_accounts(warehouse, make_df(spark, "author STRING", [("gone",)]))
    assert collect_multiset(warehouse.table(POSTS).read()) == remaining
    assert row_counts["shuffled"] < 100 and 1000 < row_counts["written"] < 1100


def test_erases_accounts_when_broadcast_threshold_is_exceeded(
    spark, warehouse, remaining, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    erase_accounts(
        warehouse, make_df(spark, "author STRING", [("gone",), ("gone",), (None,)])
    )
    assert collect_multiset(warehouse.table(POSTS).read()) == remaining
    assert rows(warehouse.table(TERM_FACTS["word"]).read(), "word") == [("quiet",)]


def test_erasure_scans_posts_for_affected_windows_then_once_per_table(
    spark, warehouse, remaining
):
    with stages_run(spark) as stages:
        erase_accounts(warehouse, make_df(spark, "author STRING", [("gone",)]))
    assert sum(stage.inputRecords() for stage in stages) // len(remaining) == 5


def test_initial_backfill_scans_posts_for_sizing_then_once_per_table(spark, warehouse):
    posts_df = materialize(stored_posts(spark, [(0, "ann", "en", "quiet")] * 100))
    with stages_run(spark) as stages:
        backfill_term_facts(warehouse, posts_df)
    assert sum(stage.inputRecords() for stage in stages) == 4 * 100


def test_backfill_rerun_clears_date_partition_with_no_remaining_terms(spark, warehouse):
    for text in ("stale #stale https://stale.example", None):
        backfill_term_facts(warehouse, stored_posts(spark, [(0, "ann", "en", text)]))
    assert all(
        facts_df.isEmpty() for facts_df in warehouse.read(TERM_FACTS.values()).values()
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_erasure_matches_full_recompute_with_nulls_duplicates_and_skew(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 8)
    skewed_posts = [
        (0, author, "en", f"{author} #{author}") for author in ("gone", "ann")
    ] * 10
    edge_cases = [
        (1, None, None, "nameless https://a.example"),
        (2, "ann", "en", None),
        (3, "", "", ""),
    ]
    posts_df = stored_posts(
        spark,
        [
            *skewed_posts,
            *edge_cases,
            (60, "ann", "en", "far"),
            (DAY, "gone", None, "own"),
        ],
    )
    stored_df = warehouse.store(POSTS, posts_df.union(posts_df))
    backfill_term_facts(warehouse, stored_df)
    remaining_df = materialize(stored_df.where("author IS DISTINCT FROM 'gone'"))
    erase_accounts(
        warehouse, make_df(spark, "author STRING", [("gone",), ("gone",), (None,)])
    )
    assert collect_multiset(warehouse.table(POSTS).read()) == collect_multiset(
        remaining_df
    )
    for term_type, spec in TERM_FACTS.items():
        expected_df = recompute_term_facts(remaining_df, term_type)
        assert collect_multiset(
            warehouse.table(spec).read(), *expected_df.columns
        ) == collect_multiset(expected_df)
