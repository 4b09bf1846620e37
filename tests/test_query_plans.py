"""Physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import pytest

from feedtally import TimeRange
from feedtally.operators import panels
from feedtally.operators.events import clean_events, clean_posts
from feedtally.operators.facts import event_facts
from feedtally.operators.feed import frames_to_messages
from feedtally.operators.terms import extract_all_occurrences, count_within_posts
from feedtally.plans.catalog import PLANS
from feedtally.sources.inputs import Archive
from feedtally.sources.warehouse import EVENT_FACTS
from tests.support import DAY, at, message, make_payloads_df, get_physical_plan

REPORTS = [
    "top_words",
    "top_domains",
    "posts_by_language",
    "star_report",
    "blocklist_impact",
    "blocklist_escapes",
    "daily_top_terms",
    "burst_authors",
    "post_engagement",
    "follower_counts",
    "approx_audience_overlap",
]


@pytest.fixture
def archive(spark, archive_dir):
    return Archive(spark, archive_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_joins_without_keys(spark, archive_dir, name):
    plan = get_physical_plan(PLANS[name](spark, archive_dir))
    assert not any(node in plan for node in ("Python", "NestedLoop", "Cartesian"))


def test_cleaning_parses_each_payload_once_without_shuffle(archive):
    messages_df = archive.table("topic_messages")
    frames_df = archive.table("feed_frames")
    terms_df = extract_all_occurrences(clean_posts(messages_df))
    for result_df in (
        clean_events(messages_df),
        terms_df,
        frames_to_messages(frames_df),
    ):
        plan = get_physical_plan(result_df)
        assert plan.count("from_json") == 1 and "Exchange" not in plan
        assert "ReadSchema: struct<payload:string>" in plan


def test_terms_are_counted_within_posts_without_shuffle(archive):
    plan = get_physical_plan(count_within_posts(archive.table("stored_posts"), "word"))
    assert plan.count("regexp_replace") == 1 and "Exchange" not in plan


def test_top_words_applies_partial_limit_before_shuffle(spark, archive_dir):
    assert "50, Partial" in get_physical_plan(
        PLANS["top_n_per_window"](spark, archive_dir)
    )


def test_detail_panel_pushes_down_time_range_filter(spark, archive_dir):
    plan = get_physical_plan(PLANS["post_detail"](spark, archive_dir))
    assert "TakeOrderedAndProject" in plan and "GreaterThanOrEqual(event_ts" in plan


def test_panel_prunes_partitions_outside_time_range(spark, warehouse):
    table = warehouse.table(EVENT_FACTS)
    table.write(
        event_facts(
            clean_events(
                make_payloads_df(spark, *(message(DAY * day) for day in range(3)))
            )
        )
    )
    plan = get_physical_plan(
        panels.activity_totals(table.read(), TimeRange(at(0), at(60)))
    )
    assert "InMemoryFileIndex(1 paths)" in plan and "max_by" not in plan
