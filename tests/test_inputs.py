"""Tests for running the built-in jobs on a live warehouse and replaying history day by day."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest

from feedtally.plans import audits, dashboard, estimates, insights
from feedtally.sources import loading
from feedtally.sources.inputs import SCHEMAS, Archive, LiveInputs
from feedtally.sources.replay import replay_daily, split_by_day
from feedtally.sources.warehouse import (
    BLOCKLIST,
    DIMENSIONS,
    EVENT_FACTS,
    POSTS,
    Warehouse,
)
from tests.support import (
    DAY,
    T0,
    at,
    collect_multiset,
    commit,
    make_df,
    message,
    make_payloads_df,
    get_physical_plan,
    rows,
    stored_posts,
)


@pytest.fixture(scope="module")
def live(spark, archive_dir):
    """Return live inputs backed by a warehouse loaded from the sample archive's message log."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    loading.load_messages(warehouse, archive.messages())
    warehouse.store(BLOCKLIST, archive.blocklist().distinct())
    for name, dimension_df in archive.dimensions().items():
        warehouse.store(DIMENSIONS[name], dimension_df)
    return LiveInputs(warehouse, clock=lambda: archive.calendar().period.end)


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.top_words,
        dashboard.top_domains,
        insights.star_report,
        insights.activity_spikes,
    ],
)
def test_report_from_stored_facts_matches_archive_without_parsing(
    spark, archive_dir, live, plan
):
    report_df = plan(spark, live)
    assert "from_json" not in get_physical_plan(report_df)
    assert collect_multiset(report_df) == collect_multiset(plan(spark, archive_dir))


def test_live_panels_cover_the_last_three_hours(spark, warehouse):
    events = (
        message(timestamp=time.time() - 60 * minutes) for minutes in (1, 170, 190)
    )
    loading.load_messages(warehouse, make_payloads_df(spark, *events), [EVENT_FACTS])
    assert rows(dashboard.total_likes(spark, LiveInputs(warehouse))) == [(2,)]


def test_missing_log_raises_descriptive_error(spark, live):
    with pytest.raises(ValueError, match="message log"):
        audits.feed_gaps(spark, live)
    with pytest.raises(ValueError, match="raw feed"):
        insights.post_engagement(spark, live)


def test_audience_summaries_are_retained_after_posts_expire(spark, warehouse):
    for day, author in enumerate(["ann", "bob"]):
        warehouse.table(POSTS).write(
            stored_posts(spark, [(day * DAY, author, "en", "#tag")])
        )
        warehouse.apply_retention(T0.date() + timedelta(days=day), days=0)
        reach_df = estimates.approx_hashtag_reach(spark, LiveInputs(warehouse))
    assert rows(warehouse.table(POSTS).read(), "author") == [("bob",)]
    assert sorted(rows(reach_df, "day_authors", "week_authors")) == [(1, 1), (1, 2)]

    warehouse.table(POSTS).write(stored_posts(spark, [(0, "straggler", "en", "#tag")]))
    reach_df = estimates.approx_hashtag_reach(spark, LiveInputs(warehouse))
    assert sorted(rows(reach_df, "day_authors", "week_authors")) == [(1, 3), (2, 2)]


def test_repeated_feed_merge_does_not_restore_deleted_records(spark, warehouse, log):
    log.add(
        commit(9, rkey="gone", operation="delete"), commit(0, rkey="kept", text="first")
    )
    insights.current_records(spark, LiveInputs(warehouse, feed=log.source))
    update_frame = commit(5, rkey="kept", operation="update", text="edited")
    log.add(commit(0, rkey="gone", text="late"), update_frame, update_frame, logged=DAY)
    records_df = insights.current_records(spark, LiveInputs(warehouse, feed=log.source))
    assert rows(records_df, "rkey", "operation", "text") == [
        ("kept", "update", "edited")
    ]


def test_history_is_replayed_in_date_order(spark):
    seconds = [3600, 3599.999999, -T0.timestamp() - 1, 900 * DAY, -23 * 3600]
    entries_df = make_df(
        spark,
        SCHEMAS["topic_messages"],
        [(n, at(s), None) for n, s in enumerate(seconds)],
    )

    def collect_ids(batch_df):
        return sorted(msg_id for (msg_id,) in rows(batch_df, "msg_id"))

    assert [
        collect_ids(day_df) for day_df in split_by_day(entries_df, "logged_at")
    ] == [[2], [1, 4], [0], [3]]
    assert [len(collect_ids(log.read(spark))) for log in replay_daily(entries_df)] == [
        1,
        3,
        4,
        5,
    ]
    assert list(replay_daily(entries_df.limit(0))) == []
