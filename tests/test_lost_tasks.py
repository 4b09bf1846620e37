"""Test that mid-task failures, such as executor loss, neither drop nor duplicate rows."""

from __future__ import annotations

import pytest

from feedtally.sources.logs import FileLog
from feedtally.sources.replay import split_by_day
from feedtally.sources.scratch import materialize
from feedtally.sources.warehouse import POSTS, TERM_FACTS
from feedtally.streaming.collector import start_collector
from feedtally.streaming.processing import Processing
from feedtally.streaming.runner import await_all
from tests.support import DAY, collect_multiset, commit, make_post_message, rows

TEXTS = [f"#tag number {i}" for i in range(200)]


@pytest.fixture
def dying_log(log, dying):
    class FaultInjectingLog(FileLog):
        def subscribe(self, *args):
            return dying(super().subscribe(*args))

    return FaultInjectingLog(log.source.path, "parquet")


@pytest.mark.parametrize("parse_once", [False, True])
def test_processing_recovers_from_task_failure(
    warehouse, log, dying_log, run, tmp_path, parse_once
):
    log.add(*(make_post_message(0, text) for text in TEXTS))
    events_dir = str(tmp_path / "events") if parse_once else None
    job = Processing(warehouse, [POSTS, TERM_FACTS["hashtag"]], events_dir=events_dir)
    await_all(*job.start(dying_log, run))

    posts_df, hashtags_df = warehouse.read(job.tables).values()
    assert sorted(rows(posts_df, "text")) == sorted(zip(TEXTS))
    assert len(set(rows(posts_df, "event_id"))) == len(TEXTS)
    assert rows(hashtags_df, "hashtag", "cnt") == [("tag", len(TEXTS))]


def test_collector_recovers_from_task_failure(spark, log, dying_log, run, tmp_path):
    log.add(*(commit(text=text) for text in TEXTS))
    target = FileLog(str(tmp_path / "messages"))
    await_all(start_collector(spark, dying_log, target, run))
    assert list(collect_multiset(target.read(spark), "payload").values()) == [1] * len(
        TEXTS
    )


def test_scratch_writes_recover_from_task_failure(spark, log, dying):
    for day in (0, 1):
        log.add(*TEXTS, logged=day * DAY)
    entries_df = log.source.read(spark)
    assert collect_multiset(materialize(dying(entries_df))) == collect_multiset(
        entries_df
    )
    assert [day.count() for day in split_by_day(dying(entries_df), "logged_at")] == [
        len(TEXTS)
    ] * 2
