"""Tests for the additional streaming jobs, run over several batches with restarts in between."""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from feedtally.functions.times import MIN_EPOCH_SECONDS
from feedtally.operators.joins import HotKeySalter
from feedtally.sources.logs import FileLog
from feedtally.sources.tables import Table
from feedtally.streaming.early_likes import (
    EARLY_LIKES,
    PENDING_ACTIONS,
    start_early_likes,
)
from feedtally.streaming.leaderboard import (
    LEADERBOARD,
    read_leaderboard,
    start_leaderboard,
)
from feedtally.streaming.moderation import MODERATION_QUEUE, start_moderation_queue
from feedtally.streaming.repeats import DISTINCT_EVENTS, start_distinct_events
from feedtally.streaming.runner import await_all
from feedtally.streaming.sessions import SESSIONS, read_sessions, start_sessions
from feedtally.streaming.takeoff import ALERTS, start_takeoff_alerts
from tests.support import (
    DAY,
    T0,
    at,
    blocklist,
    commit,
    message,
    make_post_message,
    rows,
    make_post_uri,
)

EPOCH_OFFSET = -T0.timestamp()


@pytest.fixture
def deliver(warehouse, log, run):
    """Return a helper that appends messages to the log and runs a job until it catches up."""

    def append_and_run(start_job, *messages, logged=0, **settings):
        if messages:
            log.add(*messages, logged=logged)
        query = start_job(warehouse, log.source, run, **settings)
        await_all(query)
        return query

    return append_and_run


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that makes the job fail once, right after its next table write."""
    original_write = Table.write

    def write_and_crash(table, *args):
        monkeypatch.undo()
        original_write(table, *args)
        raise RuntimeError("crash")

    return lambda: monkeypatch.setattr(Table, "write", write_and_crash)


def read_sorted_rows(warehouse, spec, *columns):
    return sorted(rows(warehouse.table(spec).read(), *columns))


def test_deduplicates_events_across_batches(warehouse, deliver):
    first_batch = [
        make_post_message(0, None),
        make_post_message(0, ""),
        make_post_message(0, None),
        message(EPOCH_OFFSET),
        message(EPOCH_OFFSET),
    ]
    deliver(start_distinct_events, *first_batch)
    deliver(
        start_distinct_events,
        make_post_message(0, None),
        make_post_message(0, "new"),
        make_post_message(0, None, "bob"),
    )
    assert read_sorted_rows(
        warehouse, DISTINCT_EVENTS, "window_start", "event_type", "cnt"
    ) == [
        (at(EPOCH_OFFSET), "like", 1),
        (at(0), "post", 4),
    ]


def test_leaderboard_updates_after_each_batch(spark, warehouse, deliver):
    def read_latest_ranking():
        all_rows = read_sorted_rows(
            warehouse, LEADERBOARD, "window_start", "place", "hashtag", "cnt"
        )
        assert [start for start, *_ in all_rows[::2]] == [
            at(60 * minute) for minute in range(-4, 1)
        ]
        return [row[1:] for row in all_rows[-2:]]

    settings = {"blocklist": lambda: blocklist(spark, ("spam", "termo")), "places": 2}
    deliver(
        start_leaderboard,
        make_post_message(0, "#aa #aa #aa #bb #bb #cc" + " #spam" * 9),
        **settings,
    )
    assert read_latest_ranking() == [(1, "aa", 3), (2, "bb", 2)]
    deliver(start_leaderboard, make_post_message(1, "#cc #cc #cc"), **settings)
    assert read_latest_ranking() == [(1, "cc", 4), (2, "aa", 3)]


def test_blocklist_updates_affect_only_open_windows(spark, warehouse, deliver):
    def run_leaderboard(blocked_terms, *messages):
        blocklist_df = blocklist(spark, *((term, "termo") for term in blocked_terms))
        deliver(start_leaderboard, *messages, blocklist=lambda: blocklist_df, places=2)
        leaderboard = sorted(
            rows(read_leaderboard(warehouse), "window_start", "place", "hashtag")
        )
        return [
            [tag for start, _, tag in leaderboard if start == at(seconds)]
            for seconds in (-3600, 0)
        ]

    first_batch = (
        make_post_message(-3600, "#aa"),
        make_post_message(0, "#aa #aa #aa #bb #bb #cc"),
    )
    assert run_leaderboard(["bb"], *first_batch) == [["aa"], ["aa", "cc"]]
    assert run_leaderboard(["aa", "cc"], make_post_message(120, "#cc")) == [
        ["aa"],
        ["bb"],
    ]


def reference_sessions(events, gap_seconds=1800):
    sessions = []
    for author, seconds, event_type in sorted(events):
        if (
            not sessions
            or sessions[-1][0] != author
            or seconds - sessions[-1][2] > gap_seconds
        ):
            sessions.append([author, seconds, seconds, 0, 0])
        _, _, _, event_count, post_count = sessions[-1]
        sessions[-1][2:] = seconds, event_count + 1, post_count + (event_type == "post")
    return [
        (author, at(start), at(end), *counts)
        for author, start, end, *counts in sessions
    ]


def test_sessions_are_independent_of_arrival_order(
    warehouse, deliver, crash_after_writing
):
    rng = random.Random(1)
    events = [
        (
            rng.choice("aaab"),
            base_offset + 900 * rng.randrange(-30, 30),
            rng.choice(["post", "like"]),
        )
        for base_offset in (0, 0, EPOCH_OFFSET)
        for _ in range(30)
    ]
    events += [("bot", seconds, "like") for seconds in range(-2 * DAY, DAY, 1800)]
    rng.shuffle(events)
    messages = [
        message(seconds, event_type, author) for author, seconds, event_type in events
    ]

    deliver(start_sessions, *messages[0::3])
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(start_sessions, *messages[1::3])
    deliver(start_sessions, *messages[2::3])
    assert sorted(rows(read_sessions(warehouse))) == reference_sessions(events)


def test_session_moves_to_end_date_partition_without_rewriting_closed_days(
    warehouse, deliver
):
    deliver(start_sessions, message(-3 * DAY), message(3000))
    deliver(start_sessions, message(4000, "post"))
    deliver(start_sessions, message(3500), message(5000))
    assert sorted(rows(read_sessions(warehouse))) == [
        ("ann", at(-3 * DAY), at(-3 * DAY), 1, 0),
        ("ann", at(3000), at(5000), 4, 1),
    ]
    partitions = warehouse.table(SESSIONS).partitions()
    assert [part.day for part in partitions if part.version == 2] == [at(5000).date()]


def test_undated_event_does_not_scan_closed_days(spark, warehouse, deliver):
    deliver(start_sessions, message(EPOCH_OFFSET), message(-3 * DAY), message(0))
    for file in spark.table(warehouse.table(SESSIONS).name).inputFiles():
        if f"day={at(-3 * DAY).date()}" in file:
            # Corrupt the file so that any attempt to open it fails the job.
            Path(urlparse(file).path).write_bytes(b"not Parquet")
    deliver(start_sessions, message(EPOCH_OFFSET), message(5))
    sessions_df = (
        warehouse.table(SESSIONS)
        .read()
        .where(f"day != '{at(-3 * DAY).date()}' AND events > 0")
    )
    assert sorted(rows(sessions_df, "first_ts", "events")) == [
        (at(EPOCH_OFFSET), 2),
        (at(0), 2),
    ]


def test_likes_join_posts_across_batches_in_either_order(warehouse, deliver):
    def make_like(seconds, liker, rkey):
        return commit(
            seconds, "like", liker, subject={"uri": make_post_uri("ann", rkey)}
        )

    deliver(
        start_early_likes,
        commit(0, rkey="1"),
        make_like(700, "first", "2"),
        make_like(0, "same", "1"),
    )
    boundary_likes = [
        make_like(600, "last", "1"),
        make_like(600.000001, "slow", "1"),
        make_like(-1, "hasty", "1"),
    ]
    deliver(
        start_early_likes,
        commit(100, rkey="2"),
        commit(0, rkey="1"),
        make_like(0, "same", "1"),
        *boundary_likes,
    )
    assert read_sorted_rows(
        warehouse, EARLY_LIKES, "liker", "post_uri", "posted_at", "liked_at"
    ) == [
        ("first", make_post_uri("ann", "2"), at(100), at(700)),
        ("last", make_post_uri("ann", "1"), at(0), at(600)),
        ("same", make_post_uri("ann", "1"), at(0), at(0)),
    ]

    deliver(start_early_likes, commit(3 * DAY, rkey="3"), logged=3 * DAY)
    assert read_sorted_rows(warehouse, PENDING_ACTIONS, "post_uri") == [
        (make_post_uri("ann", "3"),)
    ]


def test_likes_join_salts_only_hot_keys(warehouse, deliver, low_limits, monkeypatch):
    bucket_counts, original_of = [], HotKeySalter.of

    def record_bucket_counts(*args):
        salter = original_of(*args)
        bucket_counts.extend([rows(salter.lanes, "_lanes")] if salter.lanes else [])
        return salter

    monkeypatch.setattr(HotKeySalter, "of", record_bucket_counts)
    liked_rkeys = ["viral"] * 200 + ["quiet"]
    likes = [
        commit(9, "like", f"fan{i}", subject={"uri": make_post_uri("ann", rkey)})
        for i, rkey in enumerate(liked_rkeys)
    ]
    deliver(
        start_early_likes,
        commit(0, rkey="viral"),
        commit(0, rkey="quiet"),
        *likes,
        *likes,
    )
    # Each of the three joins involving likes splits one hot key into eight salt buckets.
    assert bucket_counts == [[(8,)]] * 3
    assert len(read_sorted_rows(warehouse, EARLY_LIKES)) == len(liked_rkeys)


def test_duplicate_lines_get_separate_queue_rows(spark, warehouse, log, run):
    (log.folder / "lines.jsonl").write_text(
        "\n".join([make_post_message(0, "spam spam")] * 3)
    )
    blocklist_df = blocklist(spark, ("spam", "termo"))
    await_all(
        start_moderation_queue(
            warehouse, FileLog(str(log.folder)), run, lambda: blocklist_df
        )
    )
    queued_ids = read_sorted_rows(warehouse, MODERATION_QUEUE, "msg_id")
    assert len(queued_ids) == len(set(queued_ids)) == 3


def test_moderation_queue_applies_blocklist_updates(
    spark, warehouse, deliver, crash_after_writing
):
    entries = [
        ("spam", "termo"),
        ("bad.example", "dominio"),
        ("a.bad.example", "dominio"),
    ]
    settings = {"blocklist": lambda: blocklist(spark, *entries)}
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(
            start_moderation_queue,
            make_post_message(0, "#spam spam ham http://a.bad.example"),
            **settings,
        )
    entries.append(("ham", "termo"))
    deliver(
        start_moderation_queue,
        make_post_message(-9 * DAY, "ham"),
        message(texto="spam"),
        **settings,
    )
    assert read_sorted_rows(warehouse, MODERATION_QUEUE, "msg_id", "kind", "found") == [
        (0, "domain", "a.bad.example"),
        (0, "hashtag", "spam"),
        (0, "word", "spam"),
        (1, "word", "ham"),
    ]


def test_alert_fires_once_in_batch_that_reaches_threshold(
    warehouse, deliver, crash_after_writing
):
    def make_tagged_posts(authors, text="#tag"):
        return [make_post_message(0, text, author) for author in authors]

    deliver(
        start_takeoff_alerts,
        *make_tagged_posts("aabc"),
        *make_tagged_posts("abcdef", "#quick"),
        logged=10,
    )
    deliver(start_takeoff_alerts, *make_tagged_posts("abcd"), logged=20)
    assert read_sorted_rows(warehouse, ALERTS, "hashtag") == [("quick",)]
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(start_takeoff_alerts, *make_tagged_posts("ef"), logged=30)
    deliver(start_takeoff_alerts, *make_tagged_posts("vwxyz", "#tag #quick"), logged=40)
    assert Counter(
        read_sorted_rows(warehouse, ALERTS, "hashtag", "first_seen", "takeoff_at")
    ) == {
        ("quick", at(10), at(10)): 1,
        ("tag", at(10), at(30)): 1,
    }


def test_alerts_match_full_sort_reference(warehouse, log, deliver):
    rng = random.Random(2)
    authors = ["bot"] * 6 + ["", "a\0b", "a\0c", "é", "f", "g", "h"]
    adoptions = {f"t{i}": {} for i in range(12)}
    for logged in range(8):
        tag_uses = [
            (rng.choice(["t0"] * 6 + [*adoptions]), rng.choice(authors))
            for _ in range(25)
        ]
        log.add(
            *(
                make_post_message(-logged, f"#{tag} #{tag}", author)
                for tag, author in tag_uses
            ),
            logged=logged,
        )
        for tag, author in tag_uses:
            adoptions[tag].setdefault(author, at(logged))
        if logged % 4 == 3:
            deliver(start_takeoff_alerts)
    sorted_times = {tag: sorted(times.values()) for tag, times in adoptions.items()}
    expected = [
        (tag, times[0], times[4])
        for tag, times in sorted_times.items()
        if len(times) >= 5
    ]
    assert 0 < len(expected) < len(adoptions)
    assert read_sorted_rows(
        warehouse, ALERTS, "hashtag", "first_seen", "takeoff_at"
    ) == sorted(expected)


def test_window_starting_before_year_1_keeps_table_readable(spark, warehouse, deliver):
    min_timestamp_post = message(
        tipo="post", timestamp=MIN_EPOCH_SECONDS, texto="#ancient"
    )
    deliver(start_leaderboard, min_timestamp_post, blocklist=lambda: blocklist(spark))
    assert read_sorted_rows(warehouse, LEADERBOARD, "hashtag") == [("ancient",)] * 5


def test_extreme_timestamps_join_without_making_other_events_late(warehouse, deliver):
    def with_max_timestamp(payload):
        return json.dumps({**json.loads(payload), "time_us": 2**63 - 1})

    outlier_messages = [
        commit(rkey="absurd"),
        commit(0, "like", "eve", subject={"uri": make_post_uri("ann", "absurd")}),
    ]
    deliver(
        start_early_likes,
        *map(with_max_timestamp, outlier_messages),
        commit(0, rkey="1"),
    )
    deliver(
        start_early_likes,
        commit(5, "like", "bob", subject={"uri": make_post_uri("ann", "1")}),
    )
    assert read_sorted_rows(warehouse, EARLY_LIKES, "liker") == [("bob",), ("eve",)]
