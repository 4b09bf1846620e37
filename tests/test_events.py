"""Tests for converting raw frames to messages and events. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from feedtally.operators.events import (
    clean_events,
    clean_posts,
    select_rejected_messages,
)
from feedtally.operators.feed import frames_to_messages
from tests.odd_archive import MESSAGES
from tests.support import (
    T0,
    at,
    collect_multiset,
    commit,
    message,
    make_payloads_df,
    make_post_message,
    rows,
)


def collect_messages(spark, *frames):
    return [
        json.loads(payload)
        for (payload,) in rows(frames_to_messages(make_payloads_df(spark, *frames)))
    ]


def test_post_message_has_all_six_fields(spark):
    full_frame = commit(1.5, text="olá\0", langs=["pt-BR"], embed={"$type": "x.images"})
    header = {"tipo": "post", "did": "ann", "timestamp": T0.timestamp() + 1.5}
    assert collect_messages(spark, full_frame, commit(1.5)) == [
        {**header, "texto": "olá\0", "langs": ["pt-BR"], "embed_tipo": "x.images"},
        {**header, "texto": None, "langs": None, "embed_tipo": None},
    ]


@pytest.mark.parametrize("kind", ["like", "repost", "follow"])
def test_non_post_messages_have_three_fields(spark, kind):
    assert collect_messages(spark, commit(0, kind, did=None, text="ignored")) == [
        {"tipo": kind, "did": None, "timestamp": T0.timestamp()}
    ]


def test_publishes_only_well_formed_creates_in_tracked_collections(spark):
    dropped_frames = [
        commit(operation="update"),
        commit(operation="delete"),
        commit().replace('"commit", "did"', '"account", "did"'),
        commit().replace("feed.post", "feed.postgate"),
        commit()[:-1],
        commit() + " x",
        f"[{commit()}]",
        None,
    ]
    assert len(collect_messages(spark, *dropped_frames, commit(), commit())) == 2


def test_frame_fields_with_wrong_type_are_treated_as_missing(spark):
    frame = json.loads(commit(text="kept", langs="en", embed="x.images"))
    (published,) = collect_messages(spark, json.dumps({**frame, "time_us": "17"}))
    assert (published["timestamp"], published["texto"]) == (0, "kept")
    assert published["langs"] is None and published["embed_tipo"] is None


def test_event_time_round_trips_with_microsecond_precision(spark):
    times = [29.999999, 0.000001, 12.345678, 1000.000007]
    messages_df = frames_to_messages(make_payloads_df(spark, *map(commit, times)))
    assert rows(clean_events(messages_df), "event_ts") == [
        (at(time),) for time in times
    ]


@pytest.mark.parametrize(
    ("langs", "embed", "lang", "content_type"),
    [
        (["pt-BR", "en"], None, "pt", "txt"),
        (["EN"], "x.images", "en", "img"),
        (["zh-Hant-TW"], "x.video", "zh", "vid"),
        ([], "x.external", "und", "link"),
        (None, "x.record", "und", "cit"),
        ([None, "en"], "x.recordWithMedia", "und", "cit"),
        ([""], "record.images", "", "img"),
        (["pt_BR"], "x.IMAGES", "pt_br", "txt"),
        ("en", "x.video", "und", "vid"),
    ],
)
def test_derives_language_and_content_type(spark, langs, embed, lang, content_type):
    payloads = [
        message(0, event_type, langs=langs, embed_tipo=embed)
        for event_type in ("post", "Post")
    ]
    events_df = clean_events(make_payloads_df(spark, *payloads))
    assert rows(events_df, "lang", "content_type") == [
        (lang, content_type),
        ("na", "na"),
    ]


def test_removes_only_nul_characters_from_text(spark):
    events_df = clean_events(
        make_payloads_df(
            spark,
            make_post_message(0, " a\0b\n"),
            make_post_message(0, ""),
            make_post_message(0, None),
        )
    )
    assert rows(events_df, "text") == [(" ab\n",), ("",), (None,)]


def test_timestamps_are_valid_from_year_1_to_9999(spark):
    min_ts = datetime(1, 1, 1, tzinfo=UTC)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
    seconds = [
        min_ts.timestamp() - 1,
        min_ts.timestamp(),
        max_ts.timestamp(),
        max_ts.timestamp() + 1,
    ]
    events_df = clean_events(
        make_payloads_df(spark, *(message(timestamp=time) for time in seconds))
    )
    assert rows(events_df, "event_ts") == [(min_ts,), (max_ts,)]


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (None, "malformed"),
        ("", "malformed"),
        (f"[{message()}]", "malformed"),
        (message()[:-1], "malformed"),
        (message() + "}", "malformed"),
        (message() + ', "more": 1', "malformed"),
        (message(timestamp=float("nan")), "malformed"),
        ("{}", "no_type"),
        (message(did=None, timestamp=None), "no_author"),
        (message(timestamp="1742252400"), "bad_time"),
        (message(timestamp="Infinity"), "bad_time"),
        (message(timestamp=10**400), "bad_time"),
    ],
)
def test_rejection_reasons(spark, payload, reason):
    assert rows(select_rejected_messages(make_payloads_df(spark, payload))) == [
        (0, payload, reason)
    ]


def test_every_message_is_either_an_event_or_rejected(spark):
    messages_df = make_payloads_df(spark, *MESSAGES)
    valid_ids = collect_multiset(clean_events(messages_df, keep=["msg_id"]), "msg_id")
    assert valid_ids + collect_multiset(
        select_rejected_messages(messages_df), "msg_id"
    ) == collect_multiset(messages_df, "msg_id")


def test_payload_prefilter_preserves_all_posts(spark):
    messages_df = make_payloads_df(spark, *MESSAGES)
    assert collect_multiset(clean_posts(messages_df)) == collect_multiset(
        clean_events(messages_df).where("event_type = 'post'")
    )
