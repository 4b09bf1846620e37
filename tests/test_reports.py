"""Reports on synthetic rows with hand-computed results: ties, boundaries, nulls and the epoch."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, field

import pytest

from feedtally.plans import audits, graphs, insights, streams
from feedtally.sources.inputs import SCHEMAS, Archive
from tests.support import (
    DAY,
    T0,
    at,
    collect_multiset,
    commit,
    make_df,
    message,
    get_physical_plan,
    make_post_message,
    stored_posts,
    make_post_uri,
)

EPOCH_OFFSET = -T0.timestamp()
TODAY = T0.date()
TOMORROW = at(DAY).date()
EPOCH_DAY = at(EPOCH_OFFSET).date()
SIXTEEN_TERMS = [f"t{i:02}" for i in range(16)]
LABELS = {
    "dim_event_type": [("post", "Post")],
    "dim_language": [("en", "Western"), ("pt", "Western")],
    "dim_content_type": [("txt", "Text"), ("na", "None")],
}


@dataclass(frozen=True)
class InMemoryArchive(Archive):
    """An archive backed by the supplied DataFrames."""

    given: dict = field(default_factory=dict)

    def table(self, name):
        return self.given[name]


@pytest.fixture
def report(spark):
    """Return a plan runner. Messages and frames are payloads or (arrival seconds, payload[, id])."""

    def make_log_df(name, entries):
        entries = [
            entry if isinstance(entry, tuple) else (0, entry) for entry in entries
        ]
        records = [
            ((*optional_id, i)[0], at(seconds), payload)
            for i, (seconds, payload, *optional_id) in enumerate(entries)
        ]
        return make_df(spark, SCHEMAS[name], records)

    def run_plan(plan, *columns, messages=(), frames=(), posts=(), **lookups):
        tables = {
            name: make_df(spark, SCHEMAS[name], records)
            for name, records in lookups.items()
        }
        tables["topic_messages"] = make_log_df("topic_messages", messages)
        tables["feed_frames"] = make_log_df("feed_frames", frames)
        tables["stored_posts"] = (
            posts if hasattr(posts, "schema") else stored_posts(spark, posts)
        )
        return collect_multiset(
            plan(spark, InMemoryArchive(spark, "", given=tables)), *columns
        )

    return run_plan


def once(*rows) -> Counter:
    return Counter(rows)


def texts(*post_texts):
    return [(0, "ann", "en", text) for text in post_texts]


def test_star_report(report):
    video_post = message(0, "post", embed_tipo="video")
    messages = [
        make_post_message(0, ""),
        make_post_message(3599, "", lang="pt"),
        video_post,
        message(3600),
        message(7 * 3600),
    ]
    assert report(insights.star_report, messages=messages, **LABELS) == once(
        (1, "noite", "Post", "Western", "Text", 2),
        (2, "madrugada", "like", "Outro", "None", 1),
        (2, "manha", "like", "Outro", "None", 1),
    )


def test_activity_rollup(report):
    messages = [message(seconds) for seconds in (0, 29.999, 30, 60, EPOCH_OFFSET)]
    columns = ("grain", "period_start", "cnt", "peak_cnt")
    assert report(insights.activity_rollup, *columns, messages=messages) == once(
        ("minute", at(0), 3, 2),
        ("minute", at(60), 1, 1),
        ("hour", at(0), 4, 2),
        ("day", at(-23 * 3600), 4, 2),
        *((grain, at(EPOCH_OFFSET), 1, 1) for grain in ("minute", "hour", "day")),
    )


def test_language_content_cube(report):
    posts = [
        (0, "ann", None, ""),
        (0, "ann", "und", ""),
        (DAY, "ann", None, ""),
        (DAY, "bob", None, ""),
    ]
    totals = {TODAY: (2, 1), TOMORROW: (2, 2), None: (4, 2)}
    assert report(insights.language_content_cube, posts=posts) == Counter(
        (day, lang, content_type, *counts)
        for day, counts in totals.items()
        for lang in ("und", None)
        for content_type in ("txt", None)
    )


def test_daily_top_terms(report):
    posts = [
        (
            0,
            "ann",
            None,
            " ".join(f"#{tag}" for tag in [*SIXTEEN_TERMS, "t15", "t9", "t9", "t9"]),
        )
    ]
    actual = report(
        insights.daily_top_terms,
        posts=posts,
        blocklist=[("t9", "termo"), ("t15", "dominio")],
    )
    assert actual == once(
        (TODAY, "und", "hashtag", 1, "t15", 2),
        *(
            (TODAY, "und", "hashtag", rank, tag, 1)
            for rank, tag in enumerate(SIXTEEN_TERMS[:14], 2)
        ),
    )


def test_trending_hashtags(report):
    text_by_day = {-2: "#bb", 0: "#cc #flat", 1: "#bb #aa #cc #cc #cc #flat #no"}
    posts = [(day * DAY, "ann", "en", text) for day, text in text_by_day.items()]
    assert report(
        insights.trending_hashtags, posts=posts, blocklist=[("no", "termo")]
    ) == once(
        (at(-2 * DAY).date(), 1, "bb", 1, 0, 2.0),
        (TODAY, 1, "cc", 1, 0, 2.0),
        (TODAY, 2, "flat", 1, 0, 2.0),
        (TOMORROW, 1, "cc", 3, 1, 2.0),
        (TOMORROW, 2, "aa", 1, 0, 2.0),
        (TOMORROW, 3, "bb", 1, 0, 2.0),
    )


def test_hashtag_lifecycle(report):
    occurrences = [
        (EPOCH_OFFSET, "bob"),
        (EPOCH_OFFSET, "Zed"),
        (0, "Al"),
        (3599, "Al"),
        (3600, "Al"),
    ]
    posts = [(seconds, author, "en", "#tag #TAG") for seconds, author in occurrences]
    assert report(insights.hashtag_lifecycle, posts=posts) == once(
        ("tag", 5, at(EPOCH_OFFSET), at(3600), "Zed", 3, at(EPOCH_OFFSET), 2)
    )


def test_hashtag_keywords(report):
    posts = texts(
        "#tea pot cup cup the water once", "#tea pot cup the water", "water", "water"
    )
    assert report(insights.hashtag_keywords, posts=posts) == once(
        ("tea", 1, "cup", 2, 2, 2.0),
        ("tea", 2, "pot", 2, 2, 2.0),
        ("tea", 3, "water", 2, 4, 1.0),
    )


def test_domain_concentration(report):
    link_counts = {"bob": 2, "Zed": 2, "Al": 1}
    posts = [
        (0, author, "en", "http://a.example " * count)
        for author, count in link_counts.items()
    ]
    assert report(insights.domain_concentration, posts=posts) == once(
        ("a.example", 5, 3, "Zed", 0.4)
    )


def test_author_profiles(report):
    messages = [
        make_post_message(0, "", lang=lang) for lang in ("pt", "en", "und", "und")
    ]
    messages += [
        message(EPOCH_OFFSET, "POST"),
        message(3600, "follow"),
        message(5, "repost", did=""),
    ]
    assert report(insights.author_profiles, messages=messages) == once(
        ("ann", 6, 4, 0, 0, 1, at(EPOCH_OFFSET), at(3600), 3, "en"),
        ("", 1, 0, 0, 1, 0, at(5), at(5), 1, None),
    )


def test_author_cohorts(report):
    events = [
        (EPOCH_OFFSET, "ann"),
        (0, "ann"),
        (0, "ann"),
        (2 * DAY, "ann"),
        (3599, "bob"),
        (3600, "cy"),
    ]
    assert report(
        insights.author_cohorts, posts=[(*event, "en", "") for event in events]
    ) == once((TODAY, 0, 2, 2, 1.0), (TODAY, 2, 1, 2, 0.5), (TOMORROW, 0, 1, 1, 1.0))


def test_post_engagement(report):
    target = {"uri": make_post_uri("ann", "1")}
    frames = [
        commit(5),
        commit(3),
        *[commit(9, did="bob", reply={"parent": target})] * 2,
    ]
    frames += [
        commit(0, "like", did, subject=target) for did in ("ann", "bob", "bob", None)
    ]
    frames += [commit(0, "repost", operation="delete", subject=target)]
    frames += [commit(0, "repost", subject={"uri": make_post_uri("ann", "unseen")})]
    assert report(insights.post_engagement, frames=frames) == once(
        (make_post_uri("ann", "1"), "ann", at(3), 2, 0, 1),
        (make_post_uri("bob", "1"), "bob", at(9), 0, 0, 0),
    )


def test_follower_counts(report):
    edges = [
        ("a", "b"),
        ("a", "b"),
        ("b", "a"),
        ("c", "b"),
        ("d", "d"),
        ("d", 7),
        (7, "a"),
    ]
    frames = [commit(0, "follow", did, subject=subject) for did, subject in edges]
    frames += [commit(1, "follow", "c", operation="delete", subject="b")]
    assert report(graphs.follower_counts, frames=frames) == once(
        ("a", 1, 1, 1), ("b", 2, 1, 1), ("c", 0, 1, 0)
    )


def test_feed_reject_audit(report):
    no_collection_frame = json.dumps(
        {"kind": "commit", "commit": {"operation": "create"}}
    )
    frames = [
        None,
        "[]",
        commit() + ",null]",
        "{}",
        commit(did=None, operation="update"),
        no_collection_frame,
    ]
    frames += [
        commit(did=None),
        (3599, commit(), 99),
        (3599, commit(), 99),
        (3600, commit()),
    ]
    reasons = ("not_commit", "not_create", "other_collection", "no_author")
    assert report(audits.feed_reject_audit, frames=frames) == once(
        (at(0), "malformed", 3, 3),
        *((at(0), reason, 1, 1) for reason in reasons),
        (at(0), "accepted", 2, 1),
        (at(3600), "accepted", 1, 1),
    )


def test_payload_escaping_json_array_wrapper_is_quarantined(report):
    malformed_payloads = [
        message() + suffix
        for suffix in (",null]", ",{}] junk", ',{"_end":0}]', ",null")
    ]
    actual = report(
        audits.message_quarantine,
        "reason",
        messages=[*malformed_payloads, message(_end="x")],
    )
    assert actual == {("malformed",): 4}


def test_repair_replayed_posts(spark, report):
    post_variants = [
        (1, 9, "hi"),
        (3, 5, "hi"),
        (2, 5, "hi"),
        (4, 5, "Hi"),
        (5, 5, None),
        (6, 6, None),
    ]
    records = [
        (event_id, at(0), at(ingest_seconds), "post", "ann", None, None, text)
        for event_id, ingest_seconds, text in post_variants
    ]
    posts_df = make_df(spark, SCHEMAS["stored_posts"], records)
    assert report(audits.repair_replayed_posts, posts=posts_df) == once(
        (2, at(5), TODAY, 3), (4, at(5), TODAY, 1), (5, at(5), TODAY, 2)
    )


def test_lateness_sizing(report):
    messages = [
        (0, message(90)),
        (14.9, message(-DAY)),
        (15, message(29)),
        (15, message(30)),
    ]
    dropped_by_delay = {0: 2, 30: 2, 60: 1, 120: 0, 300: 0, 900: 0, 3600: 0}
    assert report(audits.lateness_sizing, messages=messages) == Counter(
        (delay, 4, count, count / 4) for delay, count in dropped_by_delay.items()
    )


def test_feed_gaps(report):
    messages = [message(seconds) for seconds in (EPOCH_OFFSET, 29, 330, 659, 3 * 3600)]
    assert report(audits.feed_gaps, messages=messages) == once(
        (at(30), at(330), 10), (at(660), at(3 * 3600), 338)
    )


def test_unknown_codes(report):
    messages = [
        make_post_message(0, "", lang="EN"),
        make_post_message(1, "", lang=""),
        message(2),
        message(EPOCH_OFFSET),
    ]
    assert report(audits.unknown_codes, messages=messages, **LABELS) == once(
        ("dim_language", "", 1, at(1), at(1)),
        ("dim_language", "na", 2, at(EPOCH_OFFSET), at(2)),
        ("dim_event_type", "like", 2, at(EPOCH_OFFSET), at(2)),
    )


def test_top_words_truncation_loss(report):
    fifty_words = " ".join(
        f"w{first}{second}" for first in "bcdfg" for second in "bcdfghjklm"
    )
    posts = [
        (0, "a", None, fifty_words),
        (29, "a", "und", "zed"),
        (30, "a", None, "zed zed zed"),
    ]
    assert report(audits.top_words_truncation_loss, posts=posts) == once(
        ("zed", 4, 3, 0.25)
    )


def test_truncation_loss_reuses_counts_without_rescanning_posts(spark, archive_dir):
    assert "stored_posts" not in get_physical_plan(
        audits.top_words_truncation_loss(spark, archive_dir)
    )


def test_blocklist_impact(report):
    entries = [("spam", "termo")] * 2 + [
        ("Spam", "termo"),
        ("spam", "other"),
        ("", "termo"),
    ]
    entries += [("bad.example", "dominio"), ("a.bad.example", "dominio")]
    posts = texts(
        "#spam spam http://a.bad.example",
        "spam http://bad.example http://notbad.example",
    )
    assert report(audits.blocklist_impact, posts=posts, blocklist=entries) == once(
        ("spam", "termo", 4, 2, 1),
        ("Spam", "termo", 0, 0, 0),
        ("spam", "other", 0, 0, 0),
        ("bad.example", "dominio", 2, 2, 1),
        ("a.bad.example", "dominio", 1, 1, 1),
    )


def test_blocklist_escapes(report):
    hosts = [
        "me@a.bad.example:80",
        "bad.example).",
        "bad.example).",
        "a.bad.example",
        "xbad.example.",
    ]
    entries = [("bad.example", "dominio")] * 2 + [("a.bad.example", "dominio")]
    posts = texts(*(f"http://{host}" for host in hosts))
    assert report(audits.blocklist_escapes, posts=posts, blocklist=entries) == once(
        ("me@a.bad.example:80", "a.bad.example", "a.bad.example", 1),
        ("bad.example).", "bad.example", "bad.example", 2),
    )


def test_state_sizing(report):
    messages = [message(seconds) for seconds in (0, 1, 30, 60, 90)] + [
        make_post_message(600, "tea cup cup")
    ]
    assert report(audits.state_sizing, messages=messages) == once(
        ("event_facts", TODAY, 3, at(60)), ("word_facts", TODAY, 2, at(600))
    )


def test_reconcile_late_posts(report):
    messages = [
        make_post_message(0, ""),
        message(90),
        (DAY, make_post_message(29, "")),
        (DAY, make_post_message(30, "")),
    ]
    assert report(streams.reconcile_late_posts, messages=messages) == once(
        (at(0), "en", "txt", 2, 1)
    )
