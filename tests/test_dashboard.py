"""Tests for fact tables, the blocklist and dashboard panels on small, hand-verifiable inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import product

import pytest

from feedtally import CountingRules, TimeRange
from feedtally.operators import joins, panels
from feedtally.operators.blocklist import match_blocklist, remove_blocked
from feedtally.operators.dimensions import build_time_dimension
from feedtally.operators.events import clean_events
from feedtally.operators.facts import (
    build_closed_word_facts,
    event_facts,
    keep_top_words,
    term_facts,
)
from tests.support import (
    T0,
    at,
    collect_multiset,
    blocklist,
    make_df,
    message,
    make_payloads_df,
    make_post_message,
    rows,
    stored_posts,
)

HOUR = TimeRange(T0, at(3600))


def build_event_facts(spark, *messages):
    return event_facts(clean_events(make_payloads_df(spark, *messages)))


def make_labels_df(spark, **labels_by_code):
    return make_df(spark, "code STRING, label STRING", labels_by_code.items())


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    facts_df = build_event_facts(
        spark, message(-0.000001), message(0), message(29.999999), message(30)
    )
    assert collect_multiset(facts_df, "window_start", "window_end", "cnt") == {
        (at(-30), at(0), 1): 1,
        (at(0), at(30), 2): 1,
        (at(30), at(60), 1): 1,
    }


def test_top_words_are_limited_per_window_and_language_with_alphabetical_tiebreak(
    spark,
):
    posts = [
        (0, "a", "en", "ccc bbb aaa ddd ddd"),
        (1, "a", "pt", "zzz"),
        (30, "a", "en", "yyy"),
    ]
    counts_df = term_facts(stored_posts(spark, posts), "word")
    top_words_df = keep_top_words(counts_df, CountingRules(words_per_window=2))
    assert set(rows(top_words_df, "word")) == {("ddd",), ("aaa",), ("zzz",), ("yyy",)}


@pytest.mark.parametrize(
    ("seconds", "text", "closed"),
    [(90, "word", [("first",)]), (89.999999, "word", []), (500, "the #1", [])],
)
def test_window_closes_only_when_later_word_advances_watermark(
    spark, seconds, text, closed
):
    posts_df = stored_posts(
        spark, [(0, "a", "en", "first"), (seconds, "a", "en", text)]
    )
    assert rows(build_closed_word_facts(posts_df), "word") == closed


@pytest.mark.parametrize(("seconds", "closed"), [(40, [("first",)]), (39.999999, [])])
def test_window_closes_with_lateness_shorter_than_window_duration(
    spark, seconds, closed
):
    texts = [(0, "first"), (seconds, "word"), (50, "the")]
    posts_df = stored_posts(
        spark, [(offset, "a", "en", text) for offset, text in texts]
    )
    assert (
        rows(
            build_closed_word_facts(posts_df, CountingRules(lateness_seconds=10)),
            "word",
        )
        == closed
    )


def test_time_dimension(spark):
    sunday_offset = -(24 + 23) * 3600
    seconds = [
        sunday_offset + offset
        for offset in (21_570, 21_600, 43_200, 64_800, 64_801, -30)
    ]
    dim_time_df = build_time_dimension(
        build_event_facts(spark, *map(message, seconds))
    ).orderBy("window_start")
    assert rows(dim_time_df, "hour", "weekday_num", "weekday", "day_part") == [
        (23, 6, "Saturday", "noite"),
        (5, 0, "Sunday", "madrugada"),
        (6, 0, "Sunday", "manha"),
        (12, 0, "Sunday", "tarde"),
        (18, 0, "Sunday", "noite"),
    ]


def test_totals_count_whole_windows_and_are_null_when_empty(spark):
    facts_df = build_event_facts(
        spark, message(-1), message(0), message(3629, "other"), message(3630)
    )
    assert rows(panels.activity_totals(facts_df, HOUR)) == [(2, None, 1, None, None)]
    assert rows(panels.activity_totals(facts_df, TimeRange(at(1), at(2)))) == [
        (None,) * 5
    ]


def test_languages_are_counted_by_label(spark):
    lang_tags = (
        ["pt"] * 4 + ["tl"] * 2 + ["xx"] * 2 + ["outro", "und", "nb", "nn", "en"]
    )
    facts_df = build_event_facts(
        spark, *(make_post_message(0, "", lang=tag) for tag in lang_tags), message()
    )
    labels_df = make_labels_df(
        spark,
        pt="Português",
        outro="Outro",
        nb="Norsk",
        nn="Norsk",
        en="Inglês",
        und="Z",
    )
    assert rows(panels.posts_by_language(facts_df, labels_df, HOUR, limit=4)) == [
        (1, "Outro", 5),
        (2, "Português", 4),
        (3, "Norsk", 2),
        (4, "Inglês", 1),
    ]


def test_percentages_exclude_unlabelled_content_types(spark):
    embeds = ["images", "images", "images", None, "video"]
    facts_df = build_event_facts(
        spark, *(message(0, "post", embed_tipo=embed) for embed in embeds)
    )
    panel_df = panels.posts_by_content_type(
        facts_df, make_labels_df(spark, img="Imagem", txt="Texto"), HOUR
    )
    assert rows(panel_df) == [(1, "Imagem", 3, 75.0), (2, "Texto", 1, 25.0)]


def test_hide_blocked_flag_controls_term_filtering(spark):
    facts_df = term_facts(
        stored_posts(spark, [(0, "a", "en", "spam spam spammer loud")]), "word"
    )
    blocklist_df = blocklist(
        spark,
        ("spam", "termo"),
        ("LOUD", "termo"),
        ("loud", "dominio"),
        (None, "termo"),
    )
    filtered_df = panels.top_terms(facts_df, "word", blocklist_df, HOUR)
    unfiltered_df = panels.top_terms(
        facts_df, "word", blocklist_df, HOUR, hide_blocked=False, limit=2
    )
    assert rows(filtered_df) == [(1, "loud", 1), (2, "spammer", 1)]
    assert rows(unfiltered_df) == [(1, "spam", 2), (2, "loud", 1)]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_domain_matching_equals_naive_suffix_matching(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    domains = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("ab.", repeat=length)
    ]
    blocked_domains = ["a", "ab.b", "b.b.b", ".b", "ba.", "a..b", "_", "%"]
    blocklist_df = blocklist(
        spark, *((entry, "dominio") for entry in blocked_domains * 2), ("b", "termo")
    )
    domains_df = make_df(spark, "domain STRING", zip(domains))
    expected_matches = [
        (domain, entry)
        for domain, entry in product(domains, blocked_domains)
        if domain == entry or domain.endswith(f".{entry}")
    ]
    matches_df = match_blocklist(domains_df, blocklist_df, "domain")
    assert sorted(rows(matches_df, "domain", "entry")) == sorted(expected_matches)
    allowed_domains = set(domains) - {domain for domain, _ in expected_matches}
    assert sorted(rows(remove_blocked(domains_df, blocklist_df, "domain"))) == sorted(
        zip(allowed_domains)
    )


def test_latest_posts_break_ties_by_id(spark):
    posts_df = stored_posts(
        spark, [(offset, "a", None, None) for offset in (0, 3600, 3600, 3600.5, 10)]
    )
    latest_df = panels.latest_posts(posts_df, HOUR, limit=3)
    assert rows(latest_df, "place", "event_id") == [(1, 2), (2, 1), (3, 4)]


def test_time_range_normalizes_to_utc_and_rejects_start_after_end():
    non_utc_end = T0.astimezone(timezone(timedelta(hours=9)))
    assert TimeRange.recent(1, non_utc_end) == TimeRange(datetime(2025, 3, 17, 22), T0)
    assert TimeRange.recent(1, non_utc_end).end.date() == T0.date()
    with pytest.raises(ValueError, match="after its end"):
        TimeRange(at(1), at(0))
