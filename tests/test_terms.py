"""Tests for word, hashtag and domain extraction.

Covers fixed examples, plus random texts checked against a pure Python reference.
"""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtally.functions import text
from feedtally.operators.terms import (
    extract_all_occurrences,
    count_within_posts,
    extract_occurrences,
)
from feedtally.vocabulary import STOPWORDS, TERM_KINDS
from tests.support import collect_multiset, make_df, rows

WHITESPACE = " \t\n\x0b\x0c\r"

TEXT_FRAGMENTS = [
    *WHITESPACE,
    *"#_/:.-'7aXxÇß語𠀀😀",
    "\u00a0",
    "\u0301",
    "http",
    "HTTPS://",
    "http://",
    "the",
]


def collect_terms(spark, value, kind):
    posts_df = make_df(spark, "text STRING", [(value,)])
    return [term for (term,) in rows(extract_occurrences(posts_df, kind))]


@pytest.mark.parametrize(
    ("value", "words"),
    [
        ("The quick QUICK fox, it's ok", ["quick", "quick", "fox"]),
        ("Não sei: AÇÃO don't e-mail 2024", ["sei", "ação", "dont", "email"]),
        (
            "example.com/x @ann.test httpd xHTTPx ht-tp",
            ["examplecomx", "anntest", "http"],
        ),
        ("今日は、晴れ #東京", ["今日は晴れ"]),
        ("red\u00a0fox\tblue\x0bsky", ["redfox", "blue", "sky"]),
        ("𠀀𠀁 𠀀𠀁𠀂", ["𠀀𠀁𠀂"]),
        ("ΟΔΟΣ İZMİR TAXI", ["οδος", "izmir", "taxi"]),
        ("", []),
        (None, []),
    ],
)
def test_extracts_words(spark, value, words):
    assert collect_terms(spark, value, "word") == words


@pytest.mark.parametrize(
    ("value", "hashtags"),
    [
        (
            "#Spark #spark #a #2024 #big_data #the",
            ["spark", "spark", "2024", "big_data", "the"],
        ),
        ("#one#two https://a.example/page#top", ["one", "two", "top"]),
        ("#cafe\u0301s #東京 #𠀀 #٣٣", ["cafe", "東京"]),
        (None, []),
    ],
)
def test_extracts_hashtags(spark, value, hashtags):
    assert collect_terms(spark, value, "hashtag") == hashtags


@pytest.mark.parametrize(
    ("value", "domains"),
    [
        ("see HTTPS://WWW.Example.com/a#top", ["www.example.com"]),
        (
            "(http://a.io), http://ab https://u@b.org:80?x=1",
            ["a.io),", "u@b.org:80?x=1"],
        ),
        (
            "http://a.example/?to=http://b.example bare.example/x",
            ["a.example", "b.example"],
        ),
        (None, []),
    ],
)
def test_extracts_domains(spark, value, domains):
    assert collect_terms(spark, value, "domain") == domains


def test_extract_host_strips_other_url_components_and_punctuation(spark):
    raw_domains = [
        "u:pw@a.example:80?x=@y",
        "a.example).",
        "a.example#b@c",
        "...",
        "a@b@c.example",
    ]
    hosts_df = make_df(spark, "domain STRING", zip(raw_domains)).select(
        text.extract_host(F.col("domain"))
    )
    assert rows(hosts_df) == [
        ("a.example",),
        ("a.example",),
        ("a.example",),
        ("",),
        ("c.example",),
    ]


def test_long_text_is_not_truncated(spark):
    value = "filler " * 100_000 + "x" * 500_000 + " #last http://last.example"
    occurrences_df = extract_all_occurrences(make_df(spark, "text STRING", [(value,)]))
    assert collect_multiset(occurrences_df.select("kind", F.length("term"))) == {
        ("word", 6): 100_000,
        ("word", 500_000): 1,
        ("word", 4): 1,
        ("hashtag", 4): 1,
        ("domain", 12): 1,
    }


def reference_terms(value: str) -> Counter:
    """Count words, hashtags and domains in pure Python, scanning character by character."""
    lowered, counts = value.lower(), Counter()
    for token in lowered.translate(dict.fromkeys(map(ord, WHITESPACE), " ")).split(" "):
        word = "".join(filter(str.isalpha, token))
        if "http" not in token and len(word) >= 3:
            counts["word", word] += 1
    for after_hash in lowered.split("#")[1:]:
        tag = take_while(
            after_hash, lambda char: char.isalpha() or char in "0123456789_"
        )
        if len(tag) >= 2:
            counts["hashtag", tag] += 1
    while lowered:
        if lowered.startswith(("http://", "https://")):
            lowered = lowered.partition("://")[2]
            domain = take_while(lowered, lambda char: char not in WHITESPACE + "/")
            lowered = lowered.removeprefix(domain)
            if len(domain) >= 3:
                counts["domain", domain] += 1
        else:
            lowered = lowered[1:]
    return counts


def take_while(value: str, predicate) -> str:
    return value[
        : next((i for i, char in enumerate(value) if not predicate(char)), len(value))
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join), min_size=60
    )
)
def test_random_texts_match_python_reference(spark, texts):
    posts_df = make_df(spark, "post INT, text STRING", enumerate(texts))
    expected = {
        (post_id, *term): count
        for post_id, value in enumerate(texts)
        for term, count in reference_terms(value).items()
    }
    actual = {
        (post_id, kind, term): count
        for kind in TERM_KINDS
        for post_id, term, count in rows(count_within_posts(posts_df, kind))
    }
    assert actual == expected
    assert collect_multiset(extract_all_occurrences(posts_df)) == {
        (post_id, kind, term): count
        for (post_id, kind, term), count in expected.items()
        if kind != "word" or term not in STOPWORDS
    }
