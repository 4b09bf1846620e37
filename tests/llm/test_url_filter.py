"""Tests for URL rules and block propagation through redirects and canonical links."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedtally.llm import queries
from feedtally.llm.url_filter import (
    extract_html_aliases,
    classify_urls,
    extract_header_aliases,
)
from feedtally.llm.urls import canonicalize_url
from feedtally.llm.warc import parse_records, build_warc_record
from tests.llm.corpus import has_extras, records, with_extra_columns
from tests.support import collect_multiset, make_df, rows

LINKS_SCHEMA = "url STRING, target STRING"
RULES_SCHEMA = "host STRING, path STRING, action STRING"


def make_urls_df(spark, *urls):
    return make_df(spark, "url STRING", ((url,) for url in urls))


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "x." * 20_000 + "net"
    expected = [
        ("http://a.COM/x?q#f", "a.com", "/x", "com/", "allow"),
        (
            "https://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://É.org?u=http://a.net/es/", "É.org", "", None, "allow"),
        ("ftp://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.net.:80/x/../es/", "a.net.:80", "/x/../es/", None, "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("https://b.org:80/", "b.org:80", "/", None, "allow"),
        ("http://b.org:80/", "b.org:80", "/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_extra_columns(
        make_urls_df(spark, *(case[0] for case in expected)), "verdict", "Host"
    )
    actual = records(
        classify_urls(
            pages_df, queries.build_url_rules(spark), make_df(spark, LINKS_SCHEMA, [])
        )
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        expected
    )
    assert all(map(has_extras, actual))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, low_limits):
    blocked_url = "http://bad.net/es/1"
    chain = [f"http://hop.org/{i}" for i in range(40)]
    links = [
        *zip(chain, [*chain[1:], "https://ok.com/"], strict=True),
        ("http://ok.com/", blocked_url),
    ]
    links += [(f"http://fan.org/{i}", blocked_url) for i in range(30)] * 2
    links += [("http://p.org/", "http://q.org/"), ("http://q.org/", "http://p.org/")]
    links += [
        ("http://p.org/", None),
        (None, blocked_url),
        ("http://p.org/", "mailto:x"),
        (blocked_url, "mailto:x"),
    ]
    pages_df = make_urls_df(
        spark,
        chain[0] + "?utm_source=x",
        "http://fan.org/7",
        "http://ok.com/",
        "http://p.org",
    )
    classified_df = classify_urls(
        pages_df, queries.build_url_rules(spark), make_df(spark, LINKS_SCHEMA, links)
    )
    assert set(rows(classified_df, "host", "verdict", "blocked_via")) == {
        ("hop.org", "block", blocked_url),
        ("fan.org", "block", blocked_url),
        ("ok.com", "allow", None),
        ("p.org", "allow", None),
    }


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("A.org", "/", "block"), ("a.org", "/", "allow"), ("b.org", None, "block")]
    rules += [(None, "/", "block"), ("c.org", "/", "maybe"), ("c.org", "/", None)]
    pages_df = make_urls_df(spark, "http://a.org/", "http://b.org", "http://c.org/")
    classified_df = classify_urls(
        pages_df, make_df(spark, RULES_SCHEMA, rules), make_df(spark, LINKS_SCHEMA, [])
    )
    assert dict(rows(classified_df, "host", "verdict")) == {
        "a.org": "allow",
        "b.org": "block",
        "c.org": "allow",
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        make_urls_df(spark),
        make_df(spark, RULES_SCHEMA, []),
        make_df(spark, LINKS_SCHEMA, []),
    ).isEmpty()


def test_extracts_aliases_from_html(spark):
    expected = {
        '<LINK href="/a?x=1&amp;y=2" REL="canonical">': "https://s.org/a?x=1&y=2",
        "<link rel=canonical href=b.html>": "https://s.org/dir/b.html",
        "x" * 500_000 + "<link rel='canonical' href='//t.org/c'/>": "https://t.org/c",
        """<meta http-equiv="Refresh" content="0; URL='http://u.org/'">""": "http://u.org/",
        "<link rel=canonical href=d><base target=_top><BASE href=/v2/>": "https://s.org/v2/d",
        '<base href="//w.org/x/"><base href=/no/><link rel=canonical href=e>': "https://w.org/x/e",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<!-- <link rel="canonical" href="/no"> -->': None,
        '<script>"<link rel=canonical href=/no>"</script>': None,
        None: None,
    }
    pages_df = make_df(
        spark,
        "url STRING, html STRING",
        (("https://s.org/dir/p?q", h) for h in expected),
    )
    assert collect_multiset(extract_html_aliases(pages_df), "target") == {
        (url,): 1 for url in expected.values() if url
    }


def test_extracts_aliases_from_archived_response_headers(spark):
    # These responses are synthetic test data.
    expected = {
        "301 Moved\r\nLocation: https://t.org/a": "https://t.org/a",
        "302 Found\r\nlocation: ../b?x=1": "https://s.org/dir/../b?x=1",
        '200 OK\r\nLink: </n>; rel=next, </c>; title="c"; REL="home canonical"': "https://s.org/c",
        "200 OK\r\nLink: <d>;rel=canonical, </canonical>; rel=preload": "https://s.org/dir/d",
        "200 OK\r\nRefresh: 0; url=/e": "https://s.org/e",
        '200 OK\r\nLink: </no>; rel="canonical-feed"': None,
        "404 Not Found\r\nLink: </>; rel=canonical": None,
        "201 Created\r\nLocation: /no": None,
        "301 Moved\r\nLocation:": None,
        "301 Moved": None,
        None: None,
    }
    data = [("https://s.org/dir/p", head) for head in expected] + [
        (None, [*expected][0])
    ]
    block = F.concat(F.lit("HTTP/1.1 "), "head", F.lit("\r\n\r\n"))
    record = build_warc_record({"WARC-Target-URI": F.col("url")}, block).alias("record")
    archive_df = make_df(spark, "url STRING, head STRING", data * 2).select(record)
    responses_df = with_extra_columns(
        parse_records(archive_df), "name", "value", "link", "base"
    )
    assert collect_multiset(extract_header_aliases(responses_df), "target") == {
        (url,): 2 for url in expected.values() if url
    }
    assert (
        len(
            collect_multiset(
                extract_header_aliases(responses_df, redirects=(301, 308)), "target"
            )
        )
        == 4
    )
    assert extract_header_aliases(responses_df.limit(0)).isEmpty()


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@Host.ORG.:443?b=2&utm_medium=x&a=1#top": "http://host.org/?a=1&b=2",
        "http://host.org:443/A/./b/../../../c/..": "http://host.org:443/",
        "http://host.org/.well-known//x?": "http://host.org/.well-known//x",
        "mailto:me": None,
        None: None,
    }
    urls_df = make_urls_df(spark, *expected)
    assert dict(rows(urls_df.select("url", canonicalize_url(F.col("url"))))) == expected


def test_job_classifies_every_page(spark, samples):
    classified_rows = records(
        queries.classify_page_urls(spark, str(samples / "sf0.01"))
    )
    assert (
        len(classified_rows)
        == queries.read_table(spark, str(samples / "sf0.01"), "pages").count()
    )
    for row in classified_rows:
        matching_rules = [
            (host + path, action)
            for host, path, action in queries.URL_RULES
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert (row["rule"], row["verdict"]) == longest_match
