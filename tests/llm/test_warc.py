"""Tests for WARC I/O and not-modified revisit resolution. All records are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from random import Random

from feedtally.llm.revisits import resolve_revisits
from feedtally.llm.warc import parse_records, read_warc, write_warc
from tests.llm.corpus import has_extras, records, with_extra_columns
from tests.support import collect_multiset, make_df, rows

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)
BINARY_BODY = bytes(range(256)) * 4000


def record(
    warc_type: str,
    record_id: str,
    url: str,
    timestamp: int | None,
    block: bytes,
    more="",
) -> bytes:
    date = (
        "never"
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%FT%TZ}"
    )
    header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
    return (
        f"{header}warc-date:{date}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def make_response_record(
    record_id, url, timestamp, headers="", body=b"body", status=200, more=""
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    return record("response", record_id, url, timestamp, block, more)


def make_revisit_record(record_id, url, timestamp, headers="") -> bytes:
    block = f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    return record("revisit", record_id, url, timestamp, block, REVISIT_PROFILE_HEADER)


def parse_raw_records(spark, raw_records):
    return parse_records(
        make_df(spark, "record BINARY", ((raw,) for raw in raw_records)).repartition(3)
    )


def test_revisit_updates_only_allowed_headers(spark):
    original_headers = 'Content-Type: image/png\r\nETag: "1"\r\nVary: a\r\nVary: b\r\nX-Long: one\r\n two\r\n'
    revisit_headers = 'etag: "1"\r\nVARY: c\r\nContent-Length: 0\r\nContent-Type: text/plain\r\nAge: 3\r\n'
    original = make_response_record(
        "full", "https://A.org:443/p?b=1&a=2", 10, original_headers, BINARY_BODY
    )
    revisit = make_revisit_record(
        "again", "<http://a.org/p?a=2&b=1#x>", 20, revisit_headers
    )
    records_df = with_extra_columns(
        parse_raw_records(spark, [original, original, revisit, revisit]),
        "outcome",
        "capture",
    )
    first, second = records(resolve_revisits(records_df))
    assert first == second and has_extras(first) and first["capture"] == "extra"
    assert (first["outcome"], first["status"], first["payload"]) == (
        "resolved",
        200,
        BINARY_BODY,
    )
    assert [tuple(header.values()) for header in first["headers"]] == [
        ("Content-Type", "image/png"),
        ("X-Long", "one two"),
        ("etag", '"1"'),
        ("VARY", "c"),
        ("Age", "3"),
    ]


def test_revisit_resolution_outcomes(spark):
    url = "http://a.org/"
    weak_etag_url = "http://weak.org/"
    no_validator_url = "http://plain.org/"
    archive = [
        make_response_record("v1", url, 10, 'ETag: "1"\r\n', b"one"),
        make_response_record(
            "v2", url, 20, 'ETag: "2"\r\nLast-Modified: Monday\r\n', b"two"
        ),
        make_response_record("error", url, 25, status=500),
        make_response_record("marked", url, 26, more="WARC-Truncated: length\r\n"),
        make_response_record("cut", url, 27)[:-1],
        make_response_record("w", weak_etag_url, 10, 'ETag: W/"1"\r\n'),
        make_response_record("tie-a", no_validator_url, 10, body=b"a"),
        make_response_record("tie-b", no_validator_url, 10, body=b""),
        None,
        b"",
        b"\xff\xfe no record",
    ]
    refers_to_headers = REVISIT_PROFILE_HEADER + "WARC-Refers-To: v2\r\n"
    expected = {
        make_revisit_record("between", url, 15, 'ETag: "1"\r\n'): (
            "v1",
            "resolved",
            b"one",
        ),
        make_revisit_record("same instant", url, 20, 'ETag: "1"\r\n'): (
            "v1",
            "resolved",
            b"one",
        ),
        make_revisit_record("weak", url, 30, 'ETag: W/"2"\r\n'): (
            "v2",
            "resolved",
            b"two",
        ),
        make_revisit_record("dated", url, 30, "Last-Modified: Monday\r\n"): (
            "v2",
            "resolved",
            b"two",
        ),
        make_response_record("as response", url, 30, 'ETag: "2"\r\n', b"", 304): (
            "v2",
            "resolved",
            b"two",
        ),
        record("revisit", "r", url, 30, b"", refers_to_headers): (
            "v2",
            "resolved",
            b"two",
        ),
        make_revisit_record("stale", url, 30, 'ETag: "1"\r\n'): (
            "v2",
            "validator_mismatch",
            None,
        ),
        make_revisit_record("older", url, 30, "Last-Modified: Sunday\r\n"): (
            "v2",
            "validator_mismatch",
            None,
        ),
        make_revisit_record("strong", weak_etag_url, 30, 'ETag: "1"\r\n'): (
            "w",
            "validator_mismatch",
            None,
        ),
        make_revisit_record("bare", url, 30): ("v2", "unverified", None),
        make_revisit_record("tied", no_validator_url, 30): ("tie-b", "resolved", b""),
        make_revisit_record("early", url, 5): (None, "no_original", None),
        make_revisit_record("undated", url, None): (None, "no_original", None),
        make_revisit_record("nowhere", "", 30): (None, "no_original", None),
    }
    resolved_df = resolve_revisits(parse_raw_records(spark, [*archive, *expected]))
    actual = rows(resolved_df, "record_id", "original_id", "outcome", "payload")
    assert len(actual) == len(expected)
    for record_id, *result in actual:
        (expected_result,) = (
            value
            for key, value in expected.items()
            if f"ID: {record_id}\r".encode() in key
        )
        assert tuple(result) == expected_result, record_id


def test_resolution_with_skewed_url_matches_brute_force(spark, low_limits):
    rng = Random(0)
    urls = ["http://hot.org/"] * 30 + [f"http://{i}.org/" for i in range(10)]
    visits = [(f"{n:04}", rng.choice(urls), rng.randrange(300)) for n in range(600)]
    responses, revisits = visits[:25], visits[25:]
    archive = [make_response_record(*visit) for visit in responses] + [
        make_revisit_record(*visit) for visit in revisits
    ]

    def find_original_id(url: str, timestamp: int) -> str | None:
        return max(
            ((ts, rid) for rid, u, ts in responses if u == url and ts < timestamp),
            default=(0, None),
        )[1]

    actual = dict(
        rows(
            resolve_revisits(parse_raw_records(spark, archive)),
            "record_id",
            "original_id",
        )
    )
    assert actual == {
        record_id: find_original_id(url, ts) for record_id, url, ts in revisits
    }


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).isEmpty()


def test_round_trip_preserves_payloads_including_nested_warc(spark, tmp_path):
    nested_warc = b"\r\n\r\n".join(
        [b"", make_response_record("inner", "http://in.org/", 1), b"WARC/"]
    )
    bodies = [BINARY_BODY, nested_warc, b"", b"ends with blank lines\r\n\r\n"]
    archive = [
        make_response_record(f"r{n}", "http://a.org/", n, body=body)
        for n, body in enumerate(bodies)
    ]
    gzip_members = (gzip.compress(raw + b"\r\n\r\n") for raw in archive)
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    raw_df = read_warc(spark, str(tmp_path / "crawl.warc.gz"))
    assert rows(raw_df, "record") == [(raw,) for raw in archive]
    write_warc(raw_df, str(tmp_path / "copy"), compression="none")
    reloaded_df = parse_records(read_warc(spark, str(tmp_path / "copy")))
    assert collect_multiset(reloaded_df, "payload", "truncated") == {
        (body, False): 1 for body in bodies
    }
