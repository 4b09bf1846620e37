"""Synthetic edge-case rows to append to a sample archive. Some are deliberately malformed."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedtally.sources.inputs import SCHEMAS
from tests.support import DAY, at, commit, message, make_post_message, make_post_uri

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{'tipo': 'post'}",
    "{}",
]
MALFORMED_PAYLOADS += [f"{payload},null] junk" for payload in (message(), commit())]

MANY_WORDS = " ".join(
    "w" + "".join(letters) for letters in product("abcdefgh", repeat=2)
)

TEXTS = [
    None,
    "",
    " \t\n",
    "The quick QUICK fox, it's ok",
    "Não sei: AÇÃO don't e-mail 2024 ht-tp",
    "#Spark #spark #a #2024 #big_data #the #one#two ##three",
    "see HTTPS://WWW.Bad.example/a#top and http://a.io/?next=http://b.bad.example",
    "(http://bad.example), http://ab https://u@bad.example:80?x=1 http://notbad.example",
    "http://intranet http://x.intranet http://a_b.example http://axb.example http://.bad.example",
    "今日は、晴れ #東京 𠀀𠀁 𠀀𠀁𠀂 #𠀀 😀😀😀",
    "red\u00a0fox\tblue\nsky\x0bgrey\x0cdawn\rcafe\u0301 #cafe\u0301s",
    "spam #spam SPAM spammer loud #loud",
    MANY_WORDS,
    " ".join(f"#tag{i}" for i in range(120)),
    "x" * 40_000 + " last #last",
]

BLOCKLIST = [
    ("spam", "termo"),
    ("spam", "termo"),
    ("spam", "dominio"),
    ("LOUD", "termo"),
    (" fox", "termo"),
    ("the", "termo"),
    ("bad.example", "dominio"),
    ("b.bad.example", "dominio"),
    ("intranet", "dominio"),
    ("a_b.example", "dominio"),
    ("quick", "other"),
    ('a "quoted",\nterm\\', "termo"),
    ("", "dominio"),
    (None, "termo"),
    ("blue", None),
]

MESSAGES = [
    *MALFORMED_PAYLOADS,
    message() + " and more",
    message() + message(),
    message()[:-1],
    *(make_post_message(i, text, f"odd{i % 3}") for i, text in enumerate(TEXTS * 2)),
    make_post_message(1, "nul\0inside #nul\0tag http:\0//nul.example"),
    make_post_message(2, "#escaped http://escaped.example")
    .replace("#", "\\u0023")
    .replace("/", "\\/"),
    make_post_message(2, "#escaped http://escaped.example").replace("/", "\\u002F"),
    make_post_message(3, "an escaped type").replace('"post"', '"p\\u006fst"'),
    *(
        message(4, "post", langs=langs, embed_tipo=embed, texto=text)
        for langs, embed, text in [
            (["pt-BR", "en"], "x.images", 12),
            (["EN"], "record.video", True),
            ([], "x.external", {"nested": [1, "two"]}),
            ([None, "en"], "x.recordWithMedia", ["list"]),
            ([""], "x.IMAGES", None),
            (["pt_BR"], 7, "text"),
            ("en", {"images": 1}, "text"),
            ([5], None, "text"),
        ]
    ),
    message(5, "POST", texto="not a post"),
    message(
        5, "like", texto="a like with text #liked", langs=["en"], extra={"post": 1}
    ),
    message(5, "", ""),
    message(5, None),
    message(5, did=None),
    message(5, 3, 4),
    *(
        message(timestamp=ts)
        for ts in (None, "1742252400", "NaN", True, [1], 1e300, -1e18)
    ),
    *(message(timestamp=ts) for ts in (0, 0, 29.999999, 30, -1, -100_000.5)),
    message(tipo="post", timestamp=0, texto="undated #undated http://undated.example"),
    message(
        tipo="post", timestamp=-45, texto="earlier #earlier http://earlier.example"
    ),
    *(
        message(seconds, did="hasty")
        for seconds in (100, 100, 130, 159, 159.5, 159.999999, 160)
    ),
    *(message(seconds, did="pausing") for seconds in (-3600, -1800, 0.000001)),
    *(message(seconds) for seconds in (-3600.000001, -3600, 7229.999999, 7230)),
]

FRAMES = [
    *MALFORMED_PAYLOADS,
    commit() + "}",
    commit()[:-2],
    json.dumps({"kind": "commit", "did": "ann", "commit": None}),
    json.dumps({"kind": "commit", "did": "ann", "commit": "create"}),
    json.dumps({"kind": "identity", "did": "ann", "time_us": 1}),
    *(commit(i, rkey=f"t{i}", text=text, langs=["en"]) for i, text in enumerate(TEXTS)),
    commit(rkey="2", text="nul\0", langs="en", embed="x.images"),
    commit(
        rkey="3",
        text=5,
        langs=[None, 3, ["en"]],
        embed={"$type": "x.video", "more": {}},
    ),
    commit(rkey="4").replace(', "record": {}', ""),
    commit(rkey="5").replace('"record": {}', '"record": "text"'),
    commit(rkey=None, text="no key"),
    commit(did=None, text="no author"),
    *(
        json.dumps({**json.loads(commit(rkey="untimed")), "time_us": time_us})
        for time_us in (None, "17", 1.5, -5_000_000)
    ),
    commit(9, rkey="t3", operation="update", text="edited"),
    commit(9, rkey="t4", operation="delete"),
    commit(
        9, rkey="t4", operation="update", text="edited at the instant of its deletion"
    ),
    commit(9, rkey="unseen", operation="update", text="never created"),
    *(
        commit(
            seconds,
            "like",
            f"fan{seconds}",
            subject={"uri": make_post_uri("ann", "t0")},
        )
        for seconds in (-1, 0, 0, 600, 600.000001)
    ),
    commit(5, "repost", "bob", subject={"uri": make_post_uri("ann", "t0")}),
    commit(5, "like", "bob", "odd", subject=make_post_uri("ann", "t0")),
    *(
        commit(20, rkey=child, reply={"parent": {"uri": make_post_uri("ann", parent)}})
        for child, parent in ["aa", "bc", "cb", "db", "ez", "fe", "ge", "gf"]
    ),
    *(
        commit(30, "follow", follower, f"f{i}", subject=followed)
        for i, (follower, followed) in enumerate(
            [
                "ab",
                "ab",
                "ba",
                "bc",
                "cc",
                "xy",
                ("", "x"),
                ("x", None),
                ("x", 5),
                (6, "x"),
            ]
        )
    ),
    commit(30, "follow", "x", "object", subject={"uri": "y"}),
    commit(31, "follow", "x", "escaped", subject="z").replace("graph", "gr\\u0061ph"),
]

_LAST_EVENING_OFFSET = -3 * DAY

POSTS = [
    *(
        (at(_LAST_EVENING_OFFSET + i), f"odd{i % 3}", lang, content_type, text)
        for i, (text, (lang, content_type)) in enumerate(
            product(TEXTS, [("en", "txt"), (None, None), ("", "img")])
        )
    ),
    *[(at(_LAST_EVENING_OFFSET), "twice", None, None, None)] * 2,
    *(
        (
            at(_LAST_EVENING_OFFSET + seconds),
            author,
            "en",
            "txt",
            "exactly twenty chars",
        )
        for seconds, author in [
            (0, "a"),
            (600, "b"),
            (600, "b"),
            (1200, "c"),
            (1800.000001, "d"),
        ]
    ),
    (datetime(1970, 1, 1, tzinfo=UTC), "undated", "en", "txt", "undated #spark"),
    (datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), "", "en", "txt", "earlier #spark"),
    (at(_LAST_EVENING_OFFSET + 3600), "ann", "en", "txt", "on the stroke of midnight"),
]


def write_edge_case_archive(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample archive to `output_dir`, appending the edge-case rows."""
    frames = [(-1 - i, at(40), payload) for i, payload in enumerate(FRAMES)]
    extra_rows = {
        "feed_frames": frames + frames[10:20],
        "topic_messages": [
            (-1 - i, 0, at(5), payload) for i, payload in enumerate(MESSAGES)
        ],
        "stored_posts": [
            (-1 - i, event_time, at(_LAST_EVENING_OFFSET + 60), "post", *rest)
            for i, (event_time, *rest) in enumerate(POSTS)
        ],
        "blocklist": BLOCKLIST,
    }
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, [])
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)
