"""Tests for main text extraction, using synthetic pages with layouts not seen in training."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm import queries
from feedtally.llm.html import MainTextExtractor, self_labelled
from feedtally.llm.html.dom import parse
from feedtally.llm.html.extraction import decode
from feedtally.llm.html.features import Forest, extract_node_features
from tests.llm.corpus import has_extras, prose, records, with_extra_columns
from tests.support import make_df, rows

TITLE, ONE, TWO, THREE, NOISE, CHAT = (
    " ".join(prose(seed, size).split())
    for seed, size in enumerate((6, 60, 45, 70, 14, 50))
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LAYOUTS = {
    "html5": f"""<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{CHAT}</p></article>
        <article><p>{CHAT}</p></article></section></main><aside><p>{CHAT}</p></aside>
        <footer><p>{NOISE}</p></footer>""",
    "named boxes": f"""<div id="cookieBar"><p>{NOISE}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="navbar">{MENU_HTML}</div><div class="entry">{ARTICLE_HTML}
        </div><div class="sidebar"><h3>About</h3><p>{CHAT}</p></div></div>
        <div class="comment-list">{f"<div><b>Kim</b><p>{CHAT}</p></div>" * 9}</div>
        <div id="footer">{NOISE}</div>""",
    "meaningless names": f"""<div class="c1">{MENU_HTML}</div><div class="c2"><div class="c3">{ARTICLE_HTML}
        </div><div class="c4"><h3>More</h3>{MENU_HTML}</div></div><div class="c5">{NOISE}</div>""",
    "inserts": f"""<nav>{MENU_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{ONE}
        <div class="ad-slot">{NOISE}</div><p>{TWO}<aside>{NOISE}</aside><p>{THREE}
        <form><label>Your mail</label><input><button>Send</button></form>
        <div class="share"><a href="#">Share</a> <a href="#">Print</a></div>
        <div class="comments"><p>{CHAT}</p></div><footer>{NOISE}</footer></article>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div class=copyright>{NOISE}</div>",
    "run-together names": f"""<div id=topnav>{MENU_HTML}</div><div id=maincontent>{ARTICLE_HTML}
        <div class=adbox>{NOISE}</div><div class=usercomments><p>{CHAT}<p>{CHAT}</div></div>""",
    "captions": f"""<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><h3>2 Comments</h3><p>{CHAT}</p><p>{CHAT}</p></div>""",
    "utility classes": f"""<nav>{MENU_HTML}</nav><article class="overflow-hidden"><h1>{TITLE}</h1>
        <p class="hidden-print">{ONE}</p><p>{TWO}</p><div hidden>{NOISE}</div><p>{THREE}</p>
        </article><footer>{NOISE}</footer>""",
    "bare": ARTICLE_HTML,
}


def make_html_df(spark, *pages):
    return make_df(spark, "html STRING", ((page,) for page in pages))


def blocks(html: str) -> list[str]:
    return [node.text for node in parse(html) if node.text]


@pytest.fixture(scope="module")
def extractor(spark, samples) -> MainTextExtractor:
    pages_df = queries.read_table(spark, str(samples / "sf0.001"), "pages")
    return MainTextExtractor.fit(self_labelled(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    html = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extractor.main_texts([html.encode()])[0].split("\n") == [
        TITLE,
        ONE,
        TWO,
        THREE,
    ]


def test_preserves_article_lists_quotes_and_tables(extractor):
    article_html = f"""{ARTICLE_HTML}<h2>Steps</h2><ol><li>Mix it</li><li>Bake it well</li></ol>
        <blockquote>{NOISE}</blockquote><table><tr><th>Size<th>Time<tr><td>Small<td>9</table>
        <p>See <a href="/x">the other recipe</a> for more on this.</p><p>End.</p>"""
    html = f"<body><nav>{MENU_HTML}</nav><article>{article_html}</article><footer>{NOISE}</footer>"
    assert extractor.main_texts([html.encode()])[0].split("\n") == blocks(article_html)


def test_handles_edge_case_pages(spark, extractor):
    expected = {
        None: "",
        "": "",
        "<script>never closed": "",
        f"<article><h1>{TITLE}</h1>{f'<p>{ONE}' * 5000}": "\n".join(
            [TITLE, *[ONE] * 5000]
        ),
        f"{'<div>' * 5000}<article>{ARTICLE_HTML}": "\n".join([TITLE, ONE, TWO, THREE]),
    }
    actual = records(
        extractor.extract(
            with_extra_columns(make_html_df(spark, *expected, *expected), "text")
        )
    )
    assert len(actual) == 2 * len(expected)
    assert all(
        row["text"] == expected[row["html"]] and has_extras(row) for row in actual
    )
    assert extractor.extract(make_html_df(spark)).isEmpty()


def test_fit_handles_empty_training_data(spark):
    assert self_labelled(make_html_df(spark, None), layouts=5).count() == 5
    untrained = MainTextExtractor.fit(make_df(spark, "html STRING, text STRING", []))
    assert rows(untrained.extract(make_html_df(spark, "<nav>a</nav>b")), "text") == [
        ("a\nb",)
    ]


def test_strips_markup_and_decodes_entities():
    html = """<!DOCTYPE html><style>p{}</style><script>a="</p>"</script><!-- <p>no</p> -->
        <P title="a>b">1 &lt; 2 <b>bo</b>ld&nbsp;\n &#233;&copy;<br>next<span hidden>no</span>
        <p>3 < 4 &amp;lt; &am</p>tail<select><option>no</select>"""
    assert blocks(html) == ["1 < 2 bold é©", "next", "3 < 4 &lt; &am", "tail"]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <span hidden>no <span>no</span> <b>no</b> no</span>b", ["a b"]),
        ("<p>a <span class='icon sr-only'>no</span>b", ["a b"]),
        (
            '<p>a <span class="overflow-hidden">b</span> <a id=hidden-costs>c</a>',
            ["a b c"],
        ),
        ("<p>a <button><b>Copy</b></button> b</p>c", ["a b", "c"]),
        (
            "<p>a <span hidden>never closed<p>b <button>never closed<p>c",
            ["a", "b", "c"],
        ),
    ],
)
def test_strips_only_hidden_text_and_button_labels_from_sentences(html, expected):
    assert blocks(html) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from('<p> </p> <div> </div> <li> <a> </a> < > " = & x'.split()))
)
def test_features_are_finite_and_independent_of_other_pages(fragments):
    page = "".join(fragments).encode()
    page_features = extract_node_features(Forest([page]))
    batch_features = extract_node_features(Forest([LAYOUTS["html5"].encode(), page]))
    assert (
        np.isfinite(page_features).all()
        and (batch_features[:, -page_features.shape[1] :] == page_features).all()
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labelling(seed):
    forest = Forest([b"<div><div><p>a<p>b</div><p>c</div><ul><li>d<li>e</ul>"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.index))

    def is_consistent(keep_mask: np.ndarray) -> bool:
        return (keep_mask == (forest.below(keep_mask & (forest.chars > 0)) > 0)).all()

    candidate_masks = map(np.array, product([False, True], repeat=len(log_odds)))
    best_mask = max(filter(is_consistent, candidate_masks), key=log_odds.dot)
    assert decode(forest, log_odds).tolist() == best_mask.tolist()


def test_job_extracts_all_sample_articles(spark, samples):
    def extract_expected_text(html: str) -> str:
        parts = re.split(
            r"</?(?:p|h1|br)>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        lines = (" ".join(unescape(part.replace("<b>", "")).split()) for part in parts)
        return "\n".join(filter(None, lines))

    pages = pq.read_table(samples / "sf0.1/pages.parquet").to_pylist()
    actual = dict(
        rows(
            queries.extract_page_texts(spark, str(samples / "sf0.1")), "page_id", "text"
        )
    )
    assert actual == {
        page["page_id"]: extract_expected_text(page["html"]) for page in pages
    }
