"""Synthetic training pages for an unlabelled crawl.

Paragraphs sampled from the crawl are inserted into randomly generated layouts, so the article text
is known. Layouts range from semantic HTML5 to generic containers with uninformative names, so the
model learns to use tags and class names where available and to fall back on structure otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.html.dom import parse
from feedtally.llm.html.roles import HINTS
from feedtally.llm.rows import hash_sample
from feedtally.llm.workers import annotate

# Limit the text taken from each source page to what a layout needs.
_MAX_LINES = 60
_MAX_LINE_CHARS = 1500

_PLACEHOLDER_TEXT = (
    "This sentence stands in for the text of a page, if the sample has none to offer."
)

# Semantic HTML5 tag for each role.
_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "comments": "section",
}


def self_labelled(
    pages: DataFrame, sample_size: int = 200, layouts: int = 2000
) -> DataFrame:
    """Generate `layouts` pages with `html` and main `text`, using text from `sample_size` pages.

    Pages are sampled by a hash of `html`, so the result does not depend on row order.
    """
    sample_df = hash_sample(pages.select("html"), "html", sample_size)
    lines_df = annotate(
        sample_df, _extract_non_link_lines, "lines ARRAY<STRING>", F.col("html")
    )
    texts = sorted(row.lines for row in lines_df.select("lines").collect() if row.lines)
    texts = texts or [[_PLACEHOLDER_TEXT]]

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = (
                _LayoutGenerator(Random(n), texts[n % len(texts)])
                for n in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [generator.example() for generator in generators]
            )

    return pages.sparkSession.range(layouts).mapInArrow(
        generate_pages, "html STRING, text STRING"
    )


def _extract_non_link_lines(pages: list[bytes]) -> list[list[list[str]]]:
    trees = (parse(page.decode(errors="replace")) for page in pages)
    leaves = (
        [node for node in tree if node.text and not node.link_chars] for tree in trees
    )
    return [
        [
            [leaf.text[:_MAX_LINE_CHARS].strip() for leaf in page[:_MAX_LINES]]
            for page in leaves
        ]
    ]


class _LayoutGenerator:
    """Generator for a single random page. Component methods return HTML fragments."""

    def __init__(self, rng: Random, lines: list[str]) -> None:
        self.random, self.lines = rng, lines
        self.vocabulary = " ".join(lines).split()
        self.main_text: list[str] = []
        # Probabilities that a component gets a semantic HTML5 tag and a descriptive class name.
        self.tagged, self.named = rng.choice(
            [
                (1, 1),
                (1, 0.7),
                (1, 0),
                (0.5, 0.7),
                (0, 1),
                (0, 1),
                (0, 0.7),
                *[(0, 0)] * 3,
            ]
        )
        self.paragraph_tag = rng.choices(
            ["p", "div", "br"], [12, 2 if self.tagged else 5, 1]
        )[0]
        self.is_rich = self.chance(0.6)

    def example(self) -> dict[str, str]:
        content = self.article()
        if self.chance(0.5):
            before = self.some(0.2, self.menu, self.advert, self.notice)
            after = self.some(0.3, self.links, self.advert, self.comments, self.form)
            content = self.box("content", before + content + after, "main")
        columns = [self.some(0.2, self.sidebar), content, self.some(0.4, self.sidebar)]
        boilerplate_prob = self.random.choice([0, 0.3, 0.5, 0.5, 0.7, 0.7, 0.9])
        top = self.some(
            boilerplate_prob, self.notice, self.masthead, self.menu, self.advert
        )
        bottom = self.some(
            boilerplate_prob / 2, self.comments, self.links, self.form, self.advert
        )
        bottom += self.some(2 * boilerplate_prob, self.footer) + self.some(
            boilerplate_prob / 4, self.notice
        )
        if self.chance(0.08):
            html = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            html = self.wrapped(top + self.wrapped("".join(columns)) + bottom)
        if self.chance(0.93):
            html = f"<html><body>{html}</body></html>"
        return {"html": html, "text": "\n".join(self.main_text)}

    def article(self) -> str:
        div_weight = 1 if self.paragraph_tag == "p" else 8
        title_tag = self.random.choices(
            ["h1", "h2", "div", ""], [14, 4, div_weight, 3]
        )[0]
        title = title_tag and self.main(title_tag, self.words(1, 12))
        if title and self.chance(0.15):
            title = self.box("header", title)
        blocks = [
            self.block()
            for _ in range(self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 30]))
        ]
        if self.chance(0.4):
            builders = [
                self.advert,
                self.advert,
                self.links,
                self.form,
                self.sidebar,
                self.notice,
            ]
            for builder in self.random.sample(builders, self.random.randint(1, 2)):
                blocks.insert(self.random.randint(0, len(blocks)), builder())
        if self.chance(0.2):
            blocks = self.sections(blocks)
        body = "".join(blocks)
        if self.chance(0.3):
            body = self.box("content", body)
        body += self.some(0.12, self.links, self.footer, self.comments)
        if self.chance(0.08):
            return title + body
        if self.chance(0.08):
            return title + self.box("content", body, "article")
        return self.box("content", title + body, "article")

    def sections(self, blocks: list[str]) -> list[str]:
        size = self.random.choice([1, 1, 2, 4, 9])
        heading_prob = self.random.choice([0, 0.5, 1])
        tag = self.random.choice(["section", "div"])
        class_attr = self.name("content") * self.chance(0.4)
        template = self.random.choice(["{}", "{}", "<div>{}</div>"])
        groups = (
            template.format("".join(blocks[i : i + size]))
            for i in range(0, len(blocks), size)
        )
        return [
            f"<{tag}{class_attr}>{self.some(heading_prob, self.subheading)}{g}</{tag}>"
            for g in groups
        ]

    def block(self) -> str:
        if self.is_rich and self.chance(0.3):
            return self.random.choice(
                [self.subheading, self.listing, self.quote, self.table]
            )()
        max_words = self.random.choice([2, 30, 120])
        text = (
            self.random.choice(self.lines)
            if self.chance(0.7)
            else self.words(1, max_words)
        )
        if self.paragraph_tag == "br":
            return self.main("span", text) + "<br><br>"
        if self.chance(0.1):
            return f"<{self.paragraph_tag}>{self.main('b', text)}<br></{self.paragraph_tag}>"
        return self.main(self.paragraph_tag, text)

    def subheading(self) -> str:
        return self.main(self.random.choice(["h2", "h3"]), self.words(1, 8))

    def listing(self) -> str:
        max_words = self.random.choice([3, 10, 25])
        return f"<ul>{self.several(2, 6, lambda: self.main('li', self.words(1, max_words)))}</ul>"

    def quote(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            [
                ("blockquote", "p"),
                ("blockquote", "i"),
                ("pre", "code"),
                ("figure", "figcaption"),
            ]
        )
        return f"<{outer_tag}>{self.main(inner_tag, self.words(3, 40))}</{outer_tag}>"

    def table(self) -> str:
        n_cols = self.random.randint(2, 4)

        def build_row() -> str:
            return f"<tr>{self.several(n_cols, n_cols, lambda: self.main('td', self.words(1, 5)))}"

        return f"<table>{'<tbody>' * self.chance(0.5)}{self.several(1, 4, build_row)}</table>"

    def main(self, tag: str, text: str) -> str:
        """Record `text` as main text and render it as an article block, sometimes with a link."""
        self.main_text.append(text)
        words = escape(text).split(" ")
        if len(words) > 3 and self.is_rich and self.chance(0.25):
            link_start = self.random.randrange(len(words) - 1)
            link_end = min(link_start + self.random.randint(0, 5), len(words) - 2)
            words[link_start] = f"<a href=/>{words[link_start]}"
            words[link_end] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def masthead(self) -> str:
        tag = self.random.choice(["h1", "div", "div", "p", "a"])
        return self.box(
            "header", self.other(tag, 1, 4) + self.some(0.4, self.remark, self.menu)
        )

    def menu(self) -> str:
        return self.box("menu", self.link_list(longest=2))

    def links(self) -> str:
        return self.box("links", self.caption("links", 0.6) + self.link_list(longest=9))

    def notice(self) -> str:
        buttons = self.some(
            0.4, lambda: self.other("button", 1, 2), lambda: self.other("a", 1, 3)
        )
        return self.box("notice", self.remark() + buttons)

    def advert(self) -> str:
        content = self.other(self.random.choice(["span", "span", "a", "p"]), 1, 25)
        link = self.some(0.2, lambda: self.other("a", 1, 3))
        return self.box("advert", self.caption("advert", 0.1) + content + link)

    def form(self) -> str:
        fields = self.several(1, 2, lambda: self.other("label", 1, 6) + "<input>")
        button = self.some(0.7, lambda: self.other("button", 1, 2))
        return self.box(
            "form", self.some(0.4, self.label, self.remark) + fields + button
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.box(
                "links", f"<h3>{self.other('a', 2, 8)}</h3>{self.remark()}", "article"
            )

        def build_about() -> str:
            return self.some(0.7, self.label) + self.several(
                1, 2, lambda: self.other("p", 8, 60)
            )

        builders = [
            self.links,
            self.links,
            self.advert,
            self.form,
            build_teaser,
            build_about,
            build_about,
        ]
        return self.box(
            "sidebar", self.several(1, 3, lambda: self.random.choice(builders)())
        )

    def footer(self) -> str:
        closing_text = self.remark() + self.some(0.3, lambda: self.other("a", 1, 3))
        return self.box("footer", self.some(0.3, self.menu, self.remark) + closing_text)

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "span", "li", "article" if self.tagged else "div"]
        )
        author_tag = self.random.choice(["b", "a", "div", "h4", ""])
        class_attr = self.name("comments")
        body_class_attr = self.name("content")
        has_wrapper = self.chance(0.3)
        can_reply = self.chance(0.4)

        def build_comment() -> str:
            text = self.several(1, 2, lambda: self.other("p", 2, 80))
            text = f"<div{body_class_attr}>{text}</div>" if has_wrapper else text
            author = author_tag and self.other(author_tag, 1, 4)
            return f"<{tag}{class_attr}>{author}{text}{self.other('a', 1, 1) * can_reply}</{tag}>"

        thread = self.several(1, 7, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        if self.named == 1 and self.chance(0.15):
            return thread
        thread += self.some(0.3, self.form)
        return self.box("comments", self.caption("comments", 0.7) + thread)

    def link_list(self, longest: int) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 7, lambda: '<li>' + self.other('a', 1, longest))}</ul>"
        separator = self.random.choice([" ", " | ", " &gt; ", "<br>"])
        return self.several(2, 7, lambda: self.other("a", 1, longest) + separator)

    def caption(self, role: str, probability: float) -> str:
        """With the given probability, return a heading with a `role` keyword or random words."""
        role_heading = f"<h3>{self.random.randrange(100)} {self.random.choice(HINTS[role].split())}</h3>"
        return self.random.choice([role_heading, self.label()]) * self.chance(
            probability
        )

    def label(self) -> str:
        return self.other(self.random.choice(["h2", "h3", "h4"]), 1, 3)

    def remark(self) -> str:
        return self.other(self.random.choice(["p", "span"]), 3, 35)

    def other(self, tag: str, min_words: int, max_words: int) -> str:
        """Render a boilerplate element, whose text is not part of the article."""
        return f"<{tag}>{escape(self.words(min_words, max_words))}</{tag}>"

    def box(self, role: str, content: str, landmark_tag: str | None = None) -> str:
        landmark_tag = landmark_tag or _LANDMARK_TAGS.get(role)
        if landmark_tag and self.chance(self.tagged):
            class_attr = (
                self.name(role)
                if self.chance(0.8 if role == "comments" else 0.4)
                else ""
            )
            return f"<{landmark_tag}{class_attr}>{content}</{landmark_tag}>"
        class_attr = self.name(role)
        is_inline = (
            content.startswith("<span") and "<p" not in content and role != "content"
        )
        tag = (
            self.random.choice(["div", "p" if is_inline else "section", "div"])
            if class_attr
            else "div"
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def name(self, role: str) -> str:
        """Return an optional class attribute. Real names are often compounds like "post-comments"."""
        if not self.chance(self.named):
            return ""
        roles = [role, "content"] if self.chance(0.15) else [role]
        return (
            f' class="{"-".join(self.random.choice(HINTS[r].split()) for r in roles)}"'
        )

    def wrapped(self, content: str) -> str:
        """Nest `content` in random layout wrappers, sometimes named after other content they hold."""
        for _ in range(self.random.choice([0, 0, 0, 1, 1, 2, 3])):
            class_attr = self.name(
                self.random.choice(["sidebar", "content"])
            ) * self.chance(0.2)
            content = f"<div{class_attr}>{content}</div>"
        return f"<form>{content}</form>" if self.chance(0.015) else content

    def words(self, min_words: int, max_words: int) -> str:
        """Sample words from the source page, adding a numeric suffix to avoid duplicate blocks."""
        sampled = self.random.choices(
            self.vocabulary, k=self.random.randint(min_words, max_words)
        )
        return " ".join(word[:30] for word in sampled) + str(self.random.randrange(100))

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
