"""Single-pass HTML parser that builds a tree of block elements and tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from feedtally.llm.html.roles import HINT, KIND, KIND_BY_TAG, hints_of

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# End-tag patterns for elements whose content is never rendered as text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea select noscript template iframe svg video audio".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("input select textarea button".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_PROSE_KINDS = {
    KIND[kind] for kind in ("title", "heading", "paragraph", "quote", "item", "cell")
}


@dataclass(slots=True)
class Node:
    """A block element, or a run of text between block elements. Only leaves hold text.

    Nodes are indexed in document order, so a node's descendants follow it up to `end` (exclusive).
    """

    tag: str
    kind: int
    hints: int
    parent: int
    depth: int
    end: int
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes. The first node is the root, which is its own parent."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    while builder.open:
        builder.close()
    return builder.nodes


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, declarations and EOF have an empty name."""
    position = 0
    while markup := _MARKUP.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if (
            tag in _NON_RENDERED_END_PATTERNS
            and not slash
            and not attributes.endswith("/")
        ):
            position = _NON_RENDERED_END_PATTERNS[tag].search(html, position).end()
    yield html[position:], False, "", ""


@dataclass(slots=True)
class _HiddenElement:
    """An inline element whose text is skipped, nested inside `depth` open blocks."""

    tag: str
    depth: int
    unclosed: int = 0


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("", KIND["page"], 0, 0, 0, 1)]
        self.open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        # Depth of the open-element stack when the current link started.
        self._link_depth = 0
        self._hidden_by: _HiddenElement | None = None

    def add_text(self, text: str) -> None:
        if self._hidden_by or not self._pending and text.isspace():
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pending.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        parent = self.nodes[self.open[-1]]
        parent.controls += tag in _CONTROL_TAGS
        hints = hints_of(attributes) if attributes else 0
        if tag == "button" and parent.kind in _PROSE_KINDS:
            # Drop the button label but keep the surrounding sentence in a single block.
            self._start_inline(tag, HINT["hidden"])
        elif tag in KIND_BY_TAG:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.nodes[self.open[-1]].tag
            ) == "p" or open_tag in implied_end_tags:
                self.close()
            self._begin(tag, KIND_BY_TAG[tag], hints)
        elif tag in ("br", "hr"):
            self._flush()
        elif tag not in _VOID_TAGS and tag not in _NON_RENDERED_END_PATTERNS:
            self._start_inline(tag, hints)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if (hidden := self._hidden_by) and hidden.tag == tag:
            hidden.unclosed -= 1
            self._hidden_by = hidden if hidden.unclosed else None
        elif self._open_tags.get(tag):
            while self.close().tag != tag:
                pass
        elif tag in ("p", "br"):
            self._flush()

    def close(self) -> Node:
        """Close the innermost element, collapsing it to a leaf if its only child is a text node."""
        self._flush()
        node = self.nodes[self.open.pop()]
        last = self.nodes[-1]
        if node.depth and last.kind == KIND["text"] and self.nodes[-2] is node:
            node.text, node.link_chars = last.text, last.link_chars
            self.nodes.pop()
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth > len(self.open):
            self._link_depth = 0
        if self._hidden_by and self._hidden_by.depth > len(self.open):
            self._hidden_by = None
        return node

    def _start_inline(self, tag: str, hints: int) -> None:
        """Open an inline element, treating a standalone one with a non-content hint as a block."""
        parent = self.nodes[self.open[-1]]
        parent.inline_tags += 1
        if self._hidden_by or hints & HINT["hidden"]:
            self._hidden_by = self._hidden_by or _HiddenElement(tag, len(self.open))
            self._hidden_by.unclosed += tag == self._hidden_by.tag
        elif (
            hints & ~HINT["content"]
            and not self._pending
            and parent.kind not in _PROSE_KINDS
        ):
            self._begin(tag, KIND["box"], hints)
        if tag == "a":
            self._link_depth = len(self.open)

    def _begin(self, tag: str, kind: int, hints: int) -> None:
        self._flush()
        self._add(tag, kind, hints)
        self.open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _add(self, tag: str, kind: int, hints: int) -> Node:
        node = Node(
            tag, kind, hints, self.open[-1], len(self.open), len(self.nodes) + 1
        )
        self.nodes.append(node)
        return node

    def _flush(self) -> None:
        """Flush the buffered text into a leaf node."""
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            leaf = self._add("", KIND["text"], 0)
            leaf.text, leaf.link_chars = text, min(self._link_chars, len(text))
        self._pending.clear()
        self._link_chars = 0
