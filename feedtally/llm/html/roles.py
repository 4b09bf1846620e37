"""Element role hints derived from tag names and attribute tokens, used as model features."""

from __future__ import annotations

import re
from functools import lru_cache

# Block-level tags, grouped by kind. All other elements are treated as inline.
KINDS = {
    "text": "",
    "page": "html body",
    "main": "main",
    "article": "article",
    "section": "section",
    "box": "div center details hgroup",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset search",
    "control": "button label legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p",
    "quote": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
}

# Common keywords in class, id and role attributes, grouped by the role they usually indicate.
HINTS = {
    "content": "article content entry main post story text body prose blog",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager tabs skip",
    "header": "header masthead topbar top head logo brand branding hdr",
    "footer": "footer foot bottom copyright legal colophon contentinfo imprint ftr",
    "sidebar": "sidebar side aside widget widgets rail complementary secondary",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot banner promo "
    "promotion sponsor sponsored",
    "form": "form newsletter subscribe subscription signup login search",
    "links": "related recommended popular trending more share sharing social tags teaser",
    "comments": "comment comments commentlist cmt discussion disqus reply replies respond "
    "responses feedback reactions",
    # No keywords, because elements with classes like "overflow-hidden" or "hidden-print" are visible.
    "hidden": "",
}

KIND = {name: index for index, name in enumerate(KINDS)}
KIND_BY_TAG = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
HINT = {name: 1 << index for index, name in enumerate(HINTS)}

_HINT_BY_TOKEN = {
    token: HINT[name] for name, tokens in HINTS.items() for token in tokens.split()
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords long enough to match as substrings of concatenated names, and "ad" prefixes like "adbox".
_LONG_WORDS = "|".join(token for token in _HINT_BY_TOKEN if len(token) > 5)
_EMBEDDED_HINT = re.compile(f"{_LONG_WORDS}|menu|nav$|^ad(?=box|unit|block|wrap|cont)")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN_CLASSES = {
    "hidden",
    "is-hidden",
    "visually-hidden",
    "sr-only",
    "screen-reader-text",
}
_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}


@lru_cache(maxsize=4096)
def hints_of(attributes: str) -> int:
    """Return the `HINT` bitmask for a start tag's attributes."""
    mask = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            mask |= extract_hint_mask(value)
        if _is_hiding_attribute(name, value):
            mask |= HINT["hidden"]
    return mask


def extract_hint_mask(text: str) -> int:
    """Return the `HINT` bitmask for the keywords in an attribute value or caption."""
    mask = 0
    for token in map(str.lower, _TOKEN.findall(text)):
        for keyword in (
            [token] if token in _HINT_BY_TOKEN else _EMBEDDED_HINT.findall(token)
        ):
            mask |= _HINT_BY_TOKEN[keyword]
    return mask


def _is_hiding_attribute(attribute: str, value: str) -> bool:
    if attribute == "class":
        return not _HIDDEN_CLASSES.isdisjoint(value.strip("\"'").split())
    return (
        attribute == "hidden"
        or attribute == "style"
        and bool(_HIDDEN_STYLE.search(value))
    )
