"""Vectorised DOM node feature extraction for batches of pages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import attrgetter

import numpy as np

from feedtally.llm.html.dom import parse
from feedtally.llm.html.roles import HINT, KIND, extract_hint_mask

_SURROUNDING_KINDS = ("nav", "header", "footer", "aside", "form", "control")

# Text up to this length, such as "3 comments", may caption a container with one of these roles.
_MAX_CAPTION_CHARS = 24
_BOILERPLATE_CAPTION_MASK = (
    HINT["comments"] | HINT["advert"] | HINT["links"] | HINT["form"]
)


class Forest:
    """A batch of DOM trees flattened into arrays, with one entry per node in document order."""

    def __init__(self, pages: Sequence[bytes]) -> None:
        trees = [parse(page.decode("utf-8-sig", "replace")) for page in pages]
        self._nodes = [node for tree in trees for node in tree]
        sizes = np.array([len(tree) for tree in trees])
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.root = self.roots[self.page]
        self.index = np.arange(len(self._nodes))
        self.parent = self.column("parent") + self.root
        self.end = self.column("end") + self.root
        self.kind = self.column("kind")
        self.texts = [node.text for node in self._nodes]
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(self.texts))

    def column(self, field: str) -> np.ndarray:
        """Return a numeric field of every node as an array."""
        return np.fromiter(
            map(attrgetter(field), self._nodes), np.int64, len(self._nodes)
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestors = np.where(mask, self.index, self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.index != self.root), len(self.index)
        )

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of `values` within each node's page. Ties go to the first node."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        max_indices = np.where(is_max, self.index, len(values))
        return np.minimum.reduceat(max_indices, self.roots)[self.page]

    def holds(self, ancestors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Check element-wise whether `nodes` are equal to or descendants of `ancestors`."""
        return (ancestors <= nodes) & (nodes < self.end[ancestors])

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling indices, or -1 where there is none."""
        next_sibling = np.where(self.end < self.end[self.parent], self.end, -1)
        prev_sibling = np.full(len(next_sibling), -1)
        prev_sibling[next_sibling[next_sibling >= 0]] = self.index[next_sibling >= 0]
        return prev_sibling, next_sibling


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return an (n_features, n_nodes) matrix. A page's features do not depend on other pages."""
    roles = _NodeRoles(forest)
    stats = _SubtreeStats(forest)
    densities = stats.features()
    node_features = [*roles.kind.values(), *roles.hint.values(), *densities]
    parent_features = [values[forest.parent] for values in densities]
    context_features = [
        *_sibling_features(forest, stats),
        *_page_context_features(forest, roles, stats),
    ]
    return np.array([*node_features, *parent_features, *context_features], np.float32)


class _NodeRoles:
    """Boolean masks of node roles, derived from tags and attributes."""

    def __init__(self, forest: Forest) -> None:
        hints = forest.column("hints")
        self.kind = {name: forest.kind == kind_id for name, kind_id in KIND.items()}
        self.hint = {name: hints & bit > 0 for name, bit in HINT.items()}
        is_boilerplate_tag = np.any(
            [self.kind[name] for name in _SURROUNDING_KINDS], axis=0
        )
        self.surrounding = (
            is_boilerplate_tag | (hints & ~HINT["content"] > 0)
        ) & ~self.kind["page"]
        self.landmark = self.kind["article"] | self.kind["main"]
        self.content = (self.landmark | self.hint["content"]) & ~self.surrounding


class _SubtreeStats:
    """Text statistics for each node's subtree. "Prose" means text outside links."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.own_prose = forest.chars - forest.column("link_chars")
        self.chars, self.prose = forest.below(forest.chars), forest.below(
            self.own_prose
        )
        self.link_density = _safe_ratio(self.chars - self.prose, self.chars)
        self.share = _safe_ratio(self.prose, self.prose[forest.root])
        self.has_title = forest.below(forest.kind == KIND["title"]) > 0

    def features(self) -> list[np.ndarray]:
        subtree_sum = self.forest.below
        n_blocks = self.forest.below(self.forest.chars > 0)
        return [
            np.log1p(self.chars),
            np.log1p(n_blocks),
            np.log1p(
                _safe_ratio(
                    self.chars, subtree_sum(1 + self.forest.column("inline_tags"))
                )
            ),
            self.link_density,
            self.share,
            self.has_title,
            subtree_sum(self.forest.column("controls")) > 0,
            _safe_ratio(subtree_sum(self.forest.kind == KIND["paragraph"]), n_blocks),
        ]


def _sibling_features(forest: Forest, stats: _SubtreeStats) -> Iterator[np.ndarray]:
    n_siblings = forest.over_children(stats.chars > 0)[forest.parent]
    parent_kind_key = forest.parent * len(KIND) + forest.kind
    n_same_kind = np.bincount(parent_kind_key)[parent_kind_key]
    yield from (
        np.log1p(n_siblings),
        np.log1p(n_same_kind),
        _safe_ratio(n_same_kind, n_siblings),
    )
    yield _safe_ratio(stats.prose, stats.prose[forest.parent])
    log_chars = np.log1p(stats.chars)
    is_paragraph = forest.kind == KIND["paragraph"]
    for sibling in forest.neighbours():
        for feature in (log_chars, stats.link_density, is_paragraph, stats.has_title):
            yield np.where(sibling >= 0, feature[sibling], -1)


def _page_context_features(
    forest: Forest, roles: _NodeRoles, stats: _SubtreeStats
) -> Iterator[np.ndarray]:
    """Yield features for each node's ancestors and position relative to the title and densest text."""
    parent = forest.parent
    root = forest.root
    depth = forest.column("depth")
    has_title = stats.has_title
    prose_share = stats.share

    def is_inside(mask: np.ndarray) -> np.ndarray:
        return forest.nearest(mask) != root

    # An element with the title and much of the text wraps the article, even if marked as boilerplate.
    is_wrapper = has_title & ((prose_share > 0.4) | (forest.below(roles.content) > 0))
    in_boilerplate = is_inside(roles.surrounding & ~is_wrapper)
    boilerplate = forest.nearest(roles.surrounding)
    content = forest.nearest(roles.content)
    yield from (depth, roles.surrounding, in_boilerplate, content > boilerplate)
    yield from (
        np.where(boilerplate != root, feature[boilerplate], -1)
        for feature in (prose_share, has_title)
    )
    yield np.where(content != root, depth - depth[content], -1)
    yield np.where(content != root, has_title[content], -1)
    yield from map(
        is_inside, (roles.hint["comments"], roles.kind["header"] | roles.hint["header"])
    )
    yield is_inside(_has_boilerplate_caption(forest) & ~has_title)
    yield from (
        roles.kind[kind][parent] for kind in ("page", "article", "box", "cell", "item")
    )
    for mask in (roles.kind["article"], roles.landmark, roles.content):
        contains_match = forest.below(mask & ~in_boilerplate) > 0
        yield np.where(
            contains_match[root],
            2 * is_inside(mask & ~in_boilerplate) + contains_match,
            -1,
        )

    own_prose = stats.own_prose * ~in_boilerplate
    prose = forest.below(own_prose)
    offset = np.cumsum(own_prose) - own_prose
    yield from (
        _safe_ratio(chars, prose[root])
        for chars in (prose, prose[parent], offset - offset[root])
    )
    is_text_block = roles.kind["paragraph"] | (forest.chars > 0)
    yield from _relative_position_features(
        forest, depth, forest.over_children(prose * is_text_block) * ~is_text_block
    )
    heading_scores = (2 * roles.kind["title"] + roles.kind["heading"]) * (prose > 0)
    yield from _relative_position_features(
        forest,
        depth,
        heading_scores * (3 + (content > boilerplate) + (boilerplate == root)),
    )


def _has_boilerplate_caption(forest: Forest) -> np.ndarray:
    """Check whether each node's first child is a short caption containing a boilerplate keyword."""
    is_short = (forest.chars > 0) & (forest.chars <= _MAX_CAPTION_CHARS)
    has_caption = np.zeros(len(is_short), bool)
    for child in np.flatnonzero(
        is_short & (forest.parent == forest.index - 1)
    ).tolist():
        has_caption[child - 1] = (
            extract_hint_mask(forest.texts[child]) & _BOILERPLATE_CAPTION_MASK
        )
    return has_caption


def _relative_position_features(
    forest: Forest, depth: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return node positions relative to each page's top-scoring node, or -1 if none scores above 0."""
    anchor = forest.best_of_page(scores)
    common_ancestor = forest.nearest(forest.holds(forest.index, anchor))
    features = (
        depth - depth[common_ancestor],
        depth[anchor] - depth[common_ancestor],
        forest.index >= anchor,
    )
    return [np.where(scores[anchor] > 0, values, -1) for values in features]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
