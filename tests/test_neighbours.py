"""Test that related-word search avoids producing one row per word pair, using synthetic posts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest

from feedtally.models import related_words
from tests.support import blocklist, rows, stored_posts, traffic

WORDS = ["zz" + "".join(letters) for letters in product("abcdefghijkl", repeat=2)]
BLOCKED_TERMS = [WORDS[0], WORDS[1], "rare"]


def texts(count):
    rng = random.Random(4)
    random_posts = [["hub", *rng.choices(WORDS, k=10), "hub"] for _ in range(count)]
    return random_posts + [
        [word, "company"] for word in ("rare", "tiec", "tiea", "tied", "tieb")
    ]


def collect_candidates(spark, posts):
    posts_df = stored_posts(spark, [(0, "a", "en", " ".join(words)) for words in posts])
    blocklist_df = blocklist(spark, *((term, "termo") for term in BLOCKED_TERMS))
    return sorted(
        rows(related_words.find_blocklist_candidates(posts_df, blocklist_df, limit=3))
    )


def reference_candidates(posts):
    pair_counts = Counter(
        (a, b)
        for words in posts
        for (i, a), (j, b) in permutations(enumerate(words), 2)
        if abs(i - j) <= 4 and a != b
    )
    totals = Counter(a for a, _ in pair_counts.elements())
    vectors = defaultdict(dict)
    for (a, b), count in pair_counts.items():
        if (pmi := math.log(count / (totals[a] / totals.total() * totals[b]))) > 0:
            vectors[a][b] = pmi * math.log1p(count)
    for term in sorted(BLOCKED_TERMS):
        term_vector, candidates = vectors[term], []
        for word, word_vector in vectors.items():
            if word not in BLOCKED_TERMS and (
                shared := term_vector.keys() & word_vector.keys()
            ):
                norm_product = math.hypot(*term_vector.values()) * math.hypot(
                    *word_vector.values()
                )
                cosine = (
                    sum(
                        term_vector[context] * word_vector[context]
                        for context in shared
                    )
                    / norm_product
                )
                candidates.append((-round(cosine, 9), word, len(shared)))
        for rank, (negated_cosine, word, shared) in enumerate(
            sorted(candidates)[:3], 1
        ):
            yield term, rank, word, pytest.approx(-negated_cosine, abs=2e-9), shared


def test_word_pairs_are_batched_into_arrays(spark):
    with traffic(spark) as metrics:
        results = collect_candidates(spark, texts(1000))
    assert results == list(reference_candidates(texts(1000)))
    assert 0 < metrics.total() < len(WORDS) ** 2 / 2


def test_candidates_match_reference_with_small_block_and_batch_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr("feedtally.operators.neighbours.PAIRS_PER_BLOCK", 400)
    monkeypatch.setattr("feedtally.operators.neighbours.NEIGHBOURS_PER_BLOCK", 250)
    monkeypatch.setattr(related_words, "WEIGHTS_PER_LOT", 30)
    assert collect_candidates(spark, texts(70)) == list(reference_candidates(texts(70)))


@pytest.mark.parametrize("posts", [[["rare"]], [["none", "listed"]]])
def test_blocked_terms_without_neighbours_return_no_rows(spark, posts):
    assert collect_candidates(spark, posts) == []
