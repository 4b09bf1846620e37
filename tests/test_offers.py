"""Test the write volume of hashtag recommendation, using synthetic authors and posts."""

from __future__ import annotations

import random

from feedtally.models.recommendations import recommend_hashtags
from tests.support import blocklist, stored_posts, traffic


def test_materializes_lists_instead_of_individual_candidates(spark):
    rng, tags = random.Random(7), [f"#t{i}" for i in range(30)]
    posts = [(0, f"a{i}", "en", " ".join(rng.sample(tags, 6))) for i in range(500)]
    with traffic(spark) as metrics:
        result_df = recommend_hashtags(stored_posts(spark, posts), blocklist(spark))
    candidate_count = 500 * 6 * 20
    assert result_df.count() == 500 * 10
    assert 0 < metrics["written"] < candidate_count / 2
