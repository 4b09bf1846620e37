"""Deduplication of replayed posts, tested on synthetic data."""

from __future__ import annotations
from feedtally.plans.audits import repair_replayed_posts
from feedtally.sources.inputs import LiveInputs
from feedtally.sources.warehouse import POSTS
from tests.support import at, collect_multiset, rows, stored_posts, traffic


def test_duplicates_are_pre_aggregated_before_single_shuffle(spark, warehouse):
    unique_posts = [(seconds, "ann", "en", "once") for seconds in range(500)]
    warehouse.store(
        POSTS, stored_posts(spark, unique_posts + [(0, "bob", "en", "again")] * 500)
    )
    with traffic(spark) as metrics:
        deduplicated_df = repair_replayed_posts(spark, LiveInputs(warehouse))
    assert collect_multiset(deduplicated_df, "copies") == {(1,): 500, (500,): 1}
    assert 500 < metrics["shuffled"] < 600


def test_empty_input_returns_no_rows(spark, warehouse):
    assert repair_replayed_posts(spark, LiveInputs(warehouse)).isEmpty()
