"""Tests for source mixing: token targets, upsampling caps, blocks and reproducibility."""

from __future__ import annotations

from collections import Counter
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from feedtally.llm import queries
from feedtally.llm.mixing import permute_index, plan_mix
from tests.llm.corpus import documents, records, with_extra_columns
from tests.support import collect_multiset, rows


def make_numbered_document(doc_id: int, n_tokens: int, source: str | None) -> tuple:
    """Build a document row in which each token encodes the document ID and its position."""
    return (
        doc_id,
        " \n".join(f"{doc_id}:{position}" for position in range(n_tokens)),
        "en",
        source,
    )


CORPUS = [
    *(make_numbered_document(n, 7 * n, "a") for n in range(30)),
    make_numbered_document(40, 30_000, "a"),
    *(make_numbered_document(50 + n, 11, "B") for n in range(3)),
    *(make_numbered_document(60 + n, 900, "é") for n in range(4)),
    *(make_numbered_document(70 + n, 1500, None) for n in range(5)),
    (80, None, None, "empty"),
]


def compute_expected_targets(sizes: dict) -> dict:
    """Compute token targets, redistributing the excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while True:
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if tokens_per_weight * weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: tokens_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(usage: list[dict]) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sizes[row["source"]]
        assert abs(sampled_tokens[row["source"]] - row["target"]) <= 0.5
        assert 0 <= row["taken"] <= 3 * row["size"]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = with_extra_columns(documents(spark, CORPUS), "taken", "block", "source_no")
    mix = queries.plan_standard_mix(docs)
    return records(mix.usage()), records(mix.blocks(docs))


def test_sources_meet_capped_targets(mixed):
    usage, _ = mixed
    assert_meets_targets(usage)
    assert len(usage) == len(CORPUS)
    assert {row["taken"] for row in usage if row["source"] == "B"} == {33}


def test_block_tokens_match_reported_usage(mixed):
    usage, blocks = mixed
    token_counts = Counter(token for block in blocks for token in block["text"].split())
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == Counter({row["doc_id"]: row["taken"] for row in usage})
    assert max(token_counts.values()) == 3
    assert sorted(block["slot"] for block in blocks) == list(range(len(blocks)))
    assert (
        max(Counter(b["source"] for b in blocks if b["n_tokens"] != 1024).values()) <= 3
    )
    for block in blocks:
        assert len(block["text"].split()) == block["n_tokens"]
        assert [int(line.split(":")[0]) for line in block["text"].split("\n")] == block[
            "doc_ids"
        ]


def test_blocks_are_independent_of_row_order_and_partitioning(spark, mixed):
    docs = documents(spark, reversed(CORPUS)).repartition(5)
    actual = records(queries.plan_standard_mix(docs).blocks(docs))
    assert sorted(actual, key=str) == sorted(mixed[1], key=str)


def test_shard_source_counts_have_multinomial_variance(spark):
    docs = documents(
        spark,
        [
            make_numbered_document(1, 4000, "x"),
            make_numbered_document(2, 4000, "y"),
            make_numbered_document(3, 9, "z"),
        ],
    )

    def get_weight(source, _):
        return F.when(source == "x", 1).when(source == "y", 3)

    slots_df = plan_mix(docs, get_weight, block_tokens=2, shard_blocks=20).slots
    counts = collect_multiset(slots_df, "source_no", "shard")
    assert {source for source, _ in counts} == {0, 1}
    first_source_counts = [counts[0, shard] for shard in range(200)]
    assert pvariance(first_source_counts) == pytest.approx(20 * 0.25 * 0.75, rel=0.3)


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f"), (2, "")]
    )
    mix = queries.plan_standard_mix(docs)
    assert collect_multiset(mix.usage(), "doc_id", "taken") == {
        (1, 2): 2,
        (1, 1): 1,
        (None, 3): 1,
        (2, 0): 1,
    }
    assert sorted(mix.blocks(docs).first().text.split()) == list("aabbcdef")


@pytest.mark.parametrize("values", [[], [(1, None)]])
def test_empty_corpus_produces_no_blocks(spark, values):
    docs = documents(spark, values)
    mix = queries.plan_standard_mix(docs)
    assert rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(values)
    assert mix.blocks(docs).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_is_bijective(spark, size):
    permuted_cols = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(key) for key in "ab"
    )
    first, second = zip(*rows(spark.range(size).select(*permuted_cols)), strict=True)
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or first != second


def test_mixing_job_meets_targets(spark, samples):
    assert_meets_targets(
        records(queries.compute_source_mix(spark, str(samples / "sf0.001")))
    )
