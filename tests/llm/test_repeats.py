"""Tests for prefix-free parsing and substring deduplication, using a brute-force reference."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from feedtally.llm import exchange, queries, repeats
from feedtally.llm.prefix_free import PrefixFreeParser
from feedtally.llm.repeats import CHUNK_BYTES, remove_duplicate_spans
from feedtally.session import default_settings
from tests.llm.corpus import documents, has_extras, prose, records, with_extra_columns
from tests.support import collect_multiset


def compute_removal_masks(input_rows: list[tuple], length: int) -> dict[tuple, bytes]:
    """Return a mask for each (doc_id, text), where 1 marks a byte to remove."""
    encoded = {
        (doc_id, text): (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in input_rows
    }
    min_ranks: dict[bytes, float] = {}
    for rank, data in sorted(encoded.values()):
        for start in range(len(data) - length + 1):
            min_ranks.setdefault(data[start : start + length], rank)
    masks = {}
    for key, (rank, data) in encoded.items():
        masks[key] = mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_ranks[data[start : start + length]] < rank:
                mask[start : start + length] = b"\1" * length
    return masks


def assert_matches_reference(spark, input_rows: list[tuple], length: int = 50) -> dict:
    docs = with_extra_columns(documents(spark, input_rows), "kept_text")
    actual = records(remove_duplicate_spans(docs, length))
    masks = compute_removal_masks(input_rows, length)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        input_rows
    )
    for row in actual:
        mask = masks[row["doc_id"], row["text"]]
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert spans == [match.span() for match in re.finditer(b"\1+", mask)]
        expected_bytes = compress(
            (row["text"] or "").encode(), (not is_removed for is_removed in mask)
        )
        assert row["kept_bytes"] == bytes(expected_bytes) and has_extras(row)
    return {row["doc_id"]: row for row in actual}


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"ab", b"abcdefgh", b"\xff" * 9])),
        min_size=1,
    ),
    st.integers(16, 51),
)
def test_corpus_order_sorts_suffixes(parts, depth):
    texts = [b"".join(part) for part in parts]
    parser = PrefixFreeParser(depth)
    data = b"".join(texts)
    phrases = parser.parse(data, np.array([len(text) for text in texts]))
    phrase_indices, trigger_distances, is_new = parser.corpus_order(
        parser.pieces(data, phrases)
    )
    actual = [
        data[start : start + depth]
        for start in phrases.trigger[phrase_indices] - trigger_distances
    ]
    all_substrings = (
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert actual == sorted(all_substrings)
    assert is_new.tolist() == [
        a != b for a, b in zip([None, *actual], actual, strict=False)
    ]


def test_removes_only_duplicate_spans_from_edge_case_documents(spark):
    passage = prose(1, 40)
    long_text = prose(2, 100_000)
    assert len(long_text) > CHUNK_BYTES + 100
    rows_by_id = assert_matches_reference(
        spark,
        [
            (-5, passage),
            (1, f"<{passage[:49]}>"),
            (2, f"<{passage[:50]}|{passage[60:110]}{passage[5:55]}"),
            (3, f"{prose(3, 30)} {prose(3, 30)}"),
            (4, "z" * 3000),
            (5, "z" * 70 + "!" + "z" * 49 + "?" + "z" * 5000),
            (6, long_text[CHUNK_BYTES - 30 : CHUNK_BYTES + 30] + long_text[-50:]),
            (7, long_text),
            (8, None),
            (9, ""),
            (10, prose(4, 30)),
            (10, prose(4, 30)),
            (10, prose(4, 30) + passage),
            (11, "\0" * 50 + "é"),
            (12, "\0" * 50 + "è!"),
            (None, prose(5, 30) + passage),
            (None, prose(5, 30)),
        ],
    )
    assert (rows_by_id[12]["kept_bytes"], rows_by_id[12]["kept_text"]) == (
        b"\xa8!",
        "!",
    )
    assert (
        rows_by_id[1]["kept_text"] == rows_by_id[1]["text"]
        and rows_by_id[8]["kept_text"] == ""
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_highly_repetitive_text_with_and_without_hot_triggers(
    spark, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(repeats, "HOT_DOCUMENTS", 2)
        monkeypatch.setattr(exchange, "SHARD_BYTES", 5000)
        monkeypatch.setattr(exchange, "MAX_DIRECT_SHARDS", 3)
    rng = Random(as_if_huge)
    blocks = [prose(seed, 3) for seed in range(12)]
    texts = ("".join(rng.choices(blocks, k=rng.randrange(25))) for _ in range(200))
    assert_matches_reference(spark, list(enumerate(texts)), length=41)


def test_removes_spans_from_documents_duplicated_across_partitions(spark):
    first = (1, prose(1, 40))
    second = (2, prose(1, 40) + "!")
    partitions = [[second], [first, second], [second]]
    docs = reduce(
        DataFrame.union,
        (documents(spark, partition).coalesce(1) for partition in partitions),
    )
    with default_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        assert collect_multiset(
            remove_duplicate_spans(docs), "doc_id", "kept_text"
        ) == {first: 1, (2, "!"): 3}


def test_treats_null_id_rows_as_separate_documents(spark, monkeypatch):
    doc_counts = []
    original_hot_triggers = repeats._hot_triggers

    def spy_hot_triggers(shared_df: DataFrame) -> np.ndarray:
        doc_counts.append(shared_df.count())
        return original_hot_triggers(shared_df)

    monkeypatch.setattr(repeats, "_hot_triggers", spy_hot_triggers)
    removed_text = prose(1, 20)
    retained_text = prose(2, 20)
    assert_matches_reference(
        spark,
        [
            (1, removed_text),
            *((None, f"{removed_text} {n} {retained_text}") for n in range(60)),
        ],
    )
    assert doc_counts == [61]


def test_handles_empty_and_duplicate_free_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
    assert_matches_reference(spark, [(1, prose(1, 50)), (2, "short")])


def test_job_reports_digests_of_retained_bytes(spark, samples):
    table = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    input_rows = list(zip(table["doc_id"], table["text"], strict=True))
    expected = set()
    for (doc_id, text), mask in compute_removal_masks(input_rows, 50).items():
        digest = sha256(
            bytes(compress(text.encode(), (not is_removed for is_removed in mask)))
        ).hexdigest()
        expected.add(
            (doc_id, len(mask), sum(mask), len(re.findall(b"\1+", mask)), digest)
        )
    assert (
        set(queries.deduplicate_passages(spark, str(samples / "sf0.001")).collect())
        == expected
    )
