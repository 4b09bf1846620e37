"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from feedtally.llm import queries, simhash
from feedtally.llm.simhash import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_near_duplicate_edges,
)
from feedtally.sources.scratch import Scratch
from tests.llm.corpus import documents, has_extras, prose, records, with_extra_columns
from tests.support import make_df, rows

LONG_TEXT = prose(1, 70_000)
EDGE_CASE_DOCS = [
    (5, LONG_TEXT),
    (3, LONG_TEXT + " one more sentence"),
    (7, "Two\tWORDS"),
    (8, "two words"),
    (9, "ÉCOLE"),
    (10, "école"),
    (12, None),
    (11, " \n"),
    (13, prose(2, 80)),
    (13, prose(2, 80)),
    (13, prose(3, 80)),
    (None, prose(3, 80)),
    (None, prose(4, 80)),
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            groups |= dict.fromkeys(
                groups[src] | groups[dst], groups[src] | groups[dst]
            )
    return groups


def near_groups(fingerprints: set[int], max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_rows(docs: list[tuple]) -> Counter:
    hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = near_groups({value for _, value in hashes}, 4)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (i for i, v in hashes if v in groups[value] and i is not None), default=None
        )

    return Counter((doc_id, value, get_min_doc_id(value)) for doc_id, value in hashes)


@pytest.mark.parametrize(("distance", "max_list"), [(4, 2048), (4, 6), (0, 6), (7, 20)])
def test_connected_components_match_brute_force(spark, monkeypatch, distance, max_list):
    monkeypatch.setattr(simhash, "MAX_LIST", max_list)
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    fingerprints += [rng.getrandbits(20) for _ in range(40)]
    for _ in range(300):
        changed_bytes = rng.sample(range(8), rng.randint(1, min(distance + 2, 8)))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << 8 * b + rng.randrange(8) for b in changed_bytes)
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = make_df(spark, "fingerprint LONG", ((value,) for value in signed))
    with Scratch(spark) as scratch:
        edges = rows(find_near_duplicate_edges(scratch, fingerprints_df, distance))
    assert find_connected_components(signed, edges) == near_groups(signed, distance)


def test_groups_edge_case_documents(spark):
    actual = records(
        mark_near_duplicates(
            with_extra_columns(documents(spark, EDGE_CASE_DOCS), "fingerprint")
        )
    )
    summary = Counter(
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in actual
    )
    assert summary == expected_rows(EDGE_CASE_DOCS) and all(map(has_extras, actual))


def test_deduplication_keeps_one_row_per_group(spark, low_limits):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_DOCS + [(100 + n, "two words") for n in range(30)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [3, 7, 9, 10, 11, 13, 13, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()


def test_job_outputs_hex_fingerprints(spark, samples):
    table = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    expected = expected_rows(list(zip(table["doc_id"], table["text"], strict=True)))
    actual = rows(queries.find_near_duplicate_groups(spark, str(samples / "sf0.001")))
    assert sorted(actual) == sorted(
        (i, f"{value:016x}", group) for i, value, group in expected
    )
