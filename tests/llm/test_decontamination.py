"""Tests for the phrase index and benchmark decontamination, using a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

from feedtally.llm import queries
from feedtally.llm.decontamination import mark_contamination
from feedtally.llm.phrase_index import PhraseIndex
from tests.llm.corpus import documents, has_extras, prose, records, with_extra_columns
from tests.support import assert_same_table, collect_multiset, make_df

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = " ".join(f"q{i}" for i in range(20))
THIRTEEN_GRAM = " ".join(QUESTION.split()[:13])

BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, THIRTEEN_GRAM.upper()),
    (10, THIRTEEN_GRAM),
    (3, "Étoile du Nord"),
    (4, "la " * 14),
    (5, "?!"),
    (6, None),
    (None, "nameless item"),
]
DOCUMENTS = [
    (1, f"{prose(1, 30)} {QUESTION.replace(' ', ', ')} {prose(2, 30)}"),
    (2, f"{THIRTEEN_GRAM} {prose(3, 247)}"),
    (3, f"{THIRTEEN_GRAM} {prose(3, 248)}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, "ÉTOILE-du_nord, but not étoile du nord"),
    (6, "la " * 40),
    (7, None),
    (8, ""),
    (9, f"{prose(4, 60_000)} {THIRTEEN_GRAM}"),
    (11, "a Nameless item"),
    (11, "a Nameless item"),
    (11, "another text under the same id"),
    (None, QUESTION),
]


def brute_force_overlap(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        terms = tokenize(item_text)
        size = min(len(terms), 13)
        ngrams = {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)} - {
            ()
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids |= {str(item_id)} - {"None"}
    return (
        len(tokens),
        len(hit_positions),
        tuple(sorted(item_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def assert_matches_brute_force(spark) -> list[dict]:
    docs = with_extra_columns(documents(spark, DOCUMENTS), "n_hit", "CONTAMINATED")
    actual = records(
        mark_contamination(docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(DOCUMENTS)
    for row in actual:
        overlap = (
            row["n_words"],
            row["n_hit"],
            tuple(row["item_ids"]),
            row["contaminated"],
        )
        assert overlap == brute_force_overlap(row["text"]) and has_extras(row)
    return actual


def test_edge_cases_match_brute_force(spark):
    contaminated_ids = {
        row["doc_id"]
        for row in assert_matches_brute_force(spark)
        if row["contaminated"]
    }
    assert contaminated_ids == {1, 2, 5, 6, 11, None}


def test_non_broadcast_join_matches_brute_force(spark, low_limits):
    assert_matches_brute_force(spark)


def test_empty_tables(spark):
    result_df = mark_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_multiset(result_df, "n_words", "n_hit", "contaminated") == {
        (20, 0, False): 1
    }
    assert mark_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()


def test_saved_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = [
        "the red fox",
        "see the big red fox",
        "fox red the",
        "red the the the fox",
        "the red",
    ]
    PhraseIndex.build(documents(spark, enumerate(texts))).save(str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrase_rows = [
        (1, ["the", "red", "fox"]),
        (2, ["the", "unicorn"]),
        (3, []),
        (4, None),
    ]
    phrases_df = make_df(spark, "phrase_id INT, terms ARRAY<STRING>", phrase_rows)
    columns = ("phrase_id", "doc_id", "start", "displacement")
    assert collect_multiset(index.search(phrases_df), *columns) == {(1, 0, 0, 0): 1}
    assert collect_multiset(index.search(phrases_df, slop=1), *columns) == {
        (1, 0, 0, 0): 1,
        (1, 1, 2, 1): 1,
    }


def test_overlap_job_matches_reference_sql(spark, samples):
    sample_dir = samples / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(
            queries.get_reference_sql("benchmark_overlap")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_overlap(spark, str(sample_dir)).toArrow(), expected
    )
