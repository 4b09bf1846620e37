"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from feedtally.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    has_extras,
    junk,
    prose,
    records,
    with_extra_columns,
)
from tests.support import make_df

PASSAGE = prose(1000, 60)
QUESTION = prose(1001, 30)
CLEAN_DOCS = [
    (n, prose(n, 100 + 5 * n), "en", ["a", "b", None][n % 3]) for n in range(90)
]
JUNK_DOCS = [(100 + n, junk(2000 + n, 100 + 9 * n)) for n in range(45)]
EDGE_CASE_DOCS = [
    (200, prose(200, 30_000)),
    (201, prose(200, 30_000) + " A near copy."),
    (202, CLEAN_DOCS[1][1]),
    CLEAN_DOCS[2],
    (203, f"{prose(203, 100)} {PASSAGE}"),
    (204, f"{prose(204, 100)}\n{PASSAGE}"),
    (205, f"{prose(205, 100)} {QUESTION}"),
    (206, prose(200, 30_000)[5000:6000]),
    (None, prose(207, 100), None, None),
]
EXPECTED_RETAINED_IDS = Counter([*range(90), 200, 203, 204, None])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [(row[0], 0) for row in JUNK_DOCS]
    tables = {
        "documents": documents(spark, CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_DOCS),
        "labels": make_df(spark, "doc_id BIGINT, quality INT", labels),
        "benchmark": make_df(spark, "item_id BIGINT, text STRING", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    input_rows = CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_DOCS
    conflicting_columns = (
        "score",
        "fingerprint",
        "kept_text",
        "contaminated",
        "n_words",
    )
    docs = with_extra_columns(documents(spark, input_rows), *conflicting_columns)
    ids_before = Counter(row[0] for row in input_rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        ids_after = Counter(row["doc_id"] for row in records(result_df))
        dropped_ids.append(sorted((ids_before - ids_after).elements()))
        ids_before = ids_after
    assert dropped_ids == [[row[0] for row in JUNK_DOCS], [2, 201, 202], [206], [205]]
    expected_texts = {row[0]: row[1] for row in input_rows} | {
        204: prose(204, 100) + "\n"
    }
    for row in records(docs):
        assert (row["text"], row["n_chars"]) == (
            expected_texts[row["doc_id"]],
            len(row["text"]),
        )
        assert has_extras(row)


def test_pipeline_builds_blocks_from_retained_documents(spark, folder):
    blocks = records(corpus_pipeline.run(spark, folder))
    sampled_ids = {doc_id for block in blocks for doc_id in block["doc_ids"]}
    assert sampled_ids <= set(EXPECTED_RETAINED_IDS) and len(sampled_ids) > 50
    assert {block["source"] for block in blocks} == {"a", "b", "web", None}
    # Allow for rounding each of the four source targets to whole tokens.
    retained_tokens = sum(range(100, 550, 5)) + 30_360
    assert abs(sum(block["n_tokens"] for block in blocks) - retained_tokens) <= 2


@pytest.mark.parametrize(("number", "kept"), [(1, [1]), (2, [1, 2, 3]), (3, [1, 2, 3])])
def test_stages_handle_null_and_blank_text(spark, folder, number, kept):
    docs = documents(spark, [(1, None), (2, ""), (3, " ")])
    result_df = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert sorted(result_df.collect()) == [
        row for row in sorted(docs.collect()) if row.doc_id in kept
    ]


def test_all_stages_handle_empty_input(spark, folder):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty()


@pytest.mark.parametrize("number", [2, 4])
def test_task_retries_do_not_change_results(spark, folder, dying, number):
    docs, (_, stage) = (
        documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS),
        corpus_pipeline.STAGES[number],
    )
    expected, actual = (
        records(stage(spark, input_df, folder)) for input_df in (docs, dying(docs))
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_quality_stage_treats_null_text_as_empty(spark, folder):
    docs = documents(
        spark, [*CLEAN_DOCS, *JUNK_DOCS, (300, None, None, None), (301, "")]
    )
    retained_ids = {
        row["doc_id"]
        for row in records(corpus_pipeline.keep_good_quality(spark, docs, folder))
    }
    assert (300 in retained_ids) == (301 in retained_ids)
