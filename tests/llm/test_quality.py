"""Tests for text statistics, the quality classifier and the outlier rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm import queries
from feedtally.llm.boosting import AdditiveModel
from feedtally.llm.quality_classifier import QualityClassifier
from feedtally.llm.quality_rules import COUNT_COLUMNS, mark_outliers
from feedtally.llm.robust_covariance import RobustCovariance, chi_square_quantile
from feedtally.llm.text_stats import compute_text_stats
from feedtally.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    has_extras,
    junk,
    prose,
    records,
    with_extra_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def sample_labels(samples) -> dict[int, int]:
    table = pq.read_table(samples / "sf0.01/labels.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["quality"], strict=True))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*" \n\n\r\v\x1c\xa0\0#<é😀", "a ", "a b ", "a b\n"])).map(
        "".join
    )
)
def test_text_stats_match_reference_counts(text):
    stats = compute_text_stats(text.encode())
    assert tuple(getattr(stats, name) for name in COUNT_COLUMNS) == counted(text)


def test_additive_model_requires_pairwise_terms_to_learn_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4, 4000))
    labels = (features[1] * features[3] > 0).astype(float)
    pairwise_model, main_effects_model = (
        AdditiveModel.fit(features[:, :3000], labels[:3000], pairs=pairs)
        for pairs in (1, 0)
    )
    assert pairwise_model.tables[-1].term == (1, 3)
    assert (
        np.mean((pairwise_model.log_odds(features[:, 3000:]) > 0) == labels[3000:])
        > 0.95
    )
    assert (
        np.mean((main_effects_model.log_odds(features[:, 3000:]) > 0) == labels[3000:])
        < 0.6
    )


def test_classifier_scores_edge_case_documents(spark):
    training_rows = [(n, (prose if n % 4 else junk)(n, 40 + 3 * n)) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    training_df = with_extra_columns(
        documents(spark, [*training_rows, training_rows[0], (None, None)]), "features"
    )
    classifier = QualityClassifier.fit(
        training_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )
    assert ("symbols",) in classifier.tables()

    clean_rows = [
        (1, prose(900, 200)),
        (1, prose(900, 200)),
        (None, prose(901, 50_000), None, None),
    ]
    noisy_rows = [(2, junk(902, 200)), (3, f"{prose(903, 500)} {junk(903, 20_000)}")]
    docs = with_extra_columns(
        documents(spark, [*clean_rows, *noisy_rows, (4, None), (5, "")]), "score"
    )
    actual = records(classifier.score(docs))
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == 7 and all(map(has_extras, actual))
    assert min(scores[1], scores[None]) > 0.8 and max(scores[2], scores[3]) < 0.3
    assert 0 <= scores[4] == scores[5] <= 1


def test_untrained_classifier_scores_one_half(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert rows(classifier.score(documents(spark, [(1, "text")])), "score") == [(0.5,)]
    assert classifier.score(documents(spark, [])).isEmpty()


def test_scoring_job_accuracy_on_held_out_labels(spark, samples):
    labels = sample_labels(samples)
    scored_df = queries.compute_quality_scores(spark, str(samples / "sf0.01"))
    held_out = [
        row for row in records(scored_df) if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) > 0.96
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    centers = {"a": np.array([0, 0]), "b": np.array([30, -5])}
    input_rows = [
        (scope, (center + vector).tolist())
        for scope, center in centers.items()
        for vector in (
            *rng.multivariate_normal([0, 0], covariance, 2000),
            *rng.normal([3, -3], 0.5, (1000, 2)),
        )
    ]
    vectors_df = make_df(spark, "scope STRING, vector ARRAY<DOUBLE>", input_rows)
    with Scratch(spark) as scratch:
        estimates = records(RobustCovariance((0.01, 0.01)).fit(scratch, vectors_df))
    assert len(estimates) == 2
    for estimate in estimates:
        assert estimate["size"] == 3000
        np.testing.assert_allclose(
            estimate["center"], centers[estimate["scope"]], atol=0.1
        )
        np.testing.assert_allclose(estimate["scatter"], covariance.ravel(), atol=0.1)


def test_outliers_are_detected_per_source(spark, low_limits):
    tabular_rows = [(n, junk(3 * n + 2, 100), "en", "tables") for n in range(300)]
    clean_rows = [(300 + n, prose(n, 50 + n)) for n in range(400)]
    clean_rows += [
        clean_rows[0],
        (None, prose(1, 40_000)),
        (700, prose(1, 90, "fr"), None, None),
    ]
    outlier_rows = [(800 + n, junk(n, 100)) for n in range(30)]
    outlier_rows += [
        (840, junk(0, 100), "en", "tiny"),
        (841, junk(1, 100), "en", "tiny"),
    ]
    invalid_rows = [(900, None), (901, ""), (902, prose(1, 49)), (903, "a b c " * 30)]
    docs = with_extra_columns(
        documents(spark, tabular_rows + clean_rows + outlier_rows + invalid_rows),
        "kept",
        "vector",
    )
    actual = records(mark_outliers(docs))
    retained_ids = Counter(row["doc_id"] for row in actual if row["kept"])
    assert retained_ids == Counter(d[0] for d in tabular_rows + clean_rows)
    assert {row["doc_id"] for row in actual if row["base_failed"]} == {
        d[0] for d in invalid_rows
    }
    for row in actual:
        assert tuple(row[name] for name in COUNT_COLUMNS) == counted(
            row["text"]
        ) and has_extras(row)


def test_mark_outliers_handles_empty_input(spark):
    assert mark_outliers(documents(spark, [])).isEmpty()


def test_outlier_job_agrees_with_unseen_labels(spark, samples):
    labels = sample_labels(samples)
    result_df = queries.detect_quality_outliers(spark, str(samples / "sf0.01"))
    labelled_rows = [
        row
        for row in records(result_df)
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert (
        np.mean([row["kept"] for row in labelled_rows if labels[row["doc_id"]]]) > 0.97
    )
    assert (
        np.mean([row["kept"] for row in labelled_rows if not labels[row["doc_id"]]])
        < 0.05
    )
