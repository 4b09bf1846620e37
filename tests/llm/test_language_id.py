"""Tests for word-based language identification with character n-gram backoff for unknown words."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from feedtally.llm import queries
from feedtally.llm.language_id import LanguageModel
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    has_extras,
    prose,
    records,
    with_extra_columns,
)
from tests.support import rows


def test_backs_off_to_ngrams_only_for_unknown_words(spark):
    training_rows = [
        (1, "abcde " + "qqqqq " * 9 + "same", "x"),
        (2, "abcdef zabcde " * 5 + "same", "y"),
    ]
    model = LanguageModel.fit(documents(spark, training_rows))
    # Every n-gram of this word is more frequent in y, but the word is only in x's vocabulary.
    assert model.identify(["abcde"])[0] == "x"
    assert model.identify(["abcdeg"])[0] == "y"
    assert model.identify(["wqw"])[0] == "x" and model.identify(["wfw"])[0] == "y"
    assert model.identify(["same"]) == ("x", 0.5)


def test_bounded_training_sample_covers_rare_languages(spark, low_limits):
    training_rows = [(n, prose(n, 100), "en") for n in range(400)] * 2
    training_rows += [(None, prose(0, 300, lang), lang) for lang in ("fr", "ru")]
    training_rows += [(1, None, "xx"), (2, "123", "yy"), (3, prose(3, 50), None)]
    model = LanguageModel.fit(
        with_extra_columns(documents(spark, training_rows)), sample_bytes=9_000
    )
    assert model.languages == list(SYLLABLES) and model.n_words < 1200

    expected = {prose(999, 8, lang).upper(): lang for lang in SYLLABLES}
    expected |= {
        f"{prose(1, 2000)} {prose(1, 50_000, 'fr')}": "fr",
        "ость" * 50_000: "ru",
    }
    expected |= {None: "und", "": "und", "12 ?! 😀": "und"}
    docs = with_extra_columns(
        documents(spark, [(1, text, None) for text in expected] * 2), "score"
    )
    predictions = records(model.predict(docs))
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        assert row["lang_pred"] == expected[row["text"]] and has_extras(row)
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        )


def test_untrained_model_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    predictions_df = model.predict(documents(spark, [(1, "text")]))
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert model.predict(documents(spark, [])).isEmpty()


def test_job_accuracy_on_held_out_documents(spark, samples):
    table = pq.read_table(samples / "sf0.01/documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"], strict=True))
    predictions = records(
        queries.detect_document_languages(spark, str(samples / "sf0.01"))
    )
    assert (
        np.mean(
            [
                r["lang_pred"] == labels[r["doc_id"]]
                for r in predictions
                if r["held_out"]
            ]
        )
        > 0.97
    )
