"""Score document quality with an interpretable additive model.

The log odds of good quality are a sum of lookup tables, one per text statistic and one for each of
a few pairwise interactions. The tables are trained on a bounded sample of labelled documents.
Scoring takes a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.boosting import AdditiveModel, LookupTable, sigmoid
from feedtally.llm.rows import hash_sample
from feedtally.llm.text_stats import measure_all
from feedtally.llm.workers import annotate

# Each feature is log(1 + a / b) for the `TextStats` fields (a, b), or log(1 + a) if b is None.
FEATURES = {
    "words": ("n_words", None),
    "longest_word": ("longest_word", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "letters": ("n_letters", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "stops": ("n_stops", "n_words"),
    "commas": ("n_commas", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "closed_lines": ("n_closed_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. It can be pickled, and only a document's text affects its score."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> QualityClassifier:
        """Train on at most `max_examples` labelled documents, sampled by a hash of their ids.

        `labels` has `doc_id` and `label`, 1 for good and 0 for bad. Other labels and null ids are
        ignored, multiple labels for the same id are averaged, and examples are deduplicated by
        id. With no training examples, every score is 0.5.
        """
        valid_labels = (
            labels.where(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = hash_sample(valid_labels, "doc_id", max_examples)
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        featurized = annotate(
            labelled_docs,
            _extract_feature_lists,
            "features ARRAY<DOUBLE>",
            F.col("text"),
        )
        deduplicated = featurized.groupBy("doc_id", "label").agg(
            F.min("features").alias("features")
        )
        examples = deduplicated.toArrow().sort_by("doc_id")
        values = examples["features"].combine_chunks().flatten().to_numpy()
        features = np.ascontiguousarray(values.reshape(-1, len(FEATURES)).T)
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text is of good quality.

        Null text is scored as empty text, and identical texts get identical scores. Other columns
        pass through, except an existing `score` column, which is replaced.
        """

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            return [sigmoid(self.model.log_odds(_extract_features(texts)))]

        return annotate(docs, score_batch, "score DOUBLE", F.col("text"))

    def tables(self) -> dict[tuple[str, ...], LookupTable]:
        """Return the lookup tables keyed by feature names, for explaining scores."""
        feature_names = list(FEATURES)
        return {
            tuple(feature_names[i] for i in table.term): table
            for table in self.model.tables
        }


def _extract_features(texts: list[bytes]) -> np.ndarray:
    counts = measure_all(texts)._asdict()
    return np.log1p(
        [counts[a] / np.maximum(counts.get(b, 1), 1) for a, b in FEATURES.values()]
    )


def _extract_feature_lists(texts: list[bytes]) -> list[list]:
    return [_extract_features(texts).T.tolist()]
