"""Word-based language identification with character n-gram backoff.

This follows Jauhiainen, Lindén and Jauhiainen (2016). A word seen in any language is scored by its
log frequency in each language. An out-of-vocabulary word is scored by the mean log frequency of
its longest known character n-grams. A language gets a fixed penalty for each word or n-gram missing
from its training data. The prediction is the language with the highest total score for the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.arrays import expand_ranges
from feedtally.llm.workers import annotate
from feedtally.operators.joins import lookup_join
from feedtally.sources.scratch import Scratch
from feedtally.vocabulary import UNDETERMINED

# Frequency assumed for a word or n-gram missing from a language's training data.
UNSEEN_FREQUENCY = 1e-7


@dataclass(frozen=True)
class LanguageModel:
    """Picklable sparse log-frequency model. A prediction depends only on the document's text.

    `features` holds `n_words` words followed by the n-grams. Feature i occurs in the languages
    `language[starts[i]:starts[i + 1]]`, and the same slice of `gain` holds its log frequency in
    each, relative to the unseen-feature penalty.
    """

    languages: list[str]
    features: pa.Array
    n_words: int
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        sample_bytes: int = 16_000_000,
        max_ngram_length: int = 5,
    ) -> LanguageModel:
        """Train on the `text` and `lang` columns of a sample of whole documents.

        `sample_bytes` is split evenly across languages, and each exceeds its quota by less than
        one document. This bounds the model size, so no features are pruned. Rows with no language
        or no letters are ignored, and texts are deduplicated within each language.
        """
        with Scratch(docs_df.sparkSession) as scratch:
            sample_df = _sample_by_language(scratch, docs_df, sample_bytes)
            words_df = sample_df.select(
                "lang", F.explode(_extract_words(F.col("text"))).alias("word")
            )
            word_counts_df = scratch.table(
                words_df.groupBy("lang", F.lower("word").alias("feature")).count()
            )
            counts_df = scratch.table(
                word_counts_df.withColumn("order", F.lit(0)).unionByName(
                    _count_ngrams(word_counts_df, max_ngram_length)
                )
            )
            totals_df = counts_df.groupBy("lang", "order").agg(
                F.sum("count").alias("total")
            )
            gain = F.log(F.col("count") / F.col("total") / UNSEEN_FREQUENCY)
            gains_df = lookup_join(counts_df, totals_df, ["lang", "order"]).select(
                "order", "feature", "lang", F.greatest(gain, F.lit(0.0)).alias("gain")
            )
            lang_gains = F.sort_array(F.collect_list(F.struct("lang", "gain"))).alias(
                "uses"
            )
            table = gains_df.groupBy("order", "feature").agg(lang_gains).toArrow()

        table = table.sort_by([("order", "ascending"), ("feature", "ascending")])
        lang_gains = table["uses"].combine_chunks()
        lang_codes, gains = lang_gains.flatten().flatten()
        languages = lang_codes.unique().sort()
        return cls(
            languages=languages.to_pylist(),
            features=table["feature"].combine_chunks(),
            n_words=int(np.count_nonzero(table["order"].to_numpy() == 0)),
            starts=np.append(0, np.cumsum(lang_gains.value_lengths().to_numpy())),
            language=pc.index_in(lang_codes, languages).to_numpy(),
            gain=gains.to_numpy(),
            longest_gram=max_ngram_length,
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add the predicted language as `lang_pred` and its confidence (0 to 1) as `score`.

        Text that is null or has no letters gets "und" with score 0, as does all text if the model
        is empty. Ties go to the first language in code point order. Identical texts get identical
        results. Existing `lang_pred` and `score` columns are replaced; all others are preserved.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: list[bytes]) -> list[tuple]:
            predictions = (
                broadcast_model.value.identify(text.decode().lower().split())
                for text in texts
            )
            return list(zip(*predictions, strict=True))

        words = F.array_join(_extract_words(F.col("text")), " ")
        return annotate(docs_df, predict_batch, "lang_pred STRING, score DOUBLE", words)

    def identify(self, words: list[str]) -> tuple[str, float]:
        """Return the predicted language and its confidence for a list of lowercase words."""
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        word_ids = np.fromiter(
            map(self._word_rows.get, words, repeat(-1)), np.int64, len(words)
        )
        known_word_ids = word_ids[word_ids >= 0]
        ngram_ids, ngram_weights = [], []
        for position in np.flatnonzero(word_ids < 0).tolist():
            if matched_ids := self._back_off(words[position]):
                ngram_ids += matched_ids
                ngram_weights += [1 / len(matched_ids)] * len(matched_ids)
        feature_ids = np.append(known_word_ids, np.array(ngram_ids, np.int64))
        weights = np.append(np.ones(len(known_word_ids)), ngram_weights)

        offsets = self.starts[feature_ids]
        feature_idx, entry_idx = expand_ranges(
            offsets, self.starts[feature_ids + 1] - offsets
        )
        weighted_gains = weights[feature_idx] * self.gain[entry_idx]
        scores = np.bincount(
            self.language[entry_idx], weighted_gains, len(self.languages)
        )
        # Words in a text are highly correlated, so scale scores by the square root of the word count.
        exp_scores = np.exp((scores - scores.max()) / math.sqrt(len(words)))
        return self.languages[scores.argmax()], float(1 / exp_scores.sum())

    def _back_off(self, word: str) -> list[int]:
        """Return the feature IDs of the word's longest known n-grams."""
        padded, ngram_to_id = f" {word} ", self._gram_rows
        for length in range(self.longest_gram, 0, -1):
            ngrams = [
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            ]
            if matched_ids := [
                idx for idx in map(ngram_to_id.get, ngrams) if idx is not None
            ]:
                return matched_ids
        return []

    @cached_property
    def _word_rows(self) -> dict[str, int]:
        return {
            word: idx
            for idx, word in enumerate(self.features[: self.n_words].to_pylist())
        }

    @cached_property
    def _gram_rows(self) -> dict[str, int]:
        ngrams = self.features[self.n_words :].to_pylist()
        return {ngram: idx for idx, ngram in enumerate(ngrams, self.n_words)}


def _extract_words(text: Column) -> Column:
    """Tokenise text into sequences of letters and their combining marks."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)


def _sample_by_language(
    scratch: Scratch, docs_df: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample each language's texts in hash order until its byte quota is reached.

    Only hashes and sizes are sorted. Languages with many texts are first filtered to their lowest
    hashes, leaving a few times as many candidates as the quota needs.
    """
    valid_df = docs_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select("lang", "text", F.xxhash64("text").alias("hash"))
    size = F.octet_length("text").alias("size")
    sizes_df = scratch.table(hashed_df.select("lang", "hash", size).distinct())
    totals_df = scratch.table(
        sizes_df.groupBy("lang").agg(
            F.sum("size").alias("total"), F.count("*").alias("texts")
        )
    )
    byte_quota = max(sample_bytes // max(totals_df.count(), 1), 1)
    fraction = 3 * byte_quota / F.col("total") + 100 / F.col("texts")
    candidates_df = lookup_join(sizes_df, totals_df, ["lang"]).where(
        F.col("hash") / 2.0**64 + 0.5 <= fraction
    )
    byte_offset = F.sum("size").over(
        Window.partitionBy("lang").orderBy("hash")
    ) - F.col("size")
    within_quota_df = candidates_df.withColumn("before", byte_offset).where(
        F.col("before") < byte_quota
    )
    sample_keys_df = scratch.table(within_quota_df.select("lang", "hash"))
    return lookup_join(
        hashed_df, sample_keys_df, ["lang", "hash"], "left_semi"
    ).distinct()


def _count_ngrams(word_counts_df: DataFrame, max_length: int) -> DataFrame:
    """Count the overlapping character n-grams of space-padded words for each language."""
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    patterns = (F.lit(f"(?=(.{{{length}}}))") for length in range(1, max_length + 1))
    ngrams = F.concat(
        *(F.regexp_extract_all(padded, pattern, 1) for pattern in patterns)
    )
    return (
        word_counts_df.select("lang", "count", F.explode(ngrams).alias("feature"))
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", F.length("feature"))
    )
