"""A positional inverted index over documents, with phrase and proximity search.

The index is a table with one posting per word occurrence. A phrase is matched by subtracting each
term's offset in the phrase from its positions and intersecting the posting lists, rarest first.
The rarest term generates candidate start positions, the next rarest terms prune nearly all of
them, and the posting lists of common terms are read only for the remaining documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.llm.rows import KEY, document_id, select_keyed_texts
from feedtally.llm.words import lower_ascii, tokenize_alphanumeric
from feedtally.operators.joins import is_small, lookup_join
from feedtally.sources.scratch import Scratch, materialize

# Number of rarest terms per phrase whose posting lists are intersected before the rest are read.
_NUM_RARE_TERMS = 3

_MATCH_COLUMNS = ("phrase_id", "length", *KEY, "start")


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: words without ASCII punctuation, with A-Z lowercased."""
    return F.transform(tokenize_alphanumeric(F.coalesce(text, F.lit(""))), lower_ascii)


@dataclass(frozen=True)
class PhraseIndex:
    """An index of `postings` (term, doc, variant, zero-based position) and term `frequencies`."""

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        persist_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> PhraseIndex:
        """Index every document without shuffling the postings.

        If a `vocabulary` (one column, `term`) is given, postings for other terms may be omitted.
        This does not affect search results for phrases that use only vocabulary terms.
        """
        words = F.posexplode(tokenize_alphanumeric(F.col("text"))).alias(
            "position", "word"
        )
        occurrences = select_keyed_texts(docs).select(*KEY, words)
        postings = occurrences.select(
            lower_ascii(F.col("word")).alias("term"), *KEY, "position"
        )
        postings = persist_fn(
            postings
            if vocabulary is None
            else _prefilter_postings(postings, vocabulary)
        )
        return cls(
            postings,
            persist_fn(postings.groupBy("term").agg(F.count("*").alias("frequency"))),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with postings sorted by term within each file."""
        self.postings.sortWithinPartitions("term", *KEY).write.parquet(
            f"{path}/postings"
        )
        self.frequencies.write.parquet(f"{path}/frequencies")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load a previously saved index."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("postings", "frequencies")
            )
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, each with a unique `phrase_id` and a `terms` array.

        Each term may be up to `slop` words from its expected position relative to the phrase's
        rarest term. Returns `phrase_id`, `length`, the document's key and `doc_id`, the word
        position `start`, and `displacement`: the sum of those distances, 0 for an exact match.
        A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        with Scratch(phrases.sparkSession) as scratch:
            ranked_terms = scratch.table(self._rarest_first(phrases))
            rarest_postings = lookup_join(
                self.postings, ranked_terms.where(F.col("rarity") == 1), ["term"]
            )
            starts = rarest_postings.withColumn(
                "start", F.col("position") - F.col("offset")
            )
            candidates = scratch.table(starts.select(*_MATCH_COLUMNS).distinct())
            n_rare_terms = F.least("length", F.lit(_NUM_RARE_TERMS))
            filtered_candidates = scratch.table(
                self._intersect(candidates, ranked_terms, n_rare_terms, slop)
            )
            matches = self._intersect(
                filtered_candidates, ranked_terms, F.col("length"), slop
            )
            return materialize(matches.withColumn("doc_id", document_id()))

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its `offset` and `rarity` rank (1 is rarest)."""
        terms = F.posexplode("terms").alias("offset", "term")
        phrase_terms = phrases.select(
            "phrase_id", F.size("terms").alias("length"), terms
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            "frequency", "offset"
        )
        terms_with_frequency = phrase_terms.join(self.frequencies, "term", "left")
        return terms_with_frequency.select(
            *phrase_terms.columns, F.row_number().over(frequency_window).alias("rarity")
        )

    def _intersect(
        self, candidates: DataFrame, ranked_terms: DataFrame, n_terms: Column, slop: int
    ) -> DataFrame:
        """Keep the candidates that match their phrase's `n_terms` rarest terms within `slop`."""
        required_terms = ranked_terms.where(F.col("rarity") <= n_terms).select(
            "phrase_id", "offset", "term"
        )
        postings = _prefilter_postings(
            self.postings, candidates.select("doc").distinct()
        )
        postings = _prefilter_postings(
            postings, required_terms.select("term").distinct()
        )
        probes = (
            lookup_join(
                candidates.select(*_MATCH_COLUMNS), required_terms, ["phrase_id"]
            )
            .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
            .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
        )
        return (
            probes.join(postings, [*KEY, "position", "term"])
            .groupBy(*_MATCH_COLUMNS, "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*_MATCH_COLUMNS)
            .agg(F.count("*").alias("found"), F.sum("distance").alias("displacement"))
            .where(F.col("found") == n_terms)
            .drop("found")
        )


def _prefilter_postings(postings: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Prune postings that a later join would drop, if `join_keys` is small enough to broadcast."""
    if not is_small(join_keys):
        return postings
    return postings.join(F.broadcast(join_keys), join_keys.columns, "left_semi")
