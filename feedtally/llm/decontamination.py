"""Finding training documents that contain passages of a benchmark. Built-in functions only."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once
from feedtally.llm.phrase_index import PhraseIndex, extract_terms
from feedtally.llm.rows import KEY, join_results, text_or_empty
from feedtally.llm.words import tokenize_alphanumeric
from feedtally.operators.joins import lookup_join
from feedtally.sources.scratch import Scratch, materialize


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Search all documents for every run of `window` words of a benchmark item.

    `benchmark` has `item_id` and `text`. A shorter item is one window, and an item without words
    has none. Adds to each document:

    * `n_words`, and `n_hit`: its words inside any occurrence of a window, each counted once;
    * `item_ids`: the items with an occurring window, as sorted distinct strings. Items without an
      id cause hits but are not listed;
    * `contaminated`: whether it has hits and they are at least `min_share` of its words.

    Null or empty text has no words and is clean, as is everything under an empty benchmark.
    Repeated documents get the same result, and repeated items change nothing. Other columns pass
    through, unless they have one of these four names.
    """
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.table(_build_benchmark_ngrams(benchmark, window))
        numbered = windows.select("terms").distinct()
        phrases = scratch.table(
            numbered.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        owners = scratch.table(
            windows.join(phrases, "terms").select("phrase_id", "item_id")
        )
        vocabulary = phrases.select(F.explode("terms").alias("term")).distinct()
        matches = PhraseIndex.build(docs, vocabulary, scratch.table).search(phrases)
        items = lookup_join(matches, owners, ["phrase_id"]).groupBy(*KEY)
        listed = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        hits = materialize(_count_covered_words(matches).join(listed, list(KEY)))

    counted = docs.withColumn(
        "n_words", F.size(tokenize_alphanumeric(text_or_empty())).cast("long")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    enough = n_hit * min_share.denominator >= F.col("n_words") * min_share.numerator
    return join_results(counted, hits).withColumns(
        {
            "n_hit": n_hit,
            "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
            "contaminated": (n_hit > 0) & enough,
        }
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct pairs of `item_id` and a window's `terms`."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        evaluate_once(extract_terms(F.col("text"))).alias("terms"),
    ).where(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", F.slice("terms", "start", window).alias("terms"))
        .distinct()
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """`n_hit` per document: each match adds the words that no match before it reaches."""
    end = F.col("start") + F.col("length")
    in_order = Window.partitionBy(*KEY).orderBy("start")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(end - F.greatest("start", reached), F.lit(0))
    return (
        matches.withColumn("added", added)
        .groupBy(*KEY)
        .agg(F.sum("added").alias("n_hit"))
    )
