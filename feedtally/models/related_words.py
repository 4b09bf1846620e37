"""Blocklist candidate discovery by distributional similarity to blocked terms.

Each word is represented as a sparse vector of context words, weighted by positive pointwise mutual
information (PPMI; Levy, Goldberg and Dagan, 2015). Words are compared by the cosine similarity of
their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once
from feedtally.functions.text import extract_positional_words
from feedtally.operators.blocklist import get_blocked_words
from feedtally.operators.blocks import as_lists, flatten_lists, list_lengths
from feedtally.operators.joins import broadcast_if_small, skew_join
from feedtally.operators.neighbours import rebatch_by_item_count, count_neighbours
from feedtally.operators.ranking import top_per_group
from feedtally.sources.scratch import Scratch, materialize
from feedtally.vocabulary import WORD

# Blocked-term vectors are broadcast in batches of about this many weights.
WEIGHTS_PER_LOT = 2_000_000

# Each task compares them against about this many candidate word weights at a time.
MAX_WEIGHTS_PER_BATCH = 2_000_000

_ROUNDING_DIGITS = 9
_VECTOR_SCHEMA = "id LONG, is_split BOOLEAN, contexts ARRAY<LONG>, weights ARRAY<DOUBLE>, squares DOUBLE"
_DOT_PRODUCT_SCHEMA = "blocked_id LONG, id LONG, product DOUBLE, shared_contexts LONG"

# A blocked term's ID, its context IDs in ascending order, and its L2-normalised weights.
_QueryVector = tuple[int, np.ndarray, np.ndarray]


def word_vectors(posts: DataFrame, span: int = 4) -> DataFrame:
    """Return sparse (`word`, `context`, `weight`) vectors for a window of `span` words per side.

    Every occurrence is counted at its own position, and there is no minimum pair frequency.
    """
    with Scratch(posts.sparkSession) as scratch:
        vocabulary, vectors = _build_context_vectors(scratch, posts, span)
        entries = vectors.select("id", F.inline(F.arrays_zip("contexts", "weights")))
        joined = scratch.table(skew_join(entries, vocabulary, ["id"]))
        joined = skew_join(joined, vocabulary.toDF("contexts", "context"), ["contexts"])
        return materialize(
            joined.select(WORD, "context", F.col("weights").alias("weight"))
        )


def find_blocklist_candidates(
    posts: DataFrame, blocklist: DataFrame, limit: int = 10, span: int = 4
) -> DataFrame:
    """Return the top unblocked words by cosine `similarity` for each `blocked_term` in the posts.

    Similarities are exact. Words are compared only with blocked terms that share a context, so the
    cost is linear rather than quadratic in vocabulary size.
    """
    with Scratch(posts.sparkSession) as scratch:
        vocabulary, vectors = _build_context_vectors(scratch, posts, span)
        blocked_words = vocabulary.join(
            broadcast_if_small(get_blocked_words(blocklist)), WORD, "left_semi"
        )
        blocked_words = broadcast_if_small(scratch.table(blocked_words))
        blocked_vectors = scratch.table(vectors.join(blocked_words, "id", "left_semi"))
        candidate_vectors = vectors.join(blocked_words, "id", "left_anti")
        dot_products = [
            _compute_dot_products(scratch, candidate_vectors, batch, limit)
            for batch in _split_into_batches(blocked_vectors)
        ]
        similarities = (
            reduce(DataFrame.union, dot_products)
            .groupBy("blocked_id", "id")
            .agg(*(F.sum(name).alias(name) for name in ("product", "shared_contexts")))
            .join(
                vectors.groupBy("id").agg(F.sqrt(F.sum("squares")).alias("length")),
                "id",
            )
            .join(vocabulary, "id")
            .withColumn(
                "similarity",
                F.round(F.col("product") / F.col("length"), _ROUNDING_DIGITS),
            )
        )
        nearest = top_per_group(
            similarities, ["blocked_id"], [F.desc("similarity"), WORD], limit
        )
        term_lookup = blocked_words.select("id", WORD).toDF(
            "blocked_id", "blocked_term"
        )
        joined = nearest.join(term_lookup, "blocked_id")
        return materialize(
            joined.select(
                "blocked_term", "place", WORD, "similarity", "shared_contexts"
            )
        )


def _build_context_vectors(
    scratch: Scratch, posts: DataFrame, span: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (`id`, `word`) and each word's vector of positive-PMI `contexts`.

    Vectors flagged with `is_split` span multiple rows.
    """
    tokenized = posts.select(
        evaluate_once(extract_positional_words(F.col("text"))).alias("words")
    )
    vocabulary, counts = count_neighbours(scratch, tokenized, "words", span)
    # IDs are ordered by total, and n co-occurrences give under sqrt(2n) distinct totals to collect.
    id_ranges = (
        vocabulary.groupBy("total").agg(F.min("id").alias("id"), F.count("*")).toArrow()
    )
    totals, first_ids, range_sizes = (
        column.to_numpy() for column in id_ranges.sort_by("id").columns
    )
    grand_total = int(totals @ range_sizes)

    def lookup_totals(ids: np.ndarray) -> np.ndarray:
        return totals[np.searchsorted(first_ids, ids, "right") - 1]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_item_count(batches, "neighbours", MAX_WEIGHTS_PER_BATCH):
            row_indices = np.repeat(
                np.arange(len(rows)), list_lengths(rows["neighbours"])
            )
            contexts, observed = flatten_lists(rows["neighbours"]), flatten_lists(
                rows["counts"]
            )
            expected = (
                lookup_totals(rows["id"].to_numpy())[row_indices]
                / grand_total
                * lookup_totals(contexts)
            )
            # Scale by the log count so chance pairs of rare words do not outweigh frequent pairs.
            weights = np.log(observed / expected) * np.log1p(observed)
            row_indices, contexts, weights = (
                array[weights > 0] for array in (row_indices, contexts, weights)
            )
            offsets = np.searchsorted(row_indices, np.arange(len(rows)))
            columns = {
                "id": rows["id"],
                "is_split": rows["is_split"],
                "contexts": as_lists(contexts, offsets),
                "weights": as_lists(weights, offsets),
                "squares": np.bincount(row_indices, weights**2, len(rows)).astype(
                    float
                ),
            }
            yield from pa.table(columns).combine_chunks().to_batches()

    vectors = counts.mapInArrow(compute_weights, _VECTOR_SCHEMA).where(
        F.size("contexts") > 0
    )
    return vocabulary.select("id", F.col("term").alias(WORD)), scratch.table(vectors)


def _split_into_batches(blocked_vectors: DataFrame) -> list[DataFrame]:
    num_weights = blocked_vectors.agg(F.zeroifnull(F.sum(F.size("contexts")))).first()[
        0
    ]
    num_batches = 1 + num_weights // WEIGHTS_PER_LOT
    return [
        blocked_vectors.where(F.col("id") % num_batches == i)
        for i in range(num_batches)
    ]


def _compute_dot_products(
    scratch: Scratch, vectors: DataFrame, query_batch: DataFrame, limit: int
) -> DataFrame:
    """Broadcast a batch of blocked-term vectors and compute dot products map-side."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        list(_iter_query_vectors(query_batch.toArrow()))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_item_count(batches, "contexts", MAX_WEIGHTS_PER_BATCH):
            yield from _find_nearest_candidates(rows, broadcast_queries.value, limit)

    try:
        return scratch.table(vectors.mapInArrow(score_partition, _DOT_PRODUCT_SCHEMA))
    finally:
        broadcast_queries.unpersist()


def _iter_query_vectors(vectors: pa.Table) -> Iterator[_QueryVector]:
    vectors = vectors.sort_by("id")
    id_groups = np.unique(
        vectors["id"].to_numpy(), return_index=True, return_counts=True
    )
    for term_id, offset, num_rows in zip(*id_groups, strict=True):
        rows = vectors.slice(offset, num_rows)
        contexts = flatten_lists(rows["contexts"])
        weights = flatten_lists(rows["weights"])
        order = np.argsort(contexts)
        yield term_id, contexts[order], weights[order] / np.linalg.norm(weights)


def _find_nearest_candidates(
    rows: pa.Table, queries: list[_QueryVector], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield each blocked term's `limit` nearest words, possible ties and split-vector matches."""
    ids, is_split, squared_norms = (
        rows[name].to_numpy() for name in ("id", "is_split", "squares")
    )
    contexts = flatten_lists(rows["contexts"])
    order = np.argsort(contexts)
    unique_contexts, offsets = np.unique(contexts[order], return_index=True)
    postings_by_context = as_lists(
        np.repeat(np.arange(len(rows)), list_lengths(rows["contexts"]))[order], offsets
    )
    weights_by_context = as_lists(flatten_lists(rows["weights"])[order], offsets)
    for term_id, query_contexts, query_weights in queries:
        positions = np.searchsorted(unique_contexts, query_contexts).clip(
            max=len(unique_contexts) - 1
        )
        is_match = unique_contexts[positions] == query_contexts
        postings, weights = (
            lists.take(positions[is_match])
            for lists in (postings_by_context, weights_by_context)
        )
        row_indices = postings.flatten().to_numpy()
        partial_products = weights.flatten().to_numpy() * np.repeat(
            query_weights[is_match], list_lengths(postings)
        )
        dot_products = np.bincount(row_indices, partial_products, len(rows)).astype(
            float
        )
        shared_counts = np.bincount(row_indices, minlength=len(rows))
        similarities = dot_products / np.sqrt(squared_norms)
        threshold = (
            np.sort(similarities[~is_split])[::-1][:limit].min(initial=1.0)
            - 2 * 10.0**-_ROUNDING_DIGITS
        )
        selected = np.flatnonzero(
            (shared_counts > 0) & (is_split | (similarities >= threshold))
        )
        columns = [
            np.full(len(selected), term_id),
            ids[selected],
            dot_products[selected],
            shared_counts[selected],
        ]
        yield pa.record_batch(
            columns, ["blocked_id", "id", "product", "shared_contexts"]
        )
