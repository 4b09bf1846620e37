"""Cluster near-duplicate documents with SimHash (Charikar, 2002).

Fingerprints within Hamming distance k match in at least 8 - k of their 8 bytes. An inverted index
maps each byte position and value to a posting list of distinct fingerprints. Within each list,
pairs with at least 8 - k matching bytes are candidates and are verified by exact Hamming distance.
Each task emits only a spanning forest of the edges it finds.

Posting lists are bounded in size without losing any pair. Because a pair must match in further
bytes, an oversized list is split by the next matching position, up to 8 - k times. Lists that are
still too long are compared in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.graph.components import find_connected_components
from feedtally.llm.arrays import split_by_size
from feedtally.llm.rows import (
    KEY,
    join_results,
    document_id,
    select_keyed_texts,
    select_one_row_per_key,
)
from feedtally.llm.workers import annotate, ship_library
from feedtally.operators.joins import lookup_join, skew_join
from feedtally.sources.scratch import Scratch, materialize

HASH_SEED = 42

# At about this length, comparing a posting list costs as much as splitting and reshuffling it.
MAX_LIST = 2048

_FINGERPRINT_BYTES = 8
_POSTING_LIST_KEY = ("mask", "bytes")
_HASH_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 2**19


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add each document's 64-bit `fingerprint` and `component_id`, the minimum id in its cluster.

    Fingerprints share an edge if at most `max_distance` bits differ, and clusters are the connected
    components. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows get the same result, and `component_id` is null only if no member has an id.
    Other columns pass through, unless they have one of these two names.
    """
    clusters_df = _cluster_documents(docs, shingle_words, max_distance)
    labels_df = clusters_df.select(
        *KEY, "fingerprint", document_id("first.doc").alias("component_id")
    )
    return join_results(docs, labels_df)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster, one with the minimum id. The schema is unchanged."""
    clusters_df = _cluster_documents(docs, shingle_words, max_distance)
    return select_one_row_per_key(
        docs, clusters_df.where(F.struct(*KEY) == F.col("first"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_edges(
    scratch: Scratch, fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all near pairs."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("max_distance must be from 0 to 7, or no byte need be shared")
    ship_library(fingerprints_df.sparkSession)
    posting_lists_df = (
        _build_bounded_posting_lists(scratch, fingerprints_df, max_distance)
        .groupBy(*_POSTING_LIST_KEY, "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    find_edges = partial(_posting_lists_to_edges, max_distance=max_distance)
    return posting_lists_df.select("members").mapInArrow(
        find_edges, "node LONG, other LONG"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, `fingerprint` and `first`, the minimum key in its cluster."""

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    with Scratch(docs.sparkSession) as scratch:
        hashed_df = annotate(
            select_keyed_texts(docs),
            compute_fingerprints,
            "fingerprint LONG",
            F.col("text"),
        )
        fingerprints_df = scratch.table(hashed_df.drop("text").distinct())
        grouped_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY)).alias("first")
        )
        distinct_df = scratch.table(grouped_df)
        roots_df = find_connected_components(
            find_near_duplicate_edges(scratch, distinct_df, max_distance)
        )
        components_df = scratch.table(
            distinct_df.join(
                roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        min_keys_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
        labels_df = skew_join(components_df.drop("first"), min_keys_df, ["root"]).drop(
            "root"
        )
        return materialize(skew_join(fingerprints_df, labels_df, ["fingerprint"]))


def _build_bounded_posting_lists(
    scratch: Scratch, fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Build posting lists capped at about `MAX_LIST`, such that every near pair shares a list."""
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(-1).alias("position")
    )
    parts = []
    for n_shared in range(_FINGERPRINT_BYTES - max_distance):
        postings_df = _split_by_next_byte(
            pending_df, last_position=max_distance + n_shared
        )
        oversized_df = scratch.table(
            postings_df.groupBy(*_POSTING_LIST_KEY)
            .count()
            .where(F.col("count") > MAX_LIST)
        )
        if oversized_df.isEmpty():
            parts.append(postings_df)
            break
        counted_df = lookup_join(postings_df, oversized_df, _POSTING_LIST_KEY, "left")
        parts.append(counted_df.where(F.col("count").isNull()))
        pending_df = scratch.table(counted_df.where(F.col("count").isNotNull()))
    else:
        parts.append(_tile_posting_lists(pending_df))
    return reduce(
        DataFrame.union,
        (part.select(*_POSTING_LIST_KEY, "tile", "fingerprint") for part in parts),
    )


def _split_by_next_byte(postings_df: DataFrame, last_position: int) -> DataFrame:
    """Explode each posting over every position where a near pair could share its next byte."""
    positions = F.explode(F.sequence(F.col("position") + 1, F.lit(last_position)))
    mask = F.expr("mask | shiftleft(255L, 8 * position)")
    return postings_df.select(
        "fingerprint", "mask", positions.alias("position")
    ).select(
        "fingerprint",
        "position",
        mask.alias("mask"),
        mask.bitwiseAND(F.col("fingerprint")).alias("bytes"),
        F.lit(0).cast("long").alias("tile"),
    )


def _tile_posting_lists(postings_df: DataFrame) -> DataFrame:
    """Hash-partition each posting list into buckets and create a `tile` for each bucket pair."""
    n_buckets = F.ceil(2 * F.col("count") / MAX_LIST)
    bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets)
    return (
        postings_df.withColumn("other", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
        .where(bucket != F.col("other"))
        .withColumn(
            "tile", F.least(bucket, "other") * n_buckets + F.greatest(bucket, "other")
        )
    )


def _posting_lists_to_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["members"].value_lengths().to_numpy()
        for chunk in split_by_size(lengths, _HASH_BATCH_SIZE):
            members = batch["members"][chunk].flatten().to_numpy()
            edges, n_buffered = [], 0
            for pairs in _find_near_pairs(members, lengths[chunk], max_distance):
                edges.append(pairs)
                if (n_buffered := n_buffered + pairs.shape[1]) > _EDGE_BATCH_SIZE:
                    edges = [_build_spanning_forest(np.hstack(edges))]
                    n_buffered = 0
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(edges))), ["node", "other"]
            )


def _find_near_pairs(
    members: np.ndarray, lengths: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance`, vectorized over posting lists, one offset at a time."""
    list_end = np.repeat(np.cumsum(lengths), lengths)
    left = np.arange(len(members))
    for offset in range(1, lengths.max()):
        left = left[left + offset < list_end[left]]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield np.stack([members[matches], members[matches + offset]])


def _build_spanning_forest(links: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    parent = np.arange(len(nodes))
    while (
        endpoints := endpoints[:, parent[endpoints[0]] != parent[endpoints[1]]]
    ).size:
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return np.stack([nodes, nodes[parent]]).compress(nodes != nodes[parent], axis=1)
