"""Count term co-occurrences within a context window.

Terms are first mapped to integer ids. Pairs are then pre-aggregated within each block of posts,
so each block shuffles one adjacency list per term rather than one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.operators.blocks import (
    as_lists,
    flatten_lists,
    list_lengths,
    cogroup_blocks,
    apply_per_block,
)
from feedtally.sources.scratch import Scratch
from feedtally.sources.shipping import ship_library

# Approximate upper bound on the number of position pairs in a block of posts.
PAIRS_PER_BLOCK = 4_000_000

# Target number of neighbours per merge block. Skewed terms that exceed it are salted.
NEIGHBOURS_PER_BLOCK = 3_000_000

_BLOCK_SCHEMA = (
    "terms ARRAY<STRING>, totals ARRAY<LONG>, uses ARRAY<INT>, sizes ARRAY<INT>"
)
_NEIGHBOUR_LIST_SCHEMA = (
    "id LONG, is_split BOOLEAN, neighbours ARRAY<LONG>, counts ARRAY<LONG>"
)


def count_neighbours(
    scratch: Scratch, posts: DataFrame, terms: str, span: int
) -> tuple[DataFrame, DataFrame]:
    """Count co-occurrences of different terms within `span` positions, in both directions.

    Nulls occupy a position but are not counted as terms. The cost is linear in the length of each
    term array.

    Returns:
        The vocabulary and the adjacency lists. The vocabulary has each `term`, its `total`
        neighbour count, and an `id` that increases with the total. The adjacency lists have each
        `id`, the ids of its `neighbours` and their `counts`. If `is_split` is true, the term's
        neighbours are spread across several rows.
    """
    ship_library(posts.sparkSession)
    parallelism = posts.sparkSession.sparkContext.defaultParallelism
    pack_fn = partial(_pack_blocks, span=span, places=PAIRS_PER_BLOCK // max(span, 1))
    packed = posts.select(F.col(terms).alias("terms")).mapInArrow(
        pack_fn, _BLOCK_SCHEMA
    )
    blocks = scratch.table(packed.withColumn("block", F.monotonically_increasing_id()))
    block_terms = (
        blocks.select("block", F.posexplode(F.arrays_zip("terms", "totals")))
        .selectExpr("block", "pos AS place", "col.terms AS term", "col.totals AS total")
        .where(F.col("total") > 0)
    )
    totals = block_terms.groupBy("term").agg(F.sum("total").alias("total"))
    # The sort key is unique, so ids are deterministic across task retries.
    indexed = totals.orderBy("total", "term").withColumn(
        "id", F.monotonically_increasing_id()
    )
    vocabulary = scratch.table(indexed)

    total_pairs = vocabulary.agg(F.zeroifnull(F.sum("total"))).first()[0]
    num_targets = max(parallelism, 1 + total_pairs // NEIGHBOURS_PER_BLOCK)
    num_tasks = max(parallelism, blocks.count())
    num_salts = F.ceil(F.col("total") / NEIGHBOURS_PER_BLOCK).alias("lanes")
    ids = (
        block_terms.drop("total")
        .join(vocabulary, "term")
        .select("block", "place", "id", num_salts)
    )
    partitioned = blocks.select("block", "uses", "sizes").repartition(
        num_tasks, "block"
    )
    count_fn = partial(_count_block_neighbours, span=span, targets=num_targets)
    partial_lists = cogroup_blocks(
        partitioned, ids, num_tasks, count_fn, f"block LONG, {_NEIGHBOUR_LIST_SCHEMA}"
    )
    return vocabulary, apply_per_block(
        partial_lists, num_targets, _merge_neighbour_lists, _NEIGHBOUR_LIST_SCHEMA
    )


def rebatch_by_item_count(
    batches: Iterator[pa.RecordBatch], lists: str, target_items: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about `target_items` elements in the list column `lists`.

    A table ends with the first row that reaches the target, so it may exceed it.
    """
    buffered, remaining = [], target_items
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(list_lengths(batch[lists]))
            num_rows = min(np.searchsorted(end_offsets, remaining) + 1, len(batch))
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - end_offsets[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], target_items
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], span: int, places: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of posts as one row, with `uses` indexing into `terms`."""
    for posts in rebatch_by_item_count(batches, "terms", places):
        encoded = pc.list_flatten(posts["terms"]).combine_chunks().dictionary_encode()
        term_indices = encoded.indices.fill_null(-1).to_numpy()
        post_lengths = list_lengths(posts["terms"])
        totals = np.zeros(len(encoded.dictionary), np.int64)
        for term, _ in _pairs(term_indices, post_lengths, span):
            totals += np.bincount(term, minlength=len(totals))
        if totals.any():
            columns = map(
                as_lists, (encoded.dictionary, totals, term_indices, post_lengths)
            )
            yield pa.record_batch(list(columns), ["terms", "totals", "uses", "sizes"])


def _pairs(
    term_indices: np.ndarray, post_lengths: np.ndarray, span: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (term, neighbour) index arrays for each distance and direction.

    Negative indices represent nulls and are skipped.
    """
    post_indices = np.repeat(np.arange(len(post_lengths)), post_lengths)
    for distance in range(1, min(span, post_lengths.max()) + 1):
        left = term_indices[:-distance]
        right = term_indices[distance:]
        is_same_post = post_indices[:-distance] == post_indices[distance:]
        is_pair = is_same_post & (left != right) & (left >= 0) & (right >= 0)
        left, right = left[is_pair], right[is_pair]
        yield from ((left, right), (right, left))


def _count_block_neighbours(
    block: pa.Table, terms: pa.Table, span: int, targets: int
) -> pa.Table:
    """Build a block's partial adjacency lists, keyed by the target `block` that merges them."""
    term_indices = flatten_lists(block["uses"])
    dict_positions = terms["place"].to_numpy()
    dict_size = int(term_indices.max()) + 1
    ids = np.zeros(dict_size, np.int64)
    num_salts = np.ones(dict_size, np.int64)
    ids[dict_positions], num_salts[dict_positions] = (
        terms["id"].to_numpy(),
        terms["lanes"].to_numpy(),
    )
    max_salts = num_salts.max()
    keys = (
        (term.astype(np.int64) * max_salts + ids[neighbour] % num_salts[term])
        * dict_size
        + neighbour
        for term, neighbour in _pairs(term_indices, flatten_lists(block["sizes"]), span)
    )
    keys, counts = np.unique(np.concatenate(list(keys)), return_counts=True)
    offsets = np.flatnonzero(np.diff(keys // dict_size, prepend=-1))
    term, salt = np.divmod(keys[offsets] // dict_size, max_salts)
    return pa.table(
        {
            "block": (ids[term] + salt) % targets,
            "id": ids[term],
            "is_split": num_salts[term] > 1,
            "neighbours": as_lists(ids[keys % dict_size], offsets),
            "counts": as_lists(counts, offsets),
        }
    )


def _merge_neighbour_lists(lists: pa.Table) -> pa.Table:
    """Merge each term's partial adjacency lists, summing the counts per neighbour."""
    ids, first_rows, term_indices = np.unique(
        lists["id"].to_numpy(), return_index=True, return_inverse=True
    )
    encoded = pa.array(flatten_lists(lists["neighbours"])).dictionary_encode()
    dict_size = len(encoded.dictionary)
    keys = (
        np.repeat(term_indices, list_lengths(lists["neighbours"])) * dict_size
        + encoded.indices.to_numpy()
    )
    keys, pair_indices = np.unique(keys, return_inverse=True)
    offsets = np.searchsorted(keys, np.arange(len(ids)) * dict_size)
    return pa.table(
        {
            "id": ids,
            "is_split": lists["is_split"].to_numpy()[first_rows],
            "neighbours": as_lists(
                encoded.dictionary.to_numpy()[keys % dict_size], offsets
            ),
            "counts": as_lists(
                np.bincount(pair_indices, flatten_lists(lists["counts"])).astype(
                    np.int64
                ),
                offsets,
            ),
        }
    )
