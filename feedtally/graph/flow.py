"""Iterative message passing along a graph's edges.

Accounts are partitioned into blocks, and each block stores its accounts' outgoing edges. Messages
are batched into one row of `ids` and `amounts` per pair of source and destination blocks.

An account with a very high out-degree has a relay node with a negative id in every block. It sends
its contribution to the relays, and each relay forwards it to the followed accounts in its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.graph.numbering import IndexedGraph
from feedtally.operators import joins
from feedtally.operators.blocks import (
    BlockFunction,
    as_lists,
    flatten_lists,
    apply_per_block,
    resident_blocks,
)

EDGES_PER_BLOCK = 1_000_000

# Smaller graphs are still partitioned across cores, provided each gets at least this many edges.
EDGES_PER_CORE = 50_000

_MESSAGE_SCHEMA = "block LONG, name STRING, ids ARRAY<LONG>, amounts ARRAY<DOUBLE>"
_BLOCK_SCHEMA = (
    "block LONG, ids ARRAY<LONG>, receivers ARRAY<LONG>, sources ARRAY<INT>, targets ARRAY<INT>, "
    "shares ARRAY<DOUBLE>, relays ARRAY<INT>, relayed_to ARRAY<INT>"
)


@dataclass(frozen=True)
class MessagePassing:
    """Packs rows keyed by `id` into messages, propagates them along edges, and unpacks them."""

    blocks: int
    with_block: Callable[[DataFrame, BlockFunction, str], DataFrame]

    def pack(self, rows: DataFrame) -> DataFrame:
        """Pack every column except `id` into messages, with `name` set to the column name."""
        rows_with_block = rows.withColumn("block", F.pmod("id", self.blocks))
        return apply_per_block(
            rows_with_block, self.blocks, _pack_messages, _MESSAGE_SCHEMA
        )

    def step(self, parcels: DataFrame) -> DataFrame:
        """Sum each account's incoming messages and return the outgoing ones, named `value`."""
        return self.with_block(
            parcels, partial(_propagate_messages, blocks=self.blocks), _MESSAGE_SCHEMA
        )

    def unpack(self, parcels: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return each account's `id` and the sum of its incoming messages for each of `names`."""
        schema = ", ".join(["id LONG", *(f"{name} DOUBLE" for name in names)])
        return self.with_block(parcels, partial(_unpack_messages, names=names), schema)


@contextmanager
def flow_along(graph: IndexedGraph, damping: float) -> Iterator[MessagePassing]:
    """Yield a `MessagePassing` over `graph`.

    In each step, an account splits `damping` times its value evenly across its outgoing edges.
    """
    num_edges = graph.edges.count()
    num_cores = graph.edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        2 + num_edges // EDGES_PER_BLOCK, min(num_cores, num_edges // EDGES_PER_CORE)
    )
    is_hub = F.col("out_degree") > joins.ROWS_PER_LANE
    weight = (damping / F.col("out_degree")).alias("share")
    relay_id = F.pmod("followed", num_blocks) - (F.col("follower") + 1) * num_blocks
    weighted_edges = (
        graph.edges.where(~is_hub)
        .select("follower", "followed", weight)
        .union(
            graph.edges.where(is_hub).select("follower", relay_id, weight).distinct()
        )
        .union(graph.edges.where(is_hub).select(relay_id, "followed", F.lit(1.0)))
        .union(
            graph.accounts.where("out_degree = 0").select(
                "id", F.lit(None), F.lit(None)
            )
        )
        .withColumn("block", F.pmod("follower", num_blocks))
    )
    edge_blocks = apply_per_block(
        weighted_edges,
        num_blocks,
        partial(_build_edge_block, blocks=num_blocks),
        _BLOCK_SCHEMA,
    )
    with resident_blocks(edge_blocks, num_blocks) as with_block:
        yield MessagePassing(num_blocks, with_block)


def _build_edge_block(links: pa.Table, blocks: int) -> pa.Table:
    """Pack a block into one row, where `sources` indexes `ids` and `targets` indexes `receivers`."""
    ids = np.unique(links["follower"].to_numpy())
    edges = links.drop_null()
    follower = edges["follower"].to_numpy()
    followed = edges["followed"].to_numpy()
    sources = np.searchsorted(ids, follower).astype(np.int32)
    is_from_account = follower >= 0
    weights = np.zeros(len(ids))
    weights[sources] = edges["share"].to_numpy()
    receivers, targets = np.unique(followed[is_from_account], return_inverse=True)
    block_order = np.argsort(receivers % blocks, kind="stable")
    columns = {
        "ids": ids,
        "receivers": receivers[block_order],
        "sources": sources[is_from_account],
        "targets": np.argsort(block_order).astype(np.int32)[targets],
        "shares": weights,
        "relays": sources[~is_from_account],
        "relayed_to": np.searchsorted(ids, followed[~is_from_account]).astype(np.int32),
    }
    list_columns = {name: as_lists(values) for name, values in columns.items()}
    return pa.table({"block": links["block"][:1], **list_columns})


def _pack_messages(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    destination = {"block": rows["block"][:1], "ids": as_lists(rows["id"].to_numpy())}
    return pa.concat_tables(
        pa.table(
            {**destination, "name": [name], "amounts": as_lists(rows[name].to_numpy())}
        )
        for name in rows.drop_columns(["block", "id"]).column_names
    ).select(["block", "name", "ids", "amounts"])


def _aggregate_messages(block: pa.Table, parcels: pa.Table) -> np.ndarray:
    ids = flatten_lists(block["ids"])
    indices = np.searchsorted(ids, flatten_lists(parcels["ids"]))
    direct_sums = np.bincount(
        indices, flatten_lists(parcels["amounts"]), len(ids)
    ).astype(float)
    return direct_sums + np.bincount(
        flatten_lists(block["relayed_to"]),
        direct_sums[flatten_lists(block["relays"])],
        len(ids),
    )


def _propagate_messages(block: pa.Table, parcels: pa.Table, blocks: int) -> pa.Table:
    contributions = _aggregate_messages(block, parcels) * flatten_lists(block["shares"])
    receivers = flatten_lists(block["receivers"])
    amounts = np.bincount(
        flatten_lists(block["targets"]), contributions[flatten_lists(block["sources"])]
    ).astype(float)
    destination_blocks, offsets = np.unique(receivers % blocks, return_index=True)
    return pa.table(
        {
            "block": destination_blocks,
            "name": pa.repeat("value", len(destination_blocks)),
            "ids": as_lists(receivers, offsets),
            "amounts": as_lists(amounts, offsets),
        }
    )


def _unpack_messages(
    block: pa.Table, parcels: pa.Table, names: Sequence[str]
) -> pa.Table:
    columns = {"id": flatten_lists(block["ids"])}
    for name in names:
        columns[name] = _aggregate_messages(
            block, parcels.filter(pc.equal(parcels["name"], name))
        )
    return pa.table(columns).filter(columns["id"] >= 0)
