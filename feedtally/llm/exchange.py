"""Shuffle large numbers of small records as compressed NumPy blocks.

With one record for every few bytes of text, a Spark row per record would take several times the
time and disk space of the text itself. Instead, each row holds all the records a task has buffered
for one shard. At very high shard counts these blocks would be tiny, so the shuffle runs in two
stages: blocks first go to a shard group, where those from many tasks are merged and repartitioned.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.arrays import run_start_mask
from feedtally.llm.rows import KEY
from feedtally.llm.workers import ship_library

# Target shard size, and the approximate amount of data that a task processes at a time.
SHARD_BYTES = 8 * 2**20

# Maximum shard count for a single-stage shuffle.
MAX_DIRECT_SHARDS = 16_384

# Approximate amount of data, in shards, that each relay task forwards in a two-stage shuffle.
_SHARDS_PER_RELAY = 32

_BLOCK_SCHEMA = "settled BOOLEAN, shard LONG, size LONG, content BINARY"


class ShardedComparison(ABC):
    """Base class for comparing records across all documents and aggregating findings per document.

    Records that must be compared are routed to the same shard. `combine` runs map-side before the
    shuffle and again while a shard is read, so a hot record that appears in a third of all
    documents takes no more space than any other.
    """

    record: np.dtype
    # Must include a `doc` field.
    finding: np.dtype
    # Output schema of `summarise`.
    schema: str

    @abstractmethod
    def produce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield arrays of records, or of findings that need no comparison, from the input rows."""

    @abstractmethod
    def combine(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unresolved records, and findings for those this batch already resolves."""

    @abstractmethod
    def route(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the records to shuffle and the hashes that determine their shards."""

    @abstractmethod
    def finish(self, records: np.ndarray) -> np.ndarray:
        """Return the findings for the records still unresolved after reading a whole shard."""

    @abstractmethod
    def summarise(self, findings: np.ndarray) -> pa.Table:
        """Aggregate all findings for a subset of documents into result rows."""

    def owners(self, findings: np.ndarray) -> np.ndarray:
        """Return a numeric grouping key per finding; equal keys are summarised together."""
        return findings["doc"]

    def run(self, rows: DataFrame, expected_records: int) -> DataFrame:
        """Run the comparison on keyed documents. `expected_records` only sets the shard count."""
        spark = rows.sparkSession
        ship_library(spark)
        min_shards = expected_records * self.record.itemsize // SHARD_BYTES
        n_shards = max(min_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        group_size = 1 if n_shards <= MAX_DIRECT_SHARDS else math.isqrt(n_shards)

        def partition_items(
            items: np.ndarray, group_size: int
        ) -> Iterator[pa.RecordBatch]:
            if settled := items.dtype == self.finding:
                hashes = _hash_ids(self.owners(items))
            else:
                items, hashes = self.route(items)
            return _serialize_blocks(items, hashes % n_shards // group_size, settled)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _rebatch_arrays(self.produce(batches)):
                for items in (
                    self.combine(chunk) if chunk.dtype == self.record else [chunk]
                ):
                    yield from partition_items(items, group_size)

        def relay_blocks(
            key: tuple, blocks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            dtype = self.finding if key[0].as_py() else self.record
            for items in _rebatch_arrays(_deserialize_blocks(blocks, dtype)):
                yield from partition_items(items, 1)

        def reduce_shard(
            key: tuple, blocks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            if key[0].as_py():
                for findings in _rebatch_arrays(
                    _deserialize_blocks(blocks, self.finding)
                ):
                    yield from partition_items(findings, group_size)
                return
            unresolved = np.empty(0, self.record)
            for records in _rebatch_arrays(_deserialize_blocks(blocks, self.record)):
                unresolved, findings = self.combine(
                    _concat_records([unresolved, records])
                )
                yield from partition_items(findings, group_size)
            yield from partition_items(self.finish(unresolved), group_size)

        def summarise_shard(blocks: pa.Table) -> pa.Table:
            return self.summarise(
                _concat_records(
                    list(_deserialize_blocks(blocks.to_batches(), self.finding))
                )
            )

        def relay_if_needed(blocks: DataFrame) -> DataFrame:
            if group_size == 1:
                return blocks
            salt = F.spark_partition_id() % (1 + group_size // _SHARDS_PER_RELAY)
            salted_groups = blocks.withColumn("lane", salt).groupBy(
                "settled", "shard", "lane"
            )
            return salted_groups.applyInArrow(relay_blocks, _BLOCK_SCHEMA)

        # The output of `combine` depends on row order, so sort to keep task retries deterministic.
        mapped_df = relay_if_needed(
            rows.sortWithinPartitions(*KEY).mapInArrow(map_partition, _BLOCK_SCHEMA)
        )
        findings_df = relay_if_needed(
            mapped_df.groupBy("settled", "shard").applyInArrow(
                reduce_shard, _BLOCK_SCHEMA
            )
        )
        return findings_df.groupBy("shard").applyInArrow(summarise_shard, self.schema)


def _serialize_blocks(
    records: np.ndarray, shard: np.ndarray, settled: bool
) -> Iterator[pa.RecordBatch]:
    if not len(records):
        return
    order = np.argsort(shard.astype(np.min_scalar_type(shard.max())), kind="stable")
    block_starts = np.flatnonzero(run_start_mask(shard[order]))
    blocks = np.split(
        records.take(order).view(np.uint8), block_starts[1:] * records.itemsize
    )
    codec = pa.Codec("zstd")
    yield pa.record_batch(
        {
            "settled": [settled] * len(blocks),
            "shard": shard[order[block_starts]].astype(np.int64),
            "size": [len(block) for block in blocks],
            "content": [codec.compress(block, asbytes=True) for block in blocks],
        }
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], kind: np.dtype
) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for size, content in zip(
            batch["size"].to_pylist(), batch["content"], strict=True
        ):
            yield np.frombuffer(
                codec.decompress(content.as_buffer(), size, asbytes=True), kind
            )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch the input into arrays of about `SHARD_BYTES`, each with a single dtype."""
    buffers: dict[np.dtype, bytearray] = {}
    for array in arrays:
        buffer = buffers.setdefault(array.dtype, bytearray())
        buffer += array.view(np.uint8).data
        if len(buffer) >= SHARD_BYTES:
            yield np.frombuffer(buffers.pop(array.dtype), array.dtype)
    yield from (
        np.frombuffer(buffer, dtype) for dtype, buffer in buffers.items() if buffer
    )


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids so that they are evenly distributed even if they share a common factor."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)
