"""Process blocks of rows packed into arrays, which are much cheaper to shuffle than single rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedtally.session import cached
from feedtally.sources.shipping import ship_library

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


def apply_per_block(
    df: DataFrame, tasks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `block` and apply `func` to each group as an Arrow table."""
    ship_library(df.sparkSession)
    blocks = df.repartition(tasks, "block").groupBy("block")
    return blocks.applyInArrow(lambda block: func(block), schema)


def cogroup_blocks(
    partitioned: DataFrame,
    other: DataFrame,
    tasks: int,
    func: BlockFunction,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `block` and apply `func` to each pair of groups.

    `partitioned` should already be partitioned by `block` into `tasks` partitions.
    """
    ship_library(other.sparkSession)
    other_partitioned = other.withColumnRenamed("block", "_block").repartition(
        tasks, "_block"
    )
    cogrouped = partitioned.groupBy("block").cogroup(
        other_partitioned.groupBy("_block")
    )
    return cogrouped.applyInArrow(
        lambda block, other_rows: func(block, other_rows), schema
    )


@contextmanager
def resident_blocks(
    blocks: DataFrame, tasks: int
) -> Iterator[Callable[[DataFrame, BlockFunction, str], DataFrame]]:
    """Yield a `cogroup_blocks` wrapper for loops, partitioning and caching the blocks only once."""
    with cached(blocks.repartition(tasks, "block")) as partitioned:
        # The planner can reuse the partitioning only after the cache is materialized.
        partitioned.count()

        def cogroup_cached(
            other: DataFrame, func: BlockFunction, schema: str
        ) -> DataFrame:
            # Re-alias the columns to avoid ambiguity when `other` derives from the same blocks.
            return cogroup_blocks(
                partitioned.toDF(*blocks.columns), other, tasks, func, schema
            )

        yield cogroup_cached


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Concatenate all lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def as_lists(
    items: np.ndarray | pa.Array, starts: Sequence[int] = (0,)
) -> pa.ListArray:
    """Split `items` into lists that begin at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(items)).astype(np.int32), items
    )
