"""Join helpers that handle data skew with broadcasting and hot key salting."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.session import cached

# A lookup table within both of these limits is broadcast.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20

# Per-row overhead for a table with a single string column.
_BYTES_PER_ROW = 24

# A key with more rows than this is salted into buckets of about this size.
ROWS_PER_LANE = 50_000

# Maximum number of keys to salt. Any remaining key holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def is_small(lookup: DataFrame) -> bool:
    """Return whether a table is within the broadcast limits. Stops scanning past the row limit."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))).alias("bytes")
    row_sizes = lookup.select(row_bytes).limit(BROADCAST_ROWS + 1).collect()
    return (
        len(row_sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in row_sizes) <= BROADCAST_BYTES
    )


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether a table with a single string column is within the broadcast byte limit."""
    total_bytes = F.sum(F.zeroifnull(F.octet_length(*keys.columns)) + _BYTES_PER_ROW)
    return keys.agg(F.zeroifnull(total_bytes)).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is within the limits; larger tables are shuffled."""
    return F.broadcast(lookup) if is_small(lookup) else lookup


@dataclass(frozen=True)
class HotKeySalter:
    """Mitigate join skew by splitting each hot key into several salt buckets.

    Each row on the skewed side gets one salt value (`_lane`), and rows on the other side are
    replicated for every salt of their key. Joining on key and salt returns the same rows as
    joining on the key alone. If there are no hot keys, nothing is added to the plan.

    The salt is a hash of the row's content, so it is deterministic across task retries. The skewed
    side must therefore have a unique ID or have its duplicate rows pre-aggregated.
    """

    lanes: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], size: Column | str | None = None
    ) -> HotKeySalter:
        """Detect hot keys in one pass. `size` is the number of rows each input row represents."""
        spark = rows.sparkSession
        hot_keys = (
            rows.groupBy(F.xxhash64(*key).alias("_key_hash"))
            .agg(F.sum(F.lit(1) if size is None else size).alias("size"))
            .where(F.col("size") > ROWS_PER_LANE)
            .orderBy(F.desc("size"))
            .take(MAX_HOT_KEYS)
        )
        if not hot_keys:
            return cls(None)
        max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        salt_counts = [
            {
                "_key_hash": key_hash,
                "_lanes": min(max_salts, math.ceil(size / ROWS_PER_LANE)),
            }
            for key_hash, size in hot_keys
        ]
        salt_counts_col = F.from_json(
            F.lit(json.dumps(salt_counts)), "ARRAY<STRUCT<_key_hash LONG, _lanes INT>>"
        )
        return cls(
            F.broadcast(spark.range(0, 1, 1, 1).select(F.inline(salt_counts_col)))
        )

    def join(
        self,
        skewed: DataFrame,
        other: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. `skewed` may come from `partition`."""
        if self.lanes is None:
            return skewed.join(other, list(key), how)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        replicated = self._with_lane(other, key, all_salts)
        return (
            self._split(skewed, key)
            .join(replicated, [*key, "_lane"], how)
            .drop("_lane")
        )

    def deal(self, rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
        """Repartition by key and salt (`_lane`). A hot key's rows with equal `by` share a salt."""
        if self.lanes is None:
            return rows.repartition(*key).withColumn("_lane", F.lit(0))
        return self._with_lane(rows, key, F.pmod(F.hash(by), "_lanes")).repartition(
            *key, "_lane"
        )

    def partition(self, skewed: DataFrame, key: Sequence[str]) -> DataFrame:
        """Partition and sort the skewed side so that, once cached, joins do not reshuffle it."""
        partition_cols = list(key) if self.lanes is None else [*key, "_lane"]
        return (
            self._split(skewed, key)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols)
        )

    def separate(
        self, rows: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split into regular-key and hot-key rows. The latter is None if there are no hot keys."""
        if self.lanes is None:
            return rows, None
        is_hot = F.xxhash64(*key) == F.col("_key_hash")
        return rows.join(self.lanes, is_hot, "anti"), rows.join(
            self.lanes, is_hot, "semi"
        )

    def _split(self, skewed: DataFrame, key: Sequence[str]) -> DataFrame:
        if self.lanes is None or "_lane" in skewed.columns:
            return skewed
        hashable_cols = [name for name, dtype in skewed.dtypes if "map<" not in dtype]
        return self._with_lane(skewed, key, F.pmod(F.hash(*hashable_cols), "_lanes"))

    def _with_lane(
        self, rows: DataFrame, key: Sequence[str], lane: Column
    ) -> DataFrame:
        return (
            rows.withColumn("_key_hash", F.xxhash64(*key))
            .join(self.lanes, "_key_hash", "left")
            .fillna({"_lanes": 1})
            .select(*rows.columns, lane.alias("_lane"))
        )


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows: float = math.inf,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of `skewed`.

    Detecting hot keys takes an extra scan of `skewed`, so it should be materialized. Detection is
    skipped if `rows`, a known upper bound on its row count, is too small for any key to be hot.
    """
    salter = HotKeySalter.of(skewed, key) if rows > ROWS_PER_LANE else HotKeySalter()
    return salter.join(skewed, other, key, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a materialized lookup table, broadcasting it if small or else salting hot keys."""
    if is_small(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    return skew_join(df, lookup, key, how)


@contextmanager
def repeated_join(
    stored: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins with a materialized table, for use in loops.

    The table is distributed once rather than for every join.
    """
    if is_small(stored):
        yield lambda other: F.broadcast(stored).join(other, list(key))
        return
    salter = HotKeySalter.of(stored, key)
    with cached(salter.partition(stored, key)) as partitioned:
        # The planner can reuse the partitioning only after the cache is materialized.
        partitioned.count()
        yield lambda other: salter.join(partitioned, other, key)
