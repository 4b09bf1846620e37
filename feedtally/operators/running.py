"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.sources.scratch import Scratch


def with_preceding_sum(
    scratch: Scratch,
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows in the group."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _with_preceding_aggregate(
        scratch, df, group_col, order_by, value_col, output_col, F.sum, null_safe_add
    )


def with_preceding_max(
    scratch: Scratch,
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` over the group's preceding rows (null if none)."""
    return _with_preceding_aggregate(
        scratch, df, group_col, order_by, value_col, output_col, F.max, F.greatest
    )


def _with_preceding_aggregate(
    scratch: Scratch,
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per range partition, then merge in earlier partitions' results.

    Range partitioning spreads large groups across evenly sized partitions. `df` is read twice,
    once to sample the partition boundaries. `group_col` must not contain nulls.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = scratch.table(partitioned)
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_agg = agg_fn(value_col).over(
        preceding_rows.partitionBy(group_col).orderBy("_range")
    )
    partition_prefixes = (
        materialized.groupBy(group_col, "_range")
        .agg(agg_fn(value_col).alias(value_col))
        .select(group_col, "_range", prefix_agg.alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    local_agg = agg_fn(value_col).over(
        preceding_rows.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast side has
    # at most one row per partition.
    return materialized.join(
        F.broadcast(partition_prefixes), [group_col, "_range"], "left"
    ).select(*df.columns, merge_fn(F.col("_carried"), local_agg).alias(output_col))
