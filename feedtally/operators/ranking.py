"""Top-k operators. Each task computes a local top-k before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `place`.

    For limits up to 1,000, Spark applies the group limit on the map side, so even a skewed group
    shuffles only `limit` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, ascending: bool = True
) -> DataFrame:
    """Return the top `limit` rows overall, with a 1-based rank in a leading `place` column."""
    top_rows = df.orderBy(*order_by, ascending=ascending).limit(limit)
    keyed_row = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    collected = top_rows.agg(
        F.sort_array(F.collect_list(keyed_row), ascending).alias("in_order")
    )
    return collected.select(F.posexplode("in_order.row")).selectExpr(
        "pos + 1 AS place", "col.*"
    )


def rank_totals(totals: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Return the top `limit` rows by descending `cnt`, breaking ties by ascending `key_col`."""
    return top_n(totals, [-F.col("cnt"), key_col], limit)
