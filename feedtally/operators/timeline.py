"""Running aggregates over a global timeline, without sorting it in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLOTS_PER_BLOCK = 10_000


def with_preceding_slot_max(
    timeline: DataFrame, slot: str, value: str, name: str
) -> DataFrame:
    """Add column `name`, the maximum `value` over all preceding slots (null for the first slot).

    `timeline` must have one row per slot number. Blocks of slots are processed in parallel, and
    only one row per block goes through the unpartitioned window.
    """

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    blocks = timeline.withColumn("block", F.floor(F.col(slot) / SLOTS_PER_BLOCK))
    block_prefixes = (
        blocks.groupBy("block")
        .agg(F.max(value).alias(value))
        .select(
            "block",
            F.max(value)
            .over(with_preceding_frame(Window.orderBy("block")))
            .alias("carried"),
        )
    )
    local_max = F.max(value).over(
        with_preceding_frame(Window.partitionBy("block").orderBy(slot))
    )
    return blocks.join(block_prefixes, "block").select(
        *timeline.columns, F.greatest("carried", local_max).alias(name)
    )
