"""Filter a table to the rows relevant to a micro-batch without shuffling the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import HOUR, MICROS_PER_SECOND, utc_day
from feedtally.operators.joins import lookup_join


def build_lookback_filter(
    key_bounds: DataFrame, key_col: str, time_col: str, by_day: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows matching `key_bounds` on `key_col` with `time_col` >= `since_us`.

    `key_bounds` has one row per key. Most keys in a batch have a similar lower bound, so only
    recent files are scanned for them. The few late keys are joined against older files separately.
    Set `by_day` if the table is partitioned by the day of `time_col` to enable partition pruning.
    """
    median = F.percentile_approx("since_us", 0.5)
    earliest_us, median_us = key_bounds.agg(F.min("since_us"), median).first()
    if earliest_us is None:
        return lambda df: df.limit(0)
    cutoff_us = max(earliest_us, median_us - HOUR * MICROS_PER_SECOND)
    late_keys = key_bounds.where(F.col("since_us") < cutoff_us)

    def filter_since(df: DataFrame, start_us: int) -> DataFrame:
        start_ts = F.timestamp_micros(F.lit(start_us))
        filtered = df.where(F.col(time_col) >= start_ts)
        return filtered.where(F.col("day") >= utc_day(start_ts)) if by_day else filtered

    def apply_lookback(df: DataFrame) -> DataFrame:
        matched = lookup_join(filter_since(df, cutoff_us), key_bounds, [key_col])
        if earliest_us < cutoff_us:
            older_rows = df.where(
                F.col(time_col) < F.timestamp_micros(F.lit(cutoff_us))
            )
            matched = matched.union(
                lookup_join(filter_since(older_rows, earliest_us), late_keys, [key_col])
            )
        return matched.where(F.unix_micros(time_col) >= F.col("since_us")).select(
            df.columns
        )

    return apply_lookback
