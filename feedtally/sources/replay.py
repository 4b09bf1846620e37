"""Replay historical data to a job one UTC arrival day at a time, oldest first.

The input is read once and partitioned into a directory per day, so the cost does not grow with
the number of days.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from feedtally.functions.times import DAY, time_bucket_index
from feedtally.sources.logs import FileLog
from feedtally.sources.scratch import new_scratch_path


def split_by_day(df: DataFrame, arrival_col: str) -> Iterator[DataFrame]:
    """Yield one DataFrame per day of the `arrival_col` timestamp."""
    spark = df.sparkSession
    base_dir = new_scratch_path(spark, "days")
    for partition_dir in _write_by_day(df, arrival_col, base_dir):
        yield spark.read.schema(df.schema).parquet(f"{base_dir}/{partition_dir}")


def replay_daily(entries_df: DataFrame) -> Iterator[FileLog]:
    """Yield cumulative end-of-day log snapshots. A resumed stream reads only the added day."""
    base_dir = new_scratch_path(entries_df.sparkSession, "log")
    partition_dirs = _write_by_day(entries_df, "logged_at", base_dir)
    for num_days in range(1, len(partition_dirs) + 1):
        yield FileLog(
            f"{base_dir}/{{{','.join(partition_dirs[:num_days])}}}", "parquet"
        )


def _write_by_day(df: DataFrame, arrival_col: str, base_dir: str) -> list[str]:
    """Write `df` partitioned by day and return the partition directory names, oldest first."""
    dated_df = df.withColumn("day_number", time_bucket_index(arrival_col, DAY))
    dated_df.write.partitionBy("day_number").parquet(base_dir)
    stored_df = df.sparkSession.read.schema(dated_df.schema).parquet(base_dir)
    days = stored_df.select("day_number").distinct().collect()
    return [f"day_number={day_number}" for (day_number,) in sorted(days)]
