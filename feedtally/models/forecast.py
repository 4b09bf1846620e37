"""Hourly post volume forecasts based on each language's daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.config import as_utc
from feedtally.functions.text import language_or_undetermined
from feedtally.functions.times import HOUR, time_bucket_index


def forecast_posts(
    posts: DataFrame, origin: datetime, history_days: int = 12, horizon_hours: int = 48
) -> DataFrame:
    """Return hourly `forecast` and `actual` post counts per language, from the hour of `origin`.

    Each forecast is the historical median count for the same hour of day and the two adjacent
    hours. Unlike the mean, the median is robust to spikes and outages.
    """
    origin_hour = int(as_utc(origin).timestamp()) // HOUR
    history_start = origin_hour - 24 * history_days
    horizon_end = origin_hour + horizon_hours
    in_range = (F.col("event_ts") >= _hour_to_timestamp(F.lit(history_start))) & (
        F.col("event_ts") < _hour_to_timestamp(F.lit(horizon_end))
    )
    series = (
        posts.where(in_range)
        .groupBy(
            language_or_undetermined(),
            time_bucket_index("event_ts", HOUR).cast("int").alias("hour"),
        )
        .count()
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            )
        )
        .where(F.array_min(F.map_keys("counts")) < origin_hour)
    )

    def get_post_count(hour: Column) -> Column:
        return F.zeroifnull(F.col("counts")[hour])

    history_hours = F.sequence(F.lit(history_start), F.lit(origin_hour - 1))
    seasonal_hours = F.filter(
        history_hours, lambda h: F.pmod(h - F.col("hour") + 1, 24) <= 2
    )
    num_samples = 3 * history_days
    median = (
        F.col("seen")[(num_samples - 1) // 2] + F.col("seen")[num_samples // 2]
    ) / 2
    return (
        series.withColumn(
            "hour", F.explode(F.sequence(F.lit(origin_hour), F.lit(horizon_end - 1)))
        )
        .withColumn("seen", F.sort_array(F.transform(seasonal_hours, get_post_count)))
        .select(
            "lang",
            _hour_to_timestamp(F.col("hour")).alias("hour_start"),
            get_post_count(F.col("hour")).alias("actual"),
            median.alias("forecast"),
        )
    )


def _hour_to_timestamp(hour: Column) -> Column:
    return F.timestamp_seconds(hour.cast("bigint") * HOUR)
