"""Star schema dimensions: three (`code`, `label`) tables and the derived time dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.times import utc_day, utc_hour
from feedtally.vocabulary import DAY_PARTS, OTHER_LANGUAGE, STANDARD_LABELS


def find_missing_standard_labels(existing: DataFrame, dimension: str) -> DataFrame:
    """Return the dimension's standard rows whose codes are missing from `existing`."""
    labels = STANDARD_LABELS[dimension]
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    standard_labels = existing.sparkSession.tvf.explode(label_map).toDF("code", "label")
    return standard_labels.join(existing, "code", "left_anti")


def label_event_type(
    facts: DataFrame, dimension: DataFrame, name: str = "label"
) -> DataFrame:
    """Add the event type label, falling back to the code for unknown types."""
    labelled = facts.join(
        _select_labels(dimension, "event_type", name), "event_type", "left"
    )
    return labelled.select(*facts.columns, F.coalesce(name, "event_type").alias(name))


def label_language(
    facts: DataFrame, dimension: DataFrame, name: str = "label"
) -> DataFrame:
    """Add the language label, falling back to `OTHER_LANGUAGE` for unknown codes."""
    labelled = facts.join(_select_labels(dimension, "lang", name), "lang", "left")
    return labelled.select(
        *facts.columns, F.coalesce(name, F.lit(OTHER_LANGUAGE)).alias(name)
    )


def label_content_type(
    facts: DataFrame, dimension: DataFrame, name: str = "label"
) -> DataFrame:
    """Add the content type label, dropping rows with unknown codes."""
    labelled = facts.join(
        _select_labels(dimension, "content_type", name), "content_type"
    )
    return labelled.select(*facts.columns, name)


def time_attributes(ts_col: str) -> dict[str, Column]:
    """Return the time dimension columns for a timestamp, in UTC. Weekdays start at Sunday = 0."""
    day, hour = utc_day(ts_col), utc_hour(ts_col)
    return {
        "day": day,
        "hour": hour,
        "weekday_num": F.dayofweek(day) - 1,
        "weekday": F.date_format(day, "EEEE"),
        "day_part": F.get(F.lit(list(DAY_PARTS)), (hour / 6).cast("int")),
    }


def build_time_dimension(event_facts: DataFrame) -> DataFrame:
    """Build the time dimension with one row per window that has events."""
    windows = event_facts.select("window_start").distinct()
    return windows.withColumns(time_attributes("window_start"))


def _select_labels(dimension: DataFrame, code_col: str, name: str) -> DataFrame:
    return dimension.select(F.col("code").alias(code_col), F.col("label").alias(name))
