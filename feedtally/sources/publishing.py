"""Incrementally sync warehouse tables to a relational database.

For each published day, the database's ledger records the warehouse version tag (`edition`) and a
checksum per hour. Days with an unchanged tag are skipped without being read. For the other days,
only the hours whose checksums differ are written, overwriting those hours in the database.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import TimeRange
from feedtally.functions.times import midnight, day_in, utc_hour, clamp_timestamp
from feedtally.operators import panels
from feedtally.operators.dimensions import build_time_dimension
from feedtally.session import run_concurrently
from feedtally.sources.database import Database, Span
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import (
    ALL_TABLES,
    DIM_TIME,
    EVENT_FACTS,
    FACT_TABLES,
    LOOKUP_TABLES,
    POSTS,
    Warehouse,
)

# Every table a dashboard needs: posts, facts, labels, the blocklist and the time dimension.
PUBLISHED_TABLES = (*ALL_TABLES, DIM_TIME)

_HOURS = range(24)
_UNKNOWN_DAY_STATE = {"edition": None, "hours": [None] * len(_HOURS)}


def publish(
    warehouse: Warehouse,
    database: Database,
    tables: Sequence[TableSpec] = PUBLISHED_TABLES,
    since: date | None = None,
) -> None:
    """Sync the database tables to match the warehouse exactly, creating any that are missing.

    Rows removed by erasure, rebuilds or expiry are also deleted from the database. Each table is
    updated in a single transaction. If `since` is given, earlier days are left unchanged.
    """

    def sync_table(spec: TableSpec) -> None:
        if spec.day_of:
            _publish_days(warehouse, database, spec, since or date.min)
        else:
            publish_lookup(warehouse, database, spec)

    for spec in tables:
        database.create(warehouse.spark, spec)
    run_concurrently(warehouse.spark, sync_table, tables)


def publish_lookup(warehouse: Warehouse, database: Database, spec: TableSpec) -> None:
    """Overwrite a label table or the blocklist if it has changed. Otherwise no Spark job runs."""
    table = warehouse.table(spec)
    version_tags = {None: table.editions().get(None, "empty")}
    if database.ledger(warehouse.spark, spec) != version_tags:
        database.replace(spec, table.read(), [(None, None)], version_tags)


def read_published_dashboard(
    spark: SparkSession,
    database: Database,
    period: TimeRange | None = None,
    hide_blocked: bool = True,
) -> DataFrame:
    """Build the ten dashboard panels from the database only. Defaults to the last three hours."""
    period = period or TimeRange.recent()
    specs = (*FACT_TABLES, *LOOKUP_TABLES)
    tables = {
        spec.name: database.read(spark, spec, period.start.date()) for spec in specs
    }
    return panels.build_dashboard(tables, period, hide_blocked)


def _publish_days(
    warehouse: Warehouse, database: Database, spec: TableSpec, since: date
) -> None:
    table = warehouse.table(EVENT_FACTS if spec == DIM_TIME else spec)
    version_tags = {day: tag for day, tag in table.editions().items() if day >= since}
    ledger = database.ledger(warehouse.spark, spec)
    old_state = {
        day: json.loads(ledger[day]) if day in ledger else _UNKNOWN_DAY_STATE
        for day in version_tags
    }
    changed_days = [
        day for day, tag in version_tags.items() if tag != old_state[day]["edition"]
    ]

    def is_deleted(day: date) -> bool:
        return day >= since and day not in version_tags

    if not changed_days:
        database.delete(
            warehouse.spark, spec, _find_gaps(version_tags, since), is_deleted
        )
        return

    source_df = table.read(lambda df: df.where(day_in(changed_days)))
    source_df = build_time_dimension(source_df) if spec == DIM_TIME else source_df
    hour_col = utc_hour(clamp_timestamp(spec.day_of))
    checksums = _compute_hourly_checksums(source_df, hour_col)
    checksums_by_day = {
        day: [checksums.get((day, hour), "") for hour in _HOURS] for day in changed_days
    }
    changed_hours = [
        (day, hour)
        for day in changed_days
        for hour in _HOURS
        if checksums_by_day[day][hour] != old_state[day]["hours"][hour]
    ]

    updates_df = source_df.where(
        F.concat_ws(" ", "day", hour_col).isin(
            [f"{day} {hour}" for day, hour in changed_hours]
        )
    )
    if spec == POSTS:
        # Deduplicate posts, since reprocessing a log from the start writes each one again.
        updates_df = updates_df.dropDuplicates(["event_ts", "event_id"])
    ledger_updates = {
        day: json.dumps({"edition": version_tags[day], "hours": checksums_by_day[day]})
        for day in changed_days
    }
    spans = [*_find_gaps(version_tags, since), *_merge_adjacent_hours(changed_hours)]
    database.replace(
        spec,
        updates_df,
        spans,
        dict.fromkeys(filter(is_deleted, ledger)) | ledger_updates,
    )


def _compute_hourly_checksums(
    df: DataFrame, hour_col: Column
) -> dict[tuple[date, int], str]:
    """Return an order-independent checksum for each (day, hour) that has rows."""
    null_flags = (F.isnull(name) for name in df.columns)
    checksum_col = F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(20)")).cast(
        "string"
    )
    return {
        (day, hour): checksum
        for day, hour, checksum in df.groupBy("day", hour_col)
        .agg(checksum_col)
        .collect()
    }


def _find_gaps(days: Collection[date], since: date) -> list[Span]:
    """Return the time spans from `since` onward that are not covered by `days`."""
    starts = [None if since == date.min else midnight(since)]
    starts += [
        midnight(day) + timedelta(days=1) for day in sorted(days) if day < date.max
    ]
    ends = [*map(midnight, sorted(days)), None]
    spans = zip(starts, ends, strict=False)
    return [(start, end) for start, end in spans if not end or start != end]


def _merge_adjacent_hours(hours: Sequence[tuple[date, int]]) -> list[Span]:
    """Convert (day, hour) pairs to time spans, merging adjacent hours."""
    spans: list[Span] = []
    for day, hour in sorted(hours):
        start = midnight(day) + timedelta(hours=hour)
        end = (
            None
            if (day, hour) == (date.max, _HOURS[-1])
            else start + timedelta(hours=1)
        )
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans
