"""Deduplicate redelivered messages in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.functions.ids import fingerprint
from feedtally.operators.events import EVENT_COLUMNS, clean_events
from feedtally.operators.facts import count_per_window, with_watermark_column
from feedtally.sources.logs import Log
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.runner import StreamRun

DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    {"window_start": "timestamp", "event_type": "string", "cnt": "bigint"},
    key=("window_start", "event_type"),
    day_of="window_start",
)


def deduplicate_map_side(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or streaming state.

    Streaming deduplication has no map-side step, so a heavily duplicated row would skew one task.
    This limits the shuffle to one copy per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_distinct_events(
    warehouse: Warehouse, log: Log, run: StreamRun, rules: CountingRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain running counts of distinct events per window and event type.

    Each event's fingerprint stays in state until the watermark passes it. Duplicates that arrive
    after that are dropped as late data, so they are not counted either.
    """
    events = clean_events(run.subscribe(warehouse.spark, log))
    fingerprinted = events.select(
        "event_ts",
        "event_type",
        F.unhex(fingerprint(events, EVENT_COLUMNS)).alias("fingerprint"),
    )
    watermarked = with_watermark_column(
        deduplicate_map_side(fingerprinted), rules.lateness_seconds
    )
    deduplicated = watermarked.dropDuplicates(["clock_ts", "fingerprint"])
    counts = count_per_window(deduplicated, ["event_type"], rules)
    return run.into_table(warehouse.table(DISTINCT_EVENTS), counts, "update")
