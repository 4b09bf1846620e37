"""A live leaderboard of hashtags over a sliding window."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.config import CountingRules
from feedtally.functions.times import MINUTE, add_seconds, utc_day, clamp_timestamp
from feedtally.operators.blocklist import remove_blocked
from feedtally.operators.events import prefilter_posts
from feedtally.operators.facts import count_per_window
from feedtally.operators.ranking import top_per_group
from feedtally.operators.terms import extract_occurrences
from feedtally.sources.logs import Log
from feedtally.sources.tables import TableSpec
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.runner import StreamRun, write_once
from feedtally.vocabulary import HASHTAG

# A rank left empty by a newly blocked hashtag is overwritten with a tombstone (null hashtag).
LEADERBOARD = TableSpec(
    "hashtag_leaderboard",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "place": "int",
        "hashtag": "string",
        "cnt": "bigint",
    },
    key=("window_start", "place"),
    day_of="window_start",
)

# Running counts used for ranking, including blocked hashtags. Old partitions are dropped.
WINDOW_COUNTS = TableSpec(
    "hashtag_window_counts",
    {name: dtype for name, dtype in LEADERBOARD.columns.items() if name != "place"},
    key=("window_start", HASHTAG),
    day_of="window_start",
)

FIVE_MINUTE_RULES = CountingRules(window_seconds=5 * MINUTE)


def start_leaderboard(
    warehouse: Warehouse,
    log: Log,
    run: StreamRun,
    blocklist: Callable[[], DataFrame],
    places: int = 15,
    rules: CountingRules = FIVE_MINUTE_RULES,
    slide_seconds: int = MINUTE,
) -> StreamingQuery:
    """Update the top unblocked hashtags per window after each micro-batch.

    `blocklist` is called for every batch, and all open windows are re-ranked using the result.
    Rankings of closed windows are left unchanged.
    """
    leaderboard_table = warehouse.table(LEADERBOARD)
    counts_table = warehouse.table(WINDOW_COUNTS)
    window_ttl_seconds = rules.window_seconds + rules.lateness_seconds

    def process_batch(updated_counts: DataFrame, batch_key: str) -> None:
        write_once(counts_table, updated_counts, batch_key)
        cutoff_ts = F.least(
            F.min("window_start"),
            add_seconds(F.max("window_start"), -window_ttl_seconds),
        )
        cutoff_exprs = (F.unix_micros(cutoff_ts), utc_day(clamp_timestamp(cutoff_ts)))
        cutoff_us, cutoff_day = (
            counts_table.read_batch(batch_key).agg(*cutoff_exprs).first()
        )
        if cutoff_us is None:
            return

        def filter_open_windows(df: DataFrame) -> DataFrame:
            is_recent = F.col("window_start") >= F.timestamp_micros(F.lit(cutoff_us))
            return df.where((F.col("day") >= str(cutoff_day)) & is_recent)

        allowed = remove_blocked(
            counts_table.read(filter_open_windows), blocklist(), HASHTAG
        )
        ranked = top_per_group(
            allowed, ["window_start"], [F.desc("cnt"), HASHTAG], places
        )
        existing_ranks = leaderboard_table.read(filter_open_windows).select(
            "window_start", "window_end", "place"
        )
        leaderboard_table.write(
            ranked.join(existing_ranks, existing_ranks.columns, "full"), batch_key
        )
        # Retain one extra day: a batch of only late posts can look back a few minutes into it.
        counts_table.expire(date.fromordinal(max(cutoff_day.toordinal() - 1, 1)))

    occurrences = extract_occurrences(
        prefilter_posts(HASHTAG, run.subscribe(warehouse.spark, log)), HASHTAG
    )
    running_counts = count_per_window(occurrences, [HASHTAG], rules, slide_seconds)
    return run.for_each_batch(LEADERBOARD.name, running_counts, process_batch, "update")


def read_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Return the current top hashtags for every window."""
    return (
        warehouse.table(LEADERBOARD)
        .read()
        .where(F.col(HASHTAG).isNotNull())
        .drop("day")
    )
