"""Catalog tables that support batch appends and upserts.

Parquet tables have no MERGE, so each batch is written to new `day/version/batch` partitions:

* Write cost depends on the size of the batch, not the size of the table.
* A batch is visible only once all tasks have succeeded and the catalog lists its partitions.
* Upserts are merge-on-read: each writes a new version of a key, and `read` keeps the latest.
* Writes are idempotent by batch name, so a redelivered batch is skipped.
* A batch named `<writer>-from<n>` supersedes its day's versions from n up to its own.
  Overwriting a day or compacting a span of versions is therefore also a single write.

Closed version spans are compacted in the background, so batches never block on a rewrite and even
a continuously written day has few partitions. The tables are managed, so the catalog deletes a
partition's files when it is dropped. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.ids import fingerprint
from feedtally.functions.times import day_in, utc_day, clamp_timestamp

logger = logging.getLogger(__name__)

# Tiered compaction fan-in: each level merges this many versions from the level below. With a batch
# every 15 seconds, the levels span 8 minutes, about 4 hours and about 6 days.
VERSIONS_PER_FOLD = 32

_COMPACTION_EXECUTOR = ThreadPoolExecutor(thread_name_prefix="folding")
_COMPACTION_FUTURES: dict[str, Future] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        columns: Spark SQL types by column name.
        key: the primary key columns. A table without a key is append-only.
        day_of: the timestamp column whose UTC date partitions the table. A given key must always
            map to the same day.
        newest_by: columns that determine the latest row for a key, for out-of-order data.
            If unset, or on ties, the last write wins.
        written_once: whether each stream writes a key at most once. If so, days written by a
            single stream skip deduplication.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    day_of: str | None = None
    newest_by: Sequence[str] = ()
    written_once: bool = False

    @classmethod
    def like(
        cls,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        day_of: str | None = None,
    ) -> TableSpec:
        """Create a spec from the schema of `rows`."""
        return cls(name, dict(rows.dtypes), key, day_of)

    def with_id(self) -> TableSpec:
        """Return this spec with `fact_id` as its first column, or unchanged if it has no key."""
        return (
            replace(self, columns={"fact_id": "string", **self.columns})
            if self.key
            else self
        )

    def day(self) -> Column:
        """Return the `day` partition expression, clamped so partitions can always be listed."""
        return utc_day(clamp_timestamp(self.day_of))

    def stamp(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Conform `rows` to this schema, generating any missing ID and ingest timestamp columns.

        Fact IDs derive from the key and post IDs from the log entry, so both are stable across
        reloads. Columns in `keep` are appended after the table's columns.
        """
        generators = {
            "fact_id": lambda: fingerprint(rows, self.key),
            "event_id": lambda: fingerprint(rows, ["msg_id", "event_ts", "author"]),
            "ingest_ts": F.current_timestamp,
        }
        for name in (generators.keys() & self.columns.keys()).difference(rows.columns):
            rows = rows.withColumn(name, generators[name]())
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return rows.selectExpr(*cast_exprs, *keep)


class Partition(NamedTuple):
    """The partition written by one batch for one day."""

    version: int
    batch: str
    day: date | None

    @property
    def first(self) -> int:
        """The oldest version that this partition covers."""
        _, separator, first_version = self.batch.rpartition("-from")
        return (
            int(first_version)
            if separator and first_version.isdigit()
            else self.version
        )

    @property
    def writer(self) -> str:
        """The batch name prefix shared by all batches from the same stream."""
        return self.batch.rsplit("-", 1)[0]


@dataclass(frozen=True)
class Table:
    """A table in a database of the session's catalog."""

    spark: SparkSession
    database: str
    spec: TableSpec

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{self.spec.name}`"

    def create(self) -> None:
        """Create the table if it does not exist."""
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.spec.columns.items()
        )
        day_ddl = "day DATE, " if self.spec.day_of else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({day_ddl}version BIGINT, batch STRING)"
        )

    def partitions(self) -> list[Partition]:
        """List the partitions registered in the catalog, oldest first."""
        partitions = []
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            values = dict(part.split("=") for part in path.split("/"))
            day = date.fromisoformat(values["day"]) if self.spec.day_of else None
            partitions.append(Partition(int(values["version"]), values["batch"], day))
        return sorted(partitions)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current snapshot, with `day` if partitioned by day. Later batches are excluded.

        Only days with multiple versions are deduplicated; the rest are a plain scan. `prefilter`
        runs first, so if it keeps a row it must also keep all later versions of the same key.
        """
        active_partitions = _get_active_partitions(self.partitions())
        return self._merged(prefilter(self._scan(active_partitions)), active_partitions)

    def read_since(self, first_day: date | None) -> DataFrame:
        """Read the rows on or after `first_day`, or all rows if it is None."""
        return self.read(
            lambda rows: rows.where(F.col("day") >= str(first_day or date.min))
        )

    def editions(self) -> dict[date | None, str]:
        """Return each stored day's version tag, which changes whenever the day's rows do."""
        return {
            day: f"{version} {batch}"
            for version, batch, day in _get_active_partitions(self.partitions())
        }

    def read_versions(self) -> DataFrame:
        """Read all rows in the active partitions with their `version`, without deduplicating."""
        return self._scan(_get_active_partitions(self.partitions())).drop("batch")

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by the named batch."""
        return (
            self.spark.table(self.name)
            .where(F.col("batch") == batch)
            .drop("version", "batch")
        )

    def write(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Append `rows`, or upsert them if the table has a key.

        Keys must be unique within `rows`. Returns False without writing if a batch with this name
        already exists.
        """
        partitions = self.partitions()
        if any(partition.batch == batch for partition in partitions):
            return False
        new_partition = Partition(
            _next_version(partitions), batch or uuid.uuid4().hex, day=None
        )
        self._insert(rows, new_partition.version, new_partition.batch)
        is_compaction_idle = (
            self.name not in _COMPACTION_FUTURES
            or _COMPACTION_FUTURES[self.name].done()
        )
        if is_compaction_idle and _group_by_closed_span([*partitions, new_partition]):
            _COMPACTION_FUTURES[self.name] = _COMPACTION_EXECUTOR.submit(
                self._fold_closed_spans
            )
        return True

    def replace(
        self, rows: DataFrame, days: Collection[date] = (), *, laid_out: bool = False
    ) -> None:
        """Overwrite `days` and every day in `rows`, or the whole table if not partitioned by day.

        Set `laid_out` to skip the shuffle when `rows` is already clustered by day, as a plain scan
        of this table is. Each task then writes one file per day it holds, and any existing `day`
        column must equal `spec.day`.
        """
        self.await_folding()
        old_partitions = self.partitions()
        batch = f"{uuid.uuid4().hex}-from0"
        self._insert(
            rows, _next_version(old_partitions), batch, in_bulk=True, laid_out=laid_out
        )
        self._drop_hidden()
        stale_partitions = [p for p in old_partitions if p.day is None or p.day in days]
        self._drop(
            set(stale_partitions).intersection(
                _get_active_partitions(self.partitions())
            )
            if stale_partitions
            else ()
        )

    def expire(self, cutoff: date) -> None:
        """Drop the partitions for days before `cutoff`. No other data is read or rewritten."""
        if any(partition.day < cutoff for partition in self.partitions()):
            self.await_folding()
            self._drop(
                [partition for partition in self.partitions() if partition.day < cutoff]
            )
            logger.info("%s: dropped the days before %s", self.name, cutoff)

    def compact(self) -> None:
        """Compact each day into one version with large files. The result of `read` is unchanged."""
        self.await_folding()
        if days := _find_duplicate_days(
            [partition.day for partition in _get_active_partitions(self.partitions())]
        ):
            self.replace(self.read(lambda rows: rows.where(self._on(days))))

    def await_folding(self) -> None:
        """Wait for any background compaction triggered by `write` to finish."""
        wait(
            [_COMPACTION_FUTURES[self.name]] if self.name in _COMPACTION_FUTURES else []
        )

    def _scan(self, partitions: Sequence[Partition]) -> DataFrame:
        partition_cols = Partition._fields[: 3 if self.spec.day_of else 2]
        partition_keys = [
            "/".join(map(str, partition[: len(partition_cols)]))
            for partition in partitions
        ]
        return self.spark.table(self.name).where(
            F.concat_ws("/", *partition_cols).isin(partition_keys)
        )

    def _merged(self, rows: DataFrame, partitions: Sequence[Partition]) -> DataFrame:
        day_cols = ["day"] if self.spec.day_of else []
        columns = [*self.spec.columns, *day_cols]
        merge_sources = {
            (p.day, p.writer if self.spec.written_once else p) for p in partitions
        }
        days_to_merge = _find_duplicate_days([day for day, _ in merge_sources])
        if not self.spec.key or not days_to_merge:
            return rows.select(columns)

        value_cols = [name for name in self.spec.columns if name not in self.spec.key]
        ordering = (
            F.struct(*self.spec.newest_by, "version")
            if self.spec.newest_by
            else "version"
        )
        merged_df = (
            rows.where(self._on(days_to_merge))
            .groupBy(*day_cols, *self.spec.key)
            .agg(
                F.max("version"),
                *(F.max_by(name, ordering).alias(name) for name in value_cols),
            )
            .select(columns)
        )
        if days_to_merge == {partition.day for partition in partitions}:
            return merged_df
        return merged_df.union(rows.where(~self._on(days_to_merge)).select(columns))

    def _fold_closed_spans(self) -> None:
        """Compact closed version spans.

        Superseded partitions are kept until the next compaction so in-flight reads can finish.
        """
        try:
            if spans := _group_by_closed_span(self.partitions()):
                self._drop_hidden()
            for span in spans:
                writers = {partition.writer for partition in span}
                writer = writers.pop() if len(writers) == 1 else uuid.uuid4().hex
                merged_df = self._merged(self._scan(span), span)
                self._insert(
                    merged_df,
                    span[-1].version,
                    f"{writer}-from{span[0].first}",
                    in_bulk=True,
                )
        except Exception:
            logger.exception(
                "%s: folding failed; the next batch tries again", self.name
            )

    def _on(self, days: Collection[date | None]) -> Column:
        return day_in(days) if self.spec.day_of else F.lit(True)

    def _insert(
        self,
        rows: DataFrame,
        version: int,
        batch: str,
        in_bulk: bool = False,
        laid_out: bool = False,
    ) -> None:
        day_cols = {"day": self.spec.day()} if self.spec.day_of else {}
        if laid_out and day_cols and "day" in rows.columns:
            # Reuse `day`, since recomputing it would make Spark lose track of the sort order.
            dated_df = self.spec.stamp(rows, keep=["day"])
        else:
            dated_df = self.spec.stamp(rows).withColumns(day_cols)
        batch_cols = {"version": F.lit(version), "batch": F.lit(batch)}
        rebalanced_df = (
            dated_df.hint("rebalance", *day_cols)
            if in_bulk and not laid_out
            else dated_df
        )
        output_df = rebalanced_df.withColumns(batch_cols)
        if in_bulk and day_cols:
            # Sort by timestamp so Parquet statistics enable data skipping within a day.
            output_df = output_df.sortWithinPartitions(
                *day_cols, *batch_cols, self.spec.day_of
            )
        # Dynamic overwrite touches only this batch's partitions and clears failed attempts' output.
        output_df.write.insertInto(self.name, overwrite=True)

    def _drop_hidden(self) -> None:
        """Drop superseded partitions. The latest batch is only truncated, to detect redelivery."""
        partitions = self.partitions()
        latest_version = max(
            (p.version for p in partitions if "-from" not in p.batch), default=None
        )
        superseded = set(partitions).difference(_get_active_partitions(partitions))
        for partition in (
            p for p in superseded if p.first == p.version == latest_version
        ):
            self.spark.sql(f"TRUNCATE TABLE {self.name} {_partition_clause(partition)}")
        self._drop(
            [p for p in superseded if not p.first == p.version == latest_version]
        )

    def _drop(self, partitions: Collection[Partition]) -> None:
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")


def await_compaction() -> None:
    """Wait for all background compactions to finish. Call this before stopping Spark."""
    wait(list(_COMPACTION_FUTURES.values()))


def _partition_clause(partition: Partition) -> str:
    day_clause = f"day = '{partition.day}', " if partition.day else ""
    return f"PARTITION ({day_clause}version = {partition.version}, batch = '{partition.batch}')"


def _next_version(partitions: Sequence[Partition]) -> int:
    return partitions[-1].version + 1 if partitions else 0


def _get_active_partitions(partitions: Sequence[Partition]) -> list[Partition]:
    """Return the partitions not superseded by another for the same day, oldest first."""
    active_partitions, min_covered_version = [], {}
    for partition in sorted(partitions, key=lambda p: (-p.version, p.first)):
        if partition.version < min_covered_version.get(
            partition.day, _next_version(partitions)
        ):
            min_covered_version[partition.day] = partition.first
            active_partitions.append(partition)
    return active_partitions[::-1]


def _group_by_closed_span(partitions: Sequence[Partition]) -> list[list[Partition]]:
    """Group same-day partitions that share a version span ending before the latest version."""
    spans = defaultdict(list)
    for partition in _get_active_partitions(partitions):
        span, latest_span, level = partition.version, partitions[-1].version, 0
        while span // VERSIONS_PER_FOLD < latest_span // VERSIONS_PER_FOLD:
            span, latest_span, level = (
                span // VERSIONS_PER_FOLD,
                latest_span // VERSIONS_PER_FOLD,
                level + 1,
            )
        spans[partition.day, level, span].append(partition)
    return [span for span in spans.values() if len(span) > 1]


def _find_duplicate_days(days: Sequence[date | None]) -> set[date | None]:
    return {day for day, count in Counter(days).items() if count > 1}
