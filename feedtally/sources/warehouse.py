"""Warehouse schema: posts, four fact tables, three dimensions and the blocklist in one database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators.blocklist import get_valid_entries
from feedtally.operators.dimensions import (
    find_missing_standard_labels,
    build_time_dimension,
)
from feedtally.operators.facts import EVENT_DIMENSIONS
from feedtally.session import run_concurrently
from feedtally.sources.csv_files import read_exact_csv
from feedtally.sources.scratch import exists, new_scratch_path
from feedtally.sources.tables import Table, TableSpec
from feedtally.vocabulary import STANDARD_LABELS, TERM_KINDS, WORD


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _build_fact_spec(name: str, *dimensions: str, running: bool = True) -> TableSpec:
    window_columns = {"window_start": "timestamp", "window_end": "timestamp"}
    columns = {**window_columns, **_string_columns(*dimensions), "cnt": "bigint"}
    spec = TableSpec(
        name, columns, key=("window_start", *dimensions), day_of="window_start"
    )
    return spec.with_id() if running else replace(spec, written_once=True)


POSTS = TableSpec(
    "posts",
    {
        "event_id": "string",
        "event_ts": "timestamp",
        "ingest_ts": "timestamp",
        **_string_columns("event_type", "author", "lang", "content_type", "text"),
    },
    day_of="event_ts",
)
EVENT_FACTS = _build_fact_spec("event_facts", *EVENT_DIMENSIONS)
# Word facts have no id column: they are append-only, and an id would dominate the row size.
TERM_FACTS = {
    kind: _build_fact_spec(f"{kind}_facts", "lang", kind, running=kind != WORD)
    for kind in TERM_KINDS
}
DIMENSIONS = {
    name: TableSpec(name, _string_columns("code", "label"), ["code"])
    for name in STANDARD_LABELS
}
BLOCKLIST = TableSpec(
    "blocklist", _string_columns("term", "term_scope"), ["term", "term_scope"]
)

# Derived from the event facts on demand, and materialized only in an external database.
DIM_TIME = TableSpec(
    "dim_time",
    {
        "window_start": "timestamp",
        "hour": "int",
        "weekday_num": "int",
        **_string_columns("weekday", "day_part"),
    },
    key=("window_start",),
    day_of="window_start",
)

FACT_TABLES = (EVENT_FACTS, *TERM_FACTS.values())
OUTPUT_TABLES = (POSTS, *FACT_TABLES)
LOOKUP_TABLES = (*DIMENSIONS.values(), BLOCKLIST)
ALL_TABLES = (*OUTPUT_TABLES, *LOOKUP_TABLES)

# Retention applies to the two high-volume tables. The other facts are kept indefinitely.
EXPIRING_TABLES = (POSTS, TERM_FACTS[WORD])


class Warehouse:
    """A database in the session catalog, created at `location` if it does not exist."""

    _scratch_names: ClassVar[list[str]] = []

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a warehouse name has only letters, digits and '_', not {name!r}"
            )
        self.spark = spark
        self.name = name
        if location:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :at", {"at": location}
            )
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        warehouse = cls(
            spark, f"feedtally_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )
        cls._scratch_names.append(warehouse.name)
        return warehouse

    @classmethod
    def drop_scratch(cls, spark: SparkSession) -> None:
        """Drop this process's scratch warehouses so they do not accumulate in a shared catalog."""
        while cls._scratch_names:
            spark.sql(f"DROP DATABASE IF EXISTS `{cls._scratch_names.pop()}` CASCADE")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it if it does not exist."""
        table = Table(self.spark, self.name, spec)
        table.create()
        return table

    def read(self, specs: Iterable[TableSpec] = ALL_TABLES) -> dict[str, DataFrame]:
        """Return the current rows of each table, keyed by table name."""
        return {spec.name: self.table(spec).read() for spec in specs}

    def store(
        self, spec: TableSpec, df: DataFrame, *, laid_out: bool = False
    ) -> DataFrame:
        """Overwrite the day partitions present in `df` and return the updated table."""
        table = self.table(spec)
        table.replace(df, laid_out=laid_out)
        return table.read()

    def initialize(self) -> None:
        """Create missing tables and add missing standard labels. Existing rows never change."""
        for spec in ALL_TABLES:
            self.table(spec)
        run_concurrently(self.spark, self.seed, DIMENSIONS)

    def seed(self, dimension: str) -> None:
        """Insert any missing standard labels into a dimension table."""
        table = self.table(DIMENSIONS[dimension])
        table.write(find_missing_standard_labels(table.read(), dimension))

    def load_blocklist(self, path: str) -> DataFrame:
        """Overwrite the blocklist from a CSV file. A missing file yields an empty blocklist.

        The file must be UTF-8 with a header row, with the term first and its scope second.
        """
        if exists(self.spark, path):
            records = read_exact_csv(self.spark, path, list(BLOCKLIST.columns))
        else:
            records = self.spark.createDataFrame([], "term STRING, term_scope STRING")
        return self.store(BLOCKLIST, get_valid_entries(records))

    def apply_retention(self, today: date, days: int = 1) -> None:
        """Drop post and word fact partitions dated more than `days` days before `today`."""
        for spec in EXPIRING_TABLES:
            self.table(spec).expire(oldest_retained_day(today, days))

    def compact(self) -> None:
        """Compact the stored versions of the post and fact tables to speed up reads."""
        run_concurrently(
            self.spark, Table.compact, [self.table(spec) for spec in OUTPUT_TABLES]
        )

    def register_views(self) -> None:
        """Register each table's current rows, and `dim_time`, as temporary views."""
        tables = self.read()
        tables["dim_time"] = build_time_dimension(tables[EVENT_FACTS.name])
        for name, df in tables.items():
            df.createOrReplaceTempView(name)


def oldest_retained_day(today: date, retention_days: int) -> date:
    """Return the earliest date within the retention period."""
    if retention_days < 0:
        raise ValueError("retention cannot be negative")
    return today - timedelta(days=retention_days)
