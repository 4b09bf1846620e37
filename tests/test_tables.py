"""Tests for appends, upserts, replacement, compaction and expiry of catalog tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from threading import Event, current_thread, main_thread
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedtally.sources import tables
from feedtally.sources.tables import Table, TableSpec
from tests.support import (
    DAY,
    T0,
    at,
    collect_multiset,
    make_df,
    get_physical_plan,
    rows,
)

COLUMNS = {"time": "timestamp", "name": "string", "cnt": "bigint"}
KEYED_SPEC = TableSpec(
    "keyed", {"fact_id": "string", **COLUMNS}, ("time", "name"), "time"
)
APPEND_ONLY_SPEC = TableSpec("appended", COLUMNS, day_of="time")
UNPARTITIONED_SPEC = TableSpec("undated", COLUMNS, ("name",))

parametrize_table_specs = pytest.mark.parametrize(
    "spec",
    [KEYED_SPEC, APPEND_ONLY_SPEC, UNPARTITIONED_SPEC],
    ids=lambda spec: spec.name,
)


def make_counts_df(spark, day=0, **counts_by_name):
    values = [(at(day * DAY), name, count) for name, count in counts_by_name.items()]
    return make_df(spark, "time TIMESTAMP, name STRING, cnt BIGINT", values)


def content(table):
    return sorted(rows(table.read(), "name", "cnt"))


def list_data_files(table):
    return {
        Path(urlparse(file).path) for file in table.spark.table(table.name).inputFiles()
    }


@pytest.mark.parametrize(
    "spec", [KEYED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_upsert_overwrites_counts_without_accumulating(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(
        make_counts_df(spark, a=2, b=1).union(make_counts_df(spark, day=1, c=9))
    )
    table.write(make_counts_df(spark, a=1, d=4))
    table.write(make_counts_df(spark, a=1, d=4))
    assert content(table) == [("a", 1), ("b", 1), ("c", 9), ("d", 4)]


def test_upsert_preserves_fact_id(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.write(make_counts_df(spark, a=1, b=1))
    ids = dict(rows(table.read(), "name", "fact_id"))
    table.write(make_counts_df(spark, a=5))
    assert dict(rows(table.read(), "name", "fact_id")) == ids
    assert ids["a"] != ids["b"]


@parametrize_table_specs
def test_write_is_idempotent_per_batch_id(spark, warehouse, spec):
    table = warehouse.table(spec)
    assert table.write(make_counts_df(spark, a=1), "first")
    assert not table.write(make_counts_df(spark, a=7), "first")
    assert content(table) == [("a", 1)]


@parametrize_table_specs
def test_empty_batch_writes_nothing(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(make_counts_df(spark))
    assert table.partitions() == [] and content(table) == []


def test_failed_batch_commits_nothing_and_can_be_retried(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.write(make_counts_df(spark, a=1))
    batch_df = (
        make_counts_df(spark, a=2)
        .union(make_counts_df(spark, day=1, b=2))
        .repartition(2, "name")
    )
    fail_on_b = F.when(F.col("name") == "b", F.raise_error("task lost")).otherwise(
        F.col("cnt")
    )
    with pytest.raises(Exception, match="task lost"):
        table.write(batch_df.withColumn("cnt", fail_on_b), "second")
    assert content(table) == [("a", 1)]
    assert table.write(batch_df, "second")
    assert content(table) == [("a", 2), ("b", 2)]


def test_read_snapshot_excludes_later_batches(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.write(make_counts_df(spark, a=1))
    snapshot_df = table.read()
    table.write(make_counts_df(spark, a=2, b=2))
    assert rows(snapshot_df, "name", "cnt") == [("a", 1)]


@pytest.mark.parametrize(
    "spec", [KEYED_SPEC, APPEND_ONLY_SPEC], ids=lambda spec: spec.name
)
def test_replace_overwrites_only_days_in_input(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.write(
        make_counts_df(spark, a=1, b=1).union(make_counts_df(spark, day=1, c=1))
    )
    for _ in range(2):
        table.replace(make_counts_df(spark, a=5))
    assert content(table) == [("a", 5), ("c", 1)]


@parametrize_table_specs
def test_replace_takes_effect_before_old_files_are_deleted(
    spark, warehouse, spec, monkeypatch
):
    table = warehouse.table(spec)
    table.write(make_counts_df(spark, a=1, b=1))
    monkeypatch.setattr(Table, "_drop", lambda table, partitions: None)
    table.replace(make_counts_df(spark, a=5))
    table.write(make_counts_df(spark, c=1))
    assert content(table) == [("a", 5), ("c", 1)]


@parametrize_table_specs
def test_compaction_preserves_rows_and_last_batch_id(spark, warehouse, spec):
    table = warehouse.table(spec)
    for i in range(3):
        table.write(make_counts_df(spark, a=i, **{f"only{i}": 1}), f"batch-{i}")
    expected = collect_multiset(table.read())
    for _ in range(2):
        table.compact()
    batch_marker, compacted_partition = table.partitions()
    assert (batch_marker.batch, compacted_partition.first) == ("batch-2", 0) and len(
        list_data_files(table)
    ) == 1
    assert not table.write(make_counts_df(spark, a=99), "batch-2")
    assert collect_multiset(table.read()) == expected


@parametrize_table_specs
def test_continuously_written_day_is_compacted_incrementally(
    spark, warehouse, spec, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 3)
    table, compacted_partitions = warehouse.table(spec), set()
    for i in range(14):
        snapshot_df = table.read()
        table.write(make_counts_df(spark, a=i), f"batch-{i}")
        table.await_folding()
        assert max(rows(snapshot_df, "cnt"), default=(-1,)) == (i - 1,)
        # Allow for uncompacted versions, compacted ones, and those the last compaction superseded.
        assert len(table.partitions()) <= 3 * tables.VERSIONS_PER_FOLD
        compacted_partitions |= {
            part for part in table.partitions() if part.first < part.version
        }
    version_ranges = sorted((part.first, part.version) for part in compacted_partitions)
    assert version_ranges == [(0, 2), (0, 8), (3, 5), (9, 11)]
    assert content(table) == [("a", i) for i in range(13 if spec.key else 0, 14)]


def test_background_compaction_does_not_block_writes(spark, warehouse, monkeypatch):
    original_insert = Table._insert
    compaction_allowed = Event()

    def block_background_insert(*args, **kwargs):
        assert current_thread() is main_thread() or compaction_allowed.wait(120)
        original_insert(*args, **kwargs)

    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 2)
    monkeypatch.setattr(Table, "_insert", block_background_insert)
    table = warehouse.table(APPEND_ONLY_SPEC)
    for i in range(6):
        table.write(make_counts_df(spark, a=i))
    uncompacted_df = table.read()
    assert len(table.partitions()) == 6
    compaction_allowed.set()
    table.await_folding()
    assert len(table.partitions()) > 6
    assert (
        content(table)
        == sorted(rows(uncompacted_df, "name", "cnt"))
        == [("a", n) for n in range(6)]
    )


@pytest.mark.parametrize(
    "spec", [KEYED_SPEC, APPEND_ONLY_SPEC], ids=lambda spec: spec.name
)
def test_remaining_versions_of_closed_day_are_compacted(
    spark, warehouse, spec, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 2)
    table = warehouse.table(spec)
    for i, day in enumerate((0, 1, 0, 2, 3, 4)):
        table.write(make_counts_df(spark, day, **{f"n{i}": 1}))
    table.await_folding()
    assert [part.day for part in table.partitions() if part.first < part.version] == [
        T0.date()
    ]
    assert content(table) == [(f"n{i}", 1) for i in range(6)]


def test_write_once_keys_are_deduplicated_only_across_streams(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 2)
    table = warehouse.table(replace(KEYED_SPEC, written_once=True))
    for i in range(4):
        table.write(make_counts_df(spark, **{f"n{i}": 1}), f"first-stream-{i}")
    table.await_folding()
    assert "Exchange" not in get_physical_plan(table.read())
    table.write(make_counts_df(spark, n0=2), "second-stream-0")
    assert content(table) == [("n0", 2), ("n1", 1), ("n2", 1), ("n3", 1)]


def test_replacing_day_with_no_rows_deletes_its_files(spark, warehouse):
    table = warehouse.table(APPEND_ONLY_SPEC)
    table.write(make_counts_df(spark, a=1).union(make_counts_df(spark, day=1, b=1)))
    old_files = list_data_files(table)
    table.replace(make_counts_df(spark, day=1, c=1), [T0.date()])
    assert content(table) == [("c", 1)] and not any(file.exists() for file in old_files)


def test_upsert_with_ordering_columns_ignores_stale_records(spark, warehouse):
    table = warehouse.table(
        TableSpec("ordered", COLUMNS, ("name",), newest_by=("time",))
    )
    table.write(make_counts_df(spark, day=1, a=1, b=1))
    table.write(
        make_counts_df(spark, day=0, a=2, c=2).union(make_counts_df(spark, day=2, b=2))
    )
    table.compact()
    table.write(make_counts_df(spark, day=1, b=3))
    assert content(table) == [("a", 1), ("b", 2), ("c", 2)]


def test_replaced_day_is_stored_sorted_by_time(spark, warehouse):
    table = warehouse.table(APPEND_ONLY_SPEC)
    values = [(at(i * 37 % 100), "a", 1) for i in range(100)]
    table.replace(make_df(spark, "time TIMESTAMP, name STRING, cnt BIGINT", values))
    (file,) = list_data_files(table)
    assert rows(spark.read.parquet(str(file)), "time") == [
        (at(second),) for second in range(100)
    ]


def test_expire_deletes_old_days_without_rewriting_retained_files(spark, warehouse):
    table = warehouse.table(APPEND_ONLY_SPEC)
    table.write(
        make_counts_df(spark, -20_000, ancient=1).union(
            make_counts_df(spark, -2, old=1)
        )
    )
    expired_files = list_data_files(table)
    table.write(
        make_counts_df(spark, -1, kept=1).union(make_counts_df(spark, 400, future=1))
    )
    retained_mtimes = {
        file: file.stat().st_mtime_ns for file in list_data_files(table) - expired_files
    }
    for _ in range(2):
        table.expire(T0.date() - timedelta(days=1))
    assert content(table) == [("future", 1), ("kept", 1)]
    assert not any(file.exists() for file in expired_files)
    assert {
        file: file.stat().st_mtime_ns for file in list_data_files(table)
    } == retained_mtimes
