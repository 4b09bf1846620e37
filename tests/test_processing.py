"""The collector and the processing job: late data, restarts, crashes, retention and live runs."""

from __future__ import annotations

import json
import os
import signal
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedtally import TimeRange
from feedtally.sources import loading, logs
from feedtally.sources.database import Database
from feedtally.sources.logs import FileLog, KafkaLog, open_log
from feedtally.sources.publishing import read_published_dashboard
from feedtally.sources.tables import Table
from feedtally.sources.warehouse import (
    BLOCKLIST,
    DIM_TIME,
    EVENT_FACTS,
    OUTPUT_TABLES,
    POSTS,
    TERM_FACTS,
    Warehouse,
)
from feedtally.streaming.collector import start_collector
from feedtally.streaming.monitoring import ProgressLogger
from feedtally.streaming.processing import Processing
from feedtally.streaming.runner import await_all, run_until_stopped
from tests.odd_archive import MESSAGES
from tests.support import (
    DAY,
    T0,
    at,
    collect_multiset,
    blocklist,
    commit,
    make_df,
    message,
    make_post_message,
    rows,
)

WORDS = TERM_FACTS["word"]
HASHTAGS = TERM_FACTS["hashtag"]


def run_processing(warehouse, log, run, *tables, **settings):
    queries = Processing(warehouse, tables or OUTPUT_TABLES, **settings).start(
        log.source, run
    )
    await_all(*queries)
    return queries


def read_sorted_rows(warehouse, spec, *columns):
    return sorted(rows(warehouse.table(spec).read(), *columns))


def snapshot_tables(warehouse):
    tables = warehouse.read(OUTPUT_TABLES)
    return {name: collect_multiset(df.drop("ingest_ts")) for name, df in tables.items()}


def test_streaming_output_matches_batch_output(spark, warehouse, log, run):
    log.add(*MESSAGES, make_post_message(9000, "closes every window"))
    run_processing(warehouse, log, run)
    batch_warehouse = Warehouse.scratch(spark)
    loading.load_messages(batch_warehouse, log.source.read(spark))
    assert snapshot_tables(warehouse) == snapshot_tables(batch_warehouse)


def test_shared_parsing_gives_same_output_across_restart(
    spark, warehouse, log, run, tmp_path
):
    staged_warehouse = Warehouse.scratch(spark)
    staged_run = replace(run, progress_dir=str(tmp_path / "own"))
    settings = {"events_dir": str(tmp_path / "events"), "files_per_batch": 1}
    for batch in (
        MESSAGES,
        [
            make_post_message(-900, "#late"),
            make_post_message(20, "#open"),
            make_post_message(9000, "closing"),
        ],
    ):
        log.add(*batch)
        run_processing(warehouse, log, run)
        queries = run_processing(staged_warehouse, log, staged_run, **settings)
    assert snapshot_tables(staged_warehouse) == snapshot_tables(warehouse)

    sources = [query.lastProgress.sources[0].description for query in queries]
    assert sum(str(log.folder) in source for source in sources) == 1
    fact_table = staged_warehouse.table(EVENT_FACTS)
    assert len(spark.table(fact_table.name).inputFiles()) == len(
        fact_table.partitions()
    )

    with pytest.raises(ValueError, match="turned on or off"):
        run_processing(warehouse, log, run, **settings)
    with pytest.raises(ValueError, match="turned on or off"):
        run_processing(staged_warehouse, log, staged_run)


def test_progress_logger_reports_dropped_late_rows(spark, warehouse, log, run, caplog):
    listener = ProgressLogger(trigger_seconds=0)
    log.add(message(500))
    run_processing(warehouse, log, run, EVENT_FACTS)
    log.add(message(0), message(501))
    spark.streams.addListener(listener)
    try:
        run_processing(warehouse, log, run, EVENT_FACTS)
        deadline = time.monotonic() + 60
        while "2 rows" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    (log_record,) = [record for record in caplog.records if "2 rows" in record.message]
    assert log_record.levelname == "WARNING"
    assert log_record.message.startswith("event_facts") and log_record.message.endswith(
        "1 dropped as late"
    )


def test_max_files_per_trigger_splits_backlog_into_batches(warehouse, log, run):
    for text in ("first", "second"):
        log.add(make_post_message(0, text))
    rate_limited_source = open_log(f"parquet:{log.folder}?maxFilesPerTrigger=1")
    await_all(*Processing(warehouse, [POSTS]).start(rate_limited_source, run))
    assert len(warehouse.table(POSTS).partitions()) == 2
    assert read_sorted_rows(warehouse, POSTS, "text") == [("first",), ("second",)]


def test_restart_restores_open_windows_and_leaves_closed_windows_unchanged(
    spark, warehouse, log, run
):
    log.add(message(0), message(30), message(90))
    run_processing(warehouse, log, run, EVENT_FACTS)
    log.add(message(29), message(31), message(31), message(timestamp=0))
    (query,) = run_processing(warehouse, log, run, EVENT_FACTS)

    counts = read_sorted_rows(warehouse, EVENT_FACTS, "window_start", "cnt")
    assert counts == [(at(0), 1), (at(30), 3), (at(90), 1)]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    state_df = spark.read.load(f"{run.progress_dir}/{EVENT_FACTS.name}", "statestore")
    assert sorted(rows(state_df, "key.window.start")) == [(at(30),), (at(90),)]


def test_watermarks_are_independent_per_table(warehouse, log, run):
    log.add(make_post_message(0, "#first"), message(500))
    run_processing(warehouse, log, run, POSTS, EVENT_FACTS, HASHTAGS)
    log.add(make_post_message(1, "#late"))
    run_processing(warehouse, log, run, POSTS, EVENT_FACTS, HASHTAGS)
    assert read_sorted_rows(warehouse, POSTS, "text") == [("#first",), ("#late",)]
    assert read_sorted_rows(warehouse, HASHTAGS, "hashtag") == [("first",), ("late",)]
    assert read_sorted_rows(warehouse, EVENT_FACTS, "event_type", "cnt") == [
        ("like", 1),
        ("post", 1),
    ]


def test_words_are_ranked_across_batches_when_window_closes(warehouse, log, run):
    rules = replace(Processing.rules, words_per_window=1)
    log.add(make_post_message(0, "early early steady"))
    run_processing(warehouse, log, run, WORDS, rules=rules)
    assert read_sorted_rows(warehouse, WORDS) == []
    log.add(make_post_message(1, "steady steady later"), make_post_message(90, "open"))
    run_processing(warehouse, log, run, WORDS, rules=rules)
    assert read_sorted_rows(warehouse, WORDS, "word", "cnt") == [("steady", 3)]


@pytest.mark.parametrize("spec", [POSTS, HASHTAGS, WORDS], ids=lambda spec: spec.name)
def test_batch_replay_after_crash_is_idempotent(warehouse, log, run, spec, monkeypatch):
    original_write = Table.write

    def write_and_crash(table, *args):
        if original_write(table, *args) and table.partitions():
            raise RuntimeError("crash")
        return True

    log.add(make_post_message(0, "#old"), make_post_message(100, "#new"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Table, "write", write_and_crash)
        run_processing(warehouse, log, run, spec)
    rows_before_restart = read_sorted_rows(warehouse, spec)
    run_processing(warehouse, log, run, spec)
    assert read_sorted_rows(warehouse, spec) == rows_before_restart

    log.add(make_post_message(101, "#new"), make_post_message(200, "closing"))
    run_processing(warehouse, log, run, spec)
    if spec == POSTS:
        assert (
            len(set(read_sorted_rows(warehouse, spec, "event_id")))
            == len(read_sorted_rows(warehouse, spec))
            == 4
        )
    else:
        assert read_sorted_rows(warehouse, spec, spec.key[-1], "cnt") == [
            ("new", 2),
            ("old", 1),
        ]


def test_batch_from_new_checkpoint_is_not_treated_as_replay(warehouse, log, run):
    log.add(make_post_message(0, "again"))
    run_processing(warehouse, log, run, POSTS)
    run_processing(
        warehouse, log, replace(run, progress_dir=f"{run.progress_dir}-new"), POSTS
    )
    assert read_sorted_rows(warehouse, POSTS, "text") == [("again",)] * 2


@pytest.mark.parametrize("backlog", [["backlog"], []])
def test_start_latest_skips_backlog_only_on_first_run(warehouse, log, run, backlog):
    for text in backlog:
        log.add(make_post_message(0, text))
    run_processing(warehouse, log, replace(run, start="latest"), POSTS)
    log.add(make_post_message(-DAY, "arrived while stopped"))
    run_processing(warehouse, log, replace(run, start="latest"), POSTS)
    log.add(make_post_message(0, "saved progress wins"))
    run_processing(warehouse, log, replace(run, start="earliest"), POSTS)
    texts = read_sorted_rows(warehouse, POSTS, "text")
    assert texts == [("arrived while stopped",), ("saved progress wins",)]


@pytest.mark.parametrize("by_name", [0, 10])
def test_late_arriving_file_with_old_mtime_is_processed(
    warehouse, log, run, by_name, monkeypatch
):
    monkeypatch.setattr(logs, "SKIPPED_BY_NAME", by_name)
    log.add(make_post_message(0, "backlog"))
    run_processing(warehouse, log, replace(run, start="latest"), POSTS)
    log.add(make_post_message(0, "moved in"))
    os.utime(log.folder / "1.parquet", (DAY, DAY))
    run_processing(warehouse, log, replace(run, start="latest"), POSTS)
    assert read_sorted_rows(warehouse, POSTS, "text") == [("moved in",)]


def test_duplicate_lines_get_distinct_ids_matching_batch_load(
    spark, warehouse, log, run
):
    (log.folder / "lines.jsonl").write_text(
        "\n".join([make_post_message(0, "resent")] * 3)
    )
    text_source = FileLog(str(log.folder))
    await_all(*Processing(warehouse, [POSTS]).start(text_source, run))
    streamed_ids = read_sorted_rows(warehouse, POSTS, "event_id")
    loading.load_messages(warehouse, text_source.read(spark), [POSTS])
    assert (
        len(set(streamed_ids)) == 3
        and read_sorted_rows(warehouse, POSTS, "event_id") == streamed_ids
    )


def test_running_job_syncs_blocklist_updates_to_database(
    spark, warehouse, log, run, tmp_path
):
    database = Database.embedded(spark)
    job = Processing(warehouse, database=database, events_dir=str(tmp_path / "events"))
    queries = job.start(log.source, replace(run, trigger_seconds=0.2))

    def block_and_read_top_hashtags(blocked_term, *messages):
        warehouse.store(BLOCKLIST, blocklist(spark, (blocked_term, "termo")))
        log.add(*messages)
        for query in queries:
            query.processAllAvailable()
        panels_df = read_published_dashboard(
            spark, database, TimeRange.recent(end=at(60))
        )
        return rows(panels_df.where("panel = 'top_hashtags'"), "item")

    try:
        assert block_and_read_top_hashtags(
            "spam", make_post_message(0, "#spam #ham")
        ) == [("ham",)]
        assert block_and_read_top_hashtags("ham") == [("spam",)]
    finally:
        for query in queries:
            query.stop()


def test_stream_applies_retention_and_syncs_database(spark, warehouse, log, run):
    database = Database.embedded(spark)
    for today, days in [(0, (-5, -1, 0)), (1, (1,))]:
        log.add(*(make_post_message(day * DAY, f"day {day}") for day in days))
        clock = (T0 + timedelta(days=today)).date
        run_processing(
            warehouse,
            log,
            run,
            POSTS,
            EVENT_FACTS,
            retention_days=1,
            database=database,
            today=clock,
        )
    assert read_sorted_rows(warehouse, POSTS, "text") == [("day 0",), ("day 1",)]
    assert (
        len(read_sorted_rows(warehouse, EVENT_FACTS))
        == database.read(spark, DIM_TIME).count()
        == 4
    )
    for spec in (POSTS, EVENT_FACTS):
        assert collect_multiset(database.read(spark, spec)) == collect_multiset(
            warehouse.table(spec).read()
        )


def test_live_job_processes_new_messages_and_stops_when_one_sink_fails(
    warehouse, log, run, monkeypatch
):
    original_write = Table.write

    def fail_posts_write(table, *args):
        if table.spec == POSTS:
            raise OSError("disk full")
        return original_write(table, *args)

    live_run = replace(run, trigger_seconds=0.2)
    queries = Processing(warehouse, [POSTS, EVENT_FACTS]).start(log.source, live_run)
    try:
        log.add(make_post_message(0, "live"))
        deadline = time.monotonic() + 120
        while not read_sorted_rows(warehouse, POSTS):
            assert not await_all(*queries, timeout=0.5) and time.monotonic() < deadline

        monkeypatch.setattr(Table, "write", fail_posts_write)
        log.add(make_post_message(1, "fatal"))
        with pytest.raises(StreamingQueryException, match="disk full"):
            await_all(*queries, timeout=120)
        assert not any(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_live_job_stops_on_sigterm_and_can_resume(warehouse, log, run):
    def send_sigterm_after_write():
        if read_sorted_rows(warehouse, POSTS):
            signal.raise_signal(signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    log.add(make_post_message(0, "before"))
    (query,) = Processing(warehouse, [POSTS]).start(
        log.source, replace(run, trigger_seconds=0.2)
    )
    run_until_stopped(query, refresh=send_sigterm_after_write, refresh_seconds=0)
    assert not query.isActive and signal.getsignal(signal.SIGTERM) == original_handler

    log.add(make_post_message(1, "later"))
    run_processing(warehouse, log, run, POSTS)
    assert read_sorted_rows(warehouse, POSTS, "text") == [("before",), ("later",)]


def test_collector_publishes_each_frame_once_across_restarts(spark, log, run, tmp_path):
    sink = FileLog(str(tmp_path / "messages"))
    for text in ("first\nline", "segunda ação"):
        log.add(commit(text=text), "{broken", None, commit(operation="delete"))
        await_all(start_collector(spark, log.source, sink, run))
    published_texts = [
        json.loads(payload)["texto"] for (payload,) in rows(sink.read(spark), "payload")
    ]
    assert sorted(published_texts) == ["first\nline", "segunda ação"]


def test_open_log_parses_uris():
    assert open_log("/feed") == FileLog("/feed", "text")
    assert open_log("parquet:s3a://bucket/feed") == FileLog(
        "s3a://bucket/feed", "parquet"
    )
    assert open_log("kafka://a:9092,b:9092/events").source_options("latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
    }
    assert open_log("kafka://a/events?minPartitions=64").options == {
        "minPartitions": "64"
    }
    assert open_log("/feed/day-0?") == FileLog("/feed/day-0?")
    with pytest.raises(ValueError, match="TOPIC"):
        open_log("kafka://a:9092")


def test_kafka_records_map_to_log_entries_with_unique_ids(spark):
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    records = [
        (partition, offset, T0, "olá".encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    entries_df = KafkaLog.entries(make_df(spark, schema, records))
    assert len(set(rows(entries_df, "msg_id"))) == 4
    assert set(rows(entries_df, "logged_at", "payload")) == {(T0, "olá")}
