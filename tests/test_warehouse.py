"""Tests for warehouse initialization, loading, retention and publishing to a database."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedtally import CountingRules, TimeRange
from feedtally.functions.times import MAX_EPOCH_SECONDS
from feedtally.operators.dimensions import build_time_dimension
from feedtally.operators.panels import build_dashboard
from feedtally.session import default_settings
from feedtally.sources import loading, scratch
from feedtally.sources.database import SETTINGS_PREFIX, Database, merge_statement
from feedtally.sources.erasure import find_inactive_accounts, erase_accounts
from feedtally.sources.publishing import PUBLISHED_TABLES, publish
from feedtally.sources.warehouse import (
    ALL_TABLES,
    BLOCKLIST,
    DIMENSIONS,
    EVENT_FACTS,
    OUTPUT_TABLES,
    POSTS,
    TERM_FACTS,
    Warehouse,
)
from tests.support import (
    DAY,
    T0,
    at,
    collect_multiset,
    blocklist,
    make_df,
    message,
    make_payloads_df,
    make_post_message,
    rows,
    stored_posts,
)

WORD_FACT_SPEC = TERM_FACTS["word"]


def make_word_counts_df(spark, counts, seconds=0):
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, lang STRING, word STRING, cnt BIGINT"
    return make_df(
        spark,
        schema,
        [(at(seconds), at(seconds + 30), "en", *row) for row in counts.items()],
    )


def test_initialize_is_idempotent_and_preserves_existing_rows(spark, warehouse):
    custom_labels = [("en", "English"), ("EN", "Shouted"), ("tlh", "Klingon")]
    language_table = warehouse.table(DIMENSIONS["dim_language"])
    language_table.write(make_df(spark, "code STRING, label STRING", custom_labels))
    warehouse.table(WORD_FACT_SPEC).write(make_word_counts_df(spark, {"kept": 1}))
    warehouse.initialize()
    initial_partitions = [warehouse.table(spec).partitions() for spec in ALL_TABLES]
    warehouse.initialize()

    assert [
        warehouse.table(spec).partitions() for spec in ALL_TABLES
    ] == initial_partitions
    assert len(spark.catalog.listTables(warehouse.name)) >= len(ALL_TABLES)
    labels = rows(language_table.read())
    assert len(labels) == 36 and {*custom_labels, ("pt", "Português")} <= set(labels)
    assert rows(warehouse.table(WORD_FACT_SPEC).read(), "word") == [("kept",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blocklist_values_are_loaded_verbatim(warehouse, tmp_path, line_end):
    csv_path = tmp_path / "blocked.csv"
    lines = [
        "termo,escopo",
        "spam,termo",
        "spam,termo",
        " Ação ,other",
        '"a,""b""\nc",termo',
    ]
    lines += [
        '"x\r\ny\r","termo",extra',
        "",
        "#tag\\,termo",
        ",termo",
        "x,",
        "y",
        '"",termo',
    ]
    csv_path.write_bytes(line_end.join(lines).encode())
    assert collect_multiset(warehouse.load_blocklist(str(csv_path))) == {
        ("spam", "termo"): 1,
        (" Ação ", "other"): 1,
        ('a,"b"\nc', "termo"): 1,
        ("x\r\ny\r", "termo"): 1,
        ("#tag\\", "termo"): 1,
    }
    assert rows(warehouse.load_blocklist(str(tmp_path / "missing.csv"))) == []


def test_retention_applies_only_to_posts_and_word_facts(spark, warehouse):
    text = "word #tag http://a.example"
    messages_df = make_payloads_df(
        spark, *(make_post_message(day * DAY, text) for day in (-2, -1, 0, 1))
    )
    loading.load_messages(warehouse, messages_df)
    warehouse.apply_retention(T0.date(), days=1)
    oldest_day_offsets = {
        name: (min(rows(df, "day"))[0] - T0.date()).days
        for name, df in warehouse.read(OUTPUT_TABLES).items()
    }
    assert oldest_day_offsets == {
        "posts": -1,
        "word_facts": -1,
        "event_facts": -2,
        "hashtag_facts": -2,
        "domain_facts": -2,
    }


def test_backfill_overwrites_previous_backfill(spark, warehouse):
    for text in ("stale #stale", "fresh fresh #fresh"):
        loading.backfill_term_facts(
            warehouse, stored_posts(spark, [(0, "ann", None, text)])
        )
    assert rows(warehouse.table(WORD_FACT_SPEC).read(), "lang", "word", "cnt") == [
        ("und", "fresh", 3)
    ]
    assert rows(warehouse.table(TERM_FACTS["hashtag"]).read(), "hashtag", "cnt") == [
        ("fresh", 1)
    ]


def test_find_inactive_accounts_uses_latest_status_event(spark):
    status_events = [
        ("closed", 1, True),
        ("closed", 2, False),
        ("back", 1, False),
        ("back", 2, True),
    ]
    status_events += [
        ("tied", 0, True),
        ("tied", None, False),
        ("text", 1, "false"),
        (None, 1, False),
    ]
    payloads = (
        json.dumps(
            {
                "kind": "account",
                "did": did,
                "time_us": time_us,
                "account": {"active": active},
            }
        )
        for did, time_us, active in status_events
    )
    assert sorted(rows(find_inactive_accounts(make_payloads_df(spark, *payloads)))) == [
        ("closed",),
        ("tied",),
    ]


def test_erase_accounts_recomputes_affected_windows(spark, warehouse):
    posts = [
        (0, "gone", "en", "loud loud #mine"),
        (1, "ann", "en", "quiet"),
        (60, "ann", "en", "#ok"),
    ]
    stored_df = warehouse.store(
        POSTS, stored_posts(spark, [*posts, (DAY, "gone", "en", "alone")])
    )
    rules = CountingRules(words_per_window=1)
    loading.backfill_term_facts(warehouse, stored_df, rules=rules)
    expected_posts = collect_multiset(stored_df.where("author = 'ann'"))
    versions_per_run = []
    for _ in range(2):
        erase_accounts(
            warehouse, make_df(spark, "author STRING", [("gone",), ("GONE",)]), rules
        )
        versions_per_run.append(
            [warehouse.table(spec).editions() for spec in (POSTS, WORD_FACT_SPEC)]
        )
    assert versions_per_run[0] == versions_per_run[1]
    assert (
        collect_multiset(
            spark.table(warehouse.table(POSTS).name).drop("version", "batch")
        )
        == expected_posts
    )
    assert rows(spark.table(warehouse.table(WORD_FACT_SPEC).name), "word") == [
        ("quiet",)
    ]
    assert rows(warehouse.table(TERM_FACTS["hashtag"]).read(), "hashtag") == [("ok",)]


def test_only_scratch_warehouses_are_dropped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Warehouse, "_scratch_names", [])
    scratch_warehouse = Warehouse.scratch(spark)
    persistent_warehouse = Warehouse(spark, "feedtally_kept", str(tmp_path))
    Warehouse.drop_scratch(spark)
    assert not spark.catalog.databaseExists(scratch_warehouse.name)
    assert spark.catalog.databaseExists(persistent_warehouse.name)


def test_rejects_invalid_warehouse_name(spark):
    with pytest.raises(ValueError, match="letters, digits"):
        Warehouse(spark, "a`b")


@pytest.fixture
def database(spark):
    database = Database.embedded(spark)
    database.create(spark, WORD_FACT_SPEC)
    return database


@pytest.mark.parametrize(
    ("address", "is_local"),
    [
        ("{}", True),
        ("file:{}", True),
        ("file://{}", True),
        ("viewfs://store/shared", False),
    ],
)
def test_embedded_database_opens_with_local_or_remote_shared_folder(
    spark, tmp_path, monkeypatch, address, is_local
):
    shared_path = address.format(tmp_path / "shared folder")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: shared_path)
    with default_settings(
        spark, {"fs.viewfs.mounttable.store.link./shared": tmp_path.as_uri()}
    ):
        database = Database.embedded(spark)
    database.create(spark, WORD_FACT_SPEC)
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {"word": 1}))
    assert rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt") == [("word", 1)]
    assert any(tmp_path.glob("shared folder/*/database-*")) == is_local


def test_database_upsert_matches_keys_exactly_and_overwrites_counts(spark, database):
    initial_counts = {"word": 1, "Word": 2, "word ": 3, "𠀀語": 4, "long" * 20_000: 5}
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, initial_counts))
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {"word": 7, "new": 8}))
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {}))
    database.create(spark, WORD_FACT_SPEC)
    assert sorted(rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt")) == sorted(
        {**initial_counts, "word": 7, "new": 8}.items()
    )


def test_publishes_window_ending_after_year_9999(spark, warehouse, database):
    loading.load_messages(
        warehouse,
        make_payloads_df(spark, message(timestamp=MAX_EPOCH_SECONDS)),
        [EVENT_FACTS],
    )
    publish(warehouse, database, [EVENT_FACTS])
    assert rows(database.read(spark, EVENT_FACTS), "day", "cnt") == [(date.max, 1)]


def test_republishes_pre_gregorian_date(spark, warehouse, database):
    for count in (1, 2):
        warehouse.store(
            WORD_FACT_SPEC,
            make_word_counts_df(spark, {"ancient": count}, -400_000 * DAY),
        )
        publish(warehouse, database, [WORD_FACT_SPEC])
    publish(warehouse, database, [WORD_FACT_SPEC])
    assert rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt") == [("ancient", 2)]


def test_upsert_with_duplicate_keys_fails_atomically(spark, database):
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {"old": 1}))
    duplicate_keys_df = make_word_counts_df(spark, {"new": 1}).union(
        make_word_counts_df(spark, {"old": 2, "new": 2})
    )
    with pytest.raises(Exception, match="duplicate key"):
        database.upsert(WORD_FACT_SPEC, duplicate_keys_df)
    assert rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt") == [("old", 1)]


def test_upsert_restages_rows_duplicated_by_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args):
        monkeypatch.undo()
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {"once": 1}))
    assert rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt") == [("once", 1)]


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the row count of each batch sent to a database."""
    batch_sizes, original_apply = [], Database._apply

    def record_batch_size(database, spec, batch, size, finish):
        batch_sizes.append(size)
        original_apply(database, spec, batch, size, finish)

    monkeypatch.setattr(Database, "_apply", record_batch_size)
    return batch_sizes


def test_publish_sends_only_changed_hours(
    spark, warehouse, database, sent, monkeypatch
):
    table = warehouse.table(WORD_FACT_SPEC)
    for seconds in (-T0.timestamp(), -DAY, -7200, 0):
        table.write(make_word_counts_df(spark, {"same": 1, "changed": 1}, seconds))
    with monkeypatch.context() as patch:
        patch.delattr(Database, "read")
        publish(warehouse, database, [WORD_FACT_SPEC])
        publish(warehouse, database, [WORD_FACT_SPEC])
        table.write(make_word_counts_df(spark, {"changed": 2, "new": 1}))
        table.compact()
        publish(warehouse, database, [WORD_FACT_SPEC])
    assert sent == [8, 3]
    published_df = database.read(spark, WORD_FACT_SPEC).drop("fact_id")
    assert collect_multiset(published_df) == collect_multiset(table.read())

    database.expire(spark, WORD_FACT_SPEC, T0.date() - timedelta(days=1))
    assert collect_multiset(published_df) == collect_multiset(
        table.read().where(F.year("day") > 1970)
    )


def test_publish_deletes_replaced_and_expired_rows(spark, warehouse, database):
    table = warehouse.table(WORD_FACT_SPEC)
    for day in (-3, -2, -1, 0):
        table.write(make_word_counts_df(spark, {"kept": 1, "dropped": 1}, day * DAY))
    publish(warehouse, database, [WORD_FACT_SPEC])
    database.upsert(WORD_FACT_SPEC, make_word_counts_df(spark, {"stray": 1}, -2 * DAY))
    table.replace(
        make_word_counts_df(spark, {"kept": 2}), [T0.date() - timedelta(days=1)]
    )
    for cutoff_offset in (-3, -2, 1):
        table.expire(T0.date() + timedelta(days=cutoff_offset))
        publish(warehouse, database, [WORD_FACT_SPEC])
        assert collect_multiset(
            database.read(spark, WORD_FACT_SPEC).drop("fact_id")
        ) == collect_multiset(table.read())
    assert database.ledger(spark, WORD_FACT_SPEC) == {}


def test_reload_and_republish_do_not_duplicate_posts(spark, warehouse, database):
    messages_df = make_payloads_df(
        spark,
        make_post_message(0, "resent"),
        make_post_message(0, "resent"),
        make_post_message(0, None),
    )
    snapshots = []
    for _ in range(2):
        loading.load_messages(
            warehouse, messages_df.union(messages_df.limit(1)), [POSTS]
        )
        publish(warehouse, database, [POSTS])
        snapshots.append(
            collect_multiset(database.read(spark, POSTS).drop("ingest_ts"))
        )
    assert snapshots[0] == snapshots[1] and list(snapshots[0].values()) == [1] * 4


def test_publish_since_skips_earlier_days(spark, warehouse, database):
    table = warehouse.table(WORD_FACT_SPEC)
    for count in (1, 2):
        table.write(make_word_counts_df(spark, {"old": count}, -DAY))
        table.write(make_word_counts_df(spark, {"recent": count}))
        publish(
            warehouse,
            database,
            [WORD_FACT_SPEC],
            since=T0.date() if count == 2 else None,
        )
    assert sorted(rows(database.read(spark, WORD_FACT_SPEC), "word", "cnt")) == [
        ("old", 1),
        ("recent", 2),
    ]


def test_dashboard_from_published_tables_matches_warehouse(spark, warehouse, database):
    warehouse.initialize()
    warehouse.store(
        BLOCKLIST, blocklist(spark, ("spam", "termo"), ("bad.example", "dominio"))
    )
    text = "ação #spark #spam http://a.bad.example http://good.example"
    loading.load_messages(
        warehouse,
        make_payloads_df(
            spark,
            make_post_message(0, text, lang="pt"),
            make_post_message(200, "later"),
        ),
    )
    publish(warehouse, database)

    warehouse_tables = warehouse.read()
    period = TimeRange(at(0), at(3600))
    published_tables = {
        spec.name: database.read(spark, spec) for spec in PUBLISHED_TABLES
    }
    assert collect_multiset(
        build_dashboard(published_tables, period)
    ) == collect_multiset(build_dashboard(warehouse_tables, period))
    time_dim_df = build_time_dimension(warehouse_tables["event_facts"])
    assert collect_multiset(
        published_tables["dim_time"], *time_dim_df.columns
    ) == collect_multiset(time_dim_df)


def test_publish_deletes_removed_blocklist_entries(spark, warehouse, database):
    for entries in ([("ham", "termo"), ("spam", "termo")], [("spam", "termo")], []):
        warehouse.store(BLOCKLIST, blocklist(spark, *entries))
        publish(warehouse, database, [BLOCKLIST])
        assert sorted(rows(database.read(spark, BLOCKLIST))) == entries


def test_connection_settings_are_read_from_spark_conf(spark):
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.example/feed",
        "password": "made-up",
        "connections": "3",
    }
    with pytest.raises(RuntimeError, match="JDBC URL"):
        Database.from_settings(spark)
    for name, value in settings.items():
        spark.conf.set(SETTINGS_PREFIX + name, value)
    try:
        database = Database.from_settings(spark)
    finally:
        for name in settings:
            spark.conf.unset(SETTINGS_PREFIX + name)
    assert database == Database(settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
    assert '"event_ts" TIMESTAMPTZ NOT NULL' in database.column_definitions(POSTS)
    assert "UPDATE" not in merge_statement(POSTS, "staging")
