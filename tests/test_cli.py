"""End-to-end CLI tests, from raw frame ingestion to the dashboard."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from feedtally import cli
from feedtally.plans.catalog import PLANS
from feedtally.session import default_settings
from feedtally.sources.database import URL_SETTING, Database
from feedtally.sources.warehouse import POSTS
from tests.support import DAY, commit, make_post_message, rows

PERIOD_ARGS = ("--end", "2025-03-18T00:00")


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    frames = [
        commit(-9 * DAY, text="expired"),
        commit(0, text="#spark #spam https://news.example/a", langs=["pt-BR"]),
        commit(1, "like"),
        commit(200, text="closing"),
        "{cut off",
    ]
    (feed_dir / "first.jsonl").write_text("\n".join(frames))
    return feed_dir


@pytest.fixture
def feedtally(spark, tmp_path):
    """Return a function that runs CLI commands against an isolated test warehouse."""
    warehouse_args = [
        "--warehouse",
        f"cli_{uuid.uuid4().hex}",
        "--location",
        str(tmp_path / "warehouse"),
    ]
    return lambda *args: cli.main([*map(str, args), *warehouse_args], spark)


@pytest.fixture
def result(spark, feedtally, tmp_path):
    """Return a function that runs a reporting command and collects its output rows."""

    def run_and_read(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        feedtally(*args, "--output", output_path)
        return set(rows(spark.read.parquet(output_path)))

    return run_and_read


def test_runs_pipeline_as_separate_commands(spark, feedtally, result, feed, tmp_path):
    log_dir = tmp_path / "log"
    stream_args = ("--start", "earliest", "--once", "--progress")
    (tmp_path / "blocked.csv").write_text("termo,escopo\nspam,termo\n")
    feedtally("init")
    feedtally("load-blocklist", tmp_path / "blocked.csv")
    cli.main(
        [
            "collect",
            "--feed",
            str(feed),
            "--log",
            str(log_dir),
            *stream_args,
            str(tmp_path / "a"),
        ],
        spark,
    )
    feedtally("process", "--log", log_dir, "--keep-all", *stream_args, tmp_path / "b")

    filtered_rows = result("dashboard", *PERIOD_ARGS)
    assert {
        ("total_events", 1, None, 3),
        ("posts_by_language", 2, "Português", 1),
    } <= filtered_rows
    terms = {item for panel, _, item, _ in filtered_rows if panel.startswith("top_")}
    assert terms == {"spark", "news.example"}
    assert ("top_hashtags", 1, "spam", 1) in result(
        "dashboard", *PERIOD_ARGS, "--show-blocked"
    )

    report_args = (
        "--set",
        "period=2025-03-17T23:00/2025-03-18",
        "--set",
        "hide_blocked=false",
    )
    assert result("report", "top_hashtags", *report_args) == {
        (1, "spam", 1),
        (2, "spark", 1),
    }
    with pytest.raises(SystemExit, match="takes: period, hide_blocked"):
        result("report", "top_hashtags", "--set", "colour=red")

    feedtally("watch", "moderation", "--log", log_dir, *stream_args, tmp_path / "c")
    feedtally("backfill", "--since", "2025-03-01")
    feedtally("expire", "--today", "2025-03-17")
    feedtally("compact")
    assert result("sql", "SELECT word FROM word_facts") == {
        ("spark",),
        ("spam",),
        ("closing",),
    }
    assert result("sql", "SELECT count(*) FROM dim_time") == {(3,)}
    assert [row[-1] for row in result("posts", *PERIOD_ARGS, "--rows", 1)] == [
        "closing"
    ]


def test_batch_loads_historical_data(feedtally, result, tmp_path):
    (tmp_path / "log.jsonl").write_text(
        "\n".join([make_post_message(0, "#one"), make_post_message(50, "#one")])
    )
    feedtally(
        "load",
        "--log",
        tmp_path / "log.jsonl",
        "--tables",
        "hashtag_facts",
        "--window-seconds",
        60,
    )
    assert result("sql", "SELECT hashtag, cnt FROM hashtag_facts") == {("one", 2)}


def test_erasure_and_expiry_propagate_to_database(spark, feedtally, result, tmp_path):
    log_path = tmp_path / "log.jsonl"
    feed_path = tmp_path / "feed.jsonl"
    database = Database.embedded(spark)
    log_path.write_text(
        "\n".join(
            [
                make_post_message(0, "#kept"),
                make_post_message(0, "#gone", "bob"),
                make_post_message(-9 * DAY, "old"),
            ]
        )
    )
    feed_path.write_text(
        json.dumps({"kind": "account", "did": "bob", "account": {"active": False}})
    )
    with default_settings(spark, {URL_SETTING: database.url}):
        feedtally("load", "--log", log_path)
        feedtally("erase", "--feed", feed_path)
        feedtally("publish")
        feedtally("expire", "--today", "2025-03-17", "--publish")
        panels = result("dashboard", *PERIOD_ARGS, "--from-database")
    assert [item for panel, _, item, _ in panels if panel == "top_hashtags"] == ["kept"]
    assert rows(database.read(spark, POSTS), "text") == [("#kept",)]


def test_warehouse_persists_across_process_restarts(feed, tmp_path):
    def run_serve():
        path_args = [
            "--feed",
            feed,
            "--log",
            tmp_path / "log",
            "--progress",
            tmp_path / "progress",
        ]
        options = [
            "--start",
            "earliest",
            "--once",
            "--keep-all",
            "--tables",
            "event_facts",
            *PERIOD_ARGS,
        ]
        conf_args = ["--conf", "spark.sql.shuffle.partitions=2"]
        process = subprocess.run(
            [
                sys.executable,
                "-m",
                "feedtally",
                "serve",
                *path_args,
                *options,
                *conf_args,
            ],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert process.returncode == 0, process.stderr
        return process.stdout.replace(" ", "")

    assert "|total_likes|1|NULL|1|" in run_serve()
    (feed / "second.jsonl").write_text(commit(201, "like"))
    assert "|total_likes|1|NULL|2|" in run_serve()


def test_lists_and_runs_reports(spark, archive_dir, capsys):
    cli.main(["reports"], spark)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    cli.main(["report", "activity_totals", archive_dir], spark)
    assert "total_follows" in capsys.readouterr().out
