"""The `feedtally` command: one subcommand per job.

Spark's own settings, such as the master and memory, come from `spark-submit`, from
`spark-defaults.conf` or from `--conf`.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from feedtally.config import DEFAULT_RULES, CountingRules, TimeRange
from feedtally.operators import panels
from feedtally.plans.catalog import PLANS
from feedtally.session import build_session
from feedtally.sources import loading, publishing
from feedtally.sources.database import Database
from feedtally.sources.erasure import find_inactive_accounts, erase_accounts
from feedtally.sources.inputs import LiveInputs
from feedtally.sources.logs import open_log
from feedtally.sources.tables import TableSpec, await_compaction
from feedtally.sources.warehouse import (
    BLOCKLIST,
    EXPIRING_TABLES,
    OUTPUT_TABLES,
    POSTS,
    Warehouse,
    oldest_retained_day,
)
from feedtally.streaming.collector import start_collector
from feedtally.streaming.early_likes import start_early_likes
from feedtally.streaming.leaderboard import start_leaderboard
from feedtally.streaming.moderation import start_moderation_queue
from feedtally.streaming.monitoring import ProgressLogger
from feedtally.streaming.processing import Processing, utc_today
from feedtally.streaming.repeats import start_distinct_events
from feedtally.streaming.runner import StreamRun, run_until_stopped
from feedtally.streaming.sessions import start_sessions
from feedtally.streaming.takeoff import start_takeoff_alerts

Command = Callable[[SparkSession, Namespace], None]

_LOG_HELP = "kafka://SERVERS/TOPIC, parquet:FOLDER, or a folder of JSON lines"

_STREAMING_JOBS = {
    "distinct-events": start_distinct_events,
    "early-likes": start_early_likes,
    "leaderboard": start_leaderboard,
    "moderation": start_moderation_queue,
    "sessions": start_sessions,
    "takeoff": start_takeoff_alerts,
}

# How `--set` reads a value, by the type of the job's parameter.
_VALUE_PARSERS: dict[type, Callable[[str], object]] = {
    int: int,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TimeRange: TimeRange.parse,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in a new session unless given one."""
    args = build_parser().parse_args(argv)
    session = spark or _create_session(args)
    try:
        args.command(session, args)
    finally:
        if session is not spark:
            await_compaction()
            Warehouse.drop_scratch(session)
            session.stop()


def init(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables and add missing standard labels."""
    _build_warehouse(spark, args).initialize()


def load_blocklist(spark: SparkSession, args: Namespace) -> None:
    """Replace the blocklist with the entries of a CSV file."""
    print(f"{_build_warehouse(spark, args).load_blocklist(args.csv).count()} entries")


def collect(spark: SparkSession, args: Namespace) -> None:
    """Turn the raw feed into flat messages and publish them to the message log."""
    run_until_stopped(
        start_collector(spark, args.feed, args.log, _build_stream_run(args))
    )


def process(spark: SparkSession, args: Namespace) -> None:
    """Keep the posts and fact tables current from the message log."""
    run_until_stopped(
        *_build_processing_config(spark, args).start(args.log, _build_stream_run(args))
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Collect, process and print the dashboard, all in one application."""
    init(spark, args)
    queries = _build_processing_config(spark, args).start_with_collector(
        args.feed, args.log, _build_stream_run(args)
    )
    show = partial(dashboard, spark, args)
    refresh = None if args.once else show
    run_until_stopped(*queries, refresh=refresh, refresh_seconds=args.refresh_seconds)
    show()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the further streaming jobs. Only early-likes reads the raw feed."""
    warehouse = _build_warehouse(spark, args)
    start = _STREAMING_JOBS[args.job]
    settings = _parse_job_settings(start, args)
    if "blocklist" in inspect.signature(start).parameters:
        settings["blocklist"] = warehouse.table(BLOCKLIST).read
    run_until_stopped(start(warehouse, args.log, _build_stream_run(args), **settings))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the ten dashboard panels from the stored facts."""
    view = (_build_time_range(args), not args.show_blocked)
    if args.from_database:
        _write_or_show(
            publishing.read_published_dashboard(
                spark, Database.from_settings(spark), *view
            ),
            args,
        )
    else:
        _write_or_show(
            panels.build_dashboard(_build_warehouse(spark, args).read(), *view), args
        )


def posts(spark: SparkSession, args: Namespace) -> None:
    """Print the newest stored posts."""
    stored = _build_warehouse(spark, args).table(POSTS).read()
    _write_or_show(
        panels.latest_posts(stored, _build_time_range(args), args.rows), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query over the warehouse's tables and dim_time."""
    _build_warehouse(spark, args).register_views()
    _write_or_show(spark.sql(args.query), args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the posts and facts in batch from all that the message log holds."""
    messages = args.log.read(spark)
    tables = _select_tables(OUTPUT_TABLES, args)
    loading.load_messages(
        _build_warehouse(spark, args), messages, tables, _build_rules(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the word, hashtag and domain facts from the stored posts."""
    warehouse = _build_warehouse(spark, args)
    stored = warehouse.table(POSTS).read_since(args.since)
    loading.backfill_term_facts(warehouse, stored, rules=_build_rules(args))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop the posts and word facts of expired days."""
    today = args.today or utc_today()
    _build_warehouse(spark, args).apply_retention(today, args.retention_days)
    if args.publish:
        database = Database.from_settings(spark)
        for spec in EXPIRING_TABLES:
            database.create(spark, spec)
            database.expire(
                spark, spec, oldest_retained_day(today, args.retention_days)
            )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the posts and terms of the accounts that the feed says are closed."""
    erase_accounts(
        _build_warehouse(spark, args),
        find_inactive_accounts(args.feed.read(spark)),
        _build_rules(args),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold each stored day into one version. Stop the processing job first."""
    _build_warehouse(spark, args).compact()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Make the database at spark.feedtally.database.url hold exactly the warehouse's rows."""
    tables = _select_tables(publishing.PUBLISHED_TABLES, args)
    publishing.publish(
        _build_warehouse(spark, args), Database.from_settings(spark), tables, args.since
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made job, over the warehouse and its logs or over an archive folder."""
    plan = PLANS[args.name]
    source = args.archive or LiveInputs(
        _build_warehouse(spark, args), args.feed, args.log
    )
    _write_or_show(plan(spark, source, **_parse_job_settings(plan, args)), args)


def reports(spark: SparkSession, args: Namespace) -> None:
    """List the jobs that `report` can run."""
    for name, plan in PLANS.items():
        print(f"{name:27} {_get_docstring_summary(plan)}")


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. It leaves the function to run in `command`."""
    parser = ArgumentParser(
        prog="feedtally", description="Analytics over a social event feed."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        for group in groups:
            group(options)
        return options

    add(init, _warehouse_options)
    add(load_blocklist, _warehouse_options).add_argument("csv")
    add(collect, _feed_option, _log_option, _stream_options)
    processing = (_warehouse_options, _log_option, _stream_options, _processing_options)
    add(process, *processing)
    serving = add(serve, _feed_option, *processing, _dashboard_options)
    serving.add_argument("--refresh-seconds", type=float, default=10)
    watching = add(watch, _warehouse_options, _log_option, _stream_options, _set_option)
    watching.add_argument("job", choices=_STREAMING_JOBS)
    add(dashboard, _warehouse_options, _dashboard_options)
    add(posts, _warehouse_options, _period_options, _output_options)
    add(sql, _warehouse_options, _output_options).add_argument("query")
    add(load, _warehouse_options, _log_option, _tables_option, _rule_options)
    add(backfill, _warehouse_options, _rule_options).add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="first UTC day to rebuild; none of its posts may have expired",
    )
    expiring = add(expire, _warehouse_options, _retention_option)
    expiring.add_argument(
        "--today", type=date.fromisoformat, help="default: the UTC date"
    )
    expiring.add_argument(
        "--publish", action="store_true", help="expire the database too"
    )
    add(erase, _warehouse_options, _feed_option, _rule_options)
    add(compact, _warehouse_options)
    _tables_option(
        add(publish, _warehouse_options, _since_option), publishing.PUBLISHED_TABLES
    )
    reporting = add(report, _warehouse_options, _output_options, _set_option)
    reporting.add_argument("name", choices=PLANS, metavar="name")
    reporting.add_argument(
        "archive", nargs="?", help="read this folder instead of the warehouse"
    )
    reporting.add_argument(
        "--feed", type=open_log, help="for jobs that read the raw feed"
    )
    reporting.add_argument(
        "--log", type=open_log, help="for jobs that read the message log"
    )
    add(reports)
    return parser


def _warehouse_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", default="feedtally", help="its database in the catalog"
    )
    options.add_argument(
        "--location", help="folder for a warehouse that does not exist yet"
    )


def _feed_option(options: ArgumentParser) -> None:
    options.add_argument("--feed", required=True, type=open_log, help=_LOG_HELP)


def _log_option(options: ArgumentParser) -> None:
    options.add_argument("--log", required=True, type=open_log, help=_LOG_HELP)


def _stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--progress", required=True, help="shared folder for offsets and state"
    )
    options.add_argument(
        "--start", choices=["latest", "earliest"], default=StreamRun.start
    )
    options.add_argument(
        "--trigger-seconds", type=float, default=StreamRun.trigger_seconds
    )
    options.add_argument(
        "--once", action="store_true", help="take what is waiting, then stop"
    )


def _processing_options(options: ArgumentParser) -> None:
    for group in (_tables_option, _rule_options, _retention_option):
        group(options)
    options.add_argument("--keep-all", action="store_true", help="turn retention off")
    options.add_argument(
        "--publish", action="store_true", help="also write to the database"
    )
    route = options.add_mutually_exclusive_group()
    route.add_argument(
        "--events-dir", help="where the log is parsed to; default: in --progress"
    )
    route.add_argument(
        "--direct", action="store_true", help="let each table parse the log itself"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="default: one per shuffle partition"
    )


def _tables_option(
    options: ArgumentParser, tables: Sequence[TableSpec] = OUTPUT_TABLES
) -> None:
    names = [spec.name for spec in tables]
    options.add_argument("--tables", nargs="+", choices=names, default=names)


def _since_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day; default: all"
    )


def _set_option(options: ArgumentParser) -> None:
    about = "one of the job's own parameters, such as period=START/END or limit=20"
    options.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help=about
    )


def _rule_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--window-seconds", type=int, default=DEFAULT_RULES.window_seconds
    )
    options.add_argument(
        "--lateness-seconds", type=int, default=DEFAULT_RULES.lateness_seconds
    )
    options.add_argument(
        "--words-per-window", type=int, default=DEFAULT_RULES.words_per_window
    )


def _retention_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--retention-days", type=int, default=1, help="days kept before today"
    )


def _period_options(options: ArgumentParser) -> None:
    options.add_argument("--end", type=datetime.fromisoformat, help="UTC; default: now")
    options.add_argument("--hours", type=float, default=3, help="length of the period")


def _dashboard_options(options: ArgumentParser) -> None:
    _period_options(options)
    _output_options(options)
    options.add_argument(
        "--show-blocked", action="store_true", help="ignore the blocklist"
    )
    options.add_argument(
        "--from-database", action="store_true", help="read the published tables"
    )


def _output_options(options: ArgumentParser) -> None:
    options.add_argument("--rows", type=int, default=100, help="how many rows to print")
    options.add_argument("--output", help="add all rows to this Parquet folder instead")


def _create_session(args: Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    uses_warehouse = "warehouse" in args and not getattr(args, "archive", None)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(persistent_catalog=uses_warehouse, settings=settings)
    if "progress" in args:
        spark.streams.addListener(
            ProgressLogger(_build_stream_run(args).trigger_seconds)
        )
    return spark


def _parse_job_settings(
    job: Callable[..., object], args: Namespace
) -> dict[str, object]:
    """The `--set` options as keyword arguments of `job`."""
    readers = {
        name: _VALUE_PARSERS[kind]
        for name, hint in get_type_hints(job).items()
        for kind in (get_args(hint) if isinstance(hint, UnionType) else [hint])
        if kind in _VALUE_PARSERS
    }
    settings = {}
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name not in readers:
            raise SystemExit(
                f"cannot set {name}; this job takes: {', '.join(readers) or 'none'}"
            )
        try:
            settings[name] = readers[name](value)
        except (KeyError, ValueError) as error:
            raise SystemExit(f"cannot set {name} to {value!r}") from error
    return settings


def _select_tables(tables: Sequence[TableSpec], args: Namespace) -> list[TableSpec]:
    return [spec for spec in tables if spec.name in args.tables]


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.location)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(
        args.progress, args.start, None if args.once else args.trigger_seconds
    )


def _build_rules(args: Namespace) -> CountingRules:
    return CountingRules(
        args.window_seconds, args.lateness_seconds, args.words_per_window
    )


def _build_processing_config(spark: SparkSession, args: Namespace) -> Processing:
    shares_parsing = len(args.tables) > 1 and not args.direct
    return Processing(
        _build_warehouse(spark, args),
        tables=_select_tables(OUTPUT_TABLES, args),
        rules=_build_rules(args),
        retention_days=None if args.keep_all else args.retention_days,
        database=Database.from_settings(spark) if args.publish else None,
        events_dir=args.events_dir
        or (f"{args.progress}/parsed" if shares_parsing else None),
        files_per_batch=args.files_per_batch,
    )


def _build_time_range(args: Namespace) -> TimeRange:
    return TimeRange.recent(args.hours, args.end)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output, mode="append")
    else:
        rows.show(args.rows, truncate=False)


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]
