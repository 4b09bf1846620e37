"""Handle account closures by erasing the accounts' posts and their terms from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.functions.times import floor_time, day_in
from feedtally.operators.joins import can_broadcast_keys, lookup_join, skew_join
from feedtally.operators.payloads import parse_payloads, prefilter_by_string
from feedtally.session import run_concurrently
from feedtally.sources.loading import get_partition_days, recompute_term_facts
from feedtally.sources.scratch import Scratch
from feedtally.sources.warehouse import POSTS, TERM_FACTS, Warehouse


def find_inactive_accounts(frames: DataFrame) -> DataFrame:
    """Return each `author` whose latest account status is inactive. Ties resolve to inactive."""
    schema = "kind STRING, did STRING, time_us BIGINT, account STRUCT<active BOOLEAN>"
    account_events = parse_payloads(
        prefilter_by_string(frames, "account"), schema
    ).select("doc.*")
    is_closed = (~F.col("account.active")).alias("closed")
    return (
        account_events.where(
            "kind = 'account' AND did IS NOT NULL AND account.active IS NOT NULL"
        )
        .groupBy(F.col("did").alias("author"))
        .agg(F.max(F.struct(F.zeroifnull("time_us"), is_closed)).alias("latest"))
        .where("latest.closed")
        .select("author")
    )


def erase_accounts(
    warehouse: Warehouse, accounts: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> None:
    """Delete the given accounts' posts and recompute term facts for the affected windows.

    Only affected day partitions are rewritten, and facts for other windows are preserved. Posts
    are deleted last, so a partially failed run can be completed by rerunning it.
    """
    posts_table = warehouse.table(POSTS)
    posts = posts_table.read().withColumn(
        "window_start", floor_time("event_ts", rules.window_seconds)
    )
    with Scratch(warehouse.spark) as scratch:
        authors = scratch.table(accounts.select("author").distinct())
        can_broadcast = can_broadcast_keys(authors)
        closed_accounts = authors.withColumn("closed", F.lit(True))

        def join_closed_accounts(df: DataFrame, how: str) -> DataFrame:
            if can_broadcast:
                return df.join(F.broadcast(closed_accounts), "author", how)
            return skew_join(df, closed_accounts, ["author"], how)

        flagged_posts = join_closed_accounts(
            posts.select("author", "event_ts", "window_start"), "left"
        )
        affected_windows = scratch.table(_find_affected_windows(flagged_posts))
        if not (days := get_partition_days(affected_windows)):
            return
        retained_posts = join_closed_accounts(posts.where(day_in(days)), "left_anti")
        if not can_broadcast:
            retained_posts = scratch.table(retained_posts)
        posts_to_recount = lookup_join(
            retained_posts, affected_windows, ["window_start"], "left_semi"
        )

        def rewrite_term_facts(kind: str) -> None:
            table = warehouse.table(TERM_FACTS[kind])
            facts = table.read().where(day_in(days)).drop("fact_id", "day")
            unaffected_facts = lookup_join(
                facts, affected_windows, ["window_start"], "left_anti"
            )
            table.replace(
                unaffected_facts.unionByName(
                    recompute_term_facts(
                        posts_to_recount, kind, rules, affected_windows
                    )
                ),
                days,
            )

        run_concurrently(warehouse.spark, rewrite_term_facts, TERM_FACTS)
        posts_table.replace(retained_posts, days, laid_out=can_broadcast)


def _find_affected_windows(flagged_posts: DataFrame) -> DataFrame:
    """Return windows with `closed` posts, the first one's `event_ts` and the remaining post count."""
    first_closed_ts = F.min(F.when(F.col("closed"), F.col("event_ts"))).alias(
        "event_ts"
    )
    remaining_count = F.count_if(F.isnull("closed")).alias("posts")
    return (
        flagged_posts.groupBy("window_start")
        .agg(first_closed_ts, remaining_count)
        .where(F.isnotnull("event_ts"))
    )
