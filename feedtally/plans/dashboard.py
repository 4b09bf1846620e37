"""Plans for individual panels, the full dashboard and their intermediate steps.

`period` defaults to the last three hours, of wall-clock time or of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import TimeRange
from feedtally.operators import dimensions, panels, ranking
from feedtally.operators.blocklist import remove_blocked
from feedtally.operators.facts import filter_by_period, sum_facts
from feedtally.plans import counting
from feedtally.sources.inputs import Inputs, Source, open_inputs
from feedtally.sources.logs import FileLog
from feedtally.sources.scratch import new_scratch_path
from feedtally.sources.warehouse import FACT_TABLES, Warehouse
from feedtally.streaming.processing import Processing
from feedtally.streaming.runner import StreamRun, await_all
from feedtally.vocabulary import DOMAIN, HASHTAG, WORD

Period = TimeRange | None


def activity_totals(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the five activity totals: all events, posts, likes, reposts and follows."""
    period = period or open_inputs(spark, source).calendar().period
    return panels.activity_totals(counting.event_facts(spark, source), period)


def total_events(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the number of events of any type in the period, or null if there are none."""
    return activity_totals(spark, source, period).select("total_events").toDF("cnt")


def total_posts(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the number of posts in the period, or null if there are none."""
    return activity_totals(spark, source, period).select("total_posts").toDF("cnt")


def total_likes(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the number of likes in the period, or null if there are none."""
    return activity_totals(spark, source, period).select("total_likes").toDF("cnt")


def total_reposts(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the number of reposts in the period, or null if there are none."""
    return activity_totals(spark, source, period).select("total_reposts").toDF("cnt")


def total_follows(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the number of follows in the period, or null if there are none."""
    return activity_totals(spark, source, period).select("total_follows").toDF("cnt")


def posts_by_language(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the top ten language labels by post count."""
    period = period or open_inputs(spark, source).calendar().period
    dim_language = open_inputs(spark, source).table("dim_language")
    return panels.posts_by_language(
        counting.event_facts(spark, source), dim_language, period
    )


def posts_by_content_type(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the post count and percentage for each content type label."""
    period = period or open_inputs(spark, source).calendar().period
    dim_content_type = open_inputs(spark, source).table("dim_content_type")
    return panels.posts_by_content_type(
        counting.event_facts(spark, source), dim_content_type, period
    )


def top_words(
    spark: SparkSession,
    source: Source,
    period: Period = None,
    hide_blocked: bool = True,
) -> DataFrame:
    """Return the 15 most frequent words, aggregated from the top words of closed windows."""
    return _top_terms(open_inputs(spark, source), WORD, period, hide_blocked)


def top_hashtags(
    spark: SparkSession,
    source: Source,
    period: Period = None,
    hide_blocked: bool = True,
) -> DataFrame:
    """Return the 15 most frequent hashtags."""
    return _top_terms(open_inputs(spark, source), HASHTAG, period, hide_blocked)


def top_domains(
    spark: SparkSession,
    source: Source,
    period: Period = None,
    hide_blocked: bool = True,
) -> DataFrame:
    """Return the 15 most linked domains."""
    return _top_terms(open_inputs(spark, source), DOMAIN, period, hide_blocked)


def post_detail(
    spark: SparkSession, source: Source, period: Period = None, limit: int = 100
) -> DataFrame:
    """Return the latest stored posts in the period, with text, language and content type."""
    inputs = open_inputs(spark, source)
    period = period or inputs.calendar().post_period
    return panels.latest_posts(inputs.table("stored_posts"), period, limit)


def dashboard_refresh(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Build all ten panels from the stored facts, both with and without blocklist filtering."""
    inputs = open_inputs(spark, source)
    period = period or inputs.calendar().period
    tables = inputs.stored_facts() | _read_lookup_tables(inputs)

    def with_hide_blocked(df: DataFrame, *flags: bool) -> DataFrame:
        return df.select(F.explode(F.lit(list(flags))).alias("hide_blocked"), "*")

    filtered, unfiltered = (
        with_hide_blocked(panels.build_term_panels(tables, period, flag), flag)
        for flag in (True, False)
    )
    return (
        with_hide_blocked(panels.build_event_panels(tables, period), True, False)
        .union(filtered)
        .union(unfiltered)
    )


def feed_to_dashboard(
    spark: SparkSession,
    source: Source,
    period: Period = None,
    hide_blocked: bool = True,
) -> DataFrame:
    """Run end to end: stream the feed through a message log into tables, then build the panels."""
    inputs = open_inputs(spark, source)
    warehouse = Warehouse.scratch(spark)
    message_log = FileLog(new_scratch_path(spark, "log"))
    run = StreamRun.one_off(spark)
    await_all(
        *Processing.one_off(warehouse).start_with_collector(
            inputs.feed_log(), message_log, run
        )
    )
    period = period or inputs.calendar().period
    return panels.build_dashboard(
        warehouse.read(FACT_TABLES) | _read_lookup_tables(inputs), period, hide_blocked
    )


def filter_time_range(
    spark: SparkSession, source: Source, period: Period = None
) -> DataFrame:
    """Return the event facts used by the panels: those whose window starts in the period."""
    period = period or open_inputs(spark, source).calendar().period
    return filter_by_period(counting.event_facts(spark, source), period)


def label_language(spark: SparkSession, source: Source) -> DataFrame:
    """Join language labels onto the event facts."""
    dim_language = open_inputs(spark, source).table("dim_language")
    return dimensions.label_language(counting.event_facts(spark, source), dim_language)


def label_content_type(spark: SparkSession, source: Source) -> DataFrame:
    """Join content type labels onto the event facts, dropping unmatched rows."""
    dim_content_type = open_inputs(spark, source).table("dim_content_type")
    return dimensions.label_content_type(
        counting.event_facts(spark, source), dim_content_type
    )


def block_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the word and hashtag facts, excluding blocked terms."""
    facts = counting.term_facts(spark, source).where(F.col("kind") != DOMAIN)
    return remove_blocked(facts, open_inputs(spark, source).blocklist())


def block_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the domain facts, excluding blocked domains."""
    facts = counting.domain_facts(spark, source)
    return remove_blocked(facts, open_inputs(spark, source).blocklist(), DOMAIN)


def rank_totals(spark: SparkSession, source: Source, limit: int = 15) -> DataFrame:
    """Return the most frequent hashtags of all time, including blocked ones."""
    totals = sum_facts(counting.hashtag_facts(spark, source), HASHTAG)
    return ranking.rank_totals(totals, HASHTAG, limit)


def _top_terms(
    inputs: Inputs, kind: str, period: Period, hide_blocked: bool
) -> DataFrame:
    period = period or inputs.calendar().period
    facts = inputs.term_facts(kind, period)
    return panels.top_terms(facts, kind, inputs.blocklist(), period, hide_blocked)


def _read_lookup_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {**inputs.dimensions(), "blocklist": inputs.blocklist()}
