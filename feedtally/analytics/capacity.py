"""State size estimates for the processing job, used to size a cluster before its first run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.config import DEFAULT_RULES, CountingRules
from feedtally.functions.times import add_seconds, utc_day
from feedtally.operators.events import select_posts
from feedtally.operators.facts import count_per_window, event_facts
from feedtally.operators.terms import extract_all_occurrences
from feedtally.sources.scratch import materialize


def compute_peak_state_size(
    events: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the peak number of state rows per fact table and day, and the window it occurs in.

    State covers the current window and any earlier windows still within the allowed lateness.
    All words stay in state until their window closes, because the top-N limit only applies then.
    """
    events = materialize(events.drop("author"))
    terms_df = extract_all_occurrences(select_posts(events), rules.stopwords)
    term_state_df = count_per_window(terms_df, ["lang", "kind", "term"], rules).select(
        F.concat("kind", F.lit("_facts")).alias("table_name"), "window_start"
    )
    event_state_df = event_facts(events, rules).select(
        F.lit("event_facts"), "window_start"
    )
    lateness_windows = math.ceil(rules.lateness_seconds / rules.window_seconds)
    return (
        term_state_df.union(event_state_df)
        .groupBy("table_name", "window_start")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lateness_windows))))
        .withColumn(
            "window", add_seconds("window_start", F.col("age") * rules.window_seconds)
        )
        .groupBy("table_name", "window")
        .agg(F.sum("count").alias("held"))
        .groupBy("table_name", utc_day("window").alias("day"))
        .agg(
            F.max("held").alias("peak_counts"),
            F.min_by("window", F.struct(-F.col("held"), "window")).alias("peak_window"),
        )
    )
