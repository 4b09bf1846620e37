"""Match terms against the configured blocklist of (`term`, `term_scope`) rows.

A term-scoped entry matches a word or hashtag exactly. A domain-scoped entry matches that domain
and its subdomains. Entries are compared literally, without wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.operators.joins import is_small
from feedtally.vocabulary import DOMAIN, DOMAIN_SCOPE, TERM_SCOPE, WORD


def get_valid_entries(blocklist: DataFrame) -> DataFrame:
    """Return the distinct entries with a non-empty term and scope."""
    is_valid = (F.col("term") != "") & (F.col("term_scope") != "")
    return blocklist.where(is_valid).select("term", "term_scope").distinct()


def get_blocked_words(blocklist: DataFrame) -> DataFrame:
    """Return the entries that apply to words and hashtags, in a `word` column."""
    term_entries = get_valid_entries(blocklist).where(F.col("term_scope") == TERM_SCOPE)
    return term_entries.select(F.col("term").alias(WORD))


def remove_blocked(
    df: DataFrame, blocklist: DataFrame, kind: str | None = None
) -> DataFrame:
    """Drop rows whose term matches the blocklist from a batch or streaming DataFrame.

    If `kind` is given, it names the term column. Otherwise `df` needs `kind` and `term` columns.
    """
    term, is_domain = _term_columns(kind)
    entries = _entries(blocklist)
    for num_labels in (1, 2) if kind in (None, DOMAIN) else (2,):
        join_key = _suffix_join_key(term, is_domain, num_labels)
        df = df.join(entries, _match_condition(term, is_domain, join_key), "left_anti")
    return df


def match_blocklist(
    df: DataFrame, blocklist: DataFrame, kind: str | None = None
) -> DataFrame:
    """Return each row once per matching blocklist entry, adding `entry` and `entry_scope`."""
    term, is_domain = _term_columns(kind)
    join_keys = F.array_distinct(
        F.array(
            _suffix_join_key(term, is_domain, 1), _suffix_join_key(term, is_domain, 2)
        )
    )
    keyed_df = df.withColumn(
        "tail", F.explode(F.when(is_domain, join_keys).otherwise(F.array(term)))
    )
    matches = keyed_df.join(
        _entries(blocklist), _match_condition(term, is_domain, F.col("tail"))
    )
    return matches.select(*df.columns, "entry", "entry_scope")


def _term_columns(kind: str | None) -> tuple[Column, Column]:
    if kind is None:
        return F.col("term"), F.col("kind") == DOMAIN
    return F.col(kind), F.lit(kind == DOMAIN)


def _entries(blocklist: DataFrame) -> DataFrame:
    entries = get_valid_entries(blocklist).toDF("entry", "entry_scope")
    join_key = _suffix_join_key(F.col("entry"), F.col("entry_scope") == DOMAIN_SCOPE, 2)
    keyed_entries = entries.withColumn("entry_tail", join_key)
    # The raw blocklist's size is an upper bound for the entries, and checking it needs no shuffle.
    return F.broadcast(keyed_entries) if is_small(blocklist) else keyed_entries


def _suffix_join_key(term: Column, is_domain: Column, num_labels: int) -> Column:
    """Build an equi-join key so that suffix matching can use a hash join.

    A matching domain shares the entry's last two labels, or its only label.
    """
    return F.when(is_domain, F.substring_index(term, ".", -num_labels)).otherwise(term)


def _match_condition(term: Column, is_domain: Column, join_key: Column) -> Column:
    entry = F.col("entry")
    scope = F.when(is_domain, DOMAIN_SCOPE).otherwise(TERM_SCOPE)
    is_suffix = (term == entry) | term.endswith(F.concat(F.lit("."), entry))
    return (
        (join_key == F.col("entry_tail")) & (scope == F.col("entry_scope")) & is_suffix
    )
