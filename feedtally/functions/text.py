"""Extract words, hashtags and link domains from post text.

The patterns match ASCII whitespace only, and lengths are measured in code points.
Null text yields no terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.vocabulary import STOPWORDS, UNDETERMINED

MIN_WORD_LENGTH = 3
MIN_HASHTAG_LENGTH = 2
MIN_DOMAIN_LENGTH = 3

# An uppercase letter cannot occur in lowercased text, so it is a safe marker for skipped tokens.
# This is much faster than matching whole tokens with a regex.
_SKIPPED_TOKEN_MARKER = "X"


def tokens(text: Column, skip: Sequence[str] = ("http",)) -> Column:
    """Split text into lowercase, letter-only tokens, to be filtered with `is_word`.

    Non-letters within a token are removed rather than split on, so "don't" becomes "dont".
    Tokens containing any substring in `skip` are marked so that `is_word` rejects them.
    """
    marked_text = F.lower(F.coalesce(text, F.lit("")))
    for substring in skip:
        marked_text = F.replace(
            marked_text, F.lit(substring), F.lit(_SKIPPED_TOKEN_MARKER)
        )
    return F.split(F.regexp_replace(marked_text, r"[^\p{L}\s]", ""), r"\s")


def is_word(token: Column) -> Column:
    """Check that a token from `tokens` is long enough and not skipped. Stopwords are allowed."""
    return (F.length(token) >= MIN_WORD_LENGTH) & ~token.contains(_SKIPPED_TOKEN_MARKER)


def words(text: Column, skip: Sequence[str] = ("http",)) -> Column:
    """Extract the words from `text` in order of appearance."""
    return F.filter(tokens(text, skip), is_word)


def hashtags(text: Column) -> Column:
    """Every lower-cased run of letters, digits and underscores that follows a '#'."""
    pattern = rf"#([\p{{L}}0-9_]{{{MIN_HASHTAG_LENGTH},}})"
    return _matches(F.lower(text), pattern, only_if=text.contains("#"))


def domains(text: Column) -> Column:
    """Extract the part of each URL between the scheme and the path, lowercased and untrimmed."""
    pattern = rf"https?://([^/\s]{{{MIN_DOMAIN_LENGTH},}})"
    return _matches(F.lower(text), pattern, only_if=text.contains("://"))


def extract_content_words(text: Column) -> Column:
    """Extract distinct words, excluding stopwords, in order of first appearance."""
    return F.array_distinct(F.filter(tokens(text), _is_content_word))


def extract_positional_words(text: Column) -> Column:
    """Return non-empty tokens, replacing stopwords and non-words with null to keep positions."""
    non_empty_tokens = F.array_remove(tokens(text), "")
    return F.transform(
        non_empty_tokens, lambda token: F.when(_is_content_word(token), token)
    )


def extract_host(domain: Column) -> Column:
    """Extract the host from a domain, stripping query, user info, port and trailing punctuation."""
    authority = F.regexp_extract(domain, r"^[^?#]*", 0)
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.regexp_extract(host, r"(?s)^.*[A-Za-z0-9]", 0)


def language_or_undetermined() -> Column:
    """Return a stored post's `lang`, defaulting to `UNDETERMINED` when null."""
    return F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang")


def _is_content_word(token: Column) -> Column:
    return is_word(token) & ~token.isin(*STOPWORDS)


def _matches(text: Column, pattern: str, only_if: Column) -> Column:
    """Extract all matches of `pattern`. The cheap `only_if` check skips the regex for most rows."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.when(only_if, matches).otherwise(F.array().cast("array<string>"))
