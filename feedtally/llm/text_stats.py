"""Document-level text statistics used by the quality operators.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.workers import annotate


class TextStats(NamedTuple):
    """Word, line and character counts for a text. Characters are Unicode code points."""

    n_words: int
    word_chars: int
    # Occurrences of the characters #*$%&|<>.
    n_symbols: int
    n_lines: int
    # Lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a trigram that occurs more than once.
    n_repeat_words: int
    n_distinct_words: int
    # Occurrences of the most frequent word.
    n_top_word: int
    # Words identical to the previous word.
    n_doubled_words: int
    # Words of up to three bytes, which in most languages are function words.
    n_short_words: int
    longest_word: int
    # Lines ending in terminal punctuation.
    n_closed_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_stops: int
    n_commas: int
    n_exclamations: int


_Kind = IntEnum(
    "_Kind", "OTHER SPACE SYMBOL LETTER CAPITAL DIGIT STOP COMMA EXCLAMATION", start=0
)

_CHARS_BY_KIND = {
    _Kind.SPACE: " \t\n\v\f\r",
    _Kind.SYMBOL: "#*$%&|<>",
    _Kind.STOP: ".。।",
    _Kind.COMMA: ",;:，、،",
    _Kind.EXCLAMATION: "!?！？",
}
_TERMINAL_PUNCTUATION = tuple(
    mark.encode()
    for mark in _CHARS_BY_KIND[_Kind.STOP] + _CHARS_BY_KIND[_Kind.EXCLAMATION] + '"”'
)


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add a column for each field of `TextStats`. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} LONG" for name in TextStats._fields)
    return annotate(docs, measure_all, schema, F.col("text"))


def measure_all(texts: list[bytes]) -> TextStats:
    """Compute statistics for a batch of texts, returning each field as an array."""
    counts = np.array([compute_text_stats(text) for text in texts], np.int64)
    return TextStats(*counts.reshape(-1, len(TextStats._fields)).T)


def compute_text_stats(text: bytes) -> TextStats:
    """Compute statistics for a single UTF-8 text."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    kind_counts = np.bincount(
        _build_char_kind_table().take(code_points), minlength=len(_Kind)
    ).tolist()
    words = text.split()
    # Use the index of each word's first occurrence as its id.
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(word_to_id.setdefault, words, range(len(words))), np.int64, len(words)
    )
    length_counts = Counter(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStats(
        n_words=len(words),
        word_chars=len(code_points) - kind_counts[_Kind.SPACE],
        n_symbols=kind_counts[_Kind.SYMBOL],
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(word_ids),
        n_distinct_words=len(word_to_id),
        n_top_word=np.bincount(word_ids).max(initial=0),
        n_doubled_words=np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        n_short_words=length_counts[1] + length_counts[2] + length_counts[3],
        longest_word=max(length_counts, default=0),
        n_closed_lines=sum(
            line.rstrip().endswith(_TERMINAL_PUNCTUATION) for line in lines
        ),
        n_letters=kind_counts[_Kind.LETTER] + kind_counts[_Kind.CAPITAL],
        n_capitals=kind_counts[_Kind.CAPITAL],
        n_digits=kind_counts[_Kind.DIGIT],
        n_stops=kind_counts[_Kind.STOP],
        n_commas=kind_counts[_Kind.COMMA],
        n_exclamations=kind_counts[_Kind.EXCLAMATION],
    )


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    n_words = len(word_ids)
    bigrams = word_ids[:-2] * n_words + word_ids[1:-1]
    if n_words**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_words + word_ids[2:]
    order = trigrams.argsort()
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    covered = np.zeros(n_words, bool)
    covered[
        np.concatenate([order[duplicates], order[duplicates + 1]])[:, None]
        + np.arange(3)
    ] = True
    return np.count_nonzero(covered)


@cache
def _build_char_kind_table() -> np.ndarray:
    """Build a lookup table from code point to `_Kind`. Combining marks count as letters."""
    kind_by_category = {"Lu": _Kind.CAPITAL, "Nd": _Kind.DIGIT}
    kind_by_category |= dict.fromkeys(
        ("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _Kind.LETTER
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(
        (kind_by_category.get(category, 0) for category in categories), np.uint8
    )
    for kind, characters in _CHARS_BY_KIND.items():
        kinds[list(map(ord, characters))] = kind
    return kinds
