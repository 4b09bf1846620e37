"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion",
    "fr": "eau ou ai é è oi que ment ier aux elle tre",
    "ru": "ко на то ст ен ов ни ра во ли пр ость",
}

# Names that collide with the operators' temporary columns or require quoting.
EDGE_CASE_COLUMN_NAMES = (
    "doc variant row size offset first key root node scope hash label a.b x`y _".split()
)


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 11]) for start in range(0, words, 11))
    endings = [". ", ". ", ". ", ".\n"]
    return "".join(
        sentence.capitalize() + rng.choice(endings) for sentence in sentences
    ).strip()


def junk(seed: int, words: int, lang: str = "en") -> str:
    """Generate low-quality text by adding one of three noise patterns to synthetic prose."""
    tokens = prose(seed, words, lang).split()
    noisy_variants = [
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
    ]
    return " ".join([*noisy_variants, [f"{word} |" for word in tokens]][seed % 3])


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source."""

    def make_row(doc_id, text, lang="en", source="web") -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return make_df(
        spark, DOCUMENT_SCHEMA, (make_row(*value) for value in values)
    ).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add `EDGE_CASE_COLUMN_NAMES` and `names` as columns with the literal value "extra"."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*EDGE_CASE_COLUMN_NAMES, *names))
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def has_extras(record: dict) -> bool:
    """Return whether every column in `EDGE_CASE_COLUMN_NAMES` still has the value "extra"."""
    return all(record[name] == "extra" for name in EDGE_CASE_COLUMN_NAMES)
