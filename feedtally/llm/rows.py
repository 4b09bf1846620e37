"""Helpers for document keys, row selection and joining results without column name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once

# Composite key: the document id, plus a text hash to distinguish rows with the same id.
KEY = ("doc", "variant")

_NULL_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> dict[str, Column]:
    """Return the expressions for a document's `KEY` columns. Neither is ever null."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)),
        "variant": F.xxhash64(text_or_empty()),
    }


def document_id(doc: Column | str = "doc") -> Column:
    """Convert a `doc` key back to its `doc_id`, mapping the sentinel value to null."""
    return F.nullif(doc, F.lit(_NULL_ID))


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only `KEY`, the text and `extra_cols`, so temporary column names cannot collide."""
    key = [value.alias(name) for name, value in document_key().items()]
    return docs.select(*key, text_or_empty().alias("text"), *extra_cols)


def join_results(
    df: DataFrame, results_df: DataFrame, key: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join `results_df`, which must have at most one row per key, onto `df`.

    `key` maps each key column of `results_df` to an expression over `df`. The join is null-safe.
    """
    key = key or document_key()
    result_cols = [name for name in results_df.columns if name not in key]
    join_col = _unused_column_name(df)
    keyed_df = df.withColumn(join_col, named_struct(key)).drop(*result_cols)
    return keyed_df.join(
        results_df.select(F.struct(*key).alias(join_col), *result_cols),
        join_col,
        "left",
    ).drop(join_col)


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deterministically select one row of `docs` for each `KEY` in `keys_df`."""
    temp_col = _unused_column_name(docs)
    key = {temp_col + name: value for name, value in document_key().items()}
    matched_df = docs.withColumns(key).join(
        keys_df.select(*KEY).toDF(*key), list(key), "left_semi"
    )
    tiebreak_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.drop("text").columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.to_json(F.struct(*tiebreak_cols)))
    )
    return (
        matched_df.withColumn(temp_col, row_number)
        .where(F.col(temp_col) == 1)
        .drop(temp_col, *key)
    )


def hash_sample(df: DataFrame, column: str, size: int) -> DataFrame:
    """Sample up to `size` rows with the lowest hashes of `column`.

    Rows very unlikely to qualify are filtered out first, so tasks do not each send `size` rows.
    """
    hashed = F.xxhash64(column)
    fraction = (4 * size + 100) / max(df.count(), 1)
    return df.where(hashed / 2.0**64 + 0.5 <= fraction).orderBy(hashed).limit(size)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row."""
    temp_col = _unused_column_name(df)
    struct_df = df.withColumn(temp_col, evaluate_once(struct))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct column from a mapping of field names to expressions."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
