"""Helpers for running this package's NumPy code on Spark executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtally.llm.arrays import split_by_size
from feedtally.llm.rows import with_fields
from feedtally.sources.shipping import ship_library

# Approximate size of each batch of text passed to Python code.
BATCH_BYTES = 2**20


def annotate(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[Sequence]],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema`, computed from each row's text without a shuffle.

    `batch_fn` receives a list of texts as UTF-8 bytes, with nulls treated as empty, plus one list
    for each of `extra_cols`. It must return one sequence of values per output column.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @F.arrow_udf(return_type)
    def compute_annotations(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for batch_slice in split_by_size(
            pc.binary_length(columns[0]).to_numpy(), BATCH_BYTES
        ):
            outputs = batch_fn(*(column[batch_slice].to_pylist() for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return with_fields(
        df, compute_annotations(F.coalesce(text, F.lit("")).cast("binary"), *extra_cols)
    )
