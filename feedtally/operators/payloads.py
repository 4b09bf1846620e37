"""Strict JSON parsing of a `payload` column, shared by raw frames and flat messages."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel is random so that a payload cannot forge the end of the wrapper array.
_END_SENTINEL = secrets.randbits(59)


def parse_payloads(df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse `payload` into a `doc` struct, null unless the payload is exactly one JSON object.

    `fields_ddl` defines the struct's schema. Undeclared fields are ignored, non-string values in
    string fields are read as JSON text, and other type mismatches become null. Malformed payloads
    never raise an error.
    """
    # from_json accepts trailing text and cannot distinguish `{}` from malformed input. Wrap the
    # payload in an array: the sentinel is second and last only if the payload is one complete value.
    suffix = F.lit(f',{{"_end":{_END_SENTINEL}}}]')
    wrapped = F.concat(F.lit("["), F.col("payload").cast("string"), suffix)
    parsed = F.from_json(
        wrapped, f"ARRAY<STRUCT<{fields_ddl}, _end BIGINT>>", _STRICT_JSON_OPTIONS
    )
    validated = F.expr(
        f"if(size(docs) = 2 AND docs[1]._end = {_END_SENTINEL}, docs[0], NULL)"
    )
    doc = validated.dropFields("_end").alias("doc")
    return df.select("*", evaluate_once(parsed).alias("docs")).select(*df.columns, doc)


def prefilter_by_string(df: DataFrame, value: str) -> DataFrame:
    """Filter out unparsed payloads that cannot contain the plain ASCII string `value`."""
    return _filter_contains_any(df, f'"{value}"', "\\u00")


def prefilter_by_character(df: DataFrame, character: str) -> DataFrame:
    """Filter out unparsed payloads that cannot contain the ASCII `character`, even escaped."""
    code_point = ord(character)
    return _filter_contains_any(
        df, character, f"\\u{code_point:04x}", f"\\u{code_point:04X}"
    )


def _filter_contains_any(df: DataFrame, *substrings: str) -> DataFrame:
    payload = F.col("payload").cast("string")
    return df.where(reduce(or_, map(payload.contains, substrings)))
