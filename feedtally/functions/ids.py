"""Content-based identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the columns, truncated to 128 bits.

    Null is encoded differently from any string value.
    """
    dtypes = dict(df.dtypes)
    values = [
        (F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)).cast(
            "string"
        )
        for name in columns
    ]
    return F.substring(F.sha2(F.to_json(F.array(*values)), 256), 1, 32)
