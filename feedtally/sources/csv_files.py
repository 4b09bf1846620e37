"""CSV reader that preserves field values byte for byte.

Spark's built-in reader normalizes line endings inside quoted values to line feeds. Like that
reader in multiline mode, this one processes each file in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"


def read_exact_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the leading fields as `names`, skipping each file's header. Missing fields are empty."""
    record_matches = F.regexp_extract_all(
        "value", F.lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )
    records = (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(record_matches))
        .where("pos > 0")
    )

    def parse_field(index: int) -> Column:
        raw_value = F.regexp_extract(
            "col", rf"^(?:{_FIELD_PATTERN},){{{index}}}({_FIELD_PATTERN})", 1
        )
        unquoted = F.replace(
            F.substring(raw_value, 2, F.length(raw_value) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw_value.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(
            raw_value
        )

    return records.select(
        *(parse_field(index).alias(name) for index, name in enumerate(names))
    )
