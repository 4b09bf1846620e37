"""Text tokenization with built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

# Java regex matches individually listed characters with a bit set, three times as fast as ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_ALPHANUMERIC_TOKEN_PATTERN = f"[^{_SEPARATORS}]+"


def tokenize_whitespace(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WHITESPACE_TOKEN_PATTERN), 0)


def tokenize_alphanumeric(text: Column) -> Column:
    """Extract tokens made up of ASCII letters, ASCII digits and non-ASCII characters."""
    return F.regexp_extract_all(text, F.lit(_ALPHANUMERIC_TOKEN_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text, the common case, skips the much slower `translate`."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
