"""Reading, parsing and writing web archive records (WARC, ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.rows import named_struct, with_fields
from feedtally.llm.workers import ship_library

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_MAGIC = "WARC/"
_CONTENT_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into `file` and binary `record` columns.

    Files are streamed rather than loaded into memory. Spark splits them at every possible record
    boundary, and fragments within a record's declared length are reassembled. This fails only when
    an input split of a large uncompressed file starts inside a nested archive; the outer record
    then parses as truncated.
    """
    ship_library(spark)
    fragments = spark.read.text(path, lineSep=_BLANK_LINE + _MAGIC).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    return fragments.mapInArrow(_reassemble_records, "file STRING, record BINARY")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the `record` column to a new directory, one WARC file per partition."""
    content = records.select(F.col("record").cast("string")).dropna()
    content.write.text(path, compression=compression, lineSep=_BLANK_LINE)


def message(start_line: Column, headers: Mapping[str, Column], body: Column) -> Column:
    """Serialize an HTTP message or WARC record to bytes, omitting headers with null values."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    header_block = F.concat(
        F.concat_ws(_LINE_END, start_line, *lines), F.lit(_BLANK_LINE)
    )
    return F.concat(
        header_block.cast("binary"), F.coalesce(body.cast("binary"), F.lit(b""))
    )


def build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a binary WARC record from header fields and a content block."""
    length_header = {
        "Content-Length": F.coalesce(F.octet_length(block), F.lit(0)).cast("string")
    }
    return message(F.lit("WARC/1.1"), {**fields, **length_header}, block)


def parse_records(records: DataFrame) -> DataFrame:
    """Replace the binary `record` column with its parsed fields, using only built-in functions.

    Adds `record_id`, `record_type`, `url`, `captured_at`, `profile`, `refers_to`, `truncated`
    (flagged in the header, or shorter than declared) and, for HTTP responses, `status` and
    `headers` (ordered name/value pairs). `payload` is the HTTP body, or otherwise the whole content
    block. Missing or malformed fields are null, and null or unparseable records are marked as
    truncated. Input columns with these names are replaced; others pass through.
    """
    record = F.col("record")

    def parse_record(warc_header: Column) -> Column:
        content_length = _get_header_field(warc_header, "Content-Length").try_cast(
            "int"
        )
        block = F.substring(
            record, _size_with_blank_line(warc_header) + 1, content_length
        )
        return _let(
            block, lambda block: _parse_record_parts(warc_header, block, content_length)
        )

    return with_fields(records, _let(_extract_header_block(record), parse_record)).drop(
        "record"
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the HTTP header `name` (case-insensitive), or null if absent."""
    matches = F.filter(headers, lambda entry: F.lower(entry["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _parse_record_parts(
    warc_header: Column, block: Column, content_length: Column
) -> Column:
    def parse_header_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.regexp_replace(F.substr(line, F.length(name) + 2), r"\r\n[ \t]+", " ")
        return named_struct({"name": name, "value": F.btrim(value, F.lit(" \t"))})

    def build_record_struct(http_header: Column) -> Column:
        logical_lines = F.split(http_header, r"\r\n(?![ \t])")
        header_lines = F.filter(
            logical_lines, lambda line, index: (index > 0) & line.contains(":")
        )
        is_complete = F.coalesce(F.octet_length(block) == content_length, F.lit(False))
        return named_struct(
            {
                "record_id": _get_header_field(warc_header, "WARC-Record-ID"),
                "record_type": F.lower(_get_header_field(warc_header, "WARC-Type")),
                "url": F.btrim(
                    _get_header_field(warc_header, "WARC-Target-URI"), F.lit("<>")
                ),
                "captured_at": _get_header_field(warc_header, "WARC-Date").try_cast(
                    "timestamp"
                ),
                "profile": _get_header_field(warc_header, "WARC-Profile"),
                "refers_to": _get_header_field(warc_header, "WARC-Refers-To"),
                "truncated": _get_header_field(
                    warc_header, "WARC-Truncated"
                ).isNotNull()
                | ~is_complete,
                "status": F.regexp_extract(http_header, r"^\S+ +(\d{3})", 1).try_cast(
                    "int"
                ),
                "headers": F.transform(header_lines, parse_header_line),
                "payload": F.substr(
                    block, F.coalesce(_size_with_blank_line(http_header), F.lit(0)) + 1
                ),
            }
        )

    return _let(
        F.when(F.startswith(block, F.lit(b"HTTP/")), _extract_header_block(block)),
        build_record_struct,
    )


def _extract_header_block(content: Column) -> Column:
    """Return the text before the first blank line."""
    return F.substring_index(content.cast("string"), _BLANK_LINE, 1)


def _size_with_blank_line(header_block: Column) -> Column:
    return F.octet_length(header_block) + len(_BLANK_LINE)


def _get_header_field(header_block: Column, name: str) -> Column:
    values = F.regexp_extract_all(
        header_block, F.lit(rf"\n(?i:{name}):[ \t]*+([^\r]*[^\s])"), 1
    )
    return F.get(values, 0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore stripped delimiters and concatenate fragments up to each record's declared length."""
    blank_line = _BLANK_LINE.encode()
    magic = _MAGIC.encode()
    schema = pa.schema({"file": pa.string(), "record": pa.binary()})
    current_split = None
    record = bytearray()
    expected_size = 0
    for batch in batches:
        completed = []
        for file, split_offset, fragment in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if (file, split_offset) == current_split and len(record) < expected_size:
                record += blank_line + magic + fragment
                continue
            if current_split:
                completed.append(
                    {"file": current_split[0], "record": bytes(record[:expected_size])}
                )
            current_split = (file, split_offset)
            record = bytearray(
                fragment if fragment.startswith(magic) else magic + fragment
            )
            header = record.partition(blank_line)[0]
            length_match = _CONTENT_LENGTH.search(header)
            expected_size = (
                len(header) + len(blank_line) + int(length_match[1])
                if length_match
                else len(record)
            )
        yield pa.RecordBatch.from_pylist(completed, schema)
    if current_split:
        yield pa.record_batch(
            [[current_split[0]], [bytes(record[:expected_size])]], schema
        )
