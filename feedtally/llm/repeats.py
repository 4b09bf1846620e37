"""Exact substring deduplication across documents, using suffix sorting.

The corpus is parsed into phrases (see `prefix_free`) in two passes. The first shuffles only hashes
and finds the triggers that occur in more than one document; no other phrase can start a match. The
second shards those phrases by trigger and sorts their suffixes. In each run of equal suffixes, all
except those from the earliest document are marked as duplicates. Hashes are used only for candidate
selection and partitioning. Matches are verified on the bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.arrays import expand_ranges, split_by_size, run_start_mask
from feedtally.llm.exchange import ShardedComparison
from feedtally.llm.prefix_free import (
    Phrases,
    PrefixFreeParser,
    factorize_rows,
    hash_substrings,
)
from feedtally.llm.rows import (
    join_results,
    document_id,
    select_keyed_texts,
    text_or_empty,
)
from feedtally.llm.workers import annotate
from feedtally.sources.scratch import Scratch, materialize

# Bytes of text parsed at a time. Longer documents are split into overlapping chunks.
CHUNK_BYTES = 2**19

# A trigger found in more documents than this is a hot key, and is sharded by suffix instead.
HOT_DOCUMENTS = 20_000

# Cap on the number of hot triggers. Affects only load balancing, never the result.
MAX_HOT_TRIGGERS = 2_000_000

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs in a document with a smaller id.

    The original texts are compared as UTF-8 bytes. Adds these columns:

    * `removed_spans`: the maximal removed ranges, as byte offsets `start` and `end`;
    * `kept_bytes`: the remaining bytes;
    * `kept_text`: the remaining bytes as valid text, dropping partially removed characters.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicates
    within a document are kept. Rows with the same id are not deduplicated against each other, and
    a row with a null id never causes a removal. Other columns pass through, unless they have one
    of these three names.
    """
    joined_df = join_results(docs, find_duplicate_spans(docs, min_bytes))
    spans = F.col("removed_spans")
    affected_text = F.when(spans.isNotNull(), text_or_empty())
    deduped_df = annotate(
        joined_df,
        _remove_spans,
        "kept_bytes BINARY, kept_text STRING",
        affected_text,
        spans,
    )
    return deduped_df.withColumns(
        {
            "removed_spans": F.coalesce(spans, F.array().cast(_SPANS_TYPE)),
            "kept_bytes": F.coalesce("kept_bytes", text_or_empty().cast("binary")),
            "kept_text": F.coalesce("kept_text", text_or_empty()),
        }
    )


def find_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the key and `removed_spans` of each document that has duplicate spans."""
    spark = docs.sparkSession
    parser = PrefixFreeParser(min_bytes)
    texts = select_keyed_texts(docs)
    # The first pass ignores document order, so key null-id rows by text hash to spread them out.
    join_key = F.coalesce(document_id(), "variant")
    with Scratch(spark) as scratch:
        n_triggers = 2 * _total_bytes(texts, "text") // (parser.lead + 2)
        triggers_df = _SharedTriggers(parser).run(
            texts.withColumn("doc", join_key), n_triggers
        )
        shared = scratch.table(triggers_df.withColumnRenamed("doc", "holder"))
        hot = spark.sparkContext.broadcast(_hot_triggers(shared))
        candidates_df = texts.withColumn("holder", join_key).join(
            shared.drop("hot"), "holder"
        )
        n_shared = _total_bytes(shared, "triggers") // np.dtype(np.uint32).itemsize
        spans = materialize(_RepeatedSuffixes(parser, hot).run(candidates_df, n_shared))
        hot.destroy()
        return spans


@dataclass(frozen=True)
class _ParsedChunks:
    """Text chunks concatenated in `data`, with their phrases and trigger hashes.

    Chunk i comes from row `rows[i]`. Adding `shifts[i]` maps a `data` offset to one in that text.
    """

    data: bytes
    rows: np.ndarray
    shifts: np.ndarray
    phrases: Phrases
    hashes: np.ndarray


def _parse_chunks(
    parser: PrefixFreeParser, batch: pa.RecordBatch
) -> Iterator[_ParsedChunks]:
    texts = batch["text"]
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_counts = np.maximum((sizes - parser.depth) // CHUNK_BYTES + 1, 0)
    rows, chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = chunk_indices * CHUNK_BYTES
    lengths = np.minimum(sizes[rows] - starts, CHUNK_BYTES + parser.depth - 1)
    for part in split_by_size(lengths, CHUNK_BYTES):
        chunks = zip(rows[part], starts[part], lengths[part], strict=True)
        data = b"".join(
            texts[row].as_buffer().slice(start, length) for row, start, length in chunks
        )
        shifts = starts[part] - (np.cumsum(lengths[part]) - lengths[part])
        phrases = parser.parse(data, lengths[part])
        hashes = parser.trigger_hashes(data, phrases.trigger)
        yield _ParsedChunks(data, rows[part], shifts, phrases, hashes)


class _SharedTriggers(ShardedComparison):
    """Find each document's triggers that also occur elsewhere, as the low 32 bits of their hashes.

    A record is a trigger occurrence in one document; `documents` counts those combined into it.
    """

    record = np.dtype([("hash", "u8"), ("doc", "i8"), ("documents", "f4")])
    finding = np.dtype([("hash", "u4"), ("doc", "i8"), ("documents", "f4")])
    schema = (
        "doc LONG, triggers BINARY, hot ARRAY<STRUCT<hash: LONG, documents: FLOAT>>"
    )

    def __init__(self, parser: PrefixFreeParser) -> None:
        self.parser = parser
        self.hot_documents = HOT_DOCUMENTS

    def produce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for parsed in _parse_chunks(self.parser, batch):
                doc_ids = batch["doc"].to_numpy()[parsed.rows][parsed.phrases.text]
                yield _build_records(
                    self.record, hash=parsed.hashes, doc=doc_ids, documents=1
                )

    def combine(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trigger_ids, unique_indices = factorize_rows(records["hash"])
        combined = records.take(unique_indices)
        is_same_doc = records["doc"] == combined["doc"][trigger_ids]
        combined["documents"] = 1 + np.bincount(
            trigger_ids, records["documents"] - is_same_doc
        )
        return combined, records.compress(~is_same_doc).astype(self.finding)

    def route(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return records, records["hash"]

    def finish(self, records: np.ndarray) -> np.ndarray:
        return records.compress(records["documents"] > 1).astype(self.finding)

    def summarise(self, findings: np.ndarray) -> pa.Table:
        findings = findings.take(np.argsort(findings["doc"]))
        doc_starts = np.flatnonzero(run_start_mask(findings["doc"]))
        hot = np.flatnonzero(findings["documents"] > self.hot_documents)
        hashes = findings["hash"][hot].astype(np.int64)
        doc_counts = findings["documents"][hot]
        return pa.table(
            {
                "doc": findings["doc"][doc_starts],
                "triggers": [
                    group.tobytes()
                    for group in np.split(findings["hash"], doc_starts[1:])
                ],
                "hot": _build_struct_lists(
                    np.searchsorted(hot, doc_starts), hash=hashes, documents=doc_counts
                ),
            }
        )


class _RepeatedSuffixes(ShardedComparison):
    """Find each document's byte ranges covered by suffixes that match one in an earlier document.

    A record holds the piece around the trigger at offset `at`. A finding means that the suffixes
    starting `near` to `far` bytes before that trigger begin with a match. If `like` differs from
    `at`, the finding instead reuses the matches found at offset `like`.
    """

    place = (("doc", "i8"), ("variant", "i8"), ("at", "i4"))
    finding = np.dtype([*place, ("like", "i4"), ("near", "u1"), ("far", "u1")])
    schema = f"doc LONG, variant LONG, removed_spans {_SPANS_TYPE}"

    def __init__(self, parser: PrefixFreeParser, hot: Broadcast) -> None:
        self.parser, self.hot = parser, hot
        self.record = np.dtype([*self.place, ("piece", parser.piece)])

    def produce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for parsed in _parse_chunks(self.parser, batch):
                packed_hashes = b"".join(
                    batch["triggers"].take(np.unique(parsed.rows)).to_pylist()
                )
                is_shared = _low_bits_in(
                    parsed.hashes, np.frombuffer(packed_hashes, np.uint32)
                )
                yield from self._occurrences(
                    batch, parsed, parsed.phrases.where(is_shared)
                )

    def combine(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_ids, _, min_doc_ids = _min_doc_per_piece(records)
        is_duplicate = records["doc"] > min_doc_ids[piece_ids]
        duplicates = records.compress(is_duplicate)
        originals = records.compress(~is_duplicate)
        findings = self._matches(
            duplicates, duplicates["piece"]["near"], duplicates["piece"]["far"]
        )
        return originals.take(factorize_rows(originals)[1]), findings

    def route(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_columns(
            records["piece"]["bytes"], self.parser.lead, self.parser.window
        )
        is_hot = _low_bits_in(hashes, self.hot.value)
        if not is_hot.any():
            return records, hashes
        parent_indices, pieces = self.parser.single_suffixes(records["piece"][is_hot])
        suffix_records = records[is_hot].take(parent_indices)
        suffix_records["piece"] = pieces
        suffix_hashes = _hash_columns(
            pieces["bytes"], 0, self.parser.lead + self.parser.depth
        )
        return np.concatenate([records[~is_hot], suffix_records]), np.concatenate(
            [hashes[~is_hot], suffix_hashes]
        )

    def finish(self, records: np.ndarray) -> np.ndarray:
        piece_ids, unique_indices, min_doc_ids = _min_doc_per_piece(records)
        parent_ids, offsets, is_run_start = self.parser.corpus_order(
            records["piece"].take(unique_indices)
        )
        doc_ids = min_doc_ids[parent_ids]
        matched = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        )
        # All suffixes of a piece overlap, so its first and last matches cover those in between.
        near, far = _group_min_max(
            parent_ids[matched], offsets[matched], offsets[matched], len(unique_indices)
        )
        has_match = far[piece_ids] >= 0
        matched_ids = piece_ids[has_match]
        return self._matches(
            records.compress(has_match), near[matched_ids], far[matched_ids]
        )

    def summarise(self, findings: np.ndarray) -> pa.Table:
        row_ids, unique_indices = factorize_rows(
            np.column_stack([findings["doc"], findings["variant"]])
        )
        base_offsets = row_ids.astype(np.int64) << 32
        source_ids, unique_sources = factorize_rows(base_offsets + findings["like"])
        is_direct = findings["like"] == findings["at"]
        near, far = _group_min_max(
            source_ids[is_direct],
            findings["near"][is_direct],
            findings["far"][is_direct],
            len(unique_sources),
        )
        has_match = far[source_ids] >= 0
        offsets = (base_offsets + findings["at"])[has_match]
        source_ids = source_ids[has_match]
        starts, ends = _merged(
            offsets - far[source_ids], offsets - near[source_ids] + self.parser.depth
        )
        doc_starts = np.flatnonzero(run_start_mask(starts >> 32))
        doc_records = findings.take(unique_indices[starts[doc_starts] >> 32])
        spans = _build_struct_lists(
            doc_starts, start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        key = {name: doc_records[name].copy() for name in ("doc", "variant")}
        return pa.table({**key, "removed_spans": spans})

    def owners(self, findings: np.ndarray) -> np.ndarray:
        return findings["doc"] ^ findings["variant"]

    def _occurrences(
        self, batch: pa.RecordBatch, parsed: _ParsedChunks, phrases: Phrases
    ) -> Iterator[np.ndarray]:
        """Yield a record for each piece's last occurrence in a chunk, and findings for the rest.

        The first occurrence cannot be used, because its trigger may also end the previous chunk.
        """
        pieces = self.parser.pieces(parsed.data, phrases)
        rows = parsed.rows[phrases.text]
        offsets = phrases.trigger + parsed.shifts[phrases.text]
        key = {name: batch[name].to_numpy()[rows] for name in ("doc", "variant")}
        group_ids, unique_indices = factorize_rows(
            phrases.text * len(pieces) + factorize_rows(pieces)[0]
        )
        source_offsets = offsets[unique_indices][group_ids]
        yield _build_records(self.record, **key, at=offsets, piece=pieces).take(
            unique_indices
        )
        yield _build_records(
            self.finding, **key, at=offsets, like=source_offsets
        ).compress(source_offsets != offsets)

    def _matches(
        self, records: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        location = {name: records[name] for name, _ in self.place}
        return _build_records(
            self.finding, **location, like=records["at"], near=near, far=far
        )


def _hot_triggers(shared: DataFrame) -> np.ndarray:
    hot_df = shared.select(F.inline("hot"))
    top_df = hot_df.orderBy(F.desc("documents")).limit(MAX_HOT_TRIGGERS).select("hash")
    return top_df.toArrow()["hash"].to_numpy().astype(np.uint32)


def _total_bytes(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(F.octet_length(column))).first()[0] or 0


def _remove_spans(
    texts: list[bytes], spans: list[list[dict] | None]
) -> tuple[list, list]:
    kept_bytes, kept_text = [], []
    for text, removed in zip(texts, spans, strict=True):
        bounds = [
            0,
            *(offset for span in removed or () for offset in span.values()),
            len(text),
        ]
        segments = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes.append(removed and b"".join(segments))
        kept_text.append(
            removed and "".join(segment.decode(errors="ignore") for segment in segments)
        )
    return kept_bytes, kept_text


def _min_doc_per_piece(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `factorize_rows` of the pieces, plus the minimum document id per distinct piece."""
    piece_ids, unique_indices = factorize_rows(records["piece"])
    doc_ids = records["doc"].copy()
    min_doc_ids = doc_ids[unique_indices]
    np.minimum.at(min_doc_ids, piece_ids, doc_ids)
    return piece_ids, unique_indices, min_doc_ids


def _group_min_max(
    group_ids: np.ndarray, low: np.ndarray, high: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum `low` and maximum `high` per group. An empty group's maximum is -1."""
    group_min = np.full(n_groups, np.iinfo(np.int64).max)
    group_max = np.full(n_groups, -1)
    np.minimum.at(group_min, group_ids, low.astype(np.int64))
    np.maximum.at(group_max, group_ids, high.astype(np.int64))
    return group_min, group_max


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]


def _low_bits_in(hashes: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    mask = pc.is_in(hashes.astype(np.uint32), pa.array(low_bits))
    return mask.to_numpy(zero_copy_only=False)


def _hash_columns(matrix: np.ndarray, start: int, length: int) -> np.ndarray:
    return hash_substrings(
        matrix.tobytes(), np.arange(len(matrix)) * matrix.shape[1] + start, length
    )


def _build_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(fields["doc"]), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array of struct lists, with one list starting at each of `offsets`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.append(offsets, len(structs)).astype(np.int32), structs
    )
