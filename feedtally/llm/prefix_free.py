"""Sort a corpus's suffixes by prefix-free parsing (Boucher et al., 2019), one shard at a time.

A rolling hash marks some windows of the text as triggers, and a phrase runs from one trigger to the
end of the next. Every suffix of the text then starts with the suffix of a phrase, and none of those
is a prefix of another. Two text suffixes are therefore ordered by the suffix array of the phrase
dictionary, with ties broken by the suffix array of the parse, starting at the next phrase.

Two design choices allow this to run in parallel. First, suffixes are sorted only up to the minimum
match length. Second, a window is a trigger if its minimum rolling hash is at either end (a closed
syncmer; Edgar, 2021), so every string of that length contains a complete trigger. Matching suffixes
then end their first phrase with the same trigger, and sharding by trigger co-locates them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from feedtally.llm.arrays import expand_ranges, run_start_mask

# The rolling hash covers this many bytes.
_NGRAM_BYTES = 4

# Odd multipliers close to 2^32 and 2^64 divided by the golden ratio.
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences in a buffer of concatenated texts.

    `trigger` is the start offset of the closing trigger and `text` is the index of the text. The
    suffixes that belong to the phrase start from `near` to `far` bytes before the trigger.
    """

    trigger: np.ndarray
    text: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def where(self, selector: np.ndarray) -> Phrases:
        """Select occurrences by boolean mask or index array."""
        return Phrases(
            self.trigger[selector],
            self.text[selector],
            self.near[selector],
            self.far[selector],
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses text and sorts its suffixes by their first `depth` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if not 16 <= self.depth <= 500:
            raise ValueError("the length of a match must be from 16 to 500 bytes")

    @property
    def window(self) -> int:
        """The trigger length: the largest that guarantees every match contains a trigger."""
        return (self.depth + _NGRAM_BYTES + 1) // 2

    @property
    def lead(self) -> int:
        """The maximum distance in bytes from the start of a suffix to its first trigger."""
        return self.window - _NGRAM_BYTES - 1

    @property
    def piece(self) -> np.dtype:
        """The dtype of a piece: a phrase plus the trailing context needed to sort its suffixes.

        The closing trigger starts at byte `lead`. Bytes not used by any suffix are zeroed.
        """
        return np.dtype(
            [("bytes", "u1", self.lead + self.depth), ("near", "u1"), ("far", "u1")]
        )

    def parse(self, data: bytes, lengths: np.ndarray) -> Phrases:
        """Parse texts of the given lengths into phrases, skipping suffixes shorter than `depth`."""
        triggers = self._triggers(data)
        ends = np.cumsum(lengths)
        text_ids = np.searchsorted(ends, triggers, "right")
        near = np.maximum(triggers + self.depth - ends[text_ids], 0)
        far = np.minimum(
            np.diff(triggers, prepend=-1) - 1, triggers - (ends - lengths)[text_ids]
        )
        return Phrases(triggers, text_ids, near, far).where(near <= far)

    def trigger_hashes(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the trigger at each start offset."""
        return hash_substrings(data, starts, self.window)

    def pieces(self, data: bytes, phrases: Phrases) -> np.ndarray:
        """Extract a `piece` record for each phrase."""
        padded = np.frombuffer(bytes(self.lead) + data + bytes(self.depth), np.uint8)
        contexts = sliding_window_view(padded, self.lead + self.depth)[phrases.trigger]
        return self._trimmed(contexts, phrases.near, phrases.far)

    def single_suffixes(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode into one piece per suffix. Returns the parent indices and the new pieces."""
        piece_ids, lookbacks = _expand_suffixes(pieces)
        return piece_ids, self._trimmed(
            pieces["bytes"][piece_ids], lookbacks, lookbacks
        )

    def corpus_order(
        self, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes of `pieces`.

        Returns each suffix's piece index, how many bytes before the trigger it starts, and whether
        its first `depth` bytes differ from those of the previous suffix.
        """
        piece_ids, lookbacks = _expand_suffixes(pieces)
        dictionary_rank = self._dictionary_ranks(pieces, piece_ids, lookbacks)
        tails = pieces["bytes"][:, self.lead :]
        parse_rank = self._parse_ranks(tails)
        order = np.argsort(
            dictionary_rank * (parse_rank.max(initial=0) + 1) + parse_rank[piece_ids]
        )
        piece_ids = piece_ids[order]
        lookbacks = lookbacks[order]

        is_group_start = run_start_mask(dictionary_rank[order])
        ties = np.flatnonzero(~is_group_start)
        mismatches = tails[piece_ids[ties]] != tails[piece_ids[ties - 1]]
        within_depth = np.arange(self.depth) < (self.depth - lookbacks[ties])[:, None]
        is_group_start[ties] = (mismatches & within_depth).any(axis=1)
        return piece_ids, lookbacks, is_group_start

    def _triggers(self, data: bytes) -> np.ndarray:
        """Return the start offsets of windows whose minimum rolling hash is at either end."""
        hashes = (
            _sliding_window_view(data, "<u4") + np.uint32(1)
        ) * _HASH_MULTIPLIER_32
        last_offset = self.window - _NGRAM_BYTES
        minima = _sliding_minimum(hashes, last_offset + 1)
        return np.flatnonzero(
            (hashes[:-last_offset] == minima) | (hashes[last_offset:] == minima)
        )

    def _dictionary_ranks(
        self, pieces: np.ndarray, piece_ids: np.ndarray, lookbacks: np.ndarray
    ) -> np.ndarray:
        """Return each phrase suffix's rank in the suffix array of the distinct phrases."""
        max_length = self.lead + self.window
        phrases = np.column_stack([pieces["bytes"][:, :max_length], pieces["far"]])
        phrase_ids, unique_indices = factorize_rows(phrases)
        dictionary = np.pad(
            phrases[unique_indices, :max_length], ((0, 0), (0, self.lead))
        )
        counts = pieces["far"][unique_indices].astype(np.int64) + 1
        entry_ids, entry_lookbacks = expand_ranges(np.zeros_like(counts), counts)
        suffixes = sliding_window_view(dictionary, max_length, axis=1)[
            entry_ids, self.lead - entry_lookbacks
        ]
        return _dense_ranks(suffixes)[
            (np.cumsum(counts) - counts)[phrase_ids[piece_ids]] + lookbacks
        ]

    def _parse_ranks(self, tails: np.ndarray) -> np.ndarray:
        """Return the rank of each tail (text starting at a trigger) in the parse's suffix array.

        The parse encodes each tail as a sequence of phrase ranks. Its last phrase ends at `depth`.
        """
        text_ids, starts = np.divmod(self._triggers(tails.tobytes()), self.depth)
        in_bounds = starts + self.window <= self.depth
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds]
        next_starts = np.roll(starts, -1)
        lengths = (
            np.where(next_starts > 0, next_starts + self.window, self.depth) - starts
        )
        windows = sliding_window_view(
            np.pad(tails, ((0, 0), (0, self.depth))), self.depth, axis=1
        )
        parse = _dense_ranks(
            windows[text_ids, starts] * np.tri(self.depth, dtype=bool)[lengths - 1]
        )
        return _rank_suffixes(parse, text_ids)[starts == 0]

    def _trimmed(
        self, contexts: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        width = self.lead + self.depth
        prefix_masks = np.tri(width + 1, width, -1, bool)
        pieces = np.empty(len(contexts), self.piece)
        pieces["bytes"] = contexts * (
            prefix_masks[width - near] & ~prefix_masks[self.lead - far]
        )
        pieces["near"], pieces["far"] = near, far
        return pieces


def hash_substrings(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of `length` bytes at each start offset. Requires `length` >= 8."""
    words = _sliding_window_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows. Returns each row's code and the index of each code's last row."""
    encoded = _to_binary_array(rows).dictionary_encode()
    codes = encoded.indices.to_numpy()
    last_indices = np.zeros(len(encoded.dictionary), np.int64)
    np.maximum.at(last_indices, codes, np.arange(len(codes)))
    return codes, last_indices


def _expand_suffixes(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = pieces["near"].astype(np.int64)
    return expand_ranges(near, pieces["far"] - near + 1)


def _rank_suffixes(symbols: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Rank all suffixes of the texts by prefix doubling. Symbols must be positive."""
    ranks, step = symbols, 1
    while (same_text := text_ids[step:] == text_ids[:-step]).any():
        next_ranks = np.pad(ranks[step:] * same_text, (0, step))
        ranks = (
            1 + np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
        )
        step *= 2
    return ranks


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    return (
        pc.rank(_to_binary_array(rows), tiebreaker="dense").to_numpy().astype(np.int64)
    )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    width = rows.itemsize * int(np.prod(rows.shape[1:]))
    buffer = pa.py_buffer(np.ascontiguousarray(rows).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, buffer])


def _sliding_window_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the `dtype` value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=1)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
