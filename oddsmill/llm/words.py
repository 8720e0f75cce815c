"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\x0b\x0c\r"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
"""Matches a word character when splitting on whitespace only."""

NON_PUNCTUATION_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
"""Matches a word character in lowercased text when splitting on non-alphanumeric ASCII."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with strong avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + word_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group delimited by ``offsets``; empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_non_empty = offsets[:-1] < offsets[1:]
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_byte_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(lengths)[:-1] // target_bytes)) + 1
    )
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(texts)])


class TokenizedBatch(NamedTuple):
    """A batch of texts, joined by spaces in ``data``, with the byte range of every word.

    Text ``i`` starts at byte ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = end - start
            chunk = uint64_view[start] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            return mix64(chunk + mix64(remaining.astype(np.uint64)))

        hashes = hash_chunk(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words] + 8
        ends = self.ends[long_words]
        chunk_counts = (ends - starts + 7) // 8
        chunk_starts = np.repeat(starts, chunk_counts) + 8 * get_positions_in_groups(
            chunk_counts
        )
        hashes[long_words] += sum_by_group(
            hash_chunk(chunk_starts, np.repeat(ends, chunk_counts)),
            sizes_to_offsets(chunk_counts),
        )
        return hashes

    def continuation_bytes(self) -> np.ndarray:
        """Return the offsets of the UTF-8 continuation bytes in ``data``."""
        return np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted, batch-level word ranges to a list of code point ranges per text."""
        text_ids = np.searchsorted(self.bounds, starts, "right") - 1
        byte_offsets = np.stack(
            [self.origins[text_ids], self.starts[starts], self.ends[ends - 1]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            self.continuation_bytes(), byte_offsets
        )
        ranges = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
        return to_list_array(ranges, np.searchsorted(starts, self.bounds))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: pa.Array, char_class: str = NON_WHITESPACE_PATTERN, lower: bool = False
) -> TokenizedBatch:
    """Tokenise texts into runs of ``char_class``, which must match all non-ASCII characters.

    ``lower`` lowercases only A-Z.
    """
    encoded_texts = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b" " * 8])
    data = data.lower() if lower else data
    byte_lookup = np.zeros(256, bool)
    byte_lookup[list(b"".join(re.findall(char_class.encode(), bytes(range(256)))))] = (
        True
    )
    is_word_byte = np.frombuffer(data.translate(byte_lookup.tobytes()), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = (
        sizes_to_offsets(
            np.array([len(encoded) + 1 for encoded in encoded_texts], np.int64)
        )
        + 1
    )
    return TokenizedBatch(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges, which must be sorted by start. Adjacent ranges are not merged."""
    running_max_end = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_group_start], running_max_end[np.roll(is_group_start, -1)]
