"""Vectorised text utilities for executors: UTF-8 buffers, word splitting and batching by size."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix,
    concat_ranges,
    row_sums,
    slices_by_size,
)

BATCH_BYTES = 1 << 20

# Lookup tables from byte to character class. A word is a run of one class; class 0 is a separator.
WHITE_SPACE = b" \t\n\v\f\r"
NON_WHITE_SPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTER_CLASSES = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
LETTER_DIGIT_SYMBOL_CLASSES = bytes(
    LETTER_CLASSES[byte]
    or (2 if chr(byte).isdigit() else 3 * NON_WHITE_SPACE_CLASSES[byte])
    for byte in range(256)
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """Start and end byte offsets of each word, with `bounds` grouping the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as one contiguous byte buffer with row offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, dtype: pa.DataType | None = None) -> pa.Array:
        """Convert to an Arrow binary array, or to another `dtype` with the same memory layout."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            dtype or pa.binary(), len(self.bounds) - 1, buffers
        )

    def classes(self, class_table: bytes) -> np.ndarray:
        """Look up the character class of each byte."""
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Decode the Unicode code points starting at the given byte offsets."""
        points = self.data[byte_offsets].astype(np.int64)
        multibyte = np.flatnonzero(points >= 0xC0)
        starts = byte_offsets[multibyte]
        n_trailing = np.searchsorted([0xC0, 0xE0, 0xF0], points[multibyte], "right")
        bits = points[multibyte] & 0x3F >> n_trailing
        for i in (1, 2, 3):
            bits = bits << 6 | self.data.take(starts + i, mode="clip") & 0x3F
        points[multibyte] = np.minimum(bits >> 6 * (3 - n_trailing), sys.maxunicode)
        return points

    def with_ascii_symbols(self) -> "Texts":
        """Replace non-ASCII characters, except letters and marks, with one space per byte."""
        starts = np.flatnonzero(self.data >= 0xC0)
        points = self.code_points(starts)
        unique_points = np.flatnonzero(np.bincount(points))
        symbols = [
            cp for cp in unique_points if unicodedata.category(chr(cp))[0] not in "LM"
        ]
        starts = starts[np.isin(points, symbols)]
        data = self.data.copy()
        data[
            concat_ranges(
                starts, 1 + np.searchsorted([0xC0, 0xE0, 0xF0], data[starts], "right")
            )
        ] = 0x20
        return Texts(data, self.bounds)

    def eights(self) -> np.ndarray:
        """Return the 8-byte sliding window at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self, class_table: bytes = NON_WHITE_SPACE_CLASSES) -> WordOffsets:
        """Split every text into words."""
        classes = self.classes(class_table)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[run_offsets[:-1]] != 0)
        starts = run_offsets[word_runs]
        return WordOffsets(
            starts, run_offsets[word_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, words: WordOffsets) -> np.ndarray:
        """Compute a 64-bit hash of each full word."""
        return hash_byte_spans(self.eights(), words.starts, words.ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove byte spans, which must be sorted, disjoint and each within a single text."""
        offsets = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(offsets) - 1) % 2 == 0, np.diff(offsets))
        removed_bytes = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_bytes)


def hash_byte_spans(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, using `windows` from `Texts.eights`."""
    sizes = ends - starts
    prefixes = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix(prefixes + sizes.view(np.uint64) * GOLDEN_RATIO_64)
    long_spans = np.flatnonzero(sizes > 8)
    n_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_blocks)
    offset = 8 * concat_ranges(1, n_blocks)
    blocks = (
        windows[starts[span_idx] + offset]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offset, 8)]
    )
    hashes[long_spans] += row_sums(
        mix(mix(blocks) + offset.view(np.uint64)), sizes_to_offsets(n_blocks)
    )
    return hashes


def iter_text_slices(
    column: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each, without splitting any text."""
    return slices_by_size(
        np.asarray(pc.binary_length(column).fill_null(0)) + 1, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound memory usage."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


class ChunkCache:
    """Transforms texts chunk by chunk, caching the result for each distinct chunk.

    `transform` maps a binary array of chunks to a binary array of results. Once the cache exceeds
    `max_bytes`, all chunks except those from the latest call are evicted.
    """

    def __init__(
        self, transform: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self.rewrite, self.capacity = transform, max_bytes
        self.chunks = self.results = pa.array([], pa.binary())

    def __call__(self, texts: Texts, offsets: np.ndarray) -> Texts:
        """Split the texts into chunks at the given byte offsets and transform each chunk."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[offsets] = is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        transformed = Texts.of(self._look_up(encoded.dictionary).take(encoded.indices))
        # As the cache grows it frees ever larger buffers, which Arrow's memory pool would retain.
        pa.default_memory_pool().release_unused()
        return Texts(
            transformed.data, transformed.bounds[np.searchsorted(offsets, texts.bounds)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        matches = np.asarray(pc.index_in(self.chunks, chunks).fill_null(-1))
        hits = np.flatnonzero(matches >= 0)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[matches[hits]] = hits
        misses = chunks.filter(cache_idx < 0)
        if len(misses):
            cache_idx[cache_idx < 0] = len(self.chunks) + np.arange(len(misses))
            self.results = pa.concat_arrays([self.results, self.rewrite(misses)])
            self.chunks = pa.concat_arrays([self.chunks, misses])
        results = self.results.take(cache_idx)
        if self.chunks.nbytes + self.results.nbytes > self.capacity:
            self.chunks, self.results = chunks, results
        return results
