"""Task-local word shingle sets, with their digests, parity sketches and MinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    hash_windows,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    slices_by_size,
)
from fieldbook.llm.texts import Texts

PARITY_BITS = 2048
SHINGLE_BATCH_SIZE = 1 << 16


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Shingle ASCII-lowercased texts. A non-empty text under `width` words is one shingle."""
        texts = Texts.of(pc.ascii_lower(column))
        words = texts.words()
        word_counts = np.diff(words.bounds)
        padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = texts.hashes(words)
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], sizes)]
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            hashes[start:end].sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[is_run_start],
            offsets - np.flatnonzero(~is_run_start).searchsorted(offsets),
        )

    def row(self, index: int) -> np.ndarray:
        """Return the shingle hashes of the text at `index`."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per text. Identical sets have identical checksums."""
        return np.column_stack(
            [row_sums(x, self.bounds) for x in (self.hashes, mix(self.hashes))]
        )

    def parities(self) -> np.ndarray:
        """Return each set's parity sketch: one bit per hash bin, set if the bin's count is odd.

        The Hamming distance between sketches is a lower bound on the symmetric difference size.
        """
        bins = offsets_to_row_indices(self.bounds) * PARITY_BITS + (
            self.hashes.view(np.int64) & (PARITY_BITS - 1)
        )
        bitset = np.zeros((len(self.bounds) - 1) * PARITY_BITS // 64, np.int64)
        np.bitwise_xor.at(bitset, bins >> 6, 1 << (bins & 63))
        return bitset.reshape(-1, PARITY_BITS // 64)

    def minhashes(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, or all zeros for an empty set."""
        factors = (
            mix(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        signatures = np.zeros((num_permutations, len(self.bounds) - 1), np.uint32)
        for batch in slices_by_size(
            np.diff(self.bounds)[nonempty_rows], SHINGLE_BATCH_SIZE
        ):
            rows = nonempty_rows[batch]
            batch_start = self.bounds[rows[0]]
            batch_end = self.bounds[rows[-1] + 1]
            values = (self.hashes[batch_start:batch_end] >> 32).astype(np.uint32)
            starts = self.bounds[rows] - batch_start
            signatures[:, rows] = [
                np.minimum.reduceat(values * factor, starts) for factor in factors
            ]
        return signatures.T
