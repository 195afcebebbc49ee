"""Jeż's recompression: a parse that gives identical passages identical interior symbols.

Each level first compresses runs of a repeated symbol, then partitions the alphabet into left and
right sets and merges each adjacent left-right pair. Symbols are identified by content hash, so
they are consistent across tasks without a shared dictionary.

Each symbol also records its context: the range of words that determined it. The same symbol is
produced wherever those words recur. All occurrences of a word window therefore share the symbols
whose contexts fit inside it, and can select the same one as their anchor.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fieldbook.llm.arrays import GOLDEN_RATIO_64, mix, run_start_mask

WORDS_PER_BATCH = 1 << 15
LENGTH_BITS = 8
SHRINKAGE = 4 / 3


class Symbols(NamedTuple):
    """Parsed symbols: hash (`names`), word range [start, end) and context range [low, high)."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))

    @classmethod
    def joined(cls, parts: Sequence["Symbols"]) -> "Symbols":
        """Concatenate several symbol sequences."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


def levels_for_length(length: float) -> int:
    """Return the number of levels needed for symbols to span about `length` words."""
    return math.ceil(math.log(max(length, 2), SHRINKAGE))


def levels_within_window(window_size: int) -> int:
    """Return the number of levels whose symbol contexts are reasonably likely to fit a window."""
    return levels_for_length(window_size / 4)


def build_symbol_levels(word_hashes: np.ndarray, num_levels: int) -> list[Symbols]:
    """Parse word hashes and return the run and pair symbols created at each level."""
    indices = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, indices, indices + 1, indices, indices + 1)
    levels = []
    if not len(word_hashes):
        return [symbols] * num_levels
    for level in range(num_levels):
        first_words = word_hashes.take(symbols.starts)
        last_words = word_hashes.take(symbols.ends - 1)
        boundary_matches = np.stack(
            [first_words[:-1] == first_words[1:], last_words[:-1] == last_words[1:]]
        )
        run_compressed, run_indices = compress_runs(symbols, boundary_matches)
        symbols, pair_indices = compress_pairs(run_compressed, level)
        levels.append(
            Symbols.joined(
                [run_compressed.take(run_indices), symbols.take(pair_indices)]
            )
        )
    return levels


def compute_window_anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor hash of each sliding window. Identical windows get the same hash.

    The anchor is the longest symbol within the window together with the word on either side.
    """
    batches = (
        _compute_anchor_hashes(
            word_hashes[start : start + WORDS_PER_BATCH + window_size - 1], window_size
        )
        for start in range(0, len(word_hashes) - window_size + 1, WORDS_PER_BATCH)
    )
    return np.concatenate([np.zeros(0, np.uint64), *batches])


def compress_runs(
    symbols: Symbols, boundary_matches: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each maximal run into one symbol. Return the result and the new symbols' indices.

    The adjacent word is usually enough to determine where a run ends. The context includes the
    whole neighbouring symbol only if that word could extend the run. `boundary_matches` flags
    these cases: a symbol and its successor have the same first word or the same last word.
    """
    hashes, starts, ends, lows, highs = symbols
    new_lows = np.minimum(lows, starts - 1)
    new_highs = np.maximum(highs, ends + 1)
    forward, backward = (np.flatnonzero(mask) for mask in boundary_matches)
    for i, j in ((forward, forward + 1), (backward + 1, backward)):
        new_lows[i], new_highs[i] = np.minimum(new_lows[i], lows[j]), np.maximum(
            new_highs[i], highs[j]
        )
    is_run_start = run_start_mask(hashes)
    repeats = np.flatnonzero(~is_run_start)
    merged = Symbols(hashes, starts, ends, new_lows, new_highs)
    if not len(repeats):
        return merged, repeats
    merged = merged.take(np.flatnonzero(is_run_start))
    run_ids = repeats - np.arange(1, len(repeats) + 1)
    np.maximum.at(merged.ends, run_ids, ends[repeats])
    np.minimum.at(merged.lows, run_ids, new_lows[repeats])
    np.maximum.at(merged.highs, run_ids, new_highs[repeats])
    new_indices, repeat_counts = np.unique(run_ids, return_counts=True)
    merged.names[new_indices] = mix(
        merged.names[new_indices] + repeat_counts.astype(np.uint64)
    )
    return merged, new_indices


def compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Return the result and the new symbols' indices."""
    hashes, starts, ends, lows, highs = symbols
    is_left = hashes & np.uint64(1 << level % 64) > 0
    neighbours = np.arange(-1, len(hashes) - 1) + 2 * is_left.view(np.int8)
    new_lows = np.minimum(lows, lows.take(neighbours, mode="clip"))
    new_highs = np.maximum(highs, highs.take(neighbours, mode="clip"))
    is_pair_start = np.append(is_left[:-1] > is_left[1:], False)
    retained = np.flatnonzero(~np.roll(is_pair_start, 1))
    pairs = np.flatnonzero(is_pair_start)
    merged = Symbols(hashes, starts, ends, new_lows, new_highs).take(retained)
    new_indices = pairs - np.arange(len(pairs))
    merged.names[new_indices] = mix(hashes[pairs] * GOLDEN_RATIO_64 + hashes[pairs + 1])
    merged.ends[new_indices] = ends[pairs + 1]
    return merged, new_indices


def _compute_anchor_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    num_windows = len(word_hashes) - window_size + 1
    symbols = Symbols.joined(
        build_symbol_levels(word_hashes, levels_within_window(window_size))
    )
    first = np.maximum(symbols.highs - window_size, 0)
    last = np.minimum(symbols.lows, num_windows - 1)
    candidates = np.flatnonzero(first <= last)
    hashes, starts, ends, _, _ = symbols.take(candidates)
    anchor_hashes = mix(
        (word_hashes.take(starts - 1) * GOLDEN_RATIO_64 + hashes) * GOLDEN_RATIO_64
        + word_hashes.take(ends)
    )
    lengths = np.minimum(ends - starts, 2**LENGTH_BITS - 1).astype(np.uint64)
    ranks = lengths << (64 - LENGTH_BITS) | anchor_hashes >> LENGTH_BITS
    return mix(
        _range_maxima(
            ranks, first[candidates], last[candidates], num_windows, window_size
        )
    )


def _range_maxima(
    values: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    num_positions: int,
    max_length: int,
) -> np.ndarray:
    """Return the maximum at each position, where each value covers the range [first, last]."""
    num_levels = max_length.bit_length()
    level = np.frexp(last - first + 1)[1] - 1
    sparse_table = np.zeros((num_levels, num_positions), np.uint64)
    np.maximum.at(sparse_table.ravel(), level * num_positions + first, values)
    np.maximum.at(
        sparse_table.ravel(), level * num_positions + last + 1 - (1 << level), values
    )
    for upper_level in range(num_levels - 1, 0, -1):
        half = 1 << (upper_level - 1)
        lower_row = sparse_table[upper_level - 1]
        np.maximum(lower_row, sparse_table[upper_level], out=lower_row)
        np.maximum(
            lower_row[half:], sparse_table[upper_level][:-half], out=lower_row[half:]
        )
    return sparse_table[0]
