"""Column-wise suffix array construction for many short strings, following Bauer, Cox and Rosone.

Each round inserts one more symbol of every string, right to left, into the collection's
Burrows-Wheeler transform (BWT) and updates the longest common prefix (LCP) of adjacent suffixes.
A round scans the previous round's file once and writes the next, so only one block of the file is
in memory at a time. A symbol may span several bytes, which divides the number of rounds by that
factor; LCP lengths are still measured in bytes.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fieldbook.formats.storage import Storage

BLOCK_ROWS = 1 << 16
MAX_SYMBOLS = 1 << 23
NO_PREFIX_LIMIT = np.uint16(2**16 - 1)


class ScratchDirectory(NamedTuple):
    """A fully qualified directory in which tasks may create their own subdirectories."""

    storage: Storage
    folder: str


class SuffixArray(NamedTuple):
    """Suffixes in sorted order, with empty suffixes first.

    Each entry holds its string index and column, the bytes of the preceding symbol (zeros at the
    start of a string), and the length in bytes of its LCP with the previous suffix.
    """

    strings: np.ndarray
    columns: np.ndarray
    preceding: np.ndarray
    common: np.ndarray


class RoundFiles:
    """Double-buffered files for the latest round's rows, in a new subdirectory of `scratch`."""

    def __init__(self, scratch: ScratchDirectory) -> None:
        self.system = scratch.storage.system
        root = scratch.storage.locate(scratch.folder)
        self.folder = f"{root}/bwt-{uuid.uuid4().hex}"
        self.turn = 0

    def __enter__(self) -> "RoundFiles":
        self.system.create_dir(self.folder)
        return self

    def __exit__(self, *_: object) -> None:
        self.system.delete_dir(self.folder)

    def read(self) -> Iterator[np.ndarray]:
        """Yield the latest round's rows in blocks."""
        with self.system.open_input_file(f"{self.folder}/{self.turn}") as source:
            while block := source.read_buffer(8 * BLOCK_ROWS):
                yield np.frombuffer(block, np.int64)

    def write(self, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Write and yield each block. `read` switches to the new file once all are consumed."""
        with self.system.open_output_stream(f"{self.folder}/{1 - self.turn}") as sink:
            for block in blocks:
                sink.write(block)
                yield block
        self.turn = 1 - self.turn


def common_prefix_lengths(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of the corresponding rows of two matrices."""
    return np.pad(matrix != other, ((0, 0), (0, 1)), constant_values=True).argmax(
        axis=1
    )


def build_suffix_array(
    data: np.ndarray, sizes: np.ndarray, symbol_bytes: int, scratch: ScratchDirectory
) -> SuffixArray:
    """Sort the symbol-aligned suffixes of zero-padded rows with unpadded byte lengths `sizes`."""
    count = len(data)
    width = data.shape[1] // symbol_bytes
    if count * (width + 1) > MAX_SYMBOLS or data.shape[1] >= NO_PREFIX_LIMIT:
        raise ValueError("The collection is too large for the rows of its files")
    # Append each symbol's unpadded byte count to distinguish padding from zero bytes in the data.
    byte_counts = np.clip(
        sizes[:, None] - symbol_bytes * np.arange(width), 0, symbol_bytes
    )
    has_data = byte_counts > 0
    lengths = -(-sizes // symbol_bytes)
    encoded = np.dstack(
        [data.reshape(count, width, symbol_bytes), byte_counts.astype(np.uint8)]
    )[has_data]
    alphabet, codes = np.unique(
        encoded.view(f"S{symbol_bytes + 1}").ravel(), return_inverse=True
    )
    alphabet = np.insert(
        alphabet.view(np.uint8).reshape(-1, symbol_bytes + 1), 0, 0, axis=0
    )
    preceding = np.zeros((count, width + 1), np.int64)
    preceding[:, 1:][has_data] = codes + 1
    preceding = preceding.ravel()

    # Track each unfinished string's latest suffix, and the sorted first symbols of all suffixes.
    suffixes = np.arange(count) * (width + 1) + lengths
    positions = np.arange(count)
    first_symbols = np.zeros(count, np.int32)
    with RoundFiles(scratch) as files:
        blocks = files.write(iter([_pack_rows(preceding[suffixes], suffixes, 0)]))
        while (active := preceding[suffixes] > 0).any():
            order = np.flatnonzero(active)[
                np.argsort(preceding[suffixes[active]], kind="stable")
            ]
            symbols, suffixes = (
                preceding[suffixes[order]].astype(np.int32),
                suffixes[order] - 1,
            )
            ranks, prev_lcp, next_lcp = _scan(
                blocks, symbols, positions[order], len(alphabet)
            )
            positions = (
                first_symbols.searchsorted(symbols)
                + symbols.searchsorted(symbols)
                + ranks
            )
            first_symbols = _insert_at_positions(first_symbols, positions, symbols)
            for lcp, step in ((prev_lcp, -1), (next_lcp, 1)):
                current, other = (
                    alphabet[symbols],
                    alphabet[first_symbols.take(positions + step, mode="clip")],
                )
                lcp += np.minimum(
                    common_prefix_lengths(current, other),
                    np.minimum(current[:, -1], other[:, -1]),
                )
            rows = _pack_rows(preceding[suffixes], suffixes, prev_lcp)
            blocks = files.write(_insert(files.read(), positions, rows, next_lcp))
        rows = np.concatenate(list(blocks))
    strings, columns = np.divmod(rows >> 16 & (MAX_SYMBOLS - 1), width + 1)
    return SuffixArray(strings, columns, alphabet[rows >> 40, :-1], rows & 0xFFFF)


def _pack_rows(
    symbols: np.ndarray, suffixes: np.ndarray, common: np.ndarray | int
) -> np.ndarray:
    """Bit-pack rows: 24 bits each for the preceding symbol and the suffix, and 16 for the LCP."""
    return symbols << 40 | suffixes << 16 | common


def _insert_at_positions(
    old: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Insert `new` values into `old` at `positions`, which are ascending indices in the result."""
    is_old = np.ones(len(old) + len(new), bool)
    is_old[positions] = False
    values = np.empty(len(is_old), old.dtype)
    values[is_old], values[positions] = old, new
    return values


def _insert(
    blocks: Iterator[np.ndarray],
    positions: np.ndarray,
    rows: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[np.ndarray]:
    """Merge new rows into a stream of blocks, updating the LCP of the row after each insertion."""
    old_positions = positions - np.arange(len(positions))
    offset = 0
    start = 0
    for block in blocks:
        end = old_positions.searchsorted(offset + len(block))
        block_positions = positions[start:end] - offset - start
        merged = _insert_at_positions(block, block_positions, rows[start:end])
        merged[block_positions + 1] = (
            merged[block_positions + 1] & ~0xFFFF | next_lcp[start:end]
        )
        yield merged
        offset, start = offset + len(block), end
    yield rows[start:]


def _scan(
    blocks: Iterator[np.ndarray],
    symbols: np.ndarray,
    positions: np.ndarray,
    alphabet_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute in one pass, for each row at `positions`, its rank (the count of earlier rows with
    the same symbol) and its LCP with the previous and next such rows, or 0 if there is none.
    """
    is_queried = np.zeros(alphabet_size, bool)
    is_queried[symbols] = True
    matches = []
    gap_minima = []
    offset = 0
    carry = NO_PREFIX_LIMIT
    for block in blocks:
        block_symbols = block >> 40
        hits = np.flatnonzero(is_queried.take(block_symbols))
        lcp = np.append(block.astype(np.uint16), NO_PREFIX_LIMIT)
        minima = np.minimum.reduceat(lcp, np.append(0, hits + 1))
        minima[0] = min(minima[0], carry)
        matches.append(np.stack([hits + offset, block_symbols[hits]]))
        gap_minima.append(minima[:-1])
        offset, carry = offset + len(block), minima[-1]
    hit_positions, hit_symbols = np.concatenate(matches, axis=1)
    hit_count = len(hit_positions)
    symbols = symbols.astype(np.int64)
    sorted_keys = np.sort(hit_symbols * hit_count + np.arange(hit_count))
    query_hit = hit_positions.searchsorted(positions)
    base = symbols * hit_count
    key_indices = sorted_keys.searchsorted(base + query_hit)
    prev_hit, next_hit = (
        sorted_keys.take(key_indices + step, mode="clip") - base for step in (-1, 1)
    )
    starts = np.concatenate([np.where(prev_hit >= 0, prev_hit, query_hit), query_hit])
    ends = np.concatenate(
        [query_hit, np.where(next_hit < hit_count, next_hit, query_hit)]
    )
    prev_lcp, next_lcp = _range_minima(
        np.concatenate(gap_minima), starts + 1, ends + 1
    ).reshape(2, -1)
    return key_indices - sorted_keys.searchsorted(base), prev_lcp, next_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each half-open range, or 0 for an empty range."""
    levels = np.frexp(ends - starts)[1] - 1
    minima = np.zeros(len(starts), np.int64)
    for level in range(levels.max() + 1):
        queries = np.flatnonzero(levels == level)
        size = 1 << level
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - size]
        )
        values = np.minimum(values[:-size], values[size:])
    return minima
