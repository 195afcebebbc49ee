"""Text deobfuscation with a noisy-channel model.

The channel replaces letters with homoglyphs ("w0rd"), inserts separators ("w o r d") and repeats
letters ("woooord"). Each run of one character is a slot in a lattice whose edges are its candidate
decodings, and Viterbi decoding finds the most likely path under the channel model and a character
language model of the corpus. Costs are negative log-probabilities in hundredths of a nat.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    merge_windows,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from fieldbook.llm.texts import ChunkCache, Texts, split_batches, iter_text_slices

# Model alphabet: 0 for non-letters, a to z, and five buckets for all other letters.
SYMBOLS, ORDER = 32, 4
CONTEXT_COUNT = SYMBOLS ** (ORDER - 1)

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-./_~"
SYMBOL_COST = 300
LOOK_ALIKE_COST = 400
REPEAT_COST = 400
SEPARATOR_COST = 250
MIN_SPACED_LETTERS = 3


class Lattice(NamedTuple):
    """Candidate edges per slot, each with an output character, repeat count and channel cost."""

    bounds: np.ndarray
    chars: np.ndarray
    times: np.ndarray
    costs: np.ndarray


def learn_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model on the `text` column.

    Returns the cost of each symbol given each within-word context, using Witten-Bell interpolation.
    The table has a fixed size of 2 MB.
    """
    ngram_counts = (
        docs.select("text")
        .mapInArrow(_count_ngrams, "gram long, uses long")
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["uses"].to_numpy()
    counts = counts.reshape([SYMBOLS] * ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        observed = counts.sum(axis=tuple(range(ORDER - order)))
        n_distinct = np.maximum((observed > 0).sum(axis=-1, keepdims=True), 1)
        probs = (observed + n_distinct * probs) / (
            observed.sum(axis=-1, keepdims=True) + n_distinct
        )
    return np.rint(-100 * np.log(np.maximum(probs, 1e-6))).astype(np.int16).ravel()


class Deobfuscator:
    """Deobfuscates texts with a character model, decoding each distinct word only once."""

    def __init__(self, model: np.ndarray) -> None:
        self.cache = ChunkCache(partial(_restore_chunks, model))

    def __call__(self, column: pa.Array) -> pa.Array:
        """Return the most likely original of each text. Nulls become empty strings."""
        texts = Texts.of(column)
        return self.cache(texts, _chunk_starts(texts)).to_arrow(pa.string())


def chars_to_symbols(chars: np.ndarray) -> np.ndarray:
    """Map code points to model symbols."""
    is_letter = np.strings.isalpha(chars.astype("<u4").view("<U1"))
    return (
        np.where(chars < 128, chars & 31, 27 + chars % 5).astype(np.int64) * is_letter
    )


def build_lattice(chars: np.ndarray, lengths: np.ndarray) -> Lattice:
    """Build the candidate lattice for character runs. A slot's first edge keeps its run as is."""
    homoglyph_table = np.zeros((129, 2), np.int64)
    for char, letters in HOMOGLYPHS.items():
        homoglyph_table[ord(char), : len(letters)] = [ord(letter) for letter in letters]
    is_letter = chars_to_symbols(chars) > 0
    substitutes = homoglyph_table[np.minimum(chars, 128)]
    literal_costs = np.where(
        is_letter, REPEAT_COST * np.clip(lengths - 3, 0, 2), SYMBOL_COST * (chars > 32)
    )
    edges = [(np.arange(len(chars)), chars, lengths, literal_costs)]
    for candidates, cost in (
        (chars * is_letter, 0),
        *((column, LOOK_ALIKE_COST) for column in substitutes.T),
    ):
        for repeats in (1, 2):
            slots = np.flatnonzero((candidates > 0) & (lengths >= repeats + is_letter))
            costs = cost + REPEAT_COST * (lengths[slots] > repeats)
            edges.append(
                (slots, candidates[slots], np.full(len(slots), repeats), costs)
            )
    is_decodable = np.pad(is_letter | (substitutes[:, 0] > 0), 1)
    is_separator = np.isin(chars, [ord(char) for char in SEPARATORS])
    slots = np.flatnonzero(is_separator & is_decodable[:-2] & is_decodable[2:])
    edges.append(
        (slots, chars[slots], np.zeros_like(slots), np.full(len(slots), SEPARATOR_COST))
    )
    slots, *columns = (np.concatenate(column) for column in zip(*edges, strict=True))
    order = np.argsort(slots, kind="stable")
    return Lattice(
        sizes_to_offsets(np.bincount(slots)), *(column[order] for column in columns)
    )


def viterbi(
    lattice: Lattice, starts: np.ndarray, sizes: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Decode many spans of slots at once and return the best edge for each slot.

    Slots outside the spans get their first edge. A path's state is its most recent symbols, and
    only the lowest-cost path to each state is kept.
    """
    symbols = chars_to_symbols(lattice.chars)
    repeats = np.minimum(lattice.times, np.where(symbols > 0, 3, 1))
    span = np.arange(len(starts))
    state, cost, backpointers = np.zeros_like(span), np.zeros_like(span), span
    history = []
    while len(span):
        slots = starts[span] + len(history)
        edge_counts = lattice.bounds[slots + 1] - lattice.bounds[slots]
        edge = concat_ranges(lattice.bounds[slots], edge_counts)
        source = offsets_to_row_indices(sizes_to_offsets(edge_counts))
        span, state, cost = (
            span[source],
            state[source],
            cost[source] + lattice.costs[edge],
        )
        for repeat_idx in range(3):
            emitting = np.flatnonzero(repeats[edge] > repeat_idx)
            symbol = symbols[edge[emitting]]
            ngram = state[emitting] * SYMBOLS + symbol
            cost[emitting] += model[ngram] * (ngram > 0)
            state[emitting] = ngram % CONTEXT_COUNT * (symbol > 0)
        is_final = sizes[span] == len(history) + 1
        state_keys = span * CONTEXT_COUNT + state * ~is_final
        order = np.lexsort([cost, state_keys])
        best = order[run_start_mask(state_keys[order])]
        history.append(
            np.stack([slots[source], edge, backpointers[source], is_final])[:, best]
        )
        backpointers = np.flatnonzero(~is_final[best])
        span, state, cost = (
            column[best[backpointers]] for column in (span, state, cost)
        )
    best_edges = lattice.bounds[:-1].copy()
    paths = np.zeros(0, np.int64)
    for slots, edge, predecessors, is_final in reversed(history):
        paths = np.concatenate([paths, np.flatnonzero(is_final)])
        best_edges[slots[paths]] = edge[paths]
        paths = predecessors[paths]
    return best_edges


def _restore_chunks(model: np.ndarray, chunks: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_decode(model, chunks[part]) for part in iter_text_slices(chunks, 1 << 17)]
    )


def _decode(model: np.ndarray, chunks: pa.Array) -> pa.Array:
    """Decode the full span around each ambiguous slot, vectorized across spans.

    Spans are independent because context never extends past a definite word boundary or past
    `ORDER - 1` unambiguous slots. Words with no letters are left unchanged.
    """
    code_points, offsets = _code_points(chunks)
    is_run_start = run_start_mask(code_points)
    is_run_start[offsets[:-1]] = is_run_start[offsets[1:] - 1] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(code_points))
    chars = code_points[run_offsets[:-1]]
    lattice = build_lattice(chars, np.diff(run_offsets))
    is_letter = chars_to_symbols(chars) > 0
    is_ambiguous = np.diff(lattice.bounds) > 1
    word_offsets = np.append(0, np.flatnonzero(~is_letter & ~is_ambiguous) + 1)
    word_ids = offsets_to_row_indices(word_offsets)
    ambiguous_slots = np.flatnonzero(
        is_ambiguous & (row_sums(is_letter, word_offsets) > 0)[word_ids]
    )
    starts, ends, word_ids = merge_windows(
        ambiguous_slots, ORDER - 1, word_ids[ambiguous_slots]
    )
    starts = np.maximum(starts - (ORDER - 1), word_offsets[word_ids])
    best_edges = viterbi(
        lattice,
        starts,
        np.minimum(ends + 1, word_offsets[word_ids + 1]) - starts,
        model,
    )

    chars = lattice.chars[best_edges]
    repeats = lattice.times[best_edges]
    slot_offsets = run_offsets.searchsorted(offsets)
    repeats[slot_offsets[1:] - 1] = 0
    data = (
        np.repeat(chars, repeats).astype("<u4").tobytes().decode("utf-32-le").encode()
    )
    utf8_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], chars, side="right")
    return Texts(
        np.frombuffer(data, np.uint8),
        sizes_to_offsets(utf8_widths * repeats)[slot_offsets],
    ).to_arrow()


def _code_points(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and chunk offsets, appending a newline to end each chunk's last word."""
    lines = [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), "<u4")
    return code_points.astype(np.int64), sizes_to_offsets(
        np.fromiter(map(len, lines), np.int64) + 1
    )


def _chunk_starts(texts: Texts) -> np.ndarray:
    """Return word start offsets, merging runs of single characters, which may spell one word."""
    starts, ends, _ = texts.words()
    utf8_widths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), side="right")
    extra_bytes = ends - starts - utf8_widths[texts.data[starts]]
    single_chars = np.flatnonzero(extra_bytes <= 1)
    single_chars = single_chars[
        (extra_bytes[single_chars] == 0)
        | np.isin(texts.data[ends[single_chars] - 1], list(b"!,.:;?"))
    ]
    is_run_start = run_start_mask(
        single_chars - np.arange(len(single_chars)),
        texts.bounds.searchsorted(ends[single_chars]),
    )
    run_ids = np.cumsum(is_run_start)
    return np.delete(
        starts,
        single_chars[
            ~is_run_start & (np.bincount(run_ids)[run_ids] >= MIN_SPACED_LETTERS)
        ],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in split_batches(batches, 4 << 20):
        texts = Texts.of(batch["text"])
        word_offsets = np.append(texts.words().starts, len(texts.data))
        chunks, chunk_counts = (
            Texts(texts.data, word_offsets).to_arrow().value_counts().flatten()
        )
        code_points, offsets = _code_points(chunks)
        ngrams = symbols = chars_to_symbols(code_points)
        for _ in range(ORDER - 1):
            ngrams = np.roll(ngrams * (symbols > 0), 1) * SYMBOLS + symbols
        np.add.at(counts, ngrams, np.repeat(np.asarray(chunk_counts), np.diff(offsets)))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "uses": counts[observed_ngrams]})
