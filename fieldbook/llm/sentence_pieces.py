"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The uncached words in a batch are concatenated and indexed with a suffix array. Binary search finds
the occurrences of each vocabulary piece, which form the edges of a lattice. The edges are sorted
by position and relaxed from left to right, for all words at once.

A unigram model keeps the edge with the highest cumulative score. For a merge-based (BPE) model, the
result is the unique path on which no two adjacent pieces would merge, so an edge is kept if it can
follow the piece that ends at its start. Both produce the same ids as the SentencePiece library.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    run_start_mask,
    slices_by_size,
    to_lists,
)
from fieldbook.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model
from fieldbook.llm.texts import ChunkCache, Texts, iter_text_slices
from fieldbook.llm.tokenization import pack_ids

ENCODE_BATCH_BYTES = 3 << 20
INDEX_BATCH_BYTES = 1 << 17
INITIAL_LANE_SIZE = 128
DECODE_BATCH_IDS = 1 << 20


class SentencePieceTokenizer:
    """A tokenizer that loads its model once and broadcasts it. Encoding and decoding are column
    expressions with no shuffle, so rows keep their other columns and are independent.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self.shared = spark.sparkContext.broadcast(
            {"model": tuple(load_piece_model(model_path))}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text produces an empty array."""

        @F.arrow_udf("array<int>")
        def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in self._encoded(batches))

        return piece_ids(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to the original text, except that literal space marks become spaces.

        Null arrays, null ids and control ids produce no text. Out-of-range ids decode as the
        unknown piece, and invalid UTF-8 bytes become replacement characters.
        """

        @F.arrow_udf("binary")
        def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self._decoder()
            for batch in batches:
                sizes = np.asarray(batch.value_lengths().fill_null(0))
                yield from (
                    decode(batch[rows])
                    for rows in slices_by_size(sizes, DECODE_BATCH_IDS)
                )

        return F.make_valid_utf8(piece_text(ids).cast("string"))

    def encode_checked(self, text: Column | str) -> Column:
        """Encode text and check that it decodes back, in one pass, as `ids` and `round_trip`."""

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def checked_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self._decoder()
            for texts, ids in self._encoded(batches):
                round_trips = pc.equal(decode(ids), Texts.of(texts).to_arrow())
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trip"]
                )

        return checked_ids(text)

    def _encoded(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield small (texts, ids) batches. Each worker caches encoded words with the model."""
        state = self.shared.value
        if "words" not in state:
            state["words"] = ChunkCache(
                partial(encode_words, PieceModel(*state["model"]))
            )
        for batch in batches:
            for rows in iter_text_slices(batch, ENCODE_BATCH_BYTES):
                yield batch[rows], _encode(state["words"], batch[rows])

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        model = PieceModel(*self.shared.value["model"])
        return partial(_decode, model, pa.array(model.surfaces, pa.binary()))


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `depth` symbols, using prefix doubling."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits = int(ranks.max()).bit_length()
        while 2 * bits < 63 and prefix_length < depth:
            ranks = (
                ranks << bits
                | np.append(ranks, np.zeros(prefix_length, np.int64))[prefix_length:]
            )
            bits, prefix_length = 2 * bits, 2 * prefix_length
        order = np.argsort(ranks)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(ranks[order]))


def find_occurrence_ranges(
    symbols: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each pattern's range in the suffix array, using one binary search per symbol.

    Symbols are positive, with 0 between words and at the end; patterns are padded with 0.
    """
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(suffixes))
    radix = int(max(symbols.max(), patterns.max(initial=0))) + 1
    groups = np.zeros_like(suffixes)
    for offset, pattern_symbols in enumerate(patterns.T):
        active = np.flatnonzero((pattern_symbols > 0) & (low < high))
        if not len(active):
            break
        # Suffixes with a common prefix use their first index as group id, keeping the keys sorted.
        keys = groups * radix + symbols.take(suffixes + offset, mode="clip")
        targets = low[active] * radix + pattern_symbols[active]
        low[active], high[active] = keys.searchsorted(targets), keys.searchsorted(
            targets, "right"
        )
        groups = np.maximum.accumulate(np.arange(len(keys)) * run_start_mask(keys))
    return low, high


def encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    """Encode each word, including its leading spaces, as packed token ids."""
    return pa.concat_arrays(
        [_segment(model, words[x]) for x in iter_text_slices(words, INDEX_BATCH_BYTES)]
    )


def _encode(cache: ChunkCache, column: pa.Array) -> pa.Array:
    column = pc.replace_substring(column, SPACE_MARK, " ")
    prefixed = pc.binary_replace_slice(column, 0, 0, " ")
    texts = Texts.of(pc.if_else(pc.equal(column, ""), column, prefixed))
    is_space = texts.data == ord(" ")
    packed = cache(texts, np.flatnonzero(is_space[1:] > is_space[:-1]) + 1)
    return to_lists(packed.data.view("<i4"), packed.bounds // 4)


def _build_lattice_edges(
    model: PieceModel, chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's piece, start and end, plus unknown edges for out-of-vocabulary chars."""
    alphabet = np.flatnonzero(np.bincount(chars + 1)) - 1
    symbols = alphabet.searchsorted(chars)
    patterns = alphabet.searchsorted(model.spellings)
    is_candidate = (alphabet.take(patterns, mode="clip") == model.spellings).all(axis=1)
    suffixes = build_suffix_array(symbols, patterns.shape[1])
    patterns = patterns[is_candidate]
    low, high = find_occurrence_ranges(symbols, suffixes, patterns)
    starts = suffixes[concat_ranges(low, high - low)]
    pieces = np.repeat(model.matchable[is_candidate], high - low)
    sizes = np.repeat((patterns > 0).sum(axis=1), high - low)
    unmatched = chars >= 0
    unmatched[starts[sizes == 1]] = False
    unmatched = np.flatnonzero(unmatched)
    pieces = np.append(pieces, np.full(len(unmatched), model.unknown))
    return (
        pieces,
        np.append(starts, unmatched),
        np.append(starts + sizes, unmatched + 1),
    )


def _viterbi_forward(
    model: PieceModel,
    size: int,
    pieces: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's last piece on its best path, backpointer and cut-point flag.

    No edge spans a cut point, so the segments between them are relaxed in parallel. For merge-based
    models, long segments are also split into parallel lanes, each starting from the preceding
    lane's result in the previous pass. Once a pass changes nothing, every position is consistent
    with all earlier ones. The lane size doubles on each pass, so text where one character
    determines all later pieces costs no more than a sequential scan.
    """
    edge_deltas = np.bincount(starts + 1, minlength=size) - np.bincount(
        ends, minlength=size
    )
    is_cut = np.cumsum(edge_deltas) == 0
    depths = ends - np.maximum.accumulate(np.arange(size) * is_cut)[starts] - 1
    last_piece = np.full(size, model.unknown)
    backpointers = np.full(size, -1)
    best_score = np.zeros(size, np.float32)
    lane_size = INITIAL_LANE_SIZE if model.merge_based else size
    while True:
        steps = (depths % lane_size).astype(np.min_scalar_type(lane_size))
        snapshot = last_piece.copy()
        order = np.argsort(steps, kind="stable")
        for low, high in pairwise(sizes_to_offsets(np.bincount(steps))):
            piece, start, end = (
                column[order[low:high]] for column in (pieces, starts, ends)
            )
            if model.merge_based:
                prev_piece = np.where(is_cut[start], model.unknown, last_piece[start])
                pairs, inverse = np.unique(
                    prev_piece * len(model.scores) + piece, return_inverse=True
                )
                selected = model.may_follow(*np.divmod(pairs, len(model.scores)))[
                    inverse
                ]
            else:
                path_score = best_score[start] * ~is_cut[start] + model.scores[piece]
                ranked = np.lexsort([start, -path_score, end])
                selected = ranked[run_start_mask(end[ranked])]
                best_score[end[selected]] = path_score[selected]
            last_piece[end[selected]], backpointers[end[selected]] = (
                piece[selected],
                start[selected],
            )
        if depths.max(initial=0) < lane_size or np.array_equal(last_piece, snapshot):
            return last_piece, backpointers, is_cut
        lane_size *= 2


def _segment(model: PieceModel, words: pa.Array) -> pa.Array:
    strings = [word.decode(errors="replace") for word in np.asarray(words)]
    joined = "\n".join([*strings, ""])
    lengths = np.fromiter(map(len, strings), np.int64)
    chars = np.frombuffer(joined.encode("utf-32-le"), "<i4").copy()
    word_offsets = sizes_to_offsets(lengths + 1)
    chars[word_offsets[1:] - 1] = -1
    last_piece, backpointers, is_cut = _viterbi_forward(
        model, len(chars), *_build_lattice_edges(model, chars)
    )
    on_path = np.zeros(len(chars), bool)
    positions = np.flatnonzero(is_cut & (backpointers >= 0))
    while len(positions):
        on_path[positions], positions = True, backpointers[positions]
        positions = positions[~is_cut[positions]]
    ends = np.flatnonzero(on_path)
    byte_offsets = sizes_to_offsets(
        1 + np.searchsorted([0x80, 0x800, 0x10000], chars, side="right")
    )
    is_unknown = last_piece[ends] == model.unknown
    id_counts = np.where(is_unknown, byte_offsets[ends] - byte_offsets[ends - 1], 1)
    ids = np.repeat(last_piece[ends], id_counts)
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    fallback_indices = concat_ranges(
        byte_offsets[ends[is_unknown] - 1], id_counts[is_unknown]
    )
    ids[ids == model.unknown] = model.byte_ids[utf8_bytes[fallback_indices]]
    return pack_ids(ids, sizes_to_offsets(id_counts)[ends.searchsorted(word_offsets)])


def _decode(model: PieceModel, surfaces: pa.Array, column: pa.Array) -> pa.Array:
    ids = column.flatten()
    offsets = from_lists(column)[1]
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces)))
    pieces = Texts.of(
        surfaces.take(pc.if_else(in_vocab, ids, pa.scalar(model.unknown, ids.type)))
    )
    texts = Texts(pieces.data, pieces.bounds[offsets]).to_arrow()
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
