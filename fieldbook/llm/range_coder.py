"""An adaptive context-mixing range coder for token ids.

Three models predict each id: running frequencies (order 0), and the usual successor of the previous
id (order 1) and of the previous two ids (order 2). Their distributions are mixed linearly, with
weights learned separately for each combination of the two contexts' confidence levels.

The input is split into lanes that are coded in parallel. Each lane has its own 64-bit range coder
and updates one shared model, so numpy can vectorize across thousands of lanes. All arithmetic is
integer, which makes decoding deterministic across machines.
"""

import struct
import zlib

import numpy as np

from fieldbook.llm.arrays import sizes_to_offsets

IDS_PER_LANE = 512
MAX_ALPHABET = 1 << 19
WEIGHT_BITS = 10
ORDER_2_SLOTS = 1 << 18
MAX_CONFIDENCE = 3
MIXER_CONTEXT_COUNT = 2 * (MAX_CONFIDENCE + 1) ** 2
# Halve a mixer context's counts when their total exceeds this, so the weights keep adapting.
MEMORY = 1 << 13
HEADER, HEADER_BYTES = "<QI", 12


class MixingModel:
    """A context-mixing model shared by all lanes, with per-lane contexts and predictions."""

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self.share_bits = min(20, max(12, alphabet_size.bit_length() + 4))
        self.bits = self.share_bits + WEIGHT_BITS
        self.uses = np.ones(alphabet_size, np.int64)
        self.unseen = []
        self.steps = 0
        # Each entry is packed as 4 * predicted symbol + confidence.
        self.tables = np.zeros(alphabet_size, np.int32), np.zeros(
            ORDER_2_SLOTS, np.int32
        )
        self.contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        # Prediction hit counts: neither order, order 1 only, order 2 only, both.
        self.outcomes = np.tile([8, 1, 1, 0], (MIXER_CONTEXT_COUNT, 1))
        self._share_out()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each lane's symbol interval within [0, 2**bits)."""
        start = self.weight * self.starts.take(symbols)
        size = self.weight * self.shares.take(symbols)
        symbols_i32 = symbols.astype(np.int32)
        for prediction, boost in zip(self.guesses, self.boosts, strict=True):
            start += boost * (symbols_i32 > prediction)
            size += boost * (symbols_i32 == prediction)
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target cumulative frequency."""
        (pred1, pred2), (boost1, boost2) = self.guesses, self.boosts
        offset1 = (
            targets - self.weight * self.starts.take(pred1) - boost2 * (pred2 < pred1)
        )
        offset2 = (
            targets - self.weight * self.starts.take(pred2) - boost1 * (pred1 <= pred2)
        )
        for offset, boost in ((offset1, boost1), (offset2, boost2)):
            targets = targets - np.minimum(np.maximum(offset, 0), boost)
        if self.holders is None:
            self.holders = np.repeat(
                np.arange(len(self.shares), dtype=np.int32), self.shares
            )
        return self.holders.take(targets // self.weight, mode="clip").astype(np.int64)

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with each lane's symbol and predict the next one."""
        symbols_i32 = symbols.astype(np.int32)
        outcome_index = self.situation * 4
        for order in (0, 1):
            entry = self.entries[order]
            is_hit = symbols_i32 == self.guesses[order]
            confidence = entry & MAX_CONFIDENCE
            entry = entry + (is_hit & (confidence < MAX_CONFIDENCE)) - ~is_hit
            entry += (~is_hit & (confidence == 0)) * (4 * symbols_i32 - entry)
            self.tables[order][self.contexts[order]] = entry
            outcome_index += is_hit.view(np.int8) << order
        self.outcomes += np.bincount(
            outcome_index, minlength=4 * MIXER_CONTEXT_COUNT
        ).reshape(-1, 4)
        self.outcomes -= (self.outcomes >> 1) * (
            self.outcomes.sum(axis=1, keepdims=True) > MEMORY
        )
        self.contexts = symbols, (self.contexts[0] * 40_503 + symbols) & (
            ORDER_2_SLOTS - 1
        )
        self.unseen.append(symbols)
        self.steps += 1
        if self.steps.bit_count() == 1 and self.steps < IDS_PER_LANE:
            self.uses += 4 * np.bincount(
                np.concatenate(self.unseen), minlength=len(self.uses)
            )
            self.unseen.clear()
            self._share_out()
        self._predict()

    def _share_out(self) -> None:
        free_slots = (1 << self.share_bits) - len(self.uses)
        self.shares = (1 + self.uses * free_slots // self.uses.sum()).astype(np.int32)
        self.starts, self.holders = sizes_to_offsets(self.shares).astype(np.int32), None

    def _predict(self) -> None:
        self.entries = list(map(np.take, self.tables, self.contexts))
        self.guesses = [entry >> 2 for entry in self.entries]
        confidence1, confidence2 = (entry & MAX_CONFIDENCE for entry in self.entries)
        predictions_match = self.guesses[0] == self.guesses[1]
        self.situation = (8 * confidence1 + 2 * confidence2 + predictions_match).astype(
            np.int64
        )
        _, hits1, hits2, hits_both = self.outcomes.T
        weights = (
            np.stack([hits1, hits2 + hits_both]) << WEIGHT_BITS
        ) // self.outcomes.sum(axis=1)
        weights = [row.take(self.situation) for row in weights.astype(np.int32)]
        self.weight = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self.boosts = [weight << self.share_bits for weight in weights]


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned ids with a fresh model. Supports up to `MAX_ALPHABET` distinct values."""
    if not len(ids):
        return struct.pack(HEADER, 0, 0)
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    if len(alphabet) > MAX_ALPHABET:
        raise ValueError(f"A block may hold at most {MAX_ALPHABET} different ids")
    id_to_symbol = np.cumsum(is_present) - 1
    num_lanes, num_steps = _lane_shape(len(ids))
    columns = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)), "edge")
        .reshape(num_lanes, num_steps)
        .T
    )
    model = MixingModel(len(alphabet), num_lanes)

    # Each step writes at most one word. `low` overflows exactly when earlier words need a carry.
    words = np.zeros(num_lanes * (num_steps + 2), "<u4")
    carries = []
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursor, range_size = lane_starts.copy(), np.full(num_lanes, 2**64 - 1, np.uint64)
    low, prev_low = np.zeros(num_lanes, np.uint64), np.zeros(num_lanes, np.uint64)

    def renormalize(lanes: np.ndarray) -> None:
        positions, value = cursor[lanes], low[lanes]
        words[positions], cursor[lanes] = value >> 32, positions + 1
        carries.append(positions[value < prev_low[lanes]] - 1)
        low[lanes] = prev_low[lanes] = value << 32
        range_size[lanes] <<= 32

    for column in columns:
        symbols = id_to_symbol.take(column)
        start, size = model.interval(symbols)
        range_size >>= model.bits
        low += range_size * start
        range_size *= size
        renormalize(np.flatnonzero(range_size < 2**32))
        model.learn(symbols)
    for _ in range(2):
        renormalize(np.arange(num_lanes))
    carry_positions = np.concatenate(carries)
    while len(carry_positions):
        words[carry_positions] += 1
        carry_positions = carry_positions[words[carry_positions] == 0] - 1

    lane_sizes = cursor - lane_starts
    table = zlib.compress(
        np.append(lane_sizes, np.diff(alphabet, prepend=0)).astype("<u4").tobytes()
    )
    payload = words.reshape(num_lanes, -1)[
        np.arange(num_steps + 2) < lane_sizes[:, None]
    ]
    return struct.pack(HEADER, len(ids), len(table)) + table + payload.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original ids."""
    num_ids, table_bytes = struct.unpack_from(HEADER, encoded)
    if not num_ids:
        return np.zeros(0, "<u4")
    num_lanes, num_steps = _lane_shape(num_ids)
    table = np.frombuffer(
        zlib.decompress(encoded[HEADER_BYTES : HEADER_BYTES + table_bytes]), "<u4"
    )
    alphabet = np.cumsum(table[num_lanes:], dtype="<u4")
    words = np.frombuffer(encoded[HEADER_BYTES + table_bytes :], "<u4")
    cursor = sizes_to_offsets(table[:num_lanes])[:-1] + 2
    offset = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    model = MixingModel(len(alphabet), num_lanes)
    ids = np.empty((num_steps, num_lanes), "<u4")
    for row in ids:
        range_size >>= model.bits
        symbols = model.find((offset // range_size).astype(np.int32))
        start, size = model.interval(symbols)
        offset -= range_size * start
        range_size *= size
        lanes = np.flatnonzero(range_size < 2**32)
        positions = cursor[lanes]
        offset[lanes], cursor[lanes] = (
            offset[lanes] << 32 | words[positions],
            positions + 1,
        )
        range_size[lanes] <<= 32
        row[:] = alphabet.take(symbols)
        model.learn(symbols)
    return ids.T.ravel()[:num_ids]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
