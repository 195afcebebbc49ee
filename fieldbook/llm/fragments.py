"""Content-defined chunking that assigns identical byte windows to fragments with equal anchors.

A window's anchor is its minimizer: the leftmost fixed-length substring with the smallest hash.
Consecutive windows with the same anchor form a fragment. A fragment can be split by the offset of
the anchor within each window. The windows of a sub-fragment share more bytes, and those become its
anchor at the next level. At the last level, each window is its own anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fieldbook.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    concat_ranges,
    run_start_mask,
    slices_by_size,
)
from fieldbook.llm.texts import Texts, hash_byte_spans

# start: first window's position; windows: window count; lead: anchor offset in the first window.
FRAGMENT_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("windows", "<i2"),
        ("lead", "<i2"),
        ("level", "u1"),
        ("role", "u1"),
    ]
)
LEVELS = 3
MIN_LENGTH, SYMBOL_BYTES = 8, 32
# Longer anchors are barely more selective, but produce more fragments with more overlap.
MAX_ANCHOR = 40
BYTES_PER_BATCH = 1 << 15
HASH_BATCH_SIZE = 1 << 19


class FragmentationScheme(NamedTuple):
    """Defines how texts are split into fragments for windows of `length` bytes."""

    length: int

    @property
    def anchor(self) -> int:
        """First-level anchor length in bytes."""
        return min(max(MIN_LENGTH, self.length // 3), MAX_ANCHOR)

    @property
    def reach(self) -> int:
        """Number of anchor positions per window, and so the maximum windows per fragment."""
        return self.length - self.anchor + 1

    @property
    def strides(self) -> np.ndarray:
        """Maximum number of windows per fragment at each level."""
        return np.rint(np.geomspace(self.reach, 1, LEVELS)).astype(np.int64)

    @property
    def symbol(self) -> int:
        """Size of one fragment symbol in bytes."""
        return min(SYMBOL_BYTES, self.anchor)

    @property
    def width(self) -> int:
        """Bytes to hold any fragment, padded to whole symbols with its anchor symbol-aligned."""
        return ((self.length + self.reach) // self.symbol + 2) * self.symbol

    def cut(self, texts: Texts) -> np.ndarray:
        """Split texts into fragments, assigning each window to exactly one."""
        runs = np.concatenate(
            [np.zeros((2, 0), np.int64), *self._anchor_runs(texts)], axis=1
        )
        eligible_rows = np.flatnonzero(np.diff(texts.bounds) >= self.length)
        starts = np.sort(np.append(runs[0], texts.bounds[eligible_rows]))
        start_limits = (
            texts.bounds[texts.bounds.searchsorted(starts, "right")] - self.length + 1
        )
        n_windows = (
            np.minimum(np.append(starts[1:], len(texts.data)), start_limits) - starts
        )
        starts = starts[n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        fragments = np.zeros(len(starts), FRAGMENT_DTYPE)
        fragments["start"], fragments["windows"] = starts, n_windows
        fragments["lead"] = runs[1][runs[0].searchsorted(starts, "right") - 1] - starts
        return fragments

    def split(self, fragments: np.ndarray) -> np.ndarray:
        """Split fragments into next-level fragments that cover the same windows."""
        strides = self.strides[fragments["level"] + 1]
        leads = fragments["lead"]
        counts = leads // strides - (leads - fragments["windows"] + 1) // strides + 1
        parts = np.repeat(fragments, counts)
        strides = np.repeat(strides, counts)
        min_lead = (parts["lead"] // strides - concat_ranges(0, counts)) * strides
        skipped = np.maximum(parts["lead"] - min_lead - strides + 1, 0)
        parts["windows"] = (
            np.minimum(parts["windows"], parts["lead"] - min_lead + 1) - skipped
        )
        parts["start"] += skipped
        parts["lead"] -= skipped
        parts["level"] += 1
        return parts

    def anchors(self, texts: Texts, fragments: np.ndarray) -> np.ndarray:
        """Hash each fragment's anchor: the bytes shared by all windows it could contain."""
        strides = self.strides[fragments["level"]]
        anchor_starts = fragments["start"] + fragments["lead"]
        min_lead = fragments["lead"] // strides * strides
        max_lead = np.minimum(min_lead + strides, self.reach) - 1
        return _hash_fragments(
            texts, anchor_starts - min_lead, anchor_starts - max_lead + self.length
        )

    def digests(self, texts: Texts, fragments: np.ndarray) -> np.ndarray:
        """Hash the full contents of each fragment."""
        starts = fragments["start"].astype(np.int64)
        return _hash_fragments(
            texts, starts, starts + fragments["windows"] + self.length - 1
        )

    def _anchor_runs(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield the window positions where the anchor changes, and the new anchor positions."""
        uint64_view, prev_anchor = texts.eights(), -1
        n_windows = len(texts.data) - self.length + 1
        tail_offset = self.anchor - MIN_LENGTH
        offsets = np.arange(BYTES_PER_BATCH + self.reach, dtype=np.uint32)
        for batch_start in range(0, n_windows, BYTES_PER_BATCH):
            size = min(BYTES_PER_BATCH, n_windows - batch_start) + self.reach - 1
            values = (
                uint64_view[batch_start : batch_start + size + tail_offset]
                ^ GOLDEN_RATIO_64
            )
            hashes = (
                values[:size] * MIX_MULTIPLIERS[0] + values[tail_offset:]
            ) * MIX_MULTIPLIERS[1]
            minimizers = hashes.view("<u4")[1::2] & 0xFFFF0000 | offsets[:size]
            span = 1
            while span < self.reach:
                step = min(span, self.reach - span)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            anchor_starts = batch_start + (minimizers[run_starts] & 0xFFFF).astype(
                np.int64
            )
            yield np.stack([batch_start + run_starts, anchor_starts])[
                :, int(anchor_starts[0] == prev_anchor) :
            ]
            prev_anchor = anchor_starts[-1]


def _hash_fragments(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = texts.eights()
    hashes = np.empty(len(starts), np.uint64)
    for batch in slices_by_size(ends - starts, HASH_BATCH_SIZE):
        hashes[batch] = hash_byte_spans(uint64_view, starts[batch], ends[batch])
    return hashes
