"""Closed-form hierarchical deficit round-robin scheduling for any number of queues.

Queues are the leaves of a binary tree. At each internal node, the lower-weight subtree accumulates
its share of each packet as a deficit and sends when that reaches half a packet; otherwise the other
subtree sends. The amount sent after any number of packets is therefore a rounded product, and one
root-to-leaf traversal gives a queue's state at any position. Tasks never wait for earlier windows.

When a queue is exhausted, a new phase redistributes its share among the remaining queues.
"""

from typing import NamedTuple

import numpy as np

from fieldbook.llm.arrays import sizes_to_offsets


class RoundRobin(NamedTuple):
    """A schedule whose `marks` are prefix sums of tokens sent per queue at each phase boundary."""

    marks: np.ndarray
    packet: int

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, packet_size: int
    ) -> "RoundRobin":
        """Build a schedule for queues with `totals` tokens, in proportion to positive `weights`."""
        # Round to single precision so that queues that should finish together share one phase.
        finish_times = (totals / weights).astype(np.float32).astype(float)
        sent_by_phase = [
            np.where(
                finish_times <= end,
                totals,
                np.floor(totals * (end / np.maximum(finish_times, end))),
            )
            for end in np.unique(finish_times[finish_times > 0])
        ]
        offsets = [
            sizes_to_offsets(row.astype(np.int64))
            for row in [0 * totals, *sent_by_phase]
        ]
        return cls(np.array(offsets), packet_size)

    def state(
        self, queues: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tokens sent by each queue, and by all lower-index queues, at global positions."""
        phase = self.marks[:-1, -1].searchsorted(positions, "right") - 1
        phase_offsets = np.diff(self.marks, axis=0)
        low, high = np.zeros_like(queues), np.full_like(
            queues, phase_offsets.shape[1] - 1
        )
        sent = np.minimum(positions - self.marks[phase, -1], phase_offsets[phase, -1])
        prefix_sent = 0
        for _ in range((phase_offsets.shape[1] - 2).bit_length()):
            middle = (low + high) // 2
            start, split, end = (
                phase_offsets[phase, queue] for queue in (low, middle, high)
            )
            left_sent = self._first_part(sent, split - start, end - split)
            is_right = queues >= middle
            sent = np.where(is_right, sent - left_sent, left_sent)
            prefix_sent = prefix_sent + is_right * left_sent
            low, high = np.where(is_right, middle, low), np.where(
                is_right, high, middle
            )
        base_offset = self.marks[phase, queues]
        return (
            self.marks[phase, queues + 1] - base_offset + sent,
            base_offset + prefix_sent,
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, ...]:
        """Map token spans [start, end) of the given queues onto fixed-size windows.

        For each span and window that overlap, return the span index, first token, window index and
        offset within the window. Each window stores its queues contiguously, in order. Window
        ranges are bisected until they hold a single window or none of the span's tokens.
        """
        span, window = np.arange(len(queues)), np.zeros(len(queues), np.int64)
        for bit in reversed(range(int(self.marks[-1, -1] // window_size).bit_length())):
            middle = window + (1 << bit)
            split = np.clip(
                self.state(queues[span], middle * window_size)[0], starts, ends
            )
            halves = np.array(
                [[span, window, starts, split], [span, middle, split, ends]]
            )
            halves = halves.transpose(1, 2, 0).reshape(4, -1)
            span, window, starts, ends = halves[:, halves[2] < halves[3]]
        start_state, end_state = (
            self.state(queues[span], (window + n) * window_size) for n in (0, 1)
        )
        return (
            span,
            starts,
            window,
            end_state[1] - start_state[1] + starts - start_state[0],
        )

    def _first_part(
        self, sent: np.ndarray, left_total: np.ndarray, right_total: np.ndarray
    ) -> np.ndarray:
        """Return how many of the `sent` tokens came from the left subtree, given both totals."""
        min_total = np.minimum(left_total, right_total)
        total = np.maximum(left_total + right_total, 1)
        packets, remainder = np.divmod(sent, self.packet)
        quota, next_quota = (
            np.rint((packets + n) * (min_total / total)).astype(np.int64)
            for n in (0, 1)
        )
        smaller_sent = np.clip(
            quota * self.packet + (next_quota - quota) * remainder,
            sent - total + min_total,
            min_total,
        )
        return np.where(left_total <= right_total, smaller_sent, sent - smaller_sent)
