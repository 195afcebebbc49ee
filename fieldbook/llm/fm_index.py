"""A bidirectional FM-index over a word list, with a search scheme for edit distance one.

The words are joined by delimiters into one circular text. A pattern is represented by two intervals
of equal size: the ranks of the suffixes that start with it, and those of the reversed text's
suffixes that start with its reverse. Tracking both allows a match to be extended in either
direction (Lam et al., 2009). All operations are vectorized across searches.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fieldbook.llm.arrays import sizes_to_offsets, run_start_mask

DELIMITER = 0
LEFT, RIGHT = -1, 1
SEARCHES_PER_BATCH = 1 << 13


class WaveletMatrix:
    """Answers rank queries over a Burrows-Wheeler transform in one step per symbol bit."""

    def __init__(self, symbols: np.ndarray) -> None:
        sorted_starts = sizes_to_offsets(np.bincount(symbols))
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = symbols >> bit & 1 == 1
            self._levels.append((bit, sizes_to_offsets(is_set).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        sorted_starts[symbols[run_starts]] -= run_starts
        self._to_rank = sorted_starts

    def step_back(
        self, starts: np.ndarray, sizes: np.ndarray, query_symbols: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending `query_symbols` (or every symbol if None).

        For each non-empty result, returns its source interval index, symbol, start and size, and
        the number of suffixes in the source interval that are preceded by a smaller symbol.
        """
        source, ends = np.arange(len(starts)), starts + sizes
        symbols = n_smaller = np.zeros_like(source)
        for bit, rank1 in self._levels:
            start_rank, end_rank = rank1.take(starts), rank1.take(ends)
            n_zeros = ends - starts - (end_rank - start_rank)
            if query_symbols is None:
                is_set, active = np.nonzero(np.stack([n_zeros, end_rank - start_rank]))
            else:
                is_set = query_symbols.take(source) >> bit & 1
                active = np.flatnonzero(
                    np.where(is_set, end_rank - start_rank, n_zeros)
                )
                is_set = is_set.take(active)
            source = source.take(active)
            symbols = symbols.take(active) | is_set << bit
            n_smaller = n_smaller.take(active) + is_set * n_zeros.take(active)
            total_zeros = len(rank1) - 1 - rank1[-1]
            starts, ends = (
                np.where(
                    is_set,
                    total_zeros + rank.take(active),
                    (position - rank).take(active),
                )
                for position, rank in ((starts, start_rank), (ends, end_rank))
            )
        return (
            source,
            symbols,
            starts + self._to_rank.take(symbols),
            ends - starts,
            n_smaller,
        )


class Matches(NamedTuple):
    """Partial matches, each with a search index, next symbol position and two intervals."""

    search: np.ndarray
    place: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def only(self, selector: np.ndarray) -> "Matches":
        """Select matches by boolean mask or index array."""
        return Matches(*(column[selector] for column in self))

    def moved(self, step: int) -> "Matches":
        """Return the matches with the next symbol position shifted by `step`."""
        return self._replace(place=self.place + step)

    @classmethod
    def joined(cls, parts: Sequence["Matches"]) -> "Matches":
        """Concatenate batches of matches."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


class BidirectionalIndex:
    """A bidirectional FM-index over distinct, non-empty words."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64)
        self.starts = sizes_to_offsets(self.lengths + 1) + 1
        codes = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), "<i4") + 1
        codes[self.starts - 1] = DELIMITER
        self.text = (np.cumsum(np.bincount(codes) > 0, dtype=np.int32) - 1)[codes]
        circular_text = self.text[:-1]
        depth = self.lengths.max() + 2
        forward, backward = (
            _sort_rotations(text, depth)
            for text in (circular_text, circular_text[::-1])
        )
        self._transforms = {
            LEFT: WaveletMatrix(circular_text[forward - 1]),
            RIGHT: WaveletMatrix(circular_text[::-1][backward - 1]),
        }
        self._word_at_rank = self.starts.searchsorted(forward[: len(words)])

    def extend(
        self, matches: Matches, direction: int, query_symbols: np.ndarray | None = None
    ) -> tuple[Matches, np.ndarray]:
        """Extend matches in `direction` by `query_symbols`, or by every symbol if None.

        Returns the extended matches and the symbol added to each.
        """
        primary, secondary = (matches.backward, matches.forward)[::direction]
        result = self._transforms[direction].step_back(
            primary, matches.size, query_symbols
        )
        source, symbols, primary, size, n_smaller = result
        backward, forward = (primary, secondary[source] + n_smaller)[::direction]
        search = matches.search[source]
        position = matches.place[source]
        return Matches(search, position, forward, backward, size), symbols

    def near_pairs(
        self, word_ids: np.ndarray, edit_starts: np.ndarray, edit_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair `word_ids` with the words one edit away, for edits in [edit_starts, edit_ends).

        The longer part of the word outside the edit range is matched exactly, from the range
        outwards. The search then reverses direction and traverses the range with one edit.

        An edit substitutes a greater character, or inserts one before a different character or at
        the end of the word (position equal to its length). So if the ranges cover each position
        once, every pair of words at edit distance one is found exactly once.
        """
        directions = np.where(
            edit_starts >= self.lengths[word_ids] - edit_ends, RIGHT, LEFT
        )
        edit_starts = self.starts[word_ids] + edit_starts
        edit_ends = self.starts[word_ids] + edit_ends
        for direction, boundary in ((RIGHT, edit_starts), (LEFT, edit_ends - 1)):
            search_ids = np.flatnonzero(directions == direction)
            for batch_start in range(0, len(search_ids), SEARCHES_PER_BATCH):
                batch = search_ids[batch_start : batch_start + SEARCHES_PER_BATCH]
                zeros = np.zeros_like(batch)
                initial = Matches(
                    batch,
                    boundary[batch] - direction,
                    zeros,
                    zeros,
                    zeros + len(self.text) - 1,
                )
                exact = self._match_to_delimiter(initial, -direction)
                seeds = exact._replace(place=boundary[exact.search])
                for edited in self._cross(seeds, direction, edit_starts, edit_ends):
                    complete = self._match_to_delimiter(edited, direction)
                    yield word_ids[complete.search], self._word_at_rank[
                        complete.forward
                    ]

    def _match_to_delimiter(self, matches: Matches, direction: int) -> Matches:
        finished = [matches.only(slice(0))]
        while len(matches.search):
            matches, symbols = self.extend(matches, direction, self.text[matches.place])
            finished.append(matches.only(symbols == DELIMITER))
            matches = matches.only(symbols != DELIMITER).moved(direction)
        return Matches.joined(finished)

    def _cross(
        self,
        exact: Matches,
        direction: int,
        edit_starts: np.ndarray,
        edit_ends: np.ndarray,
    ) -> Iterator[Matches]:
        """Extend exact matches through their edit ranges, yielding one-edit matches per step."""

        def in_range(matches: Matches) -> np.ndarray:
            return (edit_starts[matches.search] <= matches.place) & (
                matches.place < edit_ends[matches.search]
            )

        # When extending left, an inserted symbol precedes the most recently matched symbol.
        insert_offset = int(direction == LEFT)
        while len(exact.search):
            extended, symbols = self.extend(exact, direction)
            expected = self.text[extended.place]
            displaced = self.text[extended.place + insert_offset]
            is_substitution = (
                in_range(extended) & (symbols > expected) & (expected != DELIMITER)
            )
            is_insertion = (
                in_range(extended.moved(insert_offset))
                & (symbols != displaced)
                & (symbols != DELIMITER)
            )
            yield Matches.joined(
                [
                    extended.only(is_substitution).moved(direction),
                    extended.only(is_insertion),
                ]
            )
            exact = extended.only(
                in_range(extended) & (symbols == expected) & (symbols != DELIMITER)
            )
            exact = exact.moved(direction)


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Argsort rotations by at least their first `depth` symbols, using prefix doubling."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)
