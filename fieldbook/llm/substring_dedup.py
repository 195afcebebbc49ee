"""Word-level substring deduplication: remove passages that appear in an earlier document.

The corpus is parsed bottom-up by `recompression` over several Spark rounds. Each round records the
runs and pairs of the next few levels in a symbol table shared by all shards. A symbol that occurs
only once prunes the windows containing it, leaving less text to parse in the next round.

The remaining text is parsed into symbols many windows long. If such a symbol also occurs in an
earlier document, all its words are confirmed as duplicates at once. Individual windows are hashed
and compared only at the boundaries of a duplicate, where its occurrences parse differently.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    distinct,
    hash_windows,
    merge_windows,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_lists,
)
from fieldbook.llm.recompression import (
    Symbols,
    levels_for_length,
    levels_within_window,
    build_symbol_levels,
    compute_window_anchors,
)
from fieldbook.llm.shards import (
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    Topic,
    make_duplicate_key_topic,
)
from fieldbook.llm.texts import Texts, WordOffsets

RESULT_COLUMN_TYPES = {
    "doc_id": "long",
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "spans": "array<struct<start long, end long>>",
}
# The first rounds prune most windows, so they cover only a few levels each.
EARLY_ROUNDS_END_AT = (1, 3)
WINDOWS_PER_TOP_SYMBOL = 20


def _is_later_occurrence(passages: np.ndarray) -> np.ndarray:
    first_idx, group_ids = distinct(passages["key"], passages["check"])
    min_doc_ids = passages["doc_id"][first_idx]
    np.minimum.at(min_doc_ids, group_ids, passages["doc_id"].copy())
    return passages["doc_id"] > min_doc_ids[group_ids]


def _id_range_by_key(
    keys: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, their min first id and max last id, and each record's group index."""
    keys, first_idx, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    min_ids = first_ids[first_idx]
    max_ids = last_ids[first_idx]
    np.minimum.at(min_ids, group_ids, first_ids.copy())
    np.maximum.at(max_ids, group_ids, last_ids.copy())
    return keys, min_ids, max_ids, group_ids


def _needs_verification(anchors: np.ndarray) -> np.ndarray:
    _, min_ids, max_ids, group_ids = _id_range_by_key(
        anchors["key"], anchors["first"], anchors["last_in_doubt"]
    )
    return (min_ids < max_ids)[group_ids]


SYMBOLS_TOPIC = make_duplicate_key_topic("symbols")
PASSAGES_TOPIC = Topic(
    "passages",
    np.dtype([("key", "<u8"), ("check", "<u4"), ("doc_id", "<i8")]),
    np.dtype("?"),
    _is_later_occurrence,
)
ANCHORS_TOPIC = Topic(
    "anchors",
    np.dtype([("key", "<u8"), ("first", "<i8"), ("last_in_doubt", "<i8")]),
    np.dtype("?"),
    _needs_verification,
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller `doc_id`.

    Returns `doc_id`, the remaining `text`, the original `n_words`, `n_removed`, the removed `spans`
    as word offsets, and the passthrough columns in `carry`; other columns are ignored. Words are
    matched exactly, ignoring the whitespace between them, and removed with their trailing whitespace.
    Windows are matched against the original input, and duplicates within a single document are kept.

    Null texts stay null and have zero words. Rows with the same id are not deduplicated against
    each other, rows with a null id are dropped, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    carry = [name for name in carry if name not in RESULT_COLUMN_TYPES]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in RESULT_COLUMN_TYPES.items())
    if carry:
        schema += (
            ", " + StructType([StructField("rest", docs.select(carry).schema)]).toDDL()
        )
    max_level = levels_within_window(window)
    level_bounds = sorted(
        {0, max_level, *(min(end, max_level) for end in EARLY_ROUNDS_END_AT)}
    )
    rounds = [slice(*levels) for levels in pairwise(level_bounds)]
    steps = [
        partial(_register_symbols, *levels) for levels in pairwise([None, *rounds])
    ]
    steps += [partial(_query_long_symbols, rounds[-1]), _query_anchors, _query_windows]
    corpus = ShardedCorpus(docs, carry, shard_bytes)
    messages = None
    for step in steps:
        messages = corpus.consult(
            partial(step, window),
            [SYMBOLS_TOPIC, PASSAGES_TOPIC, ANCHORS_TOPIC],
            messages,
        )
    result = corpus.apply(partial(_cut, window), schema, messages)
    return result.select(*RESULT_COLUMN_TYPES, "rest.*") if carry else result


class Passages(NamedTuple):
    """Word spans in a shard, each with a 96-bit fingerprint and a document id."""

    starts: np.ndarray
    ends: np.ndarray
    key: np.ndarray
    check: np.ndarray
    doc_id: np.ndarray

    def ask(self, shard: Shard) -> pa.Table:
        """Query whether each passage appears in a document earlier than its first one in this shard."""
        first_idx, _ = self._firsts()
        fields = {
            name: getattr(self, name)[first_idx]
            for name in PASSAGES_TOPIC.question.names
        }
        return shard.ask(PASSAGES_TOPIC, **fields)

    def repeats(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of passages found in an earlier document, using the query responses."""
        first_idx, group_ids = self._firsts()
        is_duplicate = shard.answers(PASSAGES_TOPIC)[group_ids] | (
            self.doc_id > self.doc_id[first_idx][group_ids]
        )
        return self.starts[is_duplicate], self.ends[is_duplicate]

    def _firsts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index of each distinct passage and each passage's group index.

        Documents are sorted by id, so passages must be sorted by start offset.
        """
        return distinct(self.key, self.check)


class CandidateWindows:
    """A shard's candidate duplicate windows, identified by `starts`, and the words they cover.

    The covered words are parsed as a single text, and `places` holds the window offsets within it.
    """

    def __init__(self, shard: Shard, window: int) -> None:
        self.shard = shard
        self.window = window
        self.texts = Texts.of(shard.docs["text"])
        self.words = self.texts.words()
        self.rows, bounds = offsets_to_row_indices(self.words.bounds), self.words.bounds
        if shard.parcels is None:
            self._choose(
                concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0))
            )
        else:
            self._choose(np.flatnonzero(self.marks("suspects")))

    def keep(self, selection: np.ndarray) -> None:
        """Keep only the selected windows."""
        self._choose(self.starts[selection])

    def hashes(self) -> np.ndarray:
        """Hash the words covered by the candidate windows."""
        starts, ends, bounds = self.words
        return self.texts.hashes(
            WordOffsets(starts[self.under], ends[self.under], bounds)
        )

    def holders(
        self, symbols: Symbols, window_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the id and window range of each symbol whose context lies in any of the given windows."""
        cum_counts = sizes_to_offsets(
            np.bincount(window_offsets, minlength=len(self.under))
        )
        starts = cum_counts.take(symbols.highs - self.window, mode="clip")
        ends = cum_counts.take(symbols.lows + 1, mode="clip")
        return tuple(column[starts < ends] for column in (symbols.names, starts, ends))

    def sift(self, registered: Sequence[Symbols]) -> np.ndarray:
        """Return a mask of the windows that contain no globally unique registered symbol."""
        symbol_ids, starts, ends = self.holders(Symbols.joined(registered), self.places)
        is_unique = ~self.shard.answers(SYMBOLS_TOPIC)[
            np.unique_inverse(symbol_ids).inverse_indices
        ]
        return ~_coverage_mask(starts[is_unique], ends[is_unique], len(self.starts))

    def long_symbols(self) -> Passages:
        """Return the symbols at any level that span at least one window within a single document."""
        hashes = self.hashes()
        levels = levels_for_length(WINDOWS_PER_TOP_SYMBOL * self.window)
        symbols = Symbols.joined(build_symbol_levels(hashes, levels))
        sizes, first, last = (
            symbols.ends - symbols.starts,
            *self.under[[symbols.starts, symbols.ends - 1]],
        )
        is_contiguous = (last - first + 1 == sizes) & (
            self.rows[first] == self.rows[last]
        )
        selected = np.flatnonzero(is_contiguous & (sizes >= self.window))
        selected = selected[np.argsort(first[selected], kind="stable")]
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        symbols = symbols.take(selected)
        checksums = prefix_sums[symbols.ends] - prefix_sums[symbols.starts]
        return self._passages(
            first[selected], last[selected] + 1, symbols.names, checksums
        )

    def anchors(self) -> np.ndarray:
        """Return each window's anchor key, which identifies the longest symbol within it."""
        return compute_window_anchors(self.hashes(), self.window)[self.places]

    def windows(self) -> Passages:
        """Return the candidate windows as fingerprinted passages."""
        hashes = self.hashes()
        fingerprints = (
            hash_windows(hashes, self.window, seed)[self.places] for seed in (1, 2)
        )
        return self._passages(self.starts, self.starts + self.window, *fingerprints)

    def doc_ids(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the document id for each word index."""
        return self.shard.docs["doc_id"].to_numpy()[self.rows[word_idx]]

    def notes(self, **masks: np.ndarray) -> list[pa.Table]:
        """Serialize the window starts and any extra masks for the next step, using one bit per word."""
        masks["suspects"] = np.bincount(self.starts, minlength=len(self.rows))
        return [
            self.shard.note(name, np.packbits(mask)) for name, mask in masks.items()
        ]

    def marks(self, name: str) -> np.ndarray:
        """Load a word mask saved by the previous step."""
        return np.unpackbits(self.shard.noted(name, np.uint8))[: len(self.rows)].view(
            bool
        )

    def _choose(self, starts: np.ndarray) -> None:
        span_starts, span_ends, _ = merge_windows(
            starts, self.window, np.zeros_like(starts)
        )
        self.starts, self.under = starts, concat_ranges(
            span_starts, span_ends - span_starts
        )
        self.places = np.cumsum(
            np.minimum(np.diff(starts, prepend=starts[:1]), self.window)
        )

    def _passages(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        keys: np.ndarray,
        checksums: np.ndarray,
    ) -> Passages:
        return Passages(
            starts, ends, keys, checksums.astype(np.uint32), self.doc_ids(starts)
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(offsets, minlength=size + 1) for offsets in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _register_symbols(
    previous: slice | None, levels: slice, window: int, shard: Shard
) -> list[pa.Table]:
    """Prune windows using the previous round's responses, then register the symbols at `levels`.

    The parse within a window is independent of the surrounding text, so one parse serves both rounds.
    """
    candidates = CandidateWindows(shard, window)
    symbol_levels = build_symbol_levels(candidates.hashes(), levels.stop)
    remaining = candidates.sift(symbol_levels[previous]) if previous else slice(None)
    symbol_ids = candidates.holders(
        Symbols.joined(symbol_levels[levels]), candidates.places[remaining]
    )[0]
    keys, counts = np.unique(symbol_ids, return_counts=True)
    candidates.keep(remaining)
    return [
        shard.ask(SYMBOLS_TOPIC, key=keys, repeated=counts > 1),
        *candidates.notes(),
    ]


def _query_long_symbols(previous: slice, window: int, shard: Shard) -> list[pa.Table]:
    candidates = CandidateWindows(shard, window)
    candidates.keep(
        candidates.sift(
            build_symbol_levels(candidates.hashes(), previous.stop)[previous]
        )
    )
    return [candidates.long_symbols().ask(shard), *candidates.notes()]


def _query_anchors(window: int, shard: Shard) -> list[pa.Table]:
    """Query which anchors of windows not yet fully removed also occur in an earlier document.

    Windows inside a confirmed duplicate symbol are skipped: they are already resolved and cannot be
    a first occurrence.
    """
    candidates = CandidateWindows(shard, window)
    starts, ends = candidates.long_symbols().repeats(shard)
    removed = _coverage_mask(starts, ends, len(candidates.rows))
    candidates.keep(
        ~_coverage_mask(starts, ends - window + 1, len(candidates.rows))[
            candidates.starts
        ]
    )
    cum_removed = sizes_to_offsets(removed)
    doc_ids = candidates.doc_ids(candidates.starts)
    is_unresolved = (
        cum_removed[candidates.starts + window] - cum_removed[candidates.starts]
        < window
    )
    unresolved_ids = np.where(is_unresolved, doc_ids, np.iinfo(np.int64).min)
    keys, min_ids, max_ids, _ = _id_range_by_key(
        candidates.anchors(), doc_ids, unresolved_ids
    )
    query = shard.ask(ANCHORS_TOPIC, key=keys, first=min_ids, last_in_doubt=max_ids)
    return [query, *candidates.notes(removed=removed)]


def _query_windows(window: int, shard: Shard) -> list[pa.Table]:
    candidates = CandidateWindows(shard, window)
    anchors = np.unique_inverse(candidates.anchors())
    candidates.keep(shard.answers(ANCHORS_TOPIC)[anchors.inverse_indices])
    return [
        candidates.windows().ask(shard),
        *candidates.notes(removed=candidates.marks("removed")),
    ]


def _cut(window: int, shard: Shard) -> pa.Table:
    candidates = CandidateWindows(shard, window)
    texts, words = candidates.texts, candidates.words
    removed = candidates.marks("removed") | _coverage_mask(
        *candidates.windows().repeats(shard), len(candidates.rows)
    )
    is_run_start = run_start_mask(removed, candidates.rows)
    starts = np.flatnonzero(is_run_start & removed)
    ends = np.flatnonzero(np.roll(is_run_start, -1) & removed) + 1
    rows = candidates.rows[starts]

    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.bounds[rows + 1]
    )
    deduped = texts.without(words.starts[starts], byte_ends).to_arrow(pa.string())
    nullable_idx = pa.array(
        np.arange(len(deduped)), mask=np.asarray(shard.docs["text"].is_null())
    )
    doc_offsets = words.bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    result = {
        "doc_id": shard.docs["doc_id"],
        "text": deduped.take(nullable_idx),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, ends - starts, len(deduped)).astype(np.int64),
        "spans": to_lists(
            spans, sizes_to_offsets(np.bincount(rows, minlength=len(deduped)))
        ),
    }
    if "rest" in shard.docs.column_names:
        result["rest"] = shard.docs["rest"]
    return pa.table(result)
