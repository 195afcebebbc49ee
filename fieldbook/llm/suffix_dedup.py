"""Byte-level deduplication of long substrings, using suffix arrays over size-bounded collections.

A suffix array of the whole corpus would not fit in one task, so texts are split into `fragments`,
and only fragments with the same anchor need to be colocated. Successive Spark rounds drop fragments
with a unique anchor and split those with a skewed anchor using longer anchors. The rest are indexed
by `collection_bwt`, whose common prefix lengths identify duplicate windows. At most two copies of a
fragment are sent; further copies, identified by anchor and digest, reuse the same result.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_windows,
    concat_ranges,
    run_start_mask,
    slices_by_size,
    to_lists,
)
from fieldbook.llm.collection_bwt import (
    ScratchDirectory,
    SuffixArray,
    build_suffix_array,
    common_prefix_lengths,
)
from fieldbook.llm.fragments import (
    FRAGMENT_DTYPE,
    LEVELS,
    MIN_LENGTH,
    FragmentationScheme,
)
from fieldbook.llm.shards import (
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    Topic,
    make_duplicate_key_topic,
)
from fieldbook.llm.texts import Texts
from fieldbook.sources import files
from fieldbook.sources.workspace import get_shared_folder

RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary, "
    "n_repeated long"
)
MAX_LENGTH = 16_384
COLLECTION_BYTES = 16 << 20

# Anchor classes based on global counts, followed by the fragment states.
ALONE, COMPARED, CROWDED = range(3)
OPEN, SENT, SURPLUS = range(3)

IDENTITY_FIELDS = [("key", "<u8"), ("digest", "<u8")]
ANCHOR_DTYPE = np.dtype([*IDENTITY_FIELDS, ("fragments", "<u4"), ("repeated", "?")])
COPIES_DTYPE = np.dtype([("key", "<u8"), ("anchor", "<u8"), ("copies", "u1")])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    floor: int | None = None,
    scratch: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Remove every sequence of `length` UTF-8 bytes that also occurs elsewhere in the corpus.

    Returns `doc_id`, the original `n_bytes`, the maximal removed `spans` and the `kept` bytes, which
    may end mid-character. All occurrences are removed, including duplicates within a text,
    overlapping duplicates and those in rows with the same id. Matches never cross text boundaries
    and are computed on the original input.

    `n_repeated` counts the bytes covered by duplicates of at least `floor` bytes, whether or not
    they are removed. A `floor` below `length` also counts duplicates that are too short to remove,
    at the cost of a second search.

    Null texts are treated as empty, rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows. Tasks write their sequential files to new folders under `scratch`,
    which defaults to the shared folder. `shard_bytes` and `collection_bytes` bound task memory and
    do not affect the result.
    """
    lengths = sorted({length, floor or length}, reverse=True)
    if not MIN_LENGTH <= (floor or length) <= length <= MAX_LENGTH:
        raise ValueError(
            f"Floor and length must rise from {MIN_LENGTH} to {MAX_LENGTH} bytes"
        )
    spark = docs.sparkSession
    scratch_path = files.qualify_path(spark, scratch or get_shared_folder(spark))
    scratch_dir = ScratchDirectory(
        files.resolve_storage(spark, scratch_path), scratch_path
    )
    searches = [
        DuplicateWindowSearch(FragmentationScheme(size), scratch_dir, collection_bytes)
        for size in lengths
    ]
    topics = [topic for search in searches for topic in search.topics]
    count_steps = [
        partial(DuplicateWindowSearch.ask_census, level=level)
        for level in range(LEVELS)
    ]
    corpus = ShardedCorpus(docs, shard_bytes=shard_bytes)
    messages = None
    for step in (
        DuplicateWindowSearch.ask_shared,
        *count_steps,
        DuplicateWindowSearch.ask_comparison,
    ):
        messages = corpus.consult(partial(_run_step, searches, step), topics, messages)
    return corpus.apply(partial(_cut, searches), RESULT_SCHEMA, messages)


class DuplicateWindowSearch:
    """Per-shard steps that find duplicate windows of one length, saving fragment state between steps."""

    def __init__(
        self,
        cutting: FragmentationScheme,
        scratch: ScratchDirectory,
        collection_bytes: int,
    ) -> None:
        self.cutting, name = cutting, str(cutting.length)
        capacity = max(collection_bytes // cutting.width, 2)
        payload_fields = [
            *IDENTITY_FIELDS,
            ("pad", "u1"),
            ("windows", "<u2"),
            ("data", "u1", cutting.width),
        ]
        self.note = f"fragments {name}"
        self.shared = make_duplicate_key_topic(f"shared {name}")
        classify = partial(_classify_anchors, capacity // 2)
        self.anchors = Topic(f"anchors {name}", ANCHOR_DTYPE, np.dtype("u1"), classify)
        self.copies = Topic(
            f"copies {name}", COPIES_DTYPE, np.dtype("u1"), _count_earlier_copies
        )
        self.enclosures = Topic(f"enclosures {name}", np.dtype(payload_fields))
        self.verdicts = Topic(
            f"verdicts {name}",
            np.dtype(IDENTITY_FIELDS),
            np.dtype(("u1", ((cutting.reach + 7) // 8,))),
            partial(_compare_fragments, cutting, scratch, capacity),
            self.enclosures,
        )
        self.topics = [self.shared, self.anchors, self.copies, self.verdicts]

    def ask_shared(self, shard: Shard, texts: Texts) -> list[pa.Table]:
        """Split the texts into fragments and query which anchors occur more than once."""
        fragments = self.cutting.cut(texts)
        keys, counts = np.unique(
            self.cutting.anchors(texts, fragments), return_counts=True
        )
        return [
            shard.ask(self.shared, key=keys, repeated=counts > 1),
            shard.note(self.note, fragments),
        ]

    def ask_census(self, shard: Shard, texts: Texts, level: int) -> list[pa.Table]:
        """Query each pending fragment's anchor class and how many copies other shards send."""
        fragments = (
            self._after_census(shard, texts)
            if level
            else self._shared_ones(shard, texts)
        )
        keys, digests, group_ids = self._different(
            texts, fragments[fragments["role"] == OPEN]
        )
        copy_counts = np.minimum(np.bincount(group_ids), 2)
        first_idx, anchor_ids = distinct(keys)
        order = np.lexsort([keys, digests])
        anchor_stats = {
            "fragments": np.bincount(anchor_ids),
            "repeated": copy_counts[first_idx] > 1,
        }
        return [
            shard.ask(
                self.anchors,
                key=keys[first_idx],
                digest=digests[first_idx],
                **anchor_stats,
            ),
            shard.ask(
                self.copies,
                key=digests[order],
                anchor=keys[order],
                copies=copy_counts[order],
            ),
            shard.note(self.note, fragments),
        ]

    def ask_comparison(self, shard: Shard, texts: Texts) -> list[pa.Table]:
        """Query each distinct fragment's duplicate windows, attaching payloads for those marked `SENT`."""
        scheme = self.cutting
        fragments = self._after_census(shard, texts)
        keys, digests, group_ids = self._different(texts, fragments)
        send_idx = np.flatnonzero(fragments["role"] == SENT)
        send_idx = send_idx[np.argsort(group_ids[send_idx])]
        starts, windows, leads = (
            fragments[name][send_idx] for name in ("start", "windows", "lead")
        )
        pad_sizes = -leads % scheme.symbol
        padded = np.pad(texts.data, (scheme.symbol, scheme.width))
        data = sliding_window_view(padded, scheme.width)[
            starts + scheme.symbol - pad_sizes
        ]
        data *= (
            np.arange(scheme.width) < (pad_sizes + windows + scheme.length - 1)[:, None]
        )
        key_fields = {
            "key": keys[group_ids[send_idx]],
            "digest": digests[group_ids[send_idx]],
        }
        return [
            shard.ask(self.verdicts, key=keys, digest=digests),
            shard.ask(
                self.enclosures, **key_fields, pad=pad_sizes, windows=windows, data=data
            ),
            shard.note(self.note, fragments),
        ]

    def stretches(self, shard: Shard, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the starts, ends and row indices of the maximal spans covered by duplicate windows."""
        fragments = shard.noted(self.note, FRAGMENT_DTYPE)
        group_ids = self._different(texts, fragments)[2]
        bitmaps = shard.answers(self.verdicts)
        window_idx = concat_ranges(0, fragments["windows"])
        is_duplicate = (
            bitmaps[np.repeat(group_ids, fragments["windows"]), window_idx >> 3]
            >> (window_idx & 7)
            & 1
        )
        starts = np.sort(
            (np.repeat(fragments["start"], fragments["windows"]) + window_idx)[
                is_duplicate == 1
            ]
        )
        rows = texts.bounds.searchsorted(starts, "right") - 1
        return merge_windows(starts, self.cutting.length, rows)

    def _different(self, texts: Texts, fragments: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted anchors and digests of distinct fragments, and each fragment's group index."""
        keys = self.cutting.anchors(texts, fragments)
        digests = self.cutting.digests(texts, fragments)
        first_idx, group_ids = distinct(keys, digests)
        return keys[first_idx], digests[first_idx], group_ids

    def _shared_ones(self, shard: Shard, texts: Texts) -> np.ndarray:
        fragments = shard.noted(self.note, FRAGMENT_DTYPE)
        anchor_ids = np.unique_inverse(
            self.cutting.anchors(texts, fragments)
        ).inverse_indices
        return fragments[shard.answers(self.shared)[anchor_ids]]

    def _after_census(self, shard: Shard, texts: Texts) -> np.ndarray:
        fragments = shard.noted(self.note, FRAGMENT_DTYPE)
        finalized = fragments[fragments["role"] != OPEN]
        pending = fragments[fragments["role"] == OPEN]
        keys, digests, group_ids = self._different(texts, pending)
        anchor_classes = shard.answers(self.anchors)[distinct(keys)[1]][group_ids]
        earlier_copies = shard.answers(self.copies)[distinct(digests, keys)[1]][
            group_ids
        ]
        pending["role"] = np.where(
            earlier_copies + _exclusive_cumsum_by_group(group_ids, 1) < 2, SENT, SURPLUS
        )
        subfragments = self.cutting.split(pending[anchor_classes == CROWDED])
        subfragments["role"] = OPEN
        return np.concatenate(
            [finalized, pending[anchor_classes == COMPARED], subfragments]
        )


def find_repeated_windows(
    index: SuffixArray,
    pad_sizes: np.ndarray,
    windows: np.ndarray,
    cutting: FragmentationScheme,
) -> np.ndarray:
    """Return a mask of each fragment's windows that occur more than once in the collection.

    Suffixes start on symbol boundaries. A window that starts a few bytes before a boundary is a
    duplicate if another suffix matches the rest of it and is preceded by the same bytes.
    """
    is_duplicate = np.zeros((len(pad_sizes), cutting.reach), bool)
    has_long_lcp = index.common > cutting.length - cutting.symbol
    fragment_ids, symbol_idx, preceding, lcp = (
        array[has_long_lcp | np.roll(has_long_lcp, -1)] for array in index
    )
    rev_context = np.ascontiguousarray(preceding[:, ::-1])
    order = np.argsort(rev_context.view(f"V{cutting.symbol}").ravel())
    context_lcp = common_prefix_lengths(
        rev_context[order], rev_context[np.roll(order, 1)]
    )
    ranks = np.argsort(order)
    offsets = symbol_idx * cutting.symbol - pad_sizes[fragment_ids]
    window_counts = windows[fragment_ids]
    for shift in range(cutting.symbol):
        valid_idx = np.flatnonzero(
            (offsets >= shift) & (offsets - shift < window_counts)
        )
        interval_ids = np.cumsum(lcp < cutting.length - shift)[valid_idx]
        window_keys = (
            interval_ids * (len(order) + 1)
            + np.cumsum(context_lcp < shift)[ranks[valid_idx]]
        )
        key_order = np.argsort(window_keys, kind="stable")
        is_run_start = run_start_mask(window_keys[key_order])
        duplicate_idx = valid_idx[
            key_order[~(is_run_start & np.roll(is_run_start, -1))]
        ]
        is_duplicate[fragment_ids[duplicate_idx], offsets[duplicate_idx] - shift] = True
    return is_duplicate


def _run_step(
    searches: Sequence[DuplicateWindowSearch], step: Callable, shard: Shard
) -> list[pa.Table]:
    texts = Texts.of(shard.docs["text"])
    return [message for search in searches for message in step(search, shard, texts)]


def _exclusive_cumsum_by_group(
    group_ids: np.ndarray, values: np.ndarray | int
) -> np.ndarray:
    """Return, for each record, the sum of the preceding values in its group."""
    order = np.argsort(group_ids, kind="stable")
    sums = np.empty(len(group_ids), np.int64)
    prefix_sums = sizes_to_offsets(np.broadcast_to(values, group_ids.shape)[order])[:-1]
    sums[order] = prefix_sums - np.maximum.accumulate(
        prefix_sums * run_start_mask(group_ids[order])
    )
    return sums


def _count_earlier_copies(fragments: np.ndarray) -> np.ndarray:
    _, group_ids = distinct(fragments["key"], fragments["anchor"])
    return np.minimum(_exclusive_cumsum_by_group(group_ids, fragments["copies"]), 2)


def _classify_anchors(crowd: int, anchors: np.ndarray) -> np.ndarray:
    first_idx, group_ids = distinct(anchors["key"])
    has_variants = (anchors["fragments"] > 1) | (
        anchors["digest"] != anchors["digest"][first_idx][group_ids]
    )
    group_sizes = np.bincount(group_ids, anchors["fragments"])
    is_skewed = (group_sizes > crowd) & (np.bincount(group_ids, has_variants) > 0)
    is_unique = (group_sizes == 1) & ~anchors["repeated"][first_idx]
    return np.select([is_unique, is_skewed], [ALONE, CROWDED], COMPARED)[group_ids]


def _compare_fragments(
    cutting: FragmentationScheme,
    scratch: ScratchDirectory,
    capacity: int,
    asked: np.ndarray,
    enclosed: np.ndarray,
) -> np.ndarray:
    """Return a bitmap of duplicate windows for each queried fragment.

    Fragments with the same anchor are never split across collections.
    """
    bitmaps = np.zeros((len(enclosed), (cutting.reach + 7) // 8), np.uint8)
    order = np.argsort(enclosed["key"])
    bounds = np.append(
        np.flatnonzero(run_start_mask(enclosed["key"][order])), len(order)
    )
    for batch in slices_by_size(np.diff(bounds), capacity):
        fragment_idx = order[bounds[batch.start] : bounds[batch.stop]]
        pad_sizes, windows = (
            enclosed[name][fragment_idx].astype(np.int64) for name in ("pad", "windows")
        )
        sizes = pad_sizes + windows + cutting.length - 1
        index = build_suffix_array(
            enclosed["data"][fragment_idx], sizes, cutting.symbol, scratch
        )
        is_duplicate = find_repeated_windows(index, pad_sizes, windows, cutting)
        bitmaps[fragment_idx] = np.packbits(is_duplicate, axis=1, bitorder="little")
    first_idx, group_ids = distinct(
        *(np.append(enclosed[name], asked[name]) for name, _ in IDENTITY_FIELDS)
    )
    return bitmaps[first_idx[group_ids[len(enclosed) :]]]


def _cut(searches: Sequence[DuplicateWindowSearch], shard: Shard) -> pa.Table:
    texts = Texts.of(shard.docs["text"])
    n_docs = len(shard.docs)
    spans_by_search = [search.stretches(shard, texts) for search in searches]
    (starts, ends, rows), (floor_starts, floor_ends, floor_rows) = (
        spans_by_search[0],
        spans_by_search[-1],
    )
    doc_offsets = texts.bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    result = {
        "doc_id": shard.docs["doc_id"],
        "n_bytes": np.diff(texts.bounds),
        "spans": to_lists(spans, sizes_to_offsets(np.bincount(rows, minlength=n_docs))),
        "kept": texts.without(starts, ends).to_arrow(),
        "n_repeated": np.bincount(floor_rows, floor_ends - floor_starts, n_docs).astype(
            np.int64
        ),
    }
    return pa.table(result)
