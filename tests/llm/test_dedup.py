"""Check each deduplication method against a brute-force reference implementation."""

import os
from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from fieldbook.formats.storage import Storage
from fieldbook.llm import collection_bwt, embedding_dedup, suffix_dedup
from fieldbook.llm.arrays import mix
from fieldbook.llm.embedding_dedup import near_duplicate_vectors
from fieldbook.llm.lsh_forest import near_duplicates
from fieldbook.llm.parcels import Letters, Routes
from fieldbook.llm.recompression import compute_window_anchors
from fieldbook.llm.shards import FAN_OUT_CONFIG_KEY, ShardedCorpus
from fieldbook.llm.substring_dedup import (
    Passages,
    CandidateWindows,
    remove_repeated_passages,
)
from fieldbook.llm.suffix_dedup import remove_repeated_bytes
from fieldbook.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    prose,
    text,
)
from tests.rows import values


def make_overlapping_texts() -> tuple[list[int], list[str | None]]:
    """Return IDs and texts with shared excerpts of varied length, periodic text and duplicate rows."""
    rng, source_words = Random(0), prose(0, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 20,
        "la li " * 90,
        "li la " * 12,
        text(1, 40_000),
        text(1, 30),
    ]
    for seed in range(2, 80):
        start = rng.randrange(300)
        excerpt = source_words[start : start + rng.choice([5, 12, 13, 14, 50, 75, 100])]
        texts.append(
            rng.choice([" ", " ", "\n\t"]).join([*prose(seed, seed % 9), *excerpt, "é"])
        )
        texts.append(" ".join(rng.choices("ab", k=rng.randrange(60))))
    ids = rng.sample(range(-500, 500), len(texts))
    return ids + ids[20:22], texts + texts[20:22]


def test_near_duplicates_match_brute_force(spark):
    rng, base_words = Random(0), prose(0, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "la " * 5,
        text(1, 20_000),
        text(1, 19_000),
    ]
    # Sets of 17 and 20 shingles are exactly at the Jaccard threshold; 16 and 19 are just below it.
    texts += [text(2, 19), text(2, 22), text(3, 18), text(3, 21)]
    texts += [
        " ".join(prose(4, 400)[start : start + 200]) for start in range(0, 200, 12)
    ]
    # Many variants of a base text that is not in the corpus. Most pairs are just below the threshold.
    for _ in range(250):
        replacements = {rng.randrange(150): str(rng.random()) for _ in range(3)}
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(base_words))
        )
    ids = rng.sample(range(-500, 500), len(texts))

    shingles = {}
    for doc_id, body in zip(ids, texts):
        words = (body or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in ids if shingles[doc_id]], 2)
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 85 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(ids, edges)
    docs = documents(spark, [*texts, texts[-1], "no id"], [*ids, ids[-1], None])
    assert values(near_duplicates(docs, 3, 0.85)) == sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in ids + ids[-1:]
    )


@pytest.mark.parametrize("window", [1, 13, 50])
def test_repeated_passages_are_kept_only_in_first_document(spark, window):
    ids, texts = make_overlapping_texts()
    first_doc_ids, expected = {}, []
    for doc_id, body in sorted(zip(ids, texts), key=lambda row: row[0]):
        words = (body or "").encode().split()
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append(
            (doc_id, kept_words, len(words), len(removed), sorted(removed), "extra")
        )
    docs = documents(spark, [*texts, texts[-1]], [*ids, None])
    result = remove_repeated_passages(
        docs, window, ["shard"], shard_bytes=20_000
    ).collect()
    assert expected == sorted(
        (row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed)
        + ([pos for span in row.spans for pos in range(*span)], row.shard)
        for row in result
    )
    assert all(
        row.text == texts[ids.index(row.doc_id)] for row in result if not row.n_removed
    )


def test_long_symbols_verify_repeated_passage_except_boundaries(spark, monkeypatch):
    passage = text(0, 5000)
    empty_passages = Passages(*(np.zeros(0, dtype) for dtype in "qqQIq"))
    docs = documents(
        spark, [f"{text(seed, 99)} {passage} {text(seed + 2, 9)}" for seed in (1, 2)]
    )
    monkeypatch.setattr(CandidateWindows, "windows", lambda self: empty_passages)
    first, second = values(remove_repeated_passages(docs, 13), "n_removed")
    assert first == 0 and 4800 < second <= 5000


@pytest.mark.parametrize("window", [2, 5, 13, 50])
@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_equal_windows_get_equal_anchors(window, alphabet):
    rng = np.random.default_rng(0)
    source = rng.integers(alphabet, size=300).repeat(rng.choice([1, 1, 1, 2, 9], 300))
    words = np.concatenate(
        [source[i : i + 90] for i in rng.integers(len(source), size=500)]
    )
    anchors = compute_window_anchors(mix(words.astype(np.uint64) + 1), window)
    windows = [view.tobytes() for view in sliding_window_view(words, window)]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))


def compute_duplicate_masks(encoded: list[bytes], length: int) -> list[np.ndarray]:
    """Return a mask per text marking bytes covered by a repeated substring of `length` bytes."""
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    masks = [np.zeros(len(data), bool) for data in encoded]
    for mask, doc_windows in zip(masks, windows):
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            mask[start : start + length] = True
    return masks


@pytest.mark.parametrize(
    ("length", "floor", "collection_bytes"),
    [(400, 21, 1 << 23), (60, None, 2000), (9, 8, 1 << 23)],
)
def test_removes_all_bytes_of_repeated_substrings(
    spark, tmp_path, length, floor, collection_bytes
):
    ids, texts = make_overlapping_texts()
    ids, texts = [*ids, 501, 502], [
        *texts,
        "x" + "\0" * (length - 2),
        "x" + "\0" * (length - 1),
    ]
    encoded = [(body or "").encode() for body in texts]
    expected = []
    masks = compute_duplicate_masks(encoded, length), compute_duplicate_masks(
        encoded, floor or length
    )
    for doc_id, data, removed, repeated in zip(ids, encoded, *masks):
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected.append(
            (
                doc_id,
                len(data),
                [*map(tuple, spans.tolist())],
                kept_bytes,
                repeated.sum(),
            )
        )
    docs = documents(spark, [*texts, texts[30]], [*ids, None])
    scratch = os.path.relpath(tmp_path)
    result = remove_repeated_bytes(
        docs, length, floor, scratch, 20_000, collection_bytes
    )
    assert values(result) == sorted(expected)
    assert not any(tmp_path.iterdir())


def test_removal_requires_common_prefixes_even_with_skewed_anchor(spark, monkeypatch):
    passage = text(0, 40)
    original_build = collection_bwt.build_suffix_array
    texts = [
        f"{text(seed, 20)} {passage} {text(seed + 200, 20)}" for seed in range(1, 200)
    ] * 3
    deduplicate = partial(
        remove_repeated_bytes, documents(spark, texts), 100, collection_bytes=8000
    )

    def build_with_zero_lcp(data, *args):
        if data.size > 2 * 8000:
            raise MemoryError("The collection has outgrown its bound")
        index = original_build(data, *args)
        return index._replace(common=0 * index.common)

    assert set(values(deduplicate(), "kept")) == {b""}
    monkeypatch.setattr(suffix_dedup, "build_suffix_array", build_with_zero_lcp)
    assert set(values(deduplicate(), "n_repeated")) == {0}


@pytest.mark.parametrize("symbol", [1, 3, 8])
@pytest.mark.parametrize("seed", range(5))
def test_column_wise_suffix_array_matches_naive_sort(
    tmp_path, monkeypatch, seed, symbol
):
    monkeypatch.setattr(collection_bwt, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 9 * symbol + 1, 30)
    data = rng.choice(
        np.array([0, 1, 255], np.uint8), (30, 9 * symbol), p=[0.8, 0.1, 0.1]
    )
    data *= np.arange(9 * symbol) < sizes[:, None]
    scratch = collection_bwt.ScratchDirectory(Storage("file:", "/"), f"file:{tmp_path}")
    index = collection_bwt.build_suffix_array(data, sizes, symbol, scratch)
    suffixes = sorted(
        (data[string_id, column * symbol : size].tobytes(), string_id, column)
        for string_id, size in enumerate(sizes)
        for column in range(-(-size // symbol) + 1)
    )
    assert list(zip(index.strings, index.columns)) == [
        suffix[1:] for suffix in suffixes
    ]
    symbols = np.pad(data, ((0, 0), (symbol, 0))).reshape(30, 10, symbol)
    assert np.array_equal(index.preceding, symbols[index.strings, index.columns])
    for lcp, (previous, _, _), (current, _, _) in zip(
        index.common[1:], suffixes, suffixes[1:]
    ):
        assert lcp == max(
            n for n in range(len(previous) + 1) if previous[:n] == current[:n]
        )


@pytest.mark.parametrize("nodes", [1, 7, 64, 300])
def test_message_batch_count_scales_linearly_with_nodes(nodes):
    routes = Routes.between(nodes, fan_out=8)
    node_ids = np.arange(nodes)
    inboxes = [
        Letters(
            np.full(nodes, source),
            node_ids,
            Texts.of(pa.array([f"{source} to {target}" for target in node_ids])),
        )
        for source in node_ids
    ]
    for hop in range(1, routes.hops + 1):
        batches = pa.concat_tables(
            routes.post("topic", messages, hop) for messages in inboxes
        )
        next_hops = batches["node"].to_numpy()
        inboxes = [
            Letters.unpack(batches.filter(next_hops == node), "topic")
            for node in np.unique(next_hops)
        ]
        assert (
            len(batches) <= 8 * nodes
            and max(len(messages.sources) for messages in inboxes) <= 1.2 * nodes
        )
    for target, messages in enumerate(inboxes):
        received = messages.contents.to_arrow(pa.string()).to_pylist()
        assert received == [f"{source} to {target}" for source in node_ids]


def test_multi_hop_routing_matches_direct_routing(spark, configure):
    docs = documents(spark, *make_overlapping_texts()[::-1])
    direct_result = values(remove_repeated_passages(docs, 13, shard_bytes=20_000))
    configure({FAN_OUT_CONFIG_KEY: "3"})
    assert ShardedCorpus(docs, shard_bytes=20_000).routes.hops == 3
    assert (
        values(remove_repeated_passages(docs, 13, shard_bytes=20_000)) == direct_result
    )


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[[0] * 150 + [*range(40)] * 3]
    samples = (centroids + rng.normal(0, 0.13, centroids.shape)).tolist()
    vectors = [*samples, *[samples[0]] * 3, [1.0, 1.0], [1e200, 1e200], [1.0, 1.0, 1.0]]
    labels = [*rng.choice([0, 0, 1], len(samples)).tolist(), 0, 0, 0, 0, 0, 0]
    scaled = [np.divide(v, np.abs(v).max()) for v in vectors]
    edges = [
        (a, b)
        for a, b in combinations(range(len(vectors)), 2)
        if (labels[a], len(scaled[a])) == (labels[b], len(scaled[b]))
        and scaled[a] @ scaled[b]
        >= 0.98 * np.linalg.norm(scaled[a]) * np.linalg.norm(scaled[b])
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    vectors += invalid_vectors * 2 + [samples[0]] * 2
    labels += [0] * 12 + [None] * 2
    roots = find_connected_components(range(len(vectors)), edges)
    degrees = Counter(np.ravel(edges))
    rows = [(vec_id, *row, 7) for vec_id, row in enumerate(zip(vectors, labels))]
    vectors_df = spark.createDataFrame(
        [*rows, (None, samples[0], 0, 7)],
        "vec_id long, embedding array<double>, label int, node int",
    )
    assert values(near_duplicate_vectors(vectors_df, tile_rows=16)) == [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_fetches_only_vectors_in_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    extra_fetches = spark.sparkContext.accumulator(0)
    vectors = rng.normal(size=(20_000, 64))
    axes = np.linalg.qr(np.stack([vectors[:200], vectors[200:400]], axis=2)).Q
    vectors[:200], vectors[200:400] = axes[..., 0], axes @ [
        0.9801,
        (1 - 0.9801**2) ** 0.5,
    ]
    original_compare = embedding_dedup._compare_tiles

    def compare_and_count(threshold, rows):
        extra_fetches.add(int((rows["node"].to_numpy() >= 400).sum()))
        return original_compare(threshold, rows)

    monkeypatch.setattr(embedding_dedup, "_compare_tiles", compare_and_count)
    table = pa.table(
        {"vec_id": range(20_000), "embedding": list(vectors), "label": [0] * 20_000}
    )
    result = near_duplicate_vectors(spark.createDataFrame(table))
    assert values(result.filter("n_links = 1"), "vec_id") == [*range(400)]
    assert extra_fetches.value < 20


@pytest.mark.parametrize(
    "operator", [near_duplicates, remove_repeated_passages, remove_repeated_bytes]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
