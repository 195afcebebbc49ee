"""Tests that token IDs match the reference tokenizers and survive compression and packing."""

import time
import zlib
from fractions import Fraction
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldbook.llm import queries, range_coder, token_files, tokenization
from fieldbook.llm.packing import assemble_sequences, pack_documents
from fieldbook.llm.piece_model import load_piece_model
from fieldbook.llm.queries import resolve_tokenizer_path
from fieldbook.llm.round_robin import RoundRobin
from fieldbook.llm.sentence_pieces import SentencePieceTokenizer, encode_words
from fieldbook.llm.tokenization import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, text
from tests.rows import values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
_random = Random(0)
_TEXT_FRAGMENTS = [
    *"aetsA1.,#' \n\r\téΣ梦🫠",
    "  ",
    "the",
    "ing",
    "\x85",
    "\xa0",
    " ",
    "　",
    "́",
]
RANDOM_TEXTS = ["".join(_random.choices(_TEXT_FRAGMENTS, k=30)) for _ in range(500)]


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None], *suffix_ids: int
) -> list[list[int]]:
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*reference.encode(doc or "", add_special_tokens=False).ids, *suffix_ids]
        for doc in texts
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_vocab_size_is_computed_without_building_tokenizer(spark, monkeypatch, name):
    max_id = max(Tokenizer.from_file(resolve_tokenizer_path(name)).get_vocab().values())
    monkeypatch.setattr(tokenization, "Tokenizer", None)
    assert (
        tokenization.BroadcastTokenizer(spark, resolve_tokenizer_path(name)).ids
        == max_id + 1
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encode = Encoder(Path(resolve_tokenizer_path(name)).read_text())
    texts = EDGE_CASE_TEXTS + RANDOM_TEXTS
    texts += ["in İzmir one word becomes three", "a<|endoftext|>b's c'## d%%%"]
    encode.cache.capacity, actual = 20_000, []
    for start in range(0, len(texts), 50):
        ids, offsets = encode(pa.array(texts)[start : start + 50])
        actual += [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert actual == encode_with_reference_tokenizer(name, texts)


@pytest.mark.parametrize("count", [0, 1, 511, 513, 300_000])
@pytest.mark.parametrize("skew", [1.01, 1.5, 9])
def test_range_coder_round_trip(count, skew):
    ids = (np.random.default_rng(0).zipf(skew, count) % 200_000).astype(np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_token(ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids)) / len(ids)

    rng = np.random.default_rng(0)
    # A prime period keeps the lanes out of phase, so each benefits from contexts seen by the others.
    order1_pattern = rng.permutation(251)
    order2_pattern = np.column_stack([order1_pattern + 1, np.zeros(251, int)]).ravel()
    assert 4 < bits_per_token(rng.integers(16, size=200_000)) < 4.3
    assert (
        bits_per_token(np.tile(order1_pattern, 800)) < 0.5
        and bits_per_token(np.tile(order2_pattern, 400)) < 0.5
    )


def test_truncated_or_corrupted_block_raises():
    block = token_files.pack_block(
        np.array([7]), np.array([3]), np.array([5, 5, 2], np.uint32)
    )
    for offset in range(len(block)):
        # These blocks are corrupted on purpose.
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (block[:offset], flipped):
            with pytest.raises(token_files.CorruptBlockError):
                token_files.unpack_block(corrupted)


def test_token_files_round_trip_documents_in_id_order(spark, tmp_path, many_partitions):
    texts = [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, text(0, 30_000), "twice", "twice"]
    ids = [*range(-9, len(texts) - 11), 2**40, 2**40]
    docs = documents(spark, ["no id", *texts[::-1]], [None, *ids[::-1]])
    for name, df in (("all", docs), ("none", docs.limit(0))):
        output_dir = f"{tmp_path}/{name}"
        token_files.write_token_files(
            df, output_dir, resolve_tokenizer_path(BYTE_LEVEL), 2, block_tokens=999
        )
    tokens = encode_with_reference_tokenizer(BYTE_LEVEL, texts, 2)
    lengths = [*map(len, tokens)]
    actual = values(token_files.read_token_files(spark, f"{tmp_path}/all"))
    expected = list(zip(ids, accumulate(lengths, initial=0), lengths, tokens))
    assert [(*row[:3], unpacked(row[3])) for row in actual] == expected
    assert token_files.read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    # The appended protobuf field switches the model type from BPE to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECES)).read_bytes() + b"\x12\x02\x18\x01"
    )
    model = load_piece_model(str(path))
    scores = {
        model.surfaces[piece]: float(model.scores[piece]) for piece in model.matchable
    }

    def compute_best_score(word: bytes) -> float:
        splits = [split for split in range(1, len(word) + 1) if word[:split] in scores]
        return max(
            (
                scores[word[:split]] + compute_best_score(word[split:])
                for split in splits
            ),
            default=0,
        )

    words = [f" {word}".encode() for word in prose(0, 300)]
    for word, ids in zip(
        words, map(unpacked, encode_words(model, pa.array(words)).to_pylist())
    ):
        assert b"".join(model.surfaces[piece] for piece in ids) == word
        assert model.scores[ids].sum() == compute_best_score(word)


def test_sentencepiece_tokenizer_matches_reference(spark):
    path = resolve_tokenizer_path(PIECES)
    reference = SentencePieceProcessor(path)
    tokenizer = SentencePieceTokenizer(spark, path)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *RANDOM_TEXTS,
        " " * 70,
        text(0, 30_000),
    ]
    docs = documents(spark, texts).withColumn("ids", tokenizer.encode("text"))
    assert values(
        docs.withColumn("back", tokenizer.decode("ids")), "doc_id", "ids", "back"
    ) == [
        (doc_id, reference.encode(doc or ""), doc or "")
        for doc_id, doc in enumerate(texts)
    ]
    checked_df = documents(spark, [None, "a b", "a▁b"]).withColumn(
        "x", tokenizer.encode_checked("text")
    )
    assert values(checked_df, "doc_id", "x.round_trip") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []
    edge_case_df = spark.createDataFrame(
        [(None,), ([1, None, 272, 0, 258, 99_999, 2],)], "ids array<int>"
    )
    assert values(edge_case_df.select(tokenizer.decode("ids").alias("text"))) == [
        "",
        "the ⁇ � ⁇ ",
    ]


def simulate_deficit_scheduling(
    queues: list[int], totals: list[int], packet_size: int
) -> list[int]:
    """Return each token's queue by simulating deficit round robin between recursive halves."""
    if len(queues) == 1:
        return queues * totals[queues[0]]
    middle = len(queues) // 2
    halves = [
        simulate_deficit_scheduling(half, totals, packet_size)
        for half in (queues[:middle], queues[middle:])
    ]
    smaller, larger = sorted(halves, key=len)
    share = Fraction(len(smaller), len(smaller + larger) or 1)
    deficit = 0
    send_order = []
    while smaller and larger:
        deficit += share
        sender = smaller if 2 * deficit > 1 else larger
        deficit -= sender is smaller
        send_order += sender[:packet_size]
        del sender[:packet_size]
    return send_order + smaller + larger


@pytest.mark.parametrize("packet", [1, 4])
def test_closed_form_schedule_matches_deficit_round_robin(packet):
    totals = np.array([0, 700, 90, 333, 8, 0, 21, 0])
    schedule = RoundRobin.of(totals, np.maximum(totals, 1) / totals.sum(), packet)
    send_order = np.array(
        simulate_deficit_scheduling([*range(8)], totals.tolist(), packet)
    )
    steps = np.arange(1, len(send_order) + 1)
    by_window = np.lexsort([send_order, np.arange(len(send_order)) // 10])
    for queue, total in enumerate(totals):
        sent, sent_by_lower_queues = schedule.state(
            np.full(len(send_order), queue), steps
        )
        assert np.array_equal(
            [sent, sent_by_lower_queues],
            np.cumsum([send_order == queue, send_order < queue], axis=1),
        )
        _, turn_starts, windows, offsets = schedule.turns(
            *np.array([[queue], [0], [total]]), 10
        )
        positions = np.flatnonzero(send_order[by_window] == queue)
        assert np.array_equal(windows, np.unique(positions // 10))
        assert np.array_equal(10 * windows + offsets, positions[turn_starts])


def test_large_schedule_preserves_queue_shares_until_exhausted():
    rng = np.random.default_rng(0)
    totals = rng.integers(10**10, 10**11, 300)
    weights = rng.uniform(1, 3, 300)
    schedule = RoundRobin.of(totals, weights, 1)
    queues = np.arange(300)
    for start in rng.integers(totals.sum(), size=50):
        before, after = (
            schedule.state(queues, np.full(300, start + n))[0] for n in (0, 2048)
        )
        active_weights = weights * (before < totals)
        assert (after - before).sum() == 2048
        assert (
            np.abs(after - before - 2048 * active_weights / active_weights.sum()).max()
            < 2.5
        )
    assert np.array_equal(
        schedule.state(queues, np.full(300, totals.sum() + 5))[0], totals
    )


def test_packing_fills_windows_and_preserves_mixture_and_tokens(spark):
    texts = [text(seed, 50 + seed) for seed in range(120)] + [
        text(0, 9000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, texts, source=["web", "web", "books"] * 40 + ["web"] + [None] * 8
    )
    options = {"length": 256, "mixture": {"web": 5, "books": 15}, "packet": 4}
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_LEVEL), 1, segment_tokens=3000, **options
    )
    pdf = packed_df.toPandas().sort_values(["doc_id", "start"])
    by_document = pdf.groupby("doc_id")
    assert [
        unpacked(ids) for ids in by_document["ids"].sum()
    ] == encode_with_reference_tokenizer(WORD_LEVEL, texts, 1)
    assert (by_document["length"].cumsum() - pdf["length"] == pdf["start"]).all()
    assert (by_document["length"].transform("sum") == pdf["doc_tokens"]).all()

    pdf = pdf.sort_values(["sequence_id", "offset"])
    by_window = pdf.groupby("sequence_id")
    assert (by_window["length"].cumsum() - pdf["length"] == pdf["offset"]).all()
    assert set(by_window["length"].sum()[:-1]) == {256}
    book_counts = pdf[pdf["source"] == "books"].groupby("sequence_id")["length"].sum()
    assert (
        list(book_counts.index) == [*range(len(book_counts))]
        and book_counts[:-1].between(184, 196).all()
    )
    sequences = [
        ids
        for _, ids in values(assemble_sequences(packed_df, 256), "sequence_id", "ids")
    ]
    assert sequences == [ids.ljust(4 * 256, b"\0") for ids in by_window["ids"].sum()]
    single_partition_df = pack_documents(
        docs.coalesce(1), resolve_tokenizer_path(WORD_LEVEL), 1, **options
    )
    assert values(single_partition_df) == values(packed_df)


def test_packing_handles_many_sources_and_null_or_duplicate_ids(spark):
    docs = documents(
        spark, ["word"] * 300, [None, 1] * 150, source=[*map(str, range(300))]
    )
    packed_df = pack_documents(docs, resolve_tokenizer_path(WORD_LEVEL), 1)
    expected = [(0, offset, 2) for offset in range(0, 600, 2)]
    assert values(packed_df, "sequence_id", "offset", "length") == expected
    assert (
        pack_documents(docs.limit(0), resolve_tokenizer_path(WORD_LEVEL), 1).collect()
        == []
    )


def test_windows_match_mixture_of_300_sources(spark):
    sources = [f"source {i}" for i in range(300)]
    mixture = {name: 1 + i % 2 for i, name in enumerate(sources)}
    docs = documents(
        spark, ["word " * 50 * mixture[name] for name in sources], source=sources
    )
    pdf = pack_documents(
        docs, resolve_tokenizer_path(WORD_LEVEL), 1, mixture=mixture
    ).toPandas()
    token_counts = pdf.pivot_table("length", "sequence_id", "source", "sum", 0)[
        sources
    ].head(10)
    assert (
        np.abs(
            token_counts.to_numpy() - 2048 / 450 * np.array([*mixture.values()])
        ).max()
        < 2.5
    )


def test_rare_sources_are_spread_evenly_and_large_packets_limit_fragmentation(spark):
    docs = documents(
        spark, ["a b c"] * 2000, source=[str(i % 100) for i in range(2000)]
    )
    pdf = pack_documents(
        docs, resolve_tokenizer_path(WORD_LEVEL), 1, length=16
    ).toPandas()
    rounds_by_source = (pdf["sequence_id"] // 25).groupby(pdf["source"]).agg(sorted)
    assert rounds_by_source.tolist() == [[*range(20)]] * 100

    long_docs = documents(
        spark, [text(seed, 3000) for seed in range(8)], source=[*"abcdabcd"]
    )
    packed_df = pack_documents(
        long_docs, resolve_tokenizer_path(WORD_LEVEL), 1, length=512, packet=512
    )
    assert np.median(values(packed_df, "length")) == 512


def test_long_texts_without_spaces_encode_within_time_limit():
    path = resolve_tokenizer_path(PIECES)
    rng = Random(0)
    reference = SentencePieceProcessor(path)
    model = load_piece_model(path)
    texts = [
        "".join(prose(0, 100_000)),
        "".join(rng.choices("梦的一是不了人+/Aa9", k=200_000)),
    ]
    texts += ["a" * 2001, "abc" * 700, "=" * 999 + "x" + "-" * 777]
    start = time.process_time()
    encoded = encode_words(model, pa.array([f" {doc}".encode() for doc in texts]))
    assert time.process_time() - start < 20
    assert [unpacked(ids) for ids in encoded.to_pylist()] == reference.encode(texts)


@pytest.fixture(scope="module")
def stored(small) -> dict[int, str | None]:
    table = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_query_returns_offsets_and_checksums(spark, small, stored):
    tokens = encode_with_reference_tokenizer(BYTE_LEVEL, stored.values(), 2)
    lengths = [*map(len, tokens)]
    expected = zip(
        stored, accumulate(lengths, initial=0), lengths, map(checksum, tokens)
    )
    assert values(queries.token_files(spark, small)) == list(expected)


def test_sentence_pieces_query_matches_reference_ids(spark, small, stored):
    reference = SentencePieceProcessor(resolve_tokenizer_path(PIECES))
    tokens = reference.encode([doc or "" for doc in stored.values()])
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in zip(stored, tokens)]
    assert values(queries.sentence_pieces(spark, small)) == expected


def test_packing_query_covers_each_token_and_position_once(spark, small, stored):
    tokens = dict(
        zip(stored, encode_with_reference_tokenizer(WORD_LEVEL, stored.values(), 1))
    )
    covered_tokens, positions = [], []
    for row in queries.mixture_packing(spark, small).collect():
        ids, global_offset = tokens[row.doc_id], 2048 * row.sequence_id + row.offset
        assert row.ids_crc32 == checksum(ids[row.start : row.start + row.length])
        assert row.doc_tokens == len(ids) and row.offset + row.length <= 2048
        covered_tokens += [(row.doc_id, row.start + i) for i in range(row.length)]
        positions += range(global_offset, global_offset + row.length)
    assert sorted(covered_tokens) == [
        (doc_id, i) for doc_id, ids in tokens.items() for i in range(len(ids))
    ]
    assert sorted(positions) == [*range(len(positions))]
