"""Pack documents into fixed-length training sequences, each with a target mixture of sources.

Each source is a token queue holding its documents in shuffled order. Deficit `round_robin`
schedules the queues. The scheduled tokens fill consecutive sequences without padding, and deficits
carry over between sequences. Each task resumes from the deficits left by the preceding sequences,
so the result does not depend on the partitioning.

A source with less than one token per sequence cannot appear in every sequence. Such sources share
one queue, in which an inner round-robin interleaves whole documents. This preserves every source's
share, while the sequence length bounds the number of queues.
"""

import json
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.arrays import sizes_to_offsets, run_start_mask
from fieldbook.llm.round_robin import RoundRobin
from fieldbook.llm.texts import Texts
from fieldbook.llm.tokenization import TOKEN_ID_DTYPE, BroadcastTokenizer, pack_ids
from fieldbook.sources.workspace import materialize

PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, ids binary"
)
RARE_SOURCES = 0
SEGMENT_TOKENS = 1 << 21
SHORT_ID_DTYPE = np.dtype("<u2")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    mixture: Mapping[str, float] | None = None,
    packet: int = 1,
    segment_tokens: int = SEGMENT_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it across sequences of `length` tokens.

    Returns `PIECES_SCHEMA` rows: each piece's position in its document and sequence, and its `ids`
    as little-endian unsigned 32-bit integers. Every token is in exactly one piece, and every
    sequence but the last is full. `mixture` sets target shares; unlisted sources keep their share
    of the corpus. A source's token count per sequence is within about two `packet`s of its target
    until it is exhausted, when the others take over its share. A larger packet therefore trades
    mixture accuracy for longer pieces: with `packet=length`, whole sequences come from one source
    and later sequences make up the deficit.

    Null is treated as a regular source. A null or empty text yields only the end id. Rows with a
    null or duplicate id are packed normally, other columns are ignored, and empty input returns no
    rows.
    """
    mixture, packet = dict(mixture or {}), min(packet, length)
    if packet < 1 or any(share <= 0 for share in mixture.values()):
        raise ValueError("The length, the packet and every share must be positive")
    broadcast_tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
    )
    tokens = materialize(
        texts.mapInArrow(
            partial(_tokenize, broadcast_tokenizer, end_id),
            "doc_id long, source string, size long, ids binary",
        )
    )
    queue, totals, weights = _plan_queues(tokens, mixture, length)
    schedule = RoundRobin.of(totals, weights, packet)
    # Segments are ranges of `turn`, the 64-bit sort key of every queue.
    segment = F.shiftright(
        "turn", 64 - max(int(totals.sum() // segment_tokens).bit_length(), 1)
    )
    queued = tokens.withColumns({"queue": queue, "turn": F.xxhash64("doc_id", "size")})
    if totals[RARE_SOURCES]:
        is_rare = F.col("queue") == RARE_SOURCES
        queued = queued.filter(~is_rare).unionByName(
            _interleave_sources(queued.filter(is_rare), segment)
        )
    queued = queued.withColumn("segment", segment)
    token_count = F.sum("size")
    queue_window = Window.partitionBy("queue").orderBy("segment")
    queue_offsets = queued.groupBy("segment", "queue").agg(
        (F.sum(token_count).over(queue_window) - token_count).alias("head")
    )
    queue_offsets = queue_offsets.toDF("part", "queue", "head").groupBy("part")
    return (
        queued.groupBy("segment")
        .cogroup(queue_offsets)
        .applyInArrow(
            lambda segment_docs, offsets: _split_segment(
                segment_docs, offsets, schedule, length
            ),
            PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    The last sequence is padded to `length`, unless its token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_count = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(token_count) == 1, 0)
        .otherwise(length - token_count)
        .cast("int")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.concat(token_ids, pad_bytes).alias("ids"),
        )
    )


def _tokenize(
    shared: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents, using 16-bit ids when they fit to halve storage and shuffle size."""
    for batch, ids, offsets in shared.documents(batches, end_id):
        packed = pack_ids(
            ids,
            offsets,
            SHORT_ID_DTYPE if max(shared.ids, end_id + 1) <= 2**16 else TOKEN_ID_DTYPE,
        )
        columns = [batch["doc_id"], batch["source"], np.diff(offsets), packed]
        yield pa.record_batch(columns, ["doc_id", "source", "size", "ids"])


def _plan_queues(
    tokens: DataFrame, mixture: dict[str, float], length: int
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return a column assigning rows to queues, plus each queue's token count and weight."""
    source, size = F.col("source"), F.col("size")
    total_tokens = tokens.agg(F.sum(size)).first()[0] or 0
    source_sizes = tokens.groupBy(source).agg(F.sum(size).alias("size"))
    dedicated_queues = (
        source_sizes.filter(source.isin(*mixture) | (size * length >= total_tokens))
        .orderBy(source)
        .collect()
    )
    totals = np.array(
        [
            total_tokens - sum(row.size for row in dedicated_queues),
            *(row.size for row in dedicated_queues),
        ]
    )
    shares = np.maximum(totals, 1) / max(total_tokens, 1)
    weights = [
        shares[0],
        *map(mixture.get, (row.source for row in dedicated_queues), shares[1:]),
    ]
    # Wrap each name in an array to make the lookup null-safe.
    source_names = F.from_json(
        F.lit(json.dumps([[row.source] for row in dedicated_queues])),
        "array<array<string>>",
    )
    return F.array_position(source_names, F.array(source)), totals, np.array(weights)


def _interleave_sources(docs: DataFrame, segment: Column) -> DataFrame:
    """Reassign the `turn` sort key to interleave sources in proportion to their size.

    The key is the document's relative position within its source. Each source starts with a
    different deficit, so that they are not all scheduled at once.
    """
    keys = ["origin", "segment"]
    token_count = F.sum("size")
    segmented = docs.withColumns({"origin": F.xxhash64("source"), "segment": segment})
    source_window = Window.partitionBy("origin")
    source_offsets = segmented.groupBy(keys).agg(
        (F.sum(token_count).over(source_window.orderBy("segment")) - token_count).alias(
            "head"
        ),
        F.sum(token_count).over(source_window).alias("total"),
    )
    segment_window = Window.partitionBy(*keys).orderBy("turn", "doc_id", "ids")
    running_total = F.col("head") + token_count.over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    relative_position = (
        running_total - F.col("size") * (F.col("origin") / 2.0**64 + 0.5)
    ) / F.col("total")
    sort_key = ((relative_position - 0.5) * (2.0**64 - 2.0**12)).cast("long")
    return (
        segmented.join(source_offsets, keys)
        .withColumn("turn", sort_key)
        .select(*docs.columns)
    )


def _split_segment(
    docs: pa.Table, queue_offsets: pa.Table, schedule: RoundRobin, length: int
) -> pa.Table:
    """Split one segment's documents into pieces, given its start offset in each queue."""
    docs = docs.sort_by(
        [(name, "ascending") for name in ("queue", "turn", "doc_id", "ids")]
    )
    queues = docs["queue"].to_numpy()
    sizes = docs["size"].to_numpy()
    doc_offsets = sizes_to_offsets(sizes)
    first_rows = np.flatnonzero(run_start_mask(queues))
    local_offsets = doc_offsets[np.append(first_rows, len(docs))]
    queue_starts = queue_offsets.sort_by("queue")["head"].to_numpy()
    turns = schedule.turns(
        queues[first_rows], queue_starts, queue_starts + np.diff(local_offsets), length
    )
    queue_idx, first_tokens, sequence_ids, sequence_offsets = turns
    turn_starts = local_offsets[queue_idx] + first_tokens - queue_starts[queue_idx]
    piece_offsets = np.union1d(turn_starts, doc_offsets)
    doc_idx, turn_idx = (
        offsets.searchsorted(piece_offsets[:-1], "right") - 1
        for offsets in (doc_offsets, turn_starts)
    )
    data = Texts.of(docs["ids"]).data
    pieces = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "source": docs["source"].take(doc_idx),
        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": sizes[doc_idx],
        "sequence_id": sequence_ids[turn_idx],
        "offset": sequence_offsets[turn_idx]
        + piece_offsets[:-1]
        - turn_starts[turn_idx],
        "ids": pack_ids(data.view(f"<u{len(data) // doc_offsets[-1]}"), piece_offsets),
    }
    return pa.table(pieces)
