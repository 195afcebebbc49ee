"""Read and write a corpus as range-coded token ids, sorted by `doc_id`.

The files are Parquet with one row per block: `part` (partition id), `offset` (token offset within
the partition), `n_tokens` and `block`. The coder's model is reset for each block, so blocks can be
decoded independently. Block layout:

    magic "FBT1" | document count u32 | token ids crc32 u32 | doc_id i64 each | token count u32 each
    | token ids encoded by `range_coder` | crc32 of all preceding bytes u32      (all little-endian)
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm import range_coder
from fieldbook.llm.arrays import sizes_to_offsets, slices_by_size
from fieldbook.llm.tokenization import TOKEN_ID_DTYPE, BroadcastTokenizer, pack_ids

BLOCKS_SCHEMA = "part int, offset long, n_tokens long, block binary"
MAGIC = b"FBT1"
HEADER = "<4sII"
HEADER_BYTES = 12
CHECKSUM_BYTES = 4
# Blocks are large and incompressible, so the row group size must be checked after every row.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a block fails magic number or checksum validation."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 22,
) -> None:
    """Tokenize each full `text` with a `tokenizers` file and write the ids to a new directory.

    `end_id` is appended to each document, so a null or empty text produces only that token.
    Documents never span blocks, and none starts beyond `block_tokens` within a block. Rows with a
    duplicate `doc_id` are all written, ordered by text hash. Rows with a null `doc_id` and any
    other columns are dropped. Empty input produces a directory with no blocks.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for batch, token_ids, doc_offsets in tokenizer.documents(batches, end_id):
            doc_ids = np.asarray(batch["doc_id"])
            token_counts = np.diff(doc_offsets)
            for rows in slices_by_size(token_counts, block_tokens):
                tokens = token_ids[doc_offsets[rows.start] : doc_offsets[rows.stop]]
                block = pack_block(doc_ids[rows], token_counts[rows], tokens)
                row = {
                    "part": partition_id,
                    "offset": [offset],
                    "n_tokens": [len(tokens)],
                    "block": [block],
                }
                yield pa.record_batch(row)
                offset += len(tokens)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode_blocks, BLOCKS_SCHEMA)
        .write.options(**PARQUET_OPTIONS)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are packed as little-endian uint32. A corrupt block fails the job.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"], batch["block"], strict=True):
                doc_ids, token_counts, token_ids = unpack_block(block.as_py())
                offsets = sizes_to_offsets(token_counts)
                columns = [
                    doc_ids,
                    start.as_py() + offsets[:-1],
                    token_counts,
                    pack_ids(token_ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    # The unpartitioned window only processes one row per write task.
    partition_tokens = F.sum("n_tokens")
    partition_offsets = blocks.groupBy("part").agg(
        (F.sum(partition_tokens).over(Window.orderBy("part")) - partition_tokens).alias(
            "before"
        )
    )
    return (
        blocks.join(F.broadcast(partition_offsets), "part")
        .select((F.col("before") + F.col("offset")).alias("start"), "block")
        .mapInArrow(decode_blocks, "doc_id long, start long, n_tokens long, ids binary")
    )


def pack_block(
    doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialise tokenized documents into a checksummed block."""
    header = struct.pack(
        HEADER,
        MAGIC,
        len(doc_ids),
        zlib.crc32(token_ids.astype(TOKEN_ID_DTYPE, copy=False)),
    )
    index = doc_ids.astype("<i8").tobytes() + token_counts.astype("<u4").tobytes()
    body = header + index + range_coder.encode(token_ids)
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate and decode a block into document ids, per-document token counts and token ids."""
    body = block[:-CHECKSUM_BYTES]
    checksum = block[-CHECKSUM_BYTES:]
    if not body.startswith(MAGIC) or checksum != _checksum(body):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, n_docs, ids_checksum = struct.unpack_from(HEADER, body)
    doc_ids = np.frombuffer(body, "<i8", n_docs, HEADER_BYTES)
    token_counts = np.frombuffer(body, "<u4", n_docs, HEADER_BYTES + doc_ids.nbytes)
    token_ids = range_coder.decode(
        body[HEADER_BYTES + doc_ids.nbytes + token_counts.nbytes :]
    )
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return doc_ids.copy(), token_counts.astype(np.int64), token_ids


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(CHECKSUM_BYTES, "little")
