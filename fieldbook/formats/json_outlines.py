"""Locate blocks of complete records in JSON lines that are too large to fit in memory.

A line's outline is its text with the contents of each list replaced by *split points*: the file
offsets of the list's two brackets and of some of the commas between its items. For example,
`{"a":[{"n":1},{"n":2}]}` may become `{"a":[5,13,21]}`. Any task can then fetch complete items by
reading the bytes between two adjacent split points.

Byte ranges of a file are outlined independently, given only the `ParserState` at the start of each.
That state is a running sum of the statistics (`RANGE_STATS_SCHEMA`) of the preceding ranges.
"""

import io
import re
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from fieldbook.formats.storage import Storage

# `depths` and `lists` each hold a range's net change in nesting depth for two cases: starting
# outside a string and starting inside one.
RANGE_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "line_breaks": pa.int64(),
        "quotes": pa.int64(),
        "depths": pa.list_(pa.int64()),
        "lists": pa.list_(pa.int64()),
    }
)
OUTLINE_PARTS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "line_no": pa.int64(),
        "text": pa.string(),
        "text_bytes": pa.int64(),
    }
)
BLOCK_BYTES = 256 << 10
CHUNK_BYTES = 1 << 20
LOOK_BACK_BYTES = 256
MAX_TEXT_BYTES = 16 << 20
TEXT_LIMIT_MESSAGE = f"A line has over {MAX_TEXT_BYTES} bytes outside its lists"
LINES_PER_BATCH = 1000
# Blocks that start within the same window of this size are coalesced into a single read.
FETCH_BYTES = 2 << 20

QUOTE, COMMA = b'",'
STRUCTURAL_BYTE_MASK = bytes(byte in b'",[]{}' for byte in range(256))
CLOSING_TO_OPENING_BRACKET = bytes.maketrans(b"]}", b"[{")
DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


class ExcludedContainers(NamedTuple):
    """Containers to omit from an outline: the outermost ones that start with a byte in `openers`.

    Those nested inside exactly `depth` other containers are split at item boundaries.
    """

    depth: int
    openers: bytes
    block_bytes: int = BLOCK_BYTES

    def steps(self) -> np.ndarray:
        """Return a lookup table of each byte's change to container depth and list depth."""
        return np.stack(
            [
                DEPTH_DELTAS,
                DEPTH_DELTAS
                * np.isin(list(CLOSING_TO_OPENING_BRACKET), list(self.openers)),
            ]
        )


class ParserState(NamedTuple):
    """Parser state at a byte offset: line number, in-string flag, and container and list depths."""

    line_no: int = 1
    in_string: bool = False
    depth: int = 0
    lists: int = 0


class OutlineBuilder:
    """Incrementally builds the outline of one line, starting from a given parser state."""

    def __init__(self, lists: ExcludedContainers, place: ParserState) -> None:
        self.lists = lists
        self.steps = lists.steps()
        self.text = bytearray()
        self.text_bytes = 0
        self.line_no = place.line_no
        self.in_string = place.in_string
        self.nesting = np.array([[place.depth], [place.lists]])
        # Split a list opened in an earlier range at its first comma in this range.
        self.last_cut = -lists.block_bytes if place.lists > 0 else None

    def feed(self, chunk: bytes, offset: int) -> None:
        """Process the chunk at a file offset. It must not end inside an escape sequence."""
        brackets, commas = self._structure(chunk)
        commas, copy_start = commas + offset, 0
        for bracket_pos in brackets.tolist():
            if chunk[bracket_pos] in self.lists.openers:
                self._keep(chunk[copy_start : bracket_pos + 1])
                self.last_cut = offset + bracket_pos
                self.text += b"%d" % self.last_cut
            else:
                self._cut(commas[: commas.searchsorted(offset + bracket_pos)])
                self.text += b",%d" % (offset + bracket_pos)
                self.last_cut, copy_start = None, bracket_pos
        if self.last_cut is None:
            self._keep(chunk[copy_start:])
        else:
            self._cut(commas)

    def part(self) -> dict:
        """Return the outline so far as the line-level columns of `OUTLINE_PARTS_SCHEMA`."""
        text = self.text.decode(errors="replace")
        return {"line_no": self.line_no, "text": text, "text_bytes": self.text_bytes}

    def _structure(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Advance the parser and return the positions of list brackets and item-level commas."""
        positions, chars, quoted = _find_structural_chars(chunk, self.in_string)
        deltas = self.steps.take(chars, axis=1) * ~quoted
        depth, list_depth = self.nesting + np.cumsum(deltas, axis=1)
        self.in_string ^= np.count_nonzero(chars == QUOTE) % 2 == 1
        self.nesting += deltas.sum(axis=1, keepdims=True)
        is_boundary = (deltas[1] != 0) & (list_depth + (deltas[1] < 0) == 1)
        return (
            positions[is_boundary],
            positions[(chars == COMMA) & ~quoted & (depth == self.lists.depth + 1)],
        )

    def _cut(self, commas: np.ndarray) -> None:
        while (
            index := commas.searchsorted(self.last_cut + self.lists.block_bytes)
        ) < len(commas):
            self.last_cut = int(commas[index])
            self.text += b",%d" % self.last_cut

    def _keep(self, text: bytes) -> None:
        self.text += text
        self.text_bytes += len(text)
        if self.text_bytes > MAX_TEXT_BYTES:
            raise ValueError(TEXT_LIMIT_MESSAGE)


def survey_range(
    file: BinaryIO, lists: ExcludedContainers, span: dict
) -> Iterator[dict]:
    """Count a byte range's line breaks, and the quotes and depth changes after the last one."""
    deltas = lists.steps()
    line_breaks = 0
    quote_count = 0
    net_deltas = np.zeros((2, 2), np.int64)
    for _, chunk in _read_chunks(file, span, CHUNK_BYTES):
        if chunk.endswith(b"\n"):
            line_breaks = line_breaks + 1
            quote_count = 0
            net_deltas = np.zeros_like(net_deltas)
            continue
        _, chars, quoted = _find_structural_chars(chunk, quote_count % 2 == 1)
        counts = [np.bincount(chars[mask], minlength=256) for mask in (~quoted, quoted)]
        net_deltas += deltas @ np.transpose(counts)
        quote_count += np.count_nonzero(chars == QUOTE)
    depths, list_depths = net_deltas.tolist()
    yield {
        "line_breaks": line_breaks,
        "quotes": quote_count,
        "depths": depths,
        "lists": list_depths,
    }


def outline_range(
    file: BinaryIO,
    lists: ExcludedContainers,
    span: dict,
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[dict]:
    """Yield a partial outline for each line that overlaps a byte range.

    `span["place"]` is the initial parser state. Lines are independent and need not be valid JSON.
    """
    builder = OutlineBuilder(lists, ParserState(**span["place"] or {}))
    for offset, chunk in _read_chunks(file, span, piece_bytes):
        builder.feed(chunk, offset)
        if chunk.endswith(b"\n"):
            yield builder.part()
            builder = OutlineBuilder(lists, ParserState(builder.line_no + 1))
    if builder.text:
        yield builder.part()


def scan_ranges(
    scan: Callable[[BinaryIO, ExcludedContainers, dict], Iterator[dict]],
    schema: pa.Schema,
    storage: Storage,
    lists: ExcludedContainers,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `scan` to batches of byte ranges, each of which specifies its `file`.

    Output batches use `schema`, either `RANGE_STATS_SCHEMA` or `OUTLINE_PARTS_SCHEMA`.
    """

    def scan_range(span: dict) -> Iterator[dict]:
        with io.BufferedReader(storage.open(span["file"]), CHUNK_BYTES) as file:
            try:
                yield from (span | result for result in scan(file, lists, span))
            except ValueError as error:
                raise ValueError(f"{error} in {span['file']}") from None

    rows = (
        row
        for batch in batches
        for span in batch.to_pylist()
        for row in scan_range(span)
    )
    for batch_rows in batched(rows, LINES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), schema)


def fetch_blocks(
    storage: Storage, batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    """Yield the text between split points for (file, start, end) columns, coalescing reads."""
    for columns in batches:
        blocks = zip(*(column.to_pylist() for column in columns), strict=True)
        for (path, _), group in groupby(
            blocks, lambda block: (block[0], block[1] // FETCH_BYTES)
        ):
            _, starts, ends = zip(*group, strict=True)
            read_offset = min(starts)
            with storage.open(path) as file:
                data = file.read_at(max(ends) - read_offset, read_offset)
            spans = zip(starts, ends, strict=True)
            texts = [
                data[start + 1 - read_offset : end - read_offset]
                for start, end in spans
            ]
            yield pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )


def _read_chunks(
    file: BinaryIO, span: dict, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a range's (offset, chunk) pairs. Chunks never span lines or split escape sequences."""
    end = _find_safe_boundary(file, span["end"])
    offset = _find_safe_boundary(file, span["start"])
    file.seek(offset)
    while offset < end and (chunk := file.readline(min(piece_bytes, end - offset))):
        if chunk.endswith(b"\\") and _mask_escapes(chunk).endswith(b"\\"):
            chunk += file.read(1)
        yield offset, chunk
        offset += len(chunk)


def _find_safe_boundary(file: BinaryIO, offset: int) -> int:
    """Return the first position at or after `offset` that splits no escape or UTF-8 character."""
    if not offset:
        return 0
    run_start, before_run = offset, b""
    while run_start and not before_run:
        window_start = file.seek(max(run_start - LOOK_BACK_BYTES, 0))
        before_run = file.read(run_start - window_start).rstrip(b"\\")
        run_start = window_start + len(before_run)
    file.seek(offset)
    escaped = file.read((offset - run_start) % 2)
    return offset + len(escaped) + re.match(rb"[\x80-\xbf]*", file.read(3)).end()


def _find_structural_chars(
    chunk: bytes, in_string: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, byte values and in-string flags of quotes, commas and brackets."""
    data = _mask_escapes(chunk)
    positions = np.flatnonzero(
        np.frombuffer(data.translate(STRUCTURAL_BYTE_MASK), bool)
    )
    chars = np.frombuffer(data, np.uint8)[positions]
    return positions, chars, np.logical_xor.accumulate(chars == QUOTE) ^ in_string


def _mask_escapes(chunk: bytes) -> bytes:
    return chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__")
