"""Read records from any byte range of a CSV file whose quoted fields may contain newlines.

Only odd-length runs of quotes affect the quote state. A run after a comma or line feed *toggles*
the state: it opens a field or closes the open one. Any other run *resets* it: the run closes a
field or is literal text, so no field is open afterwards. To tell whether a range starts in a quoted
field, scan back to the last reset, usually a few bytes away, and count the toggles since.
"""

import io
import math
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbook.formats.storage import Storage

QUOTE, COMMA, LINE_FEED = b'",\n'
COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")
CHUNK_BYTES = 4 << 20
INITIAL_SCAN_BYTES = 64 << 10


def starts_in_quoted_field(
    file: BinaryIO,
    offset: int,
    max_record_bytes: int,
    scan_bytes: int = INITIAL_SCAN_BYTES,
) -> bool:
    """Return whether the line at `offset` starts inside a quoted field.

    The backward scan also stops after more than `max_record_bytes` without an odd-length quote run.
    """
    toggle_count = gap_bytes = 0
    while offset > 0 and gap_bytes <= max_record_bytes:
        start = offset - scan_bytes if offset - scan_bytes > len(BOM_UTF8) else 0
        file.seek(start)
        window = file.read(offset - start)
        window = window.lstrip(b'"') if start else b"\n" + window.removeprefix(BOM_UTF8)
        _check_size(offset - start - len(window), max_record_bytes)
        runs, is_toggle = _find_odd_quote_runs(np.frombuffer(window, np.uint8))
        if not is_toggle.all():
            return (toggle_count + np.argmin(is_toggle[::-1])) % 2 == 1
        toggle_count = toggle_count + len(runs)
        gap_bytes = runs[0] if len(runs) else gap_bytes + len(window)
        offset = offset - len(window) if start else 0
        scan_bytes = 2 * min(scan_bytes, max_record_bytes)
    return toggle_count % 2 == 1


def find_record_starts(lines: bytes, in_quotes: bool) -> np.ndarray:
    """Return record start offsets in complete lines, including the end if a record starts there."""
    data = np.frombuffer(b"\n" + lines, np.uint8)
    runs, is_toggle = _find_odd_quote_runs(data)
    toggle_counts = np.cumsum(is_toggle)
    counts_at_reset = np.maximum.accumulate(
        np.where(is_toggle, -int(in_quotes), toggle_counts)
    )
    is_open = np.insert((toggle_counts - counts_at_reset) % 2, 0, in_quotes)
    newline_offsets = np.flatnonzero(data == LINE_FEED)
    return newline_offsets[is_open[runs.searchsorted(newline_offsets)] == 0]


def read_records_in_range(
    file: BinaryIO,
    start: int,
    end: float,
    max_record_bytes: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.Array]:
    """Yield the records that follow a line feed in [start, end), without line terminators.

    This assigns every record except the first (the header) to exactly one range.
    """
    if start:
        file.seek(start)
    skipped = file.readline(max_record_bytes + 1)
    _check_size(len(skipped), max_record_bytes)
    offset, lines = start + len(skipped), b""
    lookback_file = file if start else io.BytesIO(skipped)
    in_quotes = starts_in_quoted_field(
        lookback_file, offset, max_record_bytes, min(chunk_bytes, INITIAL_SCAN_BYTES)
    )
    lookback_file.seek(offset)
    while offset <= end and (
        chunk := file.read(chunk_bytes) + file.readline(max_record_bytes + 1)
    ):
        lines += chunk
        starts = find_record_starts(lines, in_quotes)
        _check_size(
            np.diff(starts, prepend=0, append=len(lines)).max(), max_record_bytes
        )
        if len(starts):
            yield _split_records(
                lines, starts[: starts.searchsorted(end - offset, "right") + 1]
            )
            offset = offset + int(starts[-1])
            lines = lines[starts[-1] :]
            in_quotes = False
    if lines and offset <= end and not in_quotes:
        yield _split_records(lines, np.array([0, len(lines)]))


def read_ranges(
    storage: Storage, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `record` values for each input byte range (`file`, `start`, `end`).

    Compressed files are not splittable, so the first range reads the entire file.
    """
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        path = byte_range["file"]
        start = byte_range["start"]
        end = byte_range["end"]
        if not path.endswith(COMPRESSED_EXTENSIONS):
            file = storage.open(path)
        elif start == 0:
            file = storage.system.open_input_stream(storage.locate(path))
            end = math.inf
        else:
            continue
        with io.BufferedReader(file, INITIAL_SCAN_BYTES) as reader:
            try:
                for records in read_records_in_range(
                    reader, start, end, max_record_bytes
                ):
                    yield pa.record_batch({"record": records})
            except ValueError as error:
                raise ValueError(f"{error} in {path}") from None


def _find_odd_quote_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset before each odd-length quote run and whether the run toggles the state.

    The first byte of `data` must not be a quote.
    """
    before_run, run_ends = (
        np.flatnonzero(np.diff(data == QUOTE, append=False)).reshape(-1, 2).T
    )
    runs = before_run[(run_ends - before_run) % 2 == 1]
    return runs, (data[runs] == COMMA) | (data[runs] == LINE_FEED)


def _split_records(lines: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(lines)]
    return pc.ascii_rtrim(
        pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers), "\r\n"
    )


def _check_size(size: int, limit: int) -> None:
    if size > limit:
        raise ValueError(f"A quote is never closed or a record has over {limit} bytes")
