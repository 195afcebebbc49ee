"""Tests that record boundaries are preserved for any file split. No Spark session is required."""

import csv
import io
import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.formats.csv_ranges import read_records_in_range
from fieldbook.formats.json_documents import DocumentBlock, serialize_document
from fieldbook.formats.json_outlines import (
    CHUNK_BYTES,
    ExcludedContainers,
    outline_range,
)
from fieldbook.formats.storage import Storage

SPECIAL_CHAR_TEXT = st.text('"\\,[]{}:\n\r aé', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, inner, max_size=3),
    max_leaves=6,
)


class ByteCountingFile(io.BytesIO):
    """An in-memory file that tracks the number of bytes read."""

    bytes_read = 0

    def read(self, size=-1):
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def read_records_by_range(
    file: io.BytesIO, range_bytes: int, chunk_bytes: int, limit: int = 1000
) -> list[str]:
    records = []
    for start in range(0, len(file.getvalue()), range_bytes):
        file.seek(0)
        for batch in read_records_in_range(
            file, start, start + range_bytes, limit, chunk_bytes
        ):
            records += batch.to_pylist()
    return records


def get_outline_lines(
    data: bytes, excluded: ExcludedContainers, chunk_bytes: int = CHUNK_BYTES
) -> list[str]:
    full_range = {"start": 0, "end": len(data), "place": None}
    parts = outline_range(io.BytesIO(data), excluded, full_range, chunk_bytes)
    return [part["text"].strip() for part in parts]


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=2, max_size=3), min_size=1, max_size=8
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["utf-8", "utf-8-sig"]),
    st.booleans(),
    st.integers(1, 40),
    st.integers(1, 20),
)
def test_each_csv_record_is_read_exactly_once(
    rows, newline, encoding, omit_final_newline, range_bytes, chunk_bytes
):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=newline).writerows(rows)
    data = (
        buffer.getvalue()
        .removesuffix(newline if omit_final_newline else "")
        .encode(encoding)
    )
    records = read_records_by_range(io.BytesIO(data), range_bytes, chunk_bytes)
    assert [parse_csv(record) for record in records] == [[row] for row in rows[1:]]


@settings(max_examples=500, deadline=None)
@given(st.text('"",\na', max_size=60), st.integers(1, 20), st.integers(1, 9))
def test_stray_quote_handling_matches_sequential_reader(text, range_bytes, chunk_bytes):
    text += 'a"\n'
    records = read_records_by_range(io.BytesIO(text.encode()), range_bytes, chunk_bytes)
    assert [row for record in records for row in parse_csv(f"{record}\n")] == parse_csv(
        text
    )[1:]


@pytest.mark.parametrize("line", [b"no,quotes,here\n", b'"a\nb","c"\n'])
def test_range_reads_have_low_read_amplification(line):
    file = ByteCountingFile(line * 100_000)
    assert len(read_records_by_range(file, 50_000, 500)) == 100_000 - 1
    assert file.bytes_read < 1.1 * len(file.getvalue())


def test_unclosed_quote_raises_error():
    # The second line is intentionally malformed.
    with pytest.raises(ValueError, match="never closed"):
        read_records_by_range(io.BytesIO(b'header\na,"b\n' + b"c,d\n" * 1000), 700, 64)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.dictionaries(
            SPECIAL_CHAR_TEXT, st.lists(JSON_VALUES, max_size=5), max_size=3
        ),
        max_size=3,
    ),
    st.integers(1, 30),
    st.integers(1, 30),
)
def test_outline_block_offsets_round_trip_array_items(
    documents, block_bytes, chunk_bytes
):
    data = "\n".join(json.dumps(doc, ensure_ascii=False) for doc in documents).encode()

    def read_items(offsets: list[int]) -> list:
        return [
            x
            for a, b in pairwise(offsets)
            for x in json.loads(b"[%b]" % data[a + 1 : b])
        ]

    lines = get_outline_lines(
        data, ExcludedContainers(1, b"[", block_bytes), chunk_bytes
    )
    rebuilt = [
        {key: read_items(offsets) for key, offsets in json.loads(line).items()}
        for line in lines
    ]
    assert rebuilt == documents


def test_outline_preserves_other_containers_and_recovers_after_malformed_line():
    # The first line is intentionally invalid JSON.
    data = b'// say "hi [\n{"a":[{"n":1},{"n":2}],"b":{"c":[0]}}\r\n'
    lines = get_outline_lines(data, ExcludedContainers(1, b"[", 1))
    assert lines == ['// say "hi [', '{"a":[18,26,34],"b":{"c":[45,47]}}']


def test_blocks_are_serialized_as_single_json_line():
    parts = [("a", "[1,2]"), ("a", "[]"), ("a", "[3]"), ('b"', "[]")]
    for header in ({}, {"id": "}"}):
        blocks = (DocumentBlock("key", json.dumps(header), *part) for part in parts)
        line = "".join(serialize_document(blocks, "lists"))
        assert json.loads(line) == header | {"lists": {"a": [1, 2, 3], 'b"': []}}
        assert line.index("\n") == len(line) - 1


@pytest.mark.parametrize(
    ("path", "root"),
    [
        ("file:/data/x", "file:///"),
        ("s3a://example-bucket/x", "s3://example-bucket/"),
        ("hdfs://namenode:8020/x", "hdfs://namenode:8020/"),
    ],
)
def test_hadoop_schemes_are_translated(path, root):
    assert Storage.of(path, {}.get).root == root


def test_unknown_file_system_requires_mount(tmp_path):
    with pytest.raises(ValueError, match="spark.fieldbook.mount.other"):
        Storage.of("other://volume/a b%20.txt", {}.get)
    (tmp_path / "a b%20.txt").write_text("found")
    storage = Storage.of(
        "other://volume/", {"spark.fieldbook.mount.other": str(tmp_path)}.get
    )
    assert storage.open("other://volume/a b%20.txt").read() == b"found"
