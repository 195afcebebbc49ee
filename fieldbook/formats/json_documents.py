"""A Spark data source that writes nested JSON documents of any size, one per line.

A document consists of its `head`, a JSON object, plus one field mapping each `section` to a list.
Each input row supplies some `items` of one such list as a JSON array. Only the writer controls
line and file boundaries, so no file setting can split a document.

Each task attempt writes its own files to a hidden staging directory. Only files that Spark reports
as committed are moved into place, so retries never produce duplicate or partial documents.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from fieldbook.formats.storage import Storage

BUFFER_BYTES = 1 << 20
PARALLEL_MOVES = 32


class DocumentBlock(NamedTuple):
    """One input row. Rows must be contiguous and ordered within each `document` and `section`."""

    document: str
    head: str
    section: str
    items: str


@dataclass
class TaskAttemptFiles(WriterCommitMessage):
    """Commit message listing the files written by one task attempt."""

    names: list[str]


def serialize_document(blocks: Iterator[DocumentBlock], field: str) -> Iterator[str]:
    """Serialize one document as a JSON line, yielding chunks no larger than its blocks."""
    first_block = next(blocks)
    head_fields = first_block.head[1:-1]
    yield f"{{{head_fields}{',' if head_fields else ''}{json.dumps(field)}:{{"
    sections = groupby(chain([first_block], blocks), attrgetter("section"))
    for section_index, (section, section_blocks) in enumerate(sections):
        yield f"{',' if section_index else ''}{json.dumps(section)}:["
        for block_index, items in enumerate(
            filter(None, (block.items[1:-1] for block in section_blocks))
        ):
            yield f",{items}" if block_index else items
        yield "]"
    yield "}}\n"


class DocumentWriter(DataSourceArrowWriter):
    """Rolls over to a new file after the document that reaches `file_bytes` or `file_documents`."""

    def __init__(
        self,
        storage: Storage,
        folder: str,
        field: str,
        file_bytes: int,
        file_documents: int,
    ) -> None:
        self.storage = storage
        self.folder = folder
        self.field = field
        self.file_bytes = file_bytes
        self.file_documents = file_documents
        self.staging = f"{folder}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskAttemptFiles:
        """Stream one partition's documents to staging files."""
        file_prefix = f"part-{uuid.uuid4().hex}"
        grouped = groupby(_blocks(iterator), attrgetter("document"))
        documents = (serialize_document(blocks, self.field) for _, blocks in grouped)
        names = []
        for first_doc in documents:
            names.append(f"{file_prefix}-{len(names):04d}.json")
            self._fill(
                names[-1],
                islice(chain([first_doc], documents), self.file_documents or None),
            )
        return TaskAttemptFiles(names)

    def commit(self, messages: list[TaskAttemptFiles | None]) -> None:
        """Publish the files from committed task attempts and delete all other staged files."""
        filesystem = self.storage.system
        resolve_path = self.storage.locate

        def publish_file(name: str) -> None:
            filesystem.move(
                resolve_path(f"{self.staging}/{name}"),
                resolve_path(f"{self.folder}/{name}"),
            )

        filesystem.create_dir(resolve_path(self.folder))
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    publish_file,
                    (name for message in messages for name in message.names),
                )
            )
        self._drop_staging()
        filesystem.open_output_stream(resolve_path(f"{self.folder}/_SUCCESS")).close()

    def abort(self, messages: list[TaskAttemptFiles | None]) -> None:
        """Delete the failed job's staged files."""
        self._drop_staging()

    def _fill(self, name: str, documents: Iterable[Iterator[str]]) -> None:
        filesystem = self.storage.system
        staging_dir = self.storage.locate(self.staging)
        filesystem.create_dir(staging_dir)
        with filesystem.open_output_stream(
            f"{staging_dir}/{name}", buffer_size=BUFFER_BYTES
        ) as file:
            for document in documents:
                for chunk in document:
                    file.write(chunk.encode())
                if file.tell() >= self.file_bytes:
                    break

    def _drop_staging(self) -> None:
        with suppress(FileNotFoundError):
            self.storage.system.delete_dir(self.storage.locate(self.staging))


class JsonDocuments(DataSource):
    """Append-only data source that configures a `DocumentWriter` from its options."""

    @classmethod
    def name(cls) -> str:
        return "fieldbook_json_documents"

    def writer(self, schema: StructType, overwrite: bool) -> DocumentWriter:
        if overwrite:
            raise ValueError("Documents are written to a new folder, never over others")
        options = self.options
        return DocumentWriter(
            Storage(options["prefix"], options["root"]),
            options["folder"],
            options["field"],
            int(options["file_bytes"]),
            max(int(options["file_documents"]), 0),
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentBlock]:
    for batch in batches:
        yield from map(
            DocumentBlock, *(batch[name].to_pylist() for name in DocumentBlock._fields)
        )
