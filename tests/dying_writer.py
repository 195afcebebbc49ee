"""Write twenty documents while crashing the first two attempts of every task mid-document.

A local session only retries tasks if configured to at startup, so this runs as a separate process.
Its arguments are the output directory and a directory that receives one marker file per crash.
"""

import os
import sys
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.types import StructType

from fieldbook.formats.json_documents import (
    DocumentWriter,
    JsonDocuments,
    TaskAttemptFiles,
)
from fieldbook.formats.storage import Storage
from fieldbook.session import build_session
from fieldbook.sources import large_json
from tests.test_route_documents import create_numbered_blocks_df

ROWS_BEFORE_FAILURE = 35


class FailingWriter(DocumentWriter):
    def __init__(self, folder: str, marker_dir: str) -> None:
        super().__init__(Storage("file:", "/"), f"file:{folder}", "lists", 100, 0)
        self.deaths = marker_dir

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskAttemptFiles:
        return super().write(self._until_death(iterator))

    def _until_death(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for index, row in enumerate(pa.Table.from_batches(list(batches)).to_batches(1)):
            if index == ROWS_BEFORE_FAILURE and task_context.attemptNumber() < 2:
                Path(self.deaths, str(task_context.taskAttemptId())).touch()
                os._exit(1)
            yield row


def main(folder: str, marker_dir: str) -> None:
    class FailingJsonDocuments(JsonDocuments):
        def writer(self, schema: StructType, overwrite: bool) -> DocumentWriter:
            return FailingWriter(folder, marker_dir)

    settings = {
        "spark.master": "local[2, 3]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark = build_session("dying-writer", settings)
    with spark, patch.object(large_json, "JsonDocuments", FailingJsonDocuments):
        large_json.write_documents(
            create_numbered_blocks_df(spark, 20), folder, "lists"
        )


if __name__ == "__main__":
    main(*sys.argv[1:])
