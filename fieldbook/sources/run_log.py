"""A log of job runs, stored alongside the job's output."""

import json
import logging
import uuid
from datetime import UTC, datetime
from itertools import count
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources import files

logger = logging.getLogger("fieldbook")

ENTRY_SCHEMA = """
    run_id string, entry_no int, logged_at timestamp, job string, event string,
    details map<string, string>"""


class RunLog:
    """Context manager that logs a run's start, its events, and its success or failure.

    Each entry is written to a separate file because object stores do not support appends.
    """

    def __init__(self, spark: SparkSession, output: str, job: str):
        self._spark = spark
        self._folder = f"{output}/run_log"
        self._job = job
        self._run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._entry_numbers = count(1)

    def record(self, event: str, **details: Any) -> None:
        """Write an event to both the run log and the application logger."""
        logger.info("%s %s %s", self._job, event, details or "")
        entry_no = next(self._entry_numbers)
        entry = {
            "run_id": self._run_id,
            "entry_no": entry_no,
            "logged_at": datetime.now(UTC).isoformat(),
            "job": self._job,
            "event": event,
            "details": details,
        }
        path = f"{self._folder}/{self._run_id}-{entry_no:03d}.json"
        files.write_text_atomically(
            self._spark, path, json.dumps(entry, default=str) + "\n"
        )

    def __enter__(self) -> Self:
        self.record("started")
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.record("succeeded")
        else:
            self.record("failed", error=f"{kind.__name__}: {error}")


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Read all run log entries stored under `output`."""
    return spark.read.json(f"{output}/run_log", ENTRY_SCHEMA)
