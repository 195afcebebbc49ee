"""Atomic, versioned writes to plain folders.

Overwriting a folder in place deletes the old data before the new data exists. Instead, a writer
stages its data in a new folder and then commits a small, numbered manifest that lists the folders
of the new version. Readers follow the latest manifest. Partial writes are never visible to them,
and nothing is ever deleted.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldbook.sources import files


@dataclass(frozen=True)
class Version:
    """A committed snapshot: the folder of each named part, plus the writer's metadata."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self, prefix: str) -> list[str]:
        """Return the folders of the parts whose names start with `prefix`, oldest first."""
        return [
            folder for name, folder in self.parts.items() if name.startswith(prefix)
        ]


class VersionedFolder:
    """A single-writer folder whose readers see only committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        version_number = self._newest_number()
        if not version_number:
            return Version()
        manifest = json.loads(
            files.read_text(self.spark, self._version_file(version_number))
        )
        parts = {
            name: f"{self.root}/{path}" for name, path in manifest["parts"].items()
        }
        return Version(manifest["number"], parts, manifest["notes"])

    def new_folder(self, label: str) -> str:
        """Return a unique folder path for a new part."""
        return f"{self.root}/data/{label}-{uuid.uuid4().hex}"

    def commit(self, base: Version, parts: dict[str, str], **notes: Any) -> None:
        """Commit `parts` as the version after `base`. Raise `FileExistsError` if `base` is stale."""
        version_number = base.number + 1
        manifest = {
            "number": version_number,
            "parts": {
                name: path.removeprefix(f"{self.root}/") for name, path in parts.items()
            },
            "notes": base.notes | notes,
        }
        files.write_text_atomically(
            self.spark,
            self._version_file(version_number),
            json.dumps(manifest, indent=2),
        )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to remove.

        These may hold an active writer's uncommitted data, or data that slow readers still use.
        """
        data_root = f"{self.root}/data/"
        referenced_names = {
            path.removeprefix(data_root).partition("/")[0]
            for path in self.current().parts.values()
        }
        return [
            data_root + name
            for name in files.list_names(self.spark, data_root)
            if name not in referenced_names
        ]

    def write_parquet(self, label: str, df: DataFrame) -> str:
        """Write `df` to a new folder not yet visible to readers, and return its path."""
        folder = self.new_folder(label)
        df.write.parquet(folder)
        return folder

    def read_parquet(self, folders: list[str], schema: StructType | str) -> DataFrame:
        """Read the given folders, or return an empty DataFrame with `schema` if there are none."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _version_file(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:012d}.json"

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list all manifests.
        """

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
