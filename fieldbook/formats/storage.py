"""Access Spark's Hadoop paths from Python through pyarrow."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs

# Maps supported Hadoop URI schemes to their pyarrow equivalents.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}
MOUNT_CONFIG_KEY = "spark.fieldbook.mount.{}"


@dataclass(frozen=True)
class Storage:
    """A file system, identified by its Hadoop path prefix and its pyarrow root URI."""

    prefix: str
    root: str

    @classmethod
    def of(cls, path: str, get_config: Callable[[str], str | None]) -> "Storage":
        """Resolve the file system for a fully qualified Hadoop path without connecting to it.

        A file system that pyarrow does not support must be mounted on every node. Its mount point
        is read from `MOUNT_CONFIG_KEY` using `get_config`.
        """
        prefix_match = re.match(r"([\w+.-]+):(?://([^/]*))?", path)
        scheme, authority = prefix_match.groups("")
        if mount_point := get_config(MOUNT_CONFIG_KEY.format(scheme)):
            return cls(prefix_match[0], mount_point)
        if scheme not in ARROW_SCHEMES:
            raise ValueError(
                f"Python tasks cannot open {path}. Mount its file system on every machine "
                f"and name that folder in {MOUNT_CONFIG_KEY.format(scheme)}"
            )
        return cls(prefix_match[0], f"{ARROW_SCHEMES[scheme]}://{authority}/")

    @property
    def system(self) -> fs.FileSystem:
        """The underlying pyarrow file system, connected on first use."""
        return self._opened[0]

    def locate(self, path: str) -> str:
        """Convert a fully qualified Hadoop path to the corresponding path in `system`."""
        return self._opened[1].rstrip("/") + path.removeprefix(self.prefix)

    def open(self, path: str) -> pa.NativeFile:
        """Open the file at a fully qualified Hadoop path for random-access reads."""
        return self.system.open_input_file(self.locate(path))

    def empty_files(self, path: str) -> list[str]:
        """List the zero-byte files at or under a path, excluding hidden files."""
        resolved_path = self.locate(path)
        file_infos = [self.system.get_file_info(resolved_path)]
        if not file_infos[0].is_file:
            file_infos = self.system.get_file_info(
                fs.FileSelector(resolved_path, True, recursive=True)
            )
        names = (
            file.path.removeprefix(resolved_path)
            for file in file_infos
            if file.size == 0
        )
        return [path + name for name in names if not re.search("/[._]", name)]

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)
