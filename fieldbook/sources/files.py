"""Small-file I/O and listing helpers for Hadoop file systems (HDFS, object store or local disk)."""

import math
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fieldbook.formats.storage import Storage

SIZE_SAMPLE_FILES = 64


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_path_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if the path does not exist."""
    fs, hadoop_path = _locate(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def estimate_input_size(df: DataFrame) -> int:
    """Estimate the size in bytes of a DataFrame's input files from an evenly spaced sample."""
    paths = sorted(df.inputFiles())
    if not paths:
        return 0
    sample_paths = paths[:: math.ceil(len(paths) / SIZE_SAMPLE_FILES)]
    sample_bytes = sum(
        get_path_size(df.sparkSession, unquote(path)) for path in sample_paths
    )
    return sample_bytes * len(paths) // len(sample_paths)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_storage(spark: SparkSession, path: str) -> Storage:
    """Resolve the storage Python tasks use for `path`. Fail fast on the driver if unsupported."""
    return Storage.of(qualify_path(spark, path), lambda key: spark.conf.get(key, None))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list `file` and `size` for non-hidden, non-empty files without opening them."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return listing.select("path", "length").toDF("file", "size")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the zero-byte files that Spark's built-in sources skip, in a `file` column."""
    storage, path = resolve_storage(spark, path), qualify_path(spark, path)

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(
                {"file": pa.array(storage.empty_files(path), pa.string())}
            )

    return spark.range(1, numPartitions=1).mapInArrow(find_empty_files, "file string")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden entry names in a folder, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target already exists."""
    fs, src_path = _locate(spark, path)
    _, dst_path = _locate(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path):
        raise FileExistsError(target)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {path} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
