"""Persisted stream history for jobs whose lookback is too long for a state store."""

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.versions import VersionedFolder


class BatchLog:
    """An append-only Parquet table that stores each micro-batch exactly once, by batch ID.

    Every `max_folders` batches are compacted into one folder, which is never rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, max_folders: int = 100
    ):
        self._folder = VersionedFolder(spark, root)
        self._schema = schema
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._folder.read_parquet(
            self._folder.current().folders("batch"), self._schema
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless its ID is already present, and return its stored rows."""
        version = self._folder.current()
        part_name = f"batch-{batch_id}"
        parts = dict(version.parts)
        if part_name not in parts:
            if len(uncompacted := version.folders("batch-")) >= self._max_folders:
                parts = {
                    part: folder
                    for part, folder in parts.items()
                    if folder not in uncompacted
                }
                combined_df = self._folder.read_parquet(uncompacted, self._schema)
                parts[f"batches-{batch_id}"] = self._folder.write_parquet(
                    "batches", combined_df
                )
            parts[part_name] = self._folder.write_parquet(part_name, batch_df)
            self._folder.commit(version, parts)
        return self._folder.read_parquet([parts[part_name]], self._schema)
