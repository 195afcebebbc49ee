"""A Parquet table partitioned by one expression, such as month, with atomic partition overwrite."""

import posixpath
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldbook.sources import files
from fieldbook.sources.versions import VersionedFolder


class PartitionedTable:
    """A snapshot of the table at `root`, taken on open and refreshed by this instance's writes.

    Reads scan only the requested partitions, and writes leave other partitions' files untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        name: str,
        value: Column,
    ):
        self._folder = VersionedFolder(spark, root)
        self._version = self._folder.current()
        self._schema = schema
        self._name = name
        self._value = value

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is now empty."""
        return self._version.number > 0

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. An unwritten table reads as empty."""
        return self._folder.read_parquet(
            list(self._stored(partitions).values()), self._schema
        )

    def read_side(
        self,
        side_table: str,
        partitions: Iterable[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a side table, using the main table's schema by default."""
        folders = list(self._stored(partitions, side_table).values())
        return self._folder.read_parquet(folders, schema or self._schema)

    def partitions(self, side_table: str = "") -> list[str]:
        """List the non-empty partitions of the main table or of a side table."""
        return [name.partition("=")[2] for name in self._stored(None, side_table)]

    def read_journal(self, schema: str) -> DataFrame:
        """Read all journal rows that writers have committed with their changes."""
        return self._folder.read_parquet(self._version.folders("journal"), schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct non-null partition values of `df`, sorted."""
        partition_values = df.select(self._value.alias(self._name)).dropna().distinct()
        return sorted(row[self._name] for row in partition_values.collect())

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        journal: DataFrame | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        An overwritten partition that receives no rows is dropped. `side_tables` use the same
        partitioning and replace all side tables in those partitions. `journal` rows are permanently
        appended in the same commit, so a job can record exactly which inputs it has applied.
        """
        replaced_partitions = None if partitions is None else set(partitions)
        parts = {
            name: path
            for name, path in self._version.parts.items()
            if "=" not in name
            or (
                replaced_partitions is not None
                and name.partition("=")[2] not in replaced_partitions
            )
        }
        for table_name, table_df in {"": df, **side_tables}.items():
            staging_folder = self._folder.new_folder(table_name or "rows")
            table_df.withColumn(self._name, self._value).write.partitionBy(
                self._name
            ).parquet(staging_folder)
            for name in files.list_names(self._folder.spark, staging_folder):
                part_name = posixpath.join(table_name, unquote(name))
                if part_name in parts:
                    raise ValueError(
                        f"Some rows belong to {name}, which is not being replaced"
                    )
                parts[part_name] = f"{staging_folder}/{name}"
        if journal is not None:
            journal_part_name = f"journal-{self._version.number + 1}"
            parts[journal_part_name] = self._folder.write_parquet("journal", journal)
        self._folder.commit(self._version, parts)
        self._version = self._folder.current()

    def _stored(
        self, partitions: Iterable[str] | None, side_table: str = ""
    ) -> dict[str, str]:
        prefix = posixpath.join(side_table, f"{self._name}=")
        requested_parts = (
            None if partitions is None else {prefix + value for value in partitions}
        )
        return {
            name: path
            for name, path in self._version.parts.items()
            if name.startswith(prefix)
            and (requested_parts is None or name in requested_parts)
        }
