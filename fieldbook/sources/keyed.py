"""A merge-on-read Parquet table that supports upserts and deletes by key.

To avoid a full table rewrite on every change, each change is stored as a delta layer that
supersedes earlier rows with the same keys. Once enough layers accumulate they are compacted: the
deltas are merged with each other while they are small, and into the base layer otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.sources.versions import VersionedFolder

MAX_LAYERS = 8
# Rewrite the base layer only when the deltas reach this fraction of its row count.
REWRITE_THRESHOLD = 0.25


class KeyedTable:
    """A keyed table at `root`. A key may have multiple rows. Key columns must not be null."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        self._folder = VersionedFolder(spark, root)
        self._schema = f"{schema}, _layer bigint, _deleted boolean"
        self._key = list(key)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if the table has never been written."""
        merged_df = self._merge(self._folder.current().folders("layer"))
        return merged_df.filter(~F.col("_deleted")).drop("_layer", "_deleted")

    def read_report(self, schema: StructType | str) -> DataFrame:
        """Return the `report` stored with the latest commit, if any."""
        return self._folder.read_parquet(
            self._folder.current().folders("report"), schema
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is now empty."""
        return self._folder.current().number > 0

    def has_applied(self, batch_id: int) -> bool:
        """Return whether micro-batch `batch_id`, or a later one, has already been committed."""
        last_batch_id = self._folder.current().notes.get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int | None = None,
        *,
        cleared: DataFrame | None = None,
        report: DataFrame | None = None,
    ) -> None:
        """Replace all rows for the keys in `updates_df`, and delete any other keys in `cleared`.

        An optional `report` is stored as a side table in the same commit. Upserts are idempotent,
        but a writer that increments stored values must check `has_applied` first.
        """
        version = self._folder.current()
        layer_number = version.number + 1
        delta_df = updates_df.withColumn("_deleted", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self._key, F.lit(True).alias("_deleted"))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        delta_df = delta_df.withColumn("_layer", F.lit(layer_number).cast("bigint"))
        layers = [
            *version.folders("layer"),
            self._folder.write_parquet("layer", delta_df),
        ]
        if len(layers) > MAX_LAYERS:
            layers = self._compact(layers)
        parts = {f"layer-{index}": folder for index, folder in enumerate(layers)}
        if report is not None:
            parts["report"] = self._folder.write_parquet("report", report)
        self._folder.commit(version, parts, batch_id=batch_id)

    def _compact(self, layers: list[str]) -> list[str]:
        base_count, delta_count = (
            self._folder.read_parquet(folders, self._schema).count()
            for folders in (layers[:1], layers[1:])
        )
        if delta_count < REWRITE_THRESHOLD * base_count:
            return [
                layers[0],
                self._folder.write_parquet("merged", self._merge(layers[1:])),
            ]
        return [
            self._folder.write_parquet(
                "merged", self._merge(layers).filter(~F.col("_deleted"))
            )
        ]

    def _merge(self, layers: list[str]) -> DataFrame:
        df = self._folder.read_parquet(layers[:1], self._schema)
        if len(layers) > 1:
            delta_df = self._folder.read_parquet(layers[1:], self._schema)
            latest_layers = delta_df.groupBy(*self._key).agg(
                F.max("_layer").alias("_layer")
            )
            df = (
                df.join(latest_layers, self._key, "left_anti")
                .unionByName(
                    delta_df.join(latest_layers, latest_layers.columns, "left_semi")
                )
                .select(*df.columns)
            )
        return df
