"""Helpers for reading an inbox directory as a stream and running it with `availableNow`."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fieldbook.operators.skew import lookup
from fieldbook.session import SQL_DEFAULTS
from fieldbook.sources.schemas import SCHEMAS
from fieldbook.sources.sizing import configured

# Process a backlog in micro-batches of roughly this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 * 2**30


def read_inbox(spark: SparkSession, inbox: str, table: str | StructType) -> DataFrame:
    """Stream Parquet files recursively from `inbox`, given a table name or an explicit schema."""
    return (
        spark.readStream.schema(SCHEMAS[table] if isinstance(table, str) else table)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH)
        # By default, Spark ignores files more than a week older than the latest file.
        .option("maxFileAge", "36500d")
        .parquet(inbox)
    )


def disk_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use an off-heap state store for new streams, unless the session already sets a provider."""
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    return configured(
        spark, {conf_key: spark.conf.get(conf_key, None) or SQL_DEFAULTS[conf_key]}
    )


def run_available_now(writer: DataStreamWriter, output: str) -> None:
    """Process all currently available files, resuming from the checkpoint under `output`."""
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_log(stream_df: DataFrame, log_dir: str, *partition_cols: str) -> str:
    """Append all available rows to a Parquet table exactly once and return the table's path."""
    path = f"{log_dir}/rows"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    run_available_now(writer.partitionBy(list(partition_cols)), log_dir)
    return path


def for_each_batch(
    stream_df: DataFrame, output: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call `batch_fn` with the new or updated rows and the ID of each available micro-batch.

    Spark replays the last batch after an interruption, so `batch_fn` must be idempotent. For a
    stateful stream, it must consume the rows even on replay, because that commits the state.
    """
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(batch_fn), output
    )


def filter_to_affected_slots(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return history rows whose `rep_id` and time `slot` match a row in the incoming batch.

    The lower bound on `slot` lets the scan skip older files in a long history.
    """
    recent_df = history_df.filter(F.col("slot") >= batch_df.agg(F.min("slot")).scalar())
    affected_keys_df = batch_df.select("rep_id", "slot").distinct()
    return lookup(recent_df, affected_keys_df, affected_keys_df.columns, "left_semi")
