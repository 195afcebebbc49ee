"""Scale shuffle partitions with input size to keep per-task memory bounded.

Adaptive query execution sizes partitions by compressed bytes, but a task that sorts order lines
and then groups them several times needs about 30x that much memory. Sizing uses session config
rather than `repartition`, so that Spark still splits skewed joins and uses bucketed tables.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.workspace import materialize

BYTES_PER_TASK = 8 * 2**20
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_large_input(spark: SparkSession, input_bytes: int) -> bool:
    """Return whether a task could get more than `BYTES_PER_TASK` under the current config."""
    num_tasks = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        spark.sparkContext.defaultParallelism,
    )
    return input_bytes > num_tasks * BYTES_PER_TASK


def sized_shuffles(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Size shuffle partitions for jobs run and streams started within a `with` block."""
    if not is_large_input(spark, input_bytes):
        return nullcontext()
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        math.ceil(input_bytes / BYTES_PER_TASK),
    )
    advisory_size_setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return configured(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: num_partitions,
            advisory_size_setting: BYTES_PER_TASK,
        },
    )


def materialize_with_sized_shuffles(df: DataFrame, input_bytes: int) -> DataFrame:
    """If the input is large, eagerly materialize `df` while shuffle sizing is in effect."""
    if not is_large_input(df.sparkSession, input_bytes):
        return df
    with sized_shuffles(df.sparkSession, input_bytes):
        return materialize(df)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session config for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
