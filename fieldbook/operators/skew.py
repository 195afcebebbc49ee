"""Skew-resistant joins and window operations.

A window function processes each group in a single task. These operators split each group into
bands (contiguous ranges of the sort order), process the bands in parallel, and combine the results
using one summary row per band. Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName
from fieldbook.functions.numbers import null_to_zero
from fieldbook.sources.workspace import materialize

TOP_SALTS = 1024
PARTITION_COUNT_BOUND = 2**24


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a table that was aggregated on the join key.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle, which an aggregate already partitioned by the key does not. Coalescing to more than the
    current partition count moves no data, but makes Spark discard the known output partitioning.
    """
    return rows.join(table.coalesce(PARTITION_COUNT_BOUND), on, how)


def spread(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by `keys` ahead of a compute-heavy step on a small amount of data.

    AQE coalesces partitions by size alone, which would leave a few long-running tasks. Without
    dynamic allocation, partitions are capped at two per core to limit task startup overhead.
    Spark skips the shuffle if the rows were just grouped by the same keys; pass their hash instead.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        num_partitions = min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    return rows.repartition(num_partitions, *keys)


def salt(num_salts: int | Column, *columns: ColumnOrName) -> Column:
    """Return a salt in `[0, num_salts)`, hashed from `columns` so task retries are deterministic."""
    return F.pmod(F.xxhash64(*columns), num_salts)


def explode_salts(num_salts: int | Column) -> Column:
    """Replicate each row once per possible `salt` value."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_salts) - 1))


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: list[str], rows_per_salt: int = 1000
) -> DataFrame:
    """Perform a salted inner join for keys that may have a high fan-out.

    AQE detects skew from input size only, so it would process such a key in a single task. For hot
    keys, the left rows are salted and the right rows replicated. The left side is read twice.
    """
    hot_keys = left.groupBy(*on).count().filter(F.col("count") > rows_per_salt)
    num_salts = F.coalesce(F.ceil(F.col("count") / rows_per_salt), F.lit(1))
    salted = lookup(left, hot_keys, on).withColumn(
        "_salt", salt(num_salts, *left.columns)
    )
    replicated = lookup(right, hot_keys, on).withColumn(
        "_salt", explode_salts(num_salts)
    )
    keys = [*on, "_salt"]
    salted, replicated = (
        spread(side.drop("count"), *keys) for side in (salted, replicated)
    )
    # Force a sort-merge join: size estimates ignore the replication and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), keys).drop("_salt")


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: list[str], side: int = 64
) -> DataFrame:
    """Perform an inner join where both inputs may be skewed on the same key. Both are read twice.

    Each key's cross product is split into tiles of about `side` by `side` rows. A row is replicated
    only to the tiles that share its salt, and is dropped if its key has no match.
    """

    def compute_salt_counts(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy(*on).agg(F.ceil(F.count("*") / side).alias(output_col))

    def assign_tiles(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = lookup(rows, salt_counts, on, "inner").withColumn(
            salt_col, salt(F.col(salt_col), *rows.columns)
        )
        return spread(
            salted.withColumn(other_salt_col, explode_salts(F.col(other_salt_col))),
            *tile_keys,
        )

    tile_keys = [*on, "_down", "_across"]
    salt_counts = compute_salt_counts(left, "_down").join(
        compute_salt_counts(right, "_across"), on
    )
    left_tiled = assign_tiles(left, "_down", "_across")
    right_tiled = assign_tiles(right, "_across", "_down")
    return left_tiled.join(right_tiled.hint("merge"), tile_keys).drop(
        "_down", "_across"
    )


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Spark prunes each task's other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `output_col`.

    Spark applies small limits before the shuffle automatically. Larger ones get a salted pass first.
    """

    def take_top_n(candidates: DataFrame, *keys: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(output_col, row_number).filter(
            F.col(output_col) <= limit
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(rows, *group, salt(TOP_SALTS, *rows.columns))
    return take_top_n(rows, *group)


def number_in_bands(
    rows: DataFrame,
    group: Sequence[str],
    band: Column,
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group. `band` must be non-decreasing when sorted by `order`.

    The input is read twice, so it should be materialized or cheap to recompute.
    """
    banded = rows.withColumn("_band", band)
    keys = [*group, "_band"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        banded.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(preceding_window).alias("_offset"))
        .dropna(subset="_offset")
    )
    return (
        banded.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .join(offsets, keys, "left")
        .select(
            *rows.columns,
            (F.col(output_col) + null_to_zero("_offset")).alias(output_col),
        )
    )


def sequence_in_bands(
    rows: DataFrame,
    group: Sequence[str],
    band: Column,
    order: ColumnOrName,
    value: Column,
) -> DataFrame:
    """Add `position`, the row number per group, and `previous`, the lag of the non-null `value`.

    Bands work as in `number_in_bands`. Both columns share one window and one per-band summary.
    """
    banded = rows.withColumn("_band", band)
    keys = [*group, "_band"]
    group_window = Window.partitionBy(*group).orderBy("_band")
    band_size = F.count("*")
    band_summary = banded.groupBy(*keys).agg(
        (F.sum(band_size).over(group_window) - band_size).alias("_offset"),
        F.lag(F.max_by(value, order)).over(group_window).alias("_carried"),
    )
    band_window = Window.partitionBy(*keys).orderBy(order)
    return (
        banded.withColumn("_place", F.row_number().over(band_window))
        .withColumn("_lag", F.lag(value).over(band_window))
        .join(band_summary.filter("_offset > 0"), keys, "left")
        .select(
            *rows.columns,
            (F.col("_place") + null_to_zero("_offset")).alias("position"),
            F.coalesce("_lag", "_carried").alias("previous"),
        )
    )


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group for any sort order, using range partitions as bands.

    Spark samples the data to choose range boundaries, so the partitions are materialized to keep
    both passes consistent. If all rows fit in one partition, no band offsets are needed.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    if not materialized.filter("_range > 0").isEmpty():
        return number_in_bands(
            materialized, group, F.col("_range"), order, output_col
        ).drop("_range")
    row_number = F.row_number().over(
        Window.partitionBy("_range", *group).orderBy(*order)
    )
    return materialized.withColumn(output_col, row_number.cast("bigint")).drop("_range")


def exact_medians(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `row_count` and each column's exact median per group. Values must not be null.

    For an even count, the two middle values are averaged. Spark's built-in `median` holds all of a
    group's values in one task's memory; this uses cumulative value counts per band instead.
    """
    series_keys = [*group, "_column"]
    unpivoted = rows.unpivot(list(group), list(columns), "_column", "_value")
    value_counts = materialize(
        unpivoted.groupBy(*series_keys, "_value")
        .count()
        .repartitionByRange(*series_keys, "_value")
        .withColumn("_band", F.spark_partition_id())
    )
    series_window = Window.partitionBy(*series_keys)
    band_summary = (
        value_counts.groupBy(*series_keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(series_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("row_count", F.sum("_size").over(series_window))
    )
    band_window = Window.partitionBy(*series_keys, "_band").orderBy("_value")
    cumulative_count = F.col("_before") + F.col("_running")
    midpoint = F.col("row_count") / 2
    middle_values = (
        value_counts.withColumn("_running", F.sum("count").over(band_window))
        .join(band_summary, [*series_keys, "_band"])
        .filter(midpoint.between(cumulative_count - F.col("count"), cumulative_count))
    )
    return middle_values.groupBy(*group, "row_count").agg(
        *[
            F.avg(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
            for name in columns
        ]
    )
