"""Exact nearest-neighbour joins that avoid a cross join.

The left side has a `point` column and the right side a `site` column, both from `geo.to_cartesian`.
Apart from the join keys, the two sides must not share column names. Each operator returns a
shortlist of joined candidate pairs that includes every point's nearest site and all ties. Callers
should deduplicate sites by position beforehand and apply their own tie-breaking to the shortlist.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldbook.functions.geo import neighbouring_cells, chord_km, grid_cell
from fieldbook.kernels.nearest import points_from_arrow, find_nearest_pairs
from fieldbook.operators.skew import explode_salts, salt
from fieldbook.sources.workspace import materialize

# Cells with at most this many rows on either side are joined directly, as the cost stays linear.
SPARSE_CELL_ROWS = 32
# Approximate number of rows from each side per task when searching dense cells.
ROWS_PER_SHARD = 100_000
# Maximum number of sites (32 bytes each) broadcast to the executors as an index.
MAX_LANDMARKS = 100_000


def shortlist_in_cells(
    points: DataFrame,
    sites: DataFrame,
    cell_columns: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return each point's nearest-site candidates among the sites matching on `cell_columns`.

    Cells that are dense on both sides are sharded and searched with a tree index instead of
    joined. Both inputs are read several times, so they should be materialized or cheap to compute.
    """
    cell_columns = list(cell_columns)

    def find_dense_cells(df: DataFrame, shard_count_column: str) -> DataFrame:
        counts = (
            df.groupBy(*cell_columns).count().filter(F.col("count") > SPARSE_CELL_ROWS)
        )
        return counts.select(
            *cell_columns,
            F.ceil(F.col("count") / rows_per_shard).alias(shard_count_column),
        )

    dense_cells = materialize(
        find_dense_cells(points, "point_shards").join(
            find_dense_cells(sites, "site_shards"), cell_columns
        )
    )
    if dense_cells.isEmpty():
        return points.join(sites, cell_columns)

    def assign_shards(df: DataFrame, side: str, other_side: str) -> DataFrame:
        shard_columns = {
            f"{side}_shard": salt(F.col(f"{side}_shards"), *df.columns),
            f"{other_side}_shard": explode_salts(F.col(f"{other_side}_shards")),
        }
        return df.join(dense_cells, cell_columns).withColumns(shard_columns)

    point_columns = points.columns
    site_columns = sites.drop(*cell_columns).columns

    def search_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        point_indices, site_indices = find_nearest_pairs(
            points_from_arrow(left["point"]), points_from_arrow(right["site"])
        )
        matched_points = {
            name: left[name].take(point_indices) for name in point_columns
        }
        return pa.table(
            matched_points
            | {name: right[name].take(site_indices) for name in site_columns}
        )

    shard_keys = [*cell_columns, "point_shard", "site_shard"]
    sparse_pairs = points.join(
        sites.join(dense_cells, cell_columns, "left_anti"), cell_columns
    )
    dense_pairs = (
        assign_shards(points, "point", "site")
        .groupBy(*shard_keys)
        .cogroup(assign_shards(sites, "site", "point").groupBy(*shard_keys))
        .applyInArrow(search_shard, sparse_pairs.schema)
    )
    return sparse_pairs.unionByName(dense_pairs)


def shortlist_within(
    points: DataFrame, sites: DataFrame, max_km: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return nearest-site candidates within `max_km`, matching on the join keys in `same`.

    The result may also include sites beyond `max_km`.
    """
    cell_size_km = 2 * max_km
    return shortlist_in_cells(
        points.withColumn("_cell", grid_cell("point", cell_size_km)),
        sites.withColumn("_cell", F.explode(neighbouring_cells("site", cell_size_km))),
        [*same, "_cell"],
    ).drop("_cell")


def shortlist_anywhere(
    points: DataFrame, sites: DataFrame, max_landmarks: int = MAX_LANDMARKS
) -> DataFrame:
    """Return nearest-site candidates with no distance limit.

    Based on the Voronoi-partitioned join of Lu et al. (2012). Up to `max_landmarks` sites are
    sampled as landmarks, and every site is assigned to the cell of its nearest landmark. A point
    probes only the cells that could contain a site at least as close as its nearest landmark.
    The choice of landmarks affects performance, not correctness.
    """
    sampled_sites = (
        sites.select("site").orderBy(F.xxhash64("site")).limit(max_landmarks).toArrow()
    )
    landmarks = points_from_arrow(sampled_sites["site"])
    radii = np.zeros(len(sampled_sites))
    site_cells = _assign_landmark_cells(sites, "site", landmarks, radii)
    if len(sampled_sites) < max_landmarks:
        # Every site is a landmark, so each cell contains a single position.
        probes = _assign_landmark_cells(points, "point", landmarks, radii)
        return probes.join(site_cells, "_cell").drop("_cell")

    site_cells = materialize(site_cells)
    centres = sites.sparkSession.createDataFrame(
        pa.table(
            {"_cell": np.arange(len(sampled_sites)), "_centre": sampled_sites["site"]}
        )
    )
    cell_radii = (
        site_cells.join(centres, "_cell")
        .groupBy("_cell")
        .agg(F.max(chord_km("site", "_centre")))
    )
    cell_ids, radii_km = cell_radii.toArrow().columns
    radii = np.bincount(cell_ids, weights=radii_km, minlength=len(sampled_sites))
    probes = materialize(_assign_landmark_cells(points, "point", landmarks, radii))
    return shortlist_in_cells(probes, site_cells, ["_cell"]).drop("_cell")


def _assign_landmark_cells(
    df: DataFrame, position_column: str, landmarks: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Emit each row once per landmark cell (`_cell`) that may contain its nearest site."""
    broadcast_index = df.sparkSession.sparkContext.broadcast((landmarks, radii))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, cell_ids = find_nearest_pairs(
                points_from_arrow(batch[position_column]), *broadcast_index.value
            )
            yield batch.take(row_indices).append_column("_cell", pa.array(cell_ids))

    return df.mapInArrow(
        assign_cells, StructType([*df.schema, StructField("_cell", LongType())])
    )
