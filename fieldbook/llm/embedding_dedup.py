"""Near-duplicate vector detection with random-projection locality-sensitive hashing (LSH).

Two vectors at an angle t fall on the same side of a random hyperplane with probability 1 - t / pi.
Each hash table buckets the vectors by `bits` sign bits, and there are enough tables for a pair at
the threshold to collide with probability at least 1 - `MISS_RATE`. Larger inputs get more bits to
keep random collisions rare, and a short sketch of extra sign bits filters out false positives.

Vectors are joined in only after this prefilter, to compute exact cosine similarity. Each pair is
counted in the first table where it collides, and tasks return only counts and a spanning forest,
never the pairs. Large buckets are split into tiles that are distributed across the cluster.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.kernels.graph import label_connected_components
from fieldbook.llm.arrays import from_lists, matrix_to_lists, run_start_mask
from fieldbook.operators.components import connected_components
from fieldbook.operators.skew import explode_salts, lookup, salt, spread
from fieldbook.sources.workspace import materialize, materialize_as_parquet

MISS_RATE = 1e-5
TILE_ROWS = 512
# Each hash table has about 2 ** SPARE_BITS buckets per vector. A sketch is two words of sign bits.
SPARE_BITS, WORD_BITS = 3, 62
# Small buckets are sent to Python in batches.
SMALL_BUCKET, ROWS_PER_GROUP = 64, 20_000


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    bits: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows that share a `label` and whose `embedding`s have cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component) and `kept` (whether `vec_id` equals `component_id`).

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, are never linked, nor are vectors of different dimensions. Duplicate rows are all
    returned and count as linked to each other. Rows with a null id are dropped, other columns are
    ignored, and empty input gives empty output. Increasing `bits` gives smaller buckets and more
    hash tables at the same miss rate; the default is derived from the row count.
    """
    bits = bits or vectors.count().bit_length() + SPARE_BITS
    if not (0 < threshold <= 1 and 0 < bits <= WORD_BITS):
        raise ValueError(
            f"The threshold must be in (0, 1], and bits from 1 to {WORD_BITS}"
        )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    n_tables = math.ceil(math.log(MISS_RATE) / math.log(max(1 - collision_prob, 0.1)))
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.dropna(subset="vec_id").select(
        F.col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        F.when(is_valid, F.xxhash64("label", vector)).alias("digest"),
        F.xxhash64(vector, "label").alias("check"),
    )

    hash_keys = ["digest", "check"]
    distinct_df = (
        rows.dropna(subset="digest")
        .groupBy(*hash_keys, "label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    signs_udf = F.arrow_udf(
        lambda column: _compute_sign_hashes(column, n_tables, bits, seed=0),
        "array<long>",
    )
    sketch_udf = F.arrow_udf(
        lambda column: _compute_sign_hashes(column, 2, WORD_BITS, seed=1), "array<long>"
    )
    hashed_df = distinct_df.withColumns(
        {"signs": signs_udf("vector"), "sketch": sketch_udf("vector")}
    )
    distinct_df = materialize_as_parquet(hashed_df)
    matches = materialize(_compare_buckets(distinct_df, threshold, n_tables, tile_rows))

    edges = matches.filter("node != root").select("node", "root").distinct()
    edges = materialize(edges.toDF("a", "b"))
    degrees = matches.groupBy(hash_keys).agg(F.sum("degree").alias("degree"))
    summary = (
        distinct_df.select(*hash_keys, "node", "copies")
        .join(degrees, hash_keys, "left")
        .join(connected_components(edges), "node", "left")
    )
    component = F.coalesce("component", "node", "vec_id")
    return lookup(rows, summary, hash_keys).select(
        "vec_id",
        (F.zeroifnull("degree") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _unit_vectors_by_dimension(
    lists: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dims = np.asarray(lists.value_lengths())
    for dim in np.unique(dims):
        matrix = from_lists(lists.filter(dims == dim))[0].reshape(-1, dim).astype(float)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield np.flatnonzero(dims == dim), matrix / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )


def _compute_sign_hashes(
    lists: pa.Array, n_tables: int, bits: int, seed: int
) -> pa.Array:
    hashes = np.zeros((len(lists), n_tables), np.int64)
    for row_indices, unit_vectors in _unit_vectors_by_dimension(lists):
        planes = np.random.default_rng(seed).normal(
            size=(unit_vectors.shape[1], n_tables * bits)
        )
        for table, table_planes in enumerate(np.split(planes, n_tables, axis=1)):
            hashes[row_indices, table] = (unit_vectors @ table_planes > 0) @ (
                1 << np.arange(bits)
            )
    return matrix_to_lists(hashes)


def _compare_buckets(
    distinct_df: DataFrame, threshold: float, n_tables: int, tile_rows: int
) -> DataFrame:
    """Compare vectors in each bucket, returning each node's partial `degree` and local `root`."""
    entries = distinct_df.select("*", F.posexplode("signs").alias("table", "code"))
    bucket = F.xxhash64("label", "table", "code").alias("bucket")
    entries = entries.select("digest", "check", "table", bucket)
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    n_blocks = F.ceil(F.col("count") / tile_rows)
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    n_groups = distinct_df.count() * n_tables // ROWS_PER_GROUP + 1
    tiled_df = (
        _prefilter_by_sketch(
            lookup(entries, bucket_sizes, "bucket", "inner"), distinct_df, threshold
        )
        .withColumns(
            {"block": salt(n_blocks, "digest"), "other": explode_salts(n_blocks)}
        )
        .withColumn("tile", tile)
        .withColumn(
            "group",
            F.when(F.col("count") > SMALL_BUCKET, tile).otherwise(tile % n_groups),
        )
        .join(distinct_df, ["digest", "check"])
        .drop("bucket", "count", "label", "sketch")
    )
    return (
        spread(tiled_df, "group")
        .groupBy("group")
        .applyInArrow(
            lambda rows: _compare_tiles(threshold, rows),
            "digest long, check long, node long, root long, degree long",
        )
    )


def _prefilter_by_sketch(
    entries: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """In small buckets, drop entries whose sketch is far from all others by Hamming distance."""
    flip_prob = math.acos(threshold) / math.pi
    n_bits = 2 * WORD_BITS
    distance_probs = [
        math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
        for n in range(n_bits + 1)
    ]
    max_distance = next(
        n for n in range(n_bits + 1) if sum(distance_probs[n + 1 :]) < MISS_RATE / 100
    )

    def is_within_distance(other: Column) -> Column:
        return (
            sum(F.bit_count(other[n].bitwiseXOR(F.col("sketch")[n])) for n in range(2))
            <= max_distance
        )

    is_large_bucket = F.col("count") > SMALL_BUCKET
    # Each entry in a large bucket gets its own window partition.
    bucket_window = Window.partitionBy(
        "bucket", F.when(is_large_bucket, F.col("digest"))
    )
    return (
        entries.join(
            distinct_df.select("digest", "check", "sketch"), ["digest", "check"]
        )
        .withColumn("others", F.collect_list("sketch").over(bucket_window))
        .filter(is_large_bucket | (F.size(F.filter("others", is_within_distance)) > 1))
        .select(*entries.columns)
    )


def _compare_tiles(threshold: float, rows: pa.Table) -> pa.Table:
    """Compare vectors per tile, either within one block of a bucket or across two blocks."""
    rows = rows.sort_by(
        [("tile", "ascending"), ("block", "ascending")]
    ).combine_chunks()
    column_names = ("tile", "table", "block", "other", "copies", "node")
    tile, table, block, other_block, copies, node = (
        rows[name].to_numpy() for name in column_names
    )
    signs = from_lists(rows["signs"].chunk(0))[0].reshape(len(rows), -1)
    degree = np.zeros(len(rows), np.int64)
    edges = [np.stack([node, node])]
    for row_indices, unit_vectors in _unit_vectors_by_dimension(
        rows["vector"].chunk(0)
    ):
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(tile[row_indices])), len(row_indices)]
        ):
            members = row_indices[start:end]
            left = block[members] <= other_block[members]
            right = block[members] >= other_block[members]
            is_similar = (
                unit_vectors[start:end][left] @ unit_vectors[start:end][right].T
                >= threshold
            )
            a, b = np.nonzero(is_similar & (members[left][:, None] < members[right]))
            a, b = members[left][a], members[right][b]
            for prev_table in range(0, table[members[0]], 4):
                hashes = signs[:, prev_table : min(prev_table + 4, table[members[0]])]
                is_new_pair = (hashes[a] != hashes[b]).all(axis=1)
                a, b = a[is_new_pair], b[is_new_pair]
                if not len(a):
                    break
            if len(a):
                np.add.at(degree, np.append(a, b), copies[np.append(b, a)])
                edges.append(np.stack([node[a], node[b]]))
    nodes, roots = label_connected_components(np.concatenate(edges, axis=1))
    result = rows.select(["digest", "check", "node"])
    result = result.append_column("root", pa.array(roots[nodes.searchsorted(node)]))
    return result.append_column("degree", pa.array(degree)).filter(degree > 0)
