"""Near-duplicate document detection using an LSH forest of MinHash signatures.

Each tree sorts the documents by a different sequence of MinHash digits. Documents that share the
first `ROOT_DEPTH` digits form a bucket (`region`), and the number of trees is chosen so that a pair
at the threshold shares a bucket with probability at least 1 - `MISS_RATE`. Within a bucket, each
document's prefix is extended until at most `LEAF` documents share it. Those documents and the next
one in sort order are its candidates. Every edge is verified against the full shingle sets.

Oversized buckets, such as large groups of near-duplicates, are not compared pairwise. Their members
are also compared with a representative document (the hub). If a bucket still spans several
components after that, prefix filtering finds every edge between them.

Ids, pairs and labels are materialized as tables. Spark has size statistics for tables, so it reads
small ones in few tasks and joins them without a shuffle. A checkpoint would cost one task per
partition on every read.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_lists,
    mix,
    offsets_to_row_indices,
    concat_ranges,
)
from fieldbook.llm.documents import filter_by_ids
from fieldbook.llm.shards import Shard, ShardedCorpus, Topic
from fieldbook.llm.shingles import PARITY_BITS, ShingleSets
from fieldbook.llm.texts import split_batches
from fieldbook.operators.components import connected_components
from fieldbook.operators.skew import join_in_tiles, join_many_to_many, lookup
from fieldbook.sources.workspace import materialize, materialize_as_parquet

ROOT_DEPTH, PATH_DIGITS, DIGIT_BITS = 5, 8, 4
LEAF = 8
MISS_RATE = 1e-5
SKETCHES_SCHEMA = (
    "doc_id long, size long, digest long, check long, parity array<long>, regions array<long>, "
    "paths array<int>"
)


def near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (whether the two ids are equal). Null, empty and blank texts
    match nothing. Rows with the same id share a component, rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    if shingle < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be from 0.5 to 1"
        )
    bar = Fraction(threshold).limit_denominator(10_000)
    trees = math.ceil(
        math.log(MISS_RATE) / math.log(max(1 - threshold**ROOT_DEPTH, 0.1))
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, shingle, trees), SKETCHES_SCHEMA)
    )

    dedup_keys = ["digest", "check"]
    canonical_ids = (
        sketches.filter("size > 0")
        .groupBy(dedup_keys)
        .agg(F.min("doc_id").alias("original"))
    )
    members = materialize_as_parquet(
        lookup(sketches, canonical_ids, dedup_keys).select(
            "doc_id", "size", F.coalesce("original", "doc_id").alias("original")
        )
    )
    nodes = filter_by_ids(
        sketches.filter("size > 0"), members.filter("doc_id != original"), "left_anti"
    )
    forest = _build_forest(nodes)
    colliding_ids = materialize_as_parquet(forest.select("doc_id").distinct())
    nodes = filter_by_ids(nodes, colliding_ids, "left_semi").select(
        "doc_id", "size", "parity"
    )
    candidates = materialize_as_parquet(
        _prefilter_pairs(
            _find_neighbour_pairs(forest).union(_find_hub_pairs(forest)), nodes, bar
        )
    )

    oversized_buckets = forest.filter(F.col("crowd") > LEAF)
    candidate_ids = candidates.select(F.explode(F.array("a", "b")).alias("doc_id"))
    required_ids = materialize_as_parquet(
        candidate_ids.union(oversized_buckets.select("doc_id")).distinct()
    )
    texts = materialize(filter_by_ids(texts, required_ids, "left_semi"))
    verify = partial(_verify_pairs, texts, shingle, bar)

    # A few candidates per document connect most clusters. Verify the rest only across components.
    seed_pairs = candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    labels = _compute_components(
        verify(seed_pairs.union(candidates.filter("hub").select("a", "b")))
    )
    unresolved_ids = _find_unresolved_docs(oversized_buckets, labels)
    remaining_pairs = _filter_cross_component_pairs(
        candidates.select("a", "b"), labels
    ).select("a", "b")
    if not unresolved_ids.isEmpty():
        prefix_pairs = _find_prefix_filter_pairs(
            filter_by_ids(texts, unresolved_ids, "left_semi"), labels, shingle, bar
        )
        remaining_pairs = remaining_pairs.union(
            _prefilter_pairs(prefix_pairs, nodes, bar).select("a", "b")
        )
    component_edges = (
        _filter_cross_component_pairs(verify(remaining_pairs), labels)
        .select("label_a", "label_b")
        .toDF("a", "b")
    )
    members = _add_component_label(members, labels, "original").withColumnRenamed(
        "label_original", "part"
    )
    members = _add_component_label(
        members, _compute_components(component_edges), "part"
    )
    component = F.col("label_part")
    return members.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def _compute_sketches(
    shingle: int, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's sketch. A tree's path reuses the root digits of the next trees."""
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], shingle)
        digits = mix(shingle_sets.minhashes(trees * ROOT_DEPTH).astype(np.uint64))
        buckets = np.arange(trees, dtype=np.uint64)
        paths = np.uint64(0)
        for depth in range(ROOT_DEPTH + PATH_DIGITS):
            digit = digits.take(
                np.arange(trees) * ROOT_DEPTH + depth, axis=1, mode="wrap"
            )
            if depth < ROOT_DEPTH:
                buckets = mix(buckets * GOLDEN_RATIO_64 + digit)
            else:
                paths = paths << DIGIT_BITS | digit >> (64 - DIGIT_BITS)
        matrices = (
            shingle_sets.parities(),
            buckets.astype(np.int64),
            paths.astype(np.int32),
        )
        columns = [
            np.diff(shingle_sets.bounds),
            *shingle_sets.digests().view(np.int64).T,
        ]
        names = ["doc_id", "size", "digest", "check", "parity", "regions", "paths"]
        yield pa.record_batch(
            [batch["doc_id"], *columns, *map(matrix_to_lists, matrices)], names
        )


def _build_forest(nodes: DataFrame) -> DataFrame:
    """Return `region`, `doc_id`, `path` and bucket size (`crowd`) for members of shared buckets."""
    bucket_paths = F.inline(F.arrays_zip("regions", "paths")).alias("region", "path")
    leaves = nodes.select("doc_id", bucket_paths)
    shared_buckets = (
        leaves.groupBy("region").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize_as_parquet(lookup(leaves, shared_buckets, "region", "inner"))


def _find_neighbour_pairs(forest: DataFrame) -> DataFrame:
    """Find pairs with a long common prefix. An oversized bucket may span range partitions."""
    path = F.col("path")
    split_keys = (F.when(F.col("crowd") > LEAF, key) for key in (path, F.col("doc_id")))
    partitioned = forest.repartitionByRange("region", *split_keys)
    window = Window.partitionBy("region", "range").orderBy("path", "doc_id")
    # Leaf depth is one more than this document's longest prefix shared by over LEAF documents.
    oversized_depth = F.max(
        _common_prefix_length(path, F.lead(path, LEAF).over(window))
    )
    following = F.collect_list(F.struct("doc_id", "path")).over(
        window.rowsBetween(1, LEAF - 1)
    )
    return (
        partitioned.withColumn("range", F.spark_partition_id())
        .withColumn(
            "depth",
            F.coalesce(
                oversized_depth.over(window.rowsBetween(-LEAF, 0)) + 1, F.lit(0)
            ),
        )
        .withColumn("following", following)
        .select(
            "doc_id", "path", "depth", F.posexplode("following").alias("step", "other")
        )
        .filter(
            (F.col("step") == 0)
            | (_common_prefix_length(path, F.col("other.path")) >= F.col("depth"))
        )
        .select(*_canonical_pair("doc_id", "other.doc_id"), F.lit(False).alias("hub"))
    )


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    """Return the number of leading hexadecimal digits that two paths share."""
    diff_bits = path.bitwiseXOR(other_path).cast("long").bitwiseAND(2**32 - 1)
    return PATH_DIGITS - F.when(diff_bits == 0, 0).otherwise(F.length(F.hex(diff_bits)))


def _find_hub_pairs(forest: DataFrame) -> DataFrame:
    """Pair each member of an oversized bucket with that bucket's hub.

    The hub is the member whose oversized buckets have the largest total size across all trees.
    """
    oversized_buckets = forest.filter(F.col("crowd") > LEAF)
    ranked = oversized_buckets.withColumn(
        "rank", -F.sum("crowd").over(Window.partitionBy("doc_id"))
    )
    hubs = ranked.groupBy("region").agg(
        F.min(F.struct("rank", "doc_id")).doc_id.alias("centre")
    )
    return (
        lookup(oversized_buckets, hubs, "region", "inner")
        .filter("doc_id != centre")
        .select(*_canonical_pair("doc_id", "centre"), F.lit(True).alias("hub"))
    )


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ]


def _prefilter_pairs(pairs: DataFrame, nodes: DataFrame, bar: Fraction) -> DataFrame:
    """Deduplicate pairs and drop those whose sizes or parities prove a similarity below `bar`."""
    pairs = pairs.groupBy("a", "b").agg(F.max("hub").alias("hub"))
    for side in "ab":
        pairs = pairs.join(nodes.toDF(side, f"size_{side}", f"parity_{side}"), side)
    word_indices = range(PARITY_BITS // 64)
    hamming_distance = F.expr(
        " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in word_indices)
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_diff = F.greatest(hamming_distance, F.abs(size_a - size_b))
    max_diff_ratio = (1 - bar) / (1 + bar)
    may_match = (
        min_diff * max_diff_ratio.denominator
        <= (size_a + size_b) * max_diff_ratio.numerator
    )
    return pairs.filter(may_match).select("a", "b", "hub")


def _verify_pairs(
    texts: DataFrame, shingle: int, bar: Fraction, pairs: DataFrame
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least the threshold `bar`."""

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            left, right = (
                ShingleSets.of(batch[name], shingle) for name in ("text", "other")
            )
            set_pairs = ((left.row(row), right.row(row)) for row in range(len(batch)))
            intersection_sizes = np.array(
                [
                    np.sum(a.take(a.searchsorted(b), mode="clip") == b)
                    for a, b in set_pairs
                ]
            )
            union_sizes = (
                np.diff(left.bounds) + np.diff(right.bounds) - intersection_sizes
            )
            yield batch.select(["a", "b"]).filter(
                intersection_sizes * bar.denominator >= union_sizes * bar.numerator
            )

    texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    # Pair rows are too narrow for Spark to detect the skew that joining a hub's text will cause.
    pairs_with_text = join_many_to_many(
        materialize_as_parquet(pairs.distinct()), texts.toDF("a", "text"), ["a"]
    )
    return pairs_with_text.join(texts.toDF("b", "other"), "b").mapInArrow(
        filter_by_jaccard, "a long, b long"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_as_parquet(connected_components(materialize_as_parquet(edges)))


def _add_component_label(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Add `label_<node_col>`, the component id of the document in `node_col`."""
    label_col = f"label_{node_col}"
    joined = df.join(labels.toDF(node_col, label_col), node_col, "left")
    return joined.withColumn(label_col, F.coalesce(label_col, node_col))


def _filter_cross_component_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return _add_component_label(
        _add_component_label(pairs, labels, "a"), labels, "b"
    ).filter("label_a != label_b")


def _find_unresolved_docs(oversized_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids of documents in oversized buckets that span more than one component."""
    mixed_buckets = (
        _add_component_label(oversized_buckets, labels, "doc_id")
        .groupBy("region")
        .agg((F.min("label_doc_id") < F.max("label_doc_id")).alias("mixed"))
        .filter("mixed")
    )
    return materialize_as_parquet(
        lookup(oversized_buckets, mixed_buckets, "region", "left_semi")
        .select("doc_id")
        .distinct()
    )


def _sum_document_frequencies(shingles: np.ndarray) -> np.ndarray:
    group_ids = np.unique(shingles["key"], return_inverse=True)[1]
    return np.minimum(np.bincount(group_ids, shingles["holders"]), 2**32 - 1)[group_ids]


DOCUMENT_FREQUENCY_TOPIC = Topic(
    "holders",
    np.dtype([("key", "<u8"), ("holders", "<u4")]),
    np.dtype("<u4"),
    _sum_document_frequencies,
)


def _find_prefix_filter_pairs(
    texts: DataFrame, labels: DataFrame, shingle: int, bar: Fraction
) -> DataFrame:
    """Use prefix filtering to find candidates covering every cross-component edge in `texts`.

    With shingles sorted by ascending document frequency, two similar sets must share one early
    enough for the rest of both to supply the required overlap. A shingle's `reach` is the largest
    size of the other set for which that is still possible at its position.
    """
    min_overlap_ratio = bar / (1 + bar)

    def request_frequencies(shard: Shard) -> list[pa.Table]:
        hashes = ShingleSets.of(shard.docs["text"], shingle).hashes
        key, doc_freqs = np.unique(hashes, return_counts=True)
        return [shard.ask(DOCUMENT_FREQUENCY_TOPIC, key=key, holders=doc_freqs)]

    def build_prefix_index(shard: Shard) -> pa.Table:
        hashes, offsets = ShingleSets.of(shard.docs["text"], shingle)
        rows = offsets_to_row_indices(offsets)
        doc_freqs = shard.answers(DOCUMENT_FREQUENCY_TOPIC)[
            np.unique_inverse(hashes)[1]
        ]
        order = np.lexsort([doc_freqs, rows])
        size = np.diff(offsets)[rows]
        max_match_size = (
            size - concat_ranges(0, np.diff(offsets))
        ) * min_overlap_ratio.denominator // min_overlap_ratio.numerator - size
        may_match = (doc_freqs[order] > 1) & (
            max_match_size * bar.denominator >= size * bar.numerator
        )
        doc_id = shard.docs["doc_id"].to_numpy()[rows]
        key = hashes[order].view(np.int64)
        return pa.table(
            {"doc_id": doc_id, "key": key, "size": size, "reach": max_match_size}
        ).filter(may_match)

    shards = ShardedCorpus(texts)
    schema = "doc_id long, key long, size long, reach long"
    entries = shards.apply(
        build_prefix_index,
        schema,
        shards.consult(request_frequencies, [DOCUMENT_FREQUENCY_TOPIC]),
    )
    entries = _add_component_label(entries, labels, "doc_id").withColumnRenamed(
        "label_doc_id", "label"
    )
    # These rows compress well, so as a table they would wrongly look small enough to broadcast.
    entries = materialize(entries)
    # A shingle's largest component needs no self-join, so only the others go on the probe side.
    key_stats = (
        entries.groupBy("key", "label")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("key")
        .agg(
            F.max(F.struct("n", "label")).label.alias("main"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
    )
    probe_condition = "label != main AND reach >= smallest AND size <= farthest"
    probes = lookup(entries, key_stats, "key", "inner").filter(probe_condition)
    probes = materialize(
        probes.select("key", F.struct(*entries.columns).alias("seeker"))
    )
    return (
        join_in_tiles(entries, probes, ["key"])
        .filter(
            "seeker.label != label AND seeker.size <= reach AND size <= seeker.reach"
        )
        .select(*_canonical_pair("seeker.doc_id", "doc_id"), F.lit(False).alias("hub"))
    )
