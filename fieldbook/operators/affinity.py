"""Market basket analysis: product co-occurrence and customer similarity."""

import math
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import customer_key
from fieldbook.kernels.baskets import (
    add_partner_counts,
    count_partners,
    minhash_bands,
    parity_bitmaps,
)
from fieldbook.operators.skew import join_many_to_many, lookup
from fieldbook.sources.workspace import materialize

# False negative rate for pairs exactly at the similarity threshold. It drops quickly above that.
MISS_RATE = 0.015
BAND_HIT_RATE = 1 / 16
BITMAP_WORDS = 4


def find_product_pairs(invoiced_orders: DataFrame, min_orders: int) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders and compute their lift.

    Orders are never exploded into pairs. Each task computes the co-occurrence matrix for its
    partition of the order-by-product matrix, and only the aggregated rows are shuffled. The data
    is partitioned by order, so even a product that appears in every order causes no skew.
    """
    baskets = materialize(
        invoiced_orders.select(
            "order_id", F.array_remove("products", "").alias("products")
        )
        .where(F.size("products") > 0)
        .dropDuplicates(["order_id"])
    )
    order_items = baskets.select("order_id", F.explode("products").alias("product_id"))
    frequent_products = materialize(
        order_items.groupBy("product_id")
        .count()
        .where(F.col("count") >= min_orders)
        .withColumn("number", F.monotonically_increasing_id())
    )
    pairs = (
        order_items.join(frequent_products, "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("number")).alias("basket"))
        .select("basket")
        .mapInArrow(count_partners, "a long, partners array<long>, counts array<long>")
        .repartition("a")
        .sortWithinPartitions("a")
        .mapInPandas(
            partial(add_partner_counts, minimum=min_orders),
            "a long, b long, pair_orders long",
        )
    )
    products = frequent_products.select("number", F.struct("product_id", "count"))
    product_a = F.least("one", "other")
    product_b = F.greatest("one", "other")
    expected_orders = (
        product_a["count"].cast("double") * product_b["count"] / baskets.count()
    )
    return (
        pairs.join(products.toDF("a", "one"), "a")
        .join(products.toDF("b", "other"), "b")
        .select(
            product_a["product_id"].alias("product_a"),
            product_b["product_id"].alias("product_b"),
            "pair_orders",
            product_a["count"].alias("orders_a"),
            product_b["count"].alias("orders_b"),
            (F.col("pair_orders") / expected_orders).alias("lift"),
        )
    )


def find_similar_customers(
    invoiced_orders: DataFrame, min_similarity: float, min_products: int
) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least `min_similarity`.

    Identical product sets are deduplicated before the search, and their customers always match.
    Other sets are compared exactly, but only if they share a full band of their MinHash signatures.
    There are therefore no false positives, and the false negative rate is at most `MISS_RATE`.
    """
    customers = materialize(
        invoiced_orders.select(
            customer_key().alias("key"), F.explode("products").alias("product_id")
        )
        .where(F.col("product_id") != "")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .where(F.size("products") >= min_products)
    )
    product_sets = materialize(
        customers.groupBy("products").agg(F.min("key").alias("range"))
    )
    overlap = F.col("shared_products")
    similar_pairs = (
        _find_candidate_pairs(product_sets, min_similarity)
        .join(product_sets.toDF("products_a", "a"), "a")
        .join(product_sets.toDF("products_b", "b"), "b")
        .withColumn(
            "shared_products", F.size(F.array_intersect("products_a", "products_b"))
        )
        .withColumn(
            "similarity",
            overlap / (F.size("products_a") + F.size("products_b") - overlap),
        )
        .where(F.col("similarity") >= min_similarity)
        .select("a", "b", "shared_products", "similarity")
    )
    self_pairs = product_sets.select("range", "range", F.size("products"), F.lit(1.0))
    customers_by_set = lookup(customers, product_sets, "products", "inner").select(
        "range", "key"
    )
    left_expanded_pairs = materialize(
        similar_pairs.union(self_pairs).join(customers_by_set.toDF("a", "one"), "a")
    )
    return (
        join_many_to_many(
            left_expanded_pairs, customers_by_set.toDF("b", "other"), ["b"]
        )
        .where((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("key_a"),
            F.greatest("one", "other").alias("key_b"),
            overlap.cast("bigint"),
            "similarity",
        )
    )


def _find_candidate_pairs(product_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find product sets `a` and `b` that share an LSH band and pass the size and bitmap filters.

    The banding depends only on the threshold, so other customers never affect whether a pair is
    found. The band size is chosen so that a pair at the threshold matches in about `BAND_HIT_RATE`
    of the bands.

    Popular products cause a fixed fraction of all pairs to collide in a band by chance. The bitmap
    filter prunes these in the join task, before they are shuffled, and never drops a similar pair.
    """
    band_size = max(1, round(math.log(BAND_HIT_RATE, min(min_similarity, 0.9))))
    band_count = math.ceil(-math.log(MISS_RATE) / min_similarity**band_size)

    @F.pandas_udf("array<long>")
    def band_keys(sets: pd.Series) -> pd.Series:
        return minhash_bands(sets, band_count, band_size)

    word_fields = [f"word_{i}" for i in range(BITMAP_WORDS)]

    @F.pandas_udf(", ".join(f"{word} long" for word in word_fields))
    def bitmap(sets: pd.Series) -> pd.DataFrame:
        return parity_bitmaps(sets, len(word_fields)).set_axis(word_fields, axis=1)

    hashes = F.transform("products", lambda product: F.xxhash64(product))
    bands = materialize(
        product_sets.select("range", F.explode(band_keys(hashes)).alias("band"))
    )
    sketches = product_sets.select("range", F.size("products"), bitmap(hashes))
    colliding_bands = bands.groupBy("band").count().where(F.col("count") > 1)
    candidates = materialize(
        lookup(bands, colliding_bands, "band", "left_semi").join(sketches, "range")
    )
    left, right = (
        candidates.toDF(side, "band", f"size_{side}", f"bits_{side}") for side in "ab"
    )
    hamming_distance = sum(
        F.bit_count(F.expr(f"bits_a.{word} ^ bits_b.{word}")) for word in word_fields
    )
    total_size = F.col("size_a") + F.col("size_b")
    max_overlap = F.least("size_a", "size_b", (total_size - hamming_distance) / 2)
    return (
        join_many_to_many(left, right, ["band"])
        .where(
            (F.col("a") < F.col("b"))
            & (max_overlap / (total_size - max_overlap) >= min_similarity)
        )
        .select("a", "b")
        .distinct()
    )
