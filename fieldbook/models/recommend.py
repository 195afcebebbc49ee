"""Collaborative filtering recommendations for products a customer has not bought yet.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns a latent factor vector for each customer
and product from all purchases. A score is the dot product of the two vectors, which is bounded by
the product of their norms. Customers are therefore scored against the block of highest-norm
products first, and then only against blocks that could still improve their top k. The result is
the same as with exhaustive scoring.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.kernels.baskets import SCORE_DECIMALS, recommend_new_products
from fieldbook.operators.skew import explode_salts, lookup, number_rows, top_per_group
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.workspace import materialize

FACTORS = 16
ITERATIONS = 8
CONFIDENCE = 4.0
REGULARISATION = 0.2
ALS_BLOCKS = 4
CUSTOMERS_PER_BLOCK = 5_000
PRODUCTS_PER_BLOCK = 1_000

USER_KEY = ["user", "method"]
USER_BLOCK_KEY = [*USER_KEY, "block"]
TILE_KEY = ["method", "group", "block"]
SCORES_SCHEMA = "user long, method string, item long, score double"


def build_purchase_history(
    invoiced_orders: DataFrame, holdout_start: date
) -> DataFrame:
    """Count `orders` before `holdout_start` and flag `bought_later`, per customer and product."""
    is_held_out = F.col("order_date") >= holdout_start
    return (
        invoiced_orders.withColumn("product_id", F.explode("products"))
        .where(F.col("product_id") != "")
        .groupBy(*CUSTOMER_KEY_COLUMNS, "product_id")
        .agg(
            F.count_if(~is_held_out).alias("orders"),
            F.bool_or(is_held_out).alias("bought_later"),
        )
    )


def rank_new_products(
    history: DataFrame, top_k: int, als_blocks: int = ALS_BLOCKS
) -> DataFrame:
    """Return the `top_k` unpurchased products for each customer and `method`.

    The methods are 'factors' (the model) and 'popularity' (the baseline). Scores do not depend on
    `top_k` or on `bought_later`, which is joined after ranking. `history` should be materialized.

    `als_blocks` is the number of tasks that fit the model; allow one per few million purchases.
    It also affects the random initialisation, so it is set by the caller and never derived from
    the data.
    """
    purchases = history.where(F.col("orders") > 0)
    customers = materialize(
        number_rows(
            purchases.select(*CUSTOMER_KEY_COLUMNS).distinct(),
            [],
            CUSTOMER_KEY_COLUMNS,
            "user",
        )
    )
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = materialize(number_rows(buyer_counts, [], ["product_id"], "item"))
    rating = F.round(F.log2(F.col("orders") + 1), 3).alias("rating")
    ratings = lookup(
        purchases.join(customers, CUSTOMER_KEY_COLUMNS), products, "product_id", "inner"
    )
    ratings = materialize(
        ratings.select("user", "item", rating).orderBy("user", "item")
    )
    scores = score_top_items(
        *_fit_factors(ratings, products, als_blocks), ratings, top_k
    )
    return (
        top_per_group(
            scores, ["user", "method"], [F.desc("score"), "item"], top_k, "product_rank"
        )
        .join(customers, "user")
        .transform(lookup, products, "item", "inner")
        .join(
            history.where(F.col("orders") == 0),
            [*CUSTOMER_KEY_COLUMNS, "product_id"],
            "left",
        )
        .fillna(False, "bought_later")
        .select(
            "method",
            *CUSTOMER_KEY_COLUMNS,
            "product_rank",
            "product_id",
            "bought_later",
        )
    )


def recommendation_hits(ranked: DataFrame) -> DataFrame:
    """Count the model and baseline recommendations purchased in the holdout period."""
    is_model = F.col("method") == "factors"
    is_hit = F.col("bought_later")
    return ranked.agg(
        F.count_if(is_model).alias("test_rows"),
        F.count_if(is_model & is_hit).alias("model"),
        F.count_if(~is_model & is_hit).alias("baseline"),
    )


def score_top_items(
    users: DataFrame,
    items: DataFrame,
    purchases: DataFrame,
    top_k: int,
    products_per_block: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return scores for a superset of the `top_k` unpurchased items per user and `method`.

    User IDs must be consecutive. `users` and `items` must have `features` for each method and
    should be materialized.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    norm_order = [F.desc("length"), "item"]
    ranked = number_rows(
        items.withColumn("length", norm), ["method"], norm_order, "rank"
    )
    items = materialize(
        ranked.withColumn("block", F.expr(f"(rank - 1) div {products_per_block}"))
    )
    block_purchases = lookup(
        purchases, items.select("item", "method", "block"), "item", "inner"
    )
    block_purchases = materialize(
        block_purchases.groupBy(*USER_BLOCK_KEY).agg(
            F.collect_list("item").alias("bought")
        )
    )
    group_count = (users.agg(F.max("user")).first()[0] or 0) // CUSTOMERS_PER_BLOCK + 1

    def score_blocks(user_blocks: DataFrame, candidate_items: DataFrame) -> DataFrame:
        grouped_users = user_blocks.join(
            block_purchases, USER_BLOCK_KEY, "left"
        ).groupBy(*TILE_KEY)
        tiles = grouped_users.cogroup(
            candidate_items.withColumn("group", explode_salts(group_count)).groupBy(
                *TILE_KEY
            )
        )
        return tiles.applyInPandas(
            lambda users_pdf, items_pdf: recommend_new_products(
                users_pdf, items_pdf, top_k
            ),
            SCORES_SCHEMA,
        )

    users = users.withColumn("group", F.expr(f"user div {CUSTOMERS_PER_BLOCK}"))
    initial_scores = materialize(
        score_blocks(users.selectExpr("*", "0L AS block"), items.where("block = 0"))
    )
    score_threshold = F.when(
        F.count("*") == top_k, F.min("score") - 10.0**-SCORE_DECIMALS
    )
    max_norm_items = items.where(f"block > 0 AND (rank - 1) % {products_per_block} = 0")
    block_bounds = max_norm_items.groupBy("method").agg(
        F.collect_list(F.struct("block", "length")).alias("later")
    )
    candidate_blocks = F.filter(
        "later",
        lambda block: F.isnull("to_beat") | (block.length * norm >= F.col("to_beat")),
    )
    remaining_user_blocks = (
        users.join(
            initial_scores.groupBy(*USER_KEY).agg(score_threshold.alias("to_beat")),
            USER_KEY,
            "left",
        )
        .transform(lookup, block_bounds, "method")
        .select(*users.columns, F.explode(candidate_blocks["block"]).alias("block"))
    )
    return initial_scores.union(
        score_blocks(remaining_user_blocks, items.where("block > 0"))
    )


def _fit_factors(
    ratings: DataFrame, products: DataFrame, als_blocks: int
) -> list[DataFrame]:
    """Fit user and item `features`. The popularity baseline uses buyer count as its only factor."""
    users = ratings.select("user").distinct()
    method = "'popularity' AS method"
    users = users.selectExpr("user", method, "array(1D) AS features")
    items = products.selectExpr("item", method, "array(double(buyers)) AS features")
    if not ratings.isEmpty():
        model = (
            ALS(
                rank=FACTORS,
                maxIter=ITERATIONS,
                regParam=REGULARISATION,
                alpha=CONFIDENCE,
                seed=0,
            )
            .setImplicitPrefs(True)
            .setNumBlocks(als_blocks)
            .fit(ratings)
        )
        users = users.union(model.userFactors.selectExpr("id", "'factors'", "features"))
        items = items.union(model.itemFactors.selectExpr("id", "'factors'", "features"))
    return [materialize(users), materialize(items)]
