"""Product sales per customer and top-selling products per rep.

Order lines are first aggregated to one row per customer and product, so a customer's row count is
bounded by the catalogue size regardless of order volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.numbers import money_sum, monthly_mean
from fieldbook.functions.text import clean_text, null_to_empty, replace_double_quotes
from fieldbook.operators.erp import get_latest_records
from fieldbook.operators.portfolio import is_active
from fieldbook.operators.sales import filter_lines_with_product
from fieldbook.operators.skew import lookup, top_per_group
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.files import estimate_input_size
from fieldbook.sources.sizing import sized_shuffles, is_large_input
from fieldbook.sources.workspace import materialize


def with_description(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's current description, defaulting to '' for unknown or deleted products."""
    catalogue = get_latest_records(products, "products").select(
        "product_id", "description"
    )
    return lookup(df, catalogue, "product_id").fillna("", "description")


def summarise_customer_products(
    order_lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute average monthly value and quantity, and order count, per active customer and product.

    For large inputs, the totals are materialized eagerly, with shuffles sized to bound task size.
    """
    totals = order_lines.groupBy(
        *CUSTOMER_KEY_COLUMNS, null_to_empty("product_id").alias("product_id")
    ).agg(
        money_sum("amount").alias("amount"),
        money_sum("quantity").alias("quantity"),
        F.count_distinct("order_id").alias("order_count"),
        F.max("order_date").alias("last_bought"),
    )
    spark = order_lines.sparkSession
    input_size = estimate_input_size(order_lines)
    if is_large_input(spark, input_size):
        with sized_shuffles(spark, input_size):
            totals = materialize(totals)
    metric_columns = [
        "avg_monthly_value",
        "avg_monthly_quantity",
        "order_count",
        "product_rank",
    ]
    ranked = rank_products(totals, products, as_of)
    return ranked.select(
        *CUSTOMER_KEY_COLUMNS, "product_id", "description", *metric_columns
    )


def rank_products(totals: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Rank each active customer's products by value, adding descriptions and monthly averages.

    The active-customer check reuses the ranking window, which avoids a second pass over the
    order lines.
    """
    rank_window = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy(
        F.desc("amount"), "product_id"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = totals.withColumns(
        {
            "product_rank": F.row_number().over(rank_window),
            "last_order": F.max("last_bought").over(unbounded_window),
        }
    )
    return with_description(ranked.filter(is_active(as_of)), products).withColumns(
        {
            "avg_monthly_value": monthly_mean("amount"),
            "avg_monthly_quantity": monthly_mean("quantity"),
        }
    )


def sort_products(ranked_products: DataFrame) -> DataFrame:
    """Sort the output of `summarise_customer_products` by customer, then by product rank."""
    return ranked_products.orderBy(*CUSTOMER_KEY_COLUMNS, "product_rank")


def nest_products(ranked_products: DataFrame) -> DataFrame:
    """Collect `summarise_customer_products` rows into a rank-ordered `products` array per customer.

    Each entry holds the product code `p`, description `d`, monthly value `v` and quantity `q`.
    """
    entry = F.struct(
        F.col("product_id").alias("p"),
        replace_double_quotes(clean_text("description")).alias("d"),
        F.col("avg_monthly_value").alias("v"),
        F.col("avg_monthly_quantity").alias("q"),
    )
    entries = F.sort_array(
        F.collect_list(F.struct("product_rank", entry.alias("entry")))
    )
    return ranked_products.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        entries["entry"].alias("products")
    )


def unnest_products(profiles: DataFrame) -> DataFrame:
    """Explode the published profiles' `products` into rows with a 1-based `position`."""
    entries = profiles.select(
        "customer_key", F.posexplode("products").alias("index", "entry")
    )
    return entries.select(
        "customer_key", (F.col("index") + 1).alias("position"), "entry.*"
    )


def get_top_products(
    purchases: DataFrame, portfolio: DataFrame, limit: int
) -> DataFrame:
    """Return each rep's top products, attributing sales to the customer's owner, not the seller."""
    totals = (
        filter_lines_with_product(purchases)
        .join(portfolio.select(*CUSTOMER_KEY_COLUMNS, "rep_id"), CUSTOMER_KEY_COLUMNS)
        .groupBy("rep_id", "product_id")
        .agg(money_sum("amount").alias("amount_12m"), F.count("*").alias("buyer_count"))
    )
    order_by = [F.desc("amount_12m"), "product_id"]
    return top_per_group(totals, ["rep_id"], order_by, limit, "product_rank")


def product_gaps(purchases: DataFrame, portfolio: DataFrame, limit: int) -> DataFrame:
    """Return, for each customer, the owner's top products that the customer has not bought.

    `buyer_share` is the fraction of the owner's customers that bought the product. Both inputs
    are read more than once, so they should be materialized.
    """
    customer_counts = portfolio.groupBy("rep_id").agg(
        F.count("*").alias("customer_count")
    )
    top_products = get_top_products(purchases, portfolio, limit).join(
        customer_counts, "rep_id"
    )
    return (
        lookup(
            portfolio.select(*CUSTOMER_KEY_COLUMNS, "rep_id"),
            top_products,
            "rep_id",
            "inner",
        )
        .join(purchases, [*CUSTOMER_KEY_COLUMNS, "product_id"], "left_anti")
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "product_id",
            "rep_id",
            "product_rank",
            (F.col("buyer_count") / F.col("customer_count")).alias("buyer_share"),
        )
    )
