"""Queries on customers' product purchases.

When a sales `history` is provided, queries read the trailing year from it instead of the order
tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.jobs import publish
from fieldbook.jobs.sales_history import read_trailing_year_lines
from fieldbook.operators import affinity, products, reach, sales
from fieldbook.operators.portfolio import build_portfolio
from fieldbook.plans.defaults import REPORT_DATE, get_refresh_timestamp
from fieldbook.plans.sales import invoiced_lines
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.files import estimate_input_size
from fieldbook.sources.publication import Publication
from fieldbook.sources.sizing import sized_shuffles, materialize_with_sized_shuffles
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize, resolve_output_folder


def customer_products(
    spark: SparkSession,
    source: Source,
    *,
    history: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return each active customer's average monthly purchases by product, ranked by value."""
    tables = open_tables(spark, source)
    lines = read_trailing_year_lines(spark, tables, as_of, history)
    return products.summarise_customer_products(lines, tables["products"], as_of)


def publish_product_profiles(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    history: str | None = None,
    as_of: date = REPORT_DATE,
    stamp: str | None = None,
) -> DataFrame:
    """Publish each portfolio customer's product list, then read back and return its entries."""
    publication = Publication(spark, resolve_output_folder(spark, output))
    tables = open_tables(spark, source)
    stamp = stamp or get_refresh_timestamp(as_of)
    lines = read_trailing_year_lines(spark, tables, as_of, history)
    publish.publish_product_profiles(lines, tables, publication, as_of, stamp)
    return products.unnest_products(publication.read("product_profiles"))


def top_products_per_rep(
    spark: SparkSession,
    source: Source,
    *,
    history: str | None = None,
    as_of: date = REPORT_DATE,
    limit: int = 10,
) -> DataFrame:
    """Return the best-selling products in each rep's portfolio."""
    tables = open_tables(spark, source)
    lines = read_trailing_year_lines(spark, tables, as_of, history)
    totals = sales.materialise_sales_totals(lines)
    portfolio = build_portfolio(tables, as_of, totals.orders)
    top_products = products.get_top_products(totals.products, portfolio, limit)
    enriched_products = products.with_description(
        top_products, tables["products"]
    ).select(
        "rep_id",
        "product_rank",
        "product_id",
        "description",
        "amount_12m",
        "buyer_count",
    )
    return materialize_with_sized_shuffles(
        enriched_products, estimate_input_size(lines)
    )


def product_gaps(
    spark: SparkSession,
    source: Source,
    *,
    history: str | None = None,
    as_of: date = REPORT_DATE,
    limit: int = 10,
) -> DataFrame:
    """For each customer, find their rep's best-selling products that they do not buy."""
    tables = open_tables(spark, source)
    lines = read_trailing_year_lines(spark, tables, as_of, history)
    totals = sales.materialise_sales_totals(lines)
    input_size = estimate_input_size(lines)
    portfolio = build_portfolio(tables, as_of, totals.orders)
    with sized_shuffles(spark, input_size):
        rep_assignments = materialize(portfolio.select(*CUSTOMER_KEY_COLUMNS, "rep_id"))
    return materialize_with_sized_shuffles(
        products.product_gaps(totals.products, rep_assignments, limit), input_size
    )


def product_pairs(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    min_orders: int = 5,
) -> DataFrame:
    """Find pairs of products that are frequently ordered together, to help reps cross-sell."""
    sales_lines = sales.get_trailing_year_sales(open_tables(spark, source), as_of)
    return affinity.find_product_pairs(sales_lines, min_orders)


def similar_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    min_similarity: float = 0.5,
    min_products: int = 10,
) -> DataFrame:
    """Find pairs of customers who buy similar sets of products, regardless of territory."""
    sales_lines = sales.get_trailing_year_sales(open_tables(spark, source), as_of)
    return affinity.find_similar_customers(sales_lines, min_similarity, min_products)


def approx_product_reach(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each product's distinct customer count, per month and over the trailing year."""
    return reach.estimate_product_reach(
        sales.filter_lines_with_product(invoiced_lines(spark, source, as_of=as_of))
    )
