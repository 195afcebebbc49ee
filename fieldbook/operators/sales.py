"""Order filters, invoiced sales and per-customer sales metrics.

Order lines are by far the largest table. Queries that need no product detail start from
`build_invoiced_orders`, which pre-aggregates the lines to one row per order before any shuffle.
Lines have no date column, so headers are filtered with simple predicates from which Spark can
derive a runtime filter for the lines.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import compact_date, month_key
from fieldbook.functions.numbers import exact_ratio, money_sum, monthly_mean
from fieldbook.functions.text import null_to_empty
from fieldbook.operators.erp import filter_usable_rows
from fieldbook.rules import (
    ACTIVE_DAYS,
    CUSTOMER_KEY_COLUMNS,
    HISTORY_MONTHS,
    shift_months,
)
from fieldbook.sources.files import estimate_input_size
from fieldbook.sources.sizing import sized_shuffles
from fieldbook.sources.tables import Tables
from fieldbook.sources.workspace import materialize

IS_INVOICED = "invoice_no IS NOT NULL AND invoice_no != ''"


class SalesTotals(NamedTuple):
    """Sales totals per order (as in `order_totals`) and per customer and product."""

    orders: DataFrame
    products: DataFrame


def filter_orders_between(
    headers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return usable order headers with a valid date from `start_date` to `end_date`, inclusive.

    Dates are compared as `yyyyMMdd` strings before parsing. The first filter uses the raw column to
    allow predicate pushdown; it keeps values with leading spaces for the second filter to check.
    """
    start, end = (day.isoformat().replace("-", "") for day in (start_date, end_date))
    prefiltered = headers.filter(
        f"order_date BETWEEN '{start}' AND '{end}~' OR order_date LIKE ' %'"
    )
    return (
        filter_usable_rows(prefiltered, "order_headers")
        .filter(f"order_date BETWEEN '{start}' AND '{end}'")
        .withColumn("order_date", compact_date("order_date"))
        .filter("order_date IS NOT NULL")
        .withColumnRenamed("rec_no", "header_rec_no")
    )


def filter_trailing_months(
    headers: DataFrame, as_of: date, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return usable order headers from the trailing `months` calendar months ending on `as_of`."""
    return filter_orders_between(headers, shift_months(as_of, -months), as_of)


def filter_orders_until(headers: DataFrame, as_of: date) -> DataFrame:
    """Return all usable order headers dated on or before `as_of`."""
    return filter_orders_between(headers, date.min, as_of)


def filter_recent_orders(
    orders: DataFrame, as_of: date, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Filter to orders or lines recent enough for their customer to count as active."""
    return orders.filter(F.col("order_date") >= as_of - timedelta(days=days))


def get_usable_items(items: DataFrame) -> DataFrame:
    """Return usable order lines with an `invoiced` flag and null amounts and quantities set to 0."""
    return filter_usable_rows(items, "order_items").selectExpr(
        "rec_no AS item_rec_no",
        "order_id",
        "product_id",
        "coalesce(amount, 0) AS amount",
        "coalesce(quantity, 0) AS quantity",
        f"{IS_INVOICED} AS invoiced",
    )


def get_invoiced_items(items: DataFrame) -> DataFrame:
    """Return usable order lines that have an invoice number. Only these count as sales."""
    return get_usable_items(items).filter("invoiced").drop("invoiced")


def build_sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join invoiced lines to `orders`. Duplicate lines are kept, and duplicate headers fan out."""
    # When either side of a join qualifies for a runtime filter, Spark applies it to the left side.
    return (
        get_invoiced_items(items)
        .join(orders, "order_id")
        .select(
            "item_rec_no",
            "header_rec_no",
            "order_id",
            *CUSTOMER_KEY_COLUMNS,
            "rep_id",
            "order_date",
            "product_id",
            "amount",
            "quantity",
        )
    )


def filter_lines_with_product(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-empty `product_id`."""
    return lines.filter(F.col("product_id") != "")


def build_invoiced_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return headers that have invoiced lines, with their `amount`, `line_count` and `products`.

    The product set is partially aggregated map-side. Its size is bounded by the product catalogue,
    regardless of how many lines an order has.
    """
    item_totals = (
        get_invoiced_items(items)
        .groupBy("order_id")
        .agg(
            money_sum("amount").alias("amount"),
            F.count("*").alias("line_count"),
            F.collect_set("product_id").alias("products"),
        )
    )
    return orders.join(
        item_totals.withColumn("product_count", F.size("products")), "order_id"
    )


def get_sales_between(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Build invoiced orders from the raw tables for an inclusive date range."""
    orders = filter_orders_between(tables["order_headers"], start_date, end_date)
    return build_invoiced_orders(orders, tables["order_items"])


def get_trailing_year_sales(tables: Tables, as_of: date) -> DataFrame:
    """Build invoiced orders from the raw tables for the twelve months ending on `as_of`."""
    return build_invoiced_orders(
        filter_trailing_months(tables["order_headers"], as_of), tables["order_items"]
    )


def materialise_sales_totals(lines: DataFrame) -> SalesTotals:
    """Aggregate sales lines by order and by product in one pass, materializing only the totals."""
    order_keys = [*CUSTOMER_KEY_COLUMNS, "order_id", "rep_id"]
    product_keys = [*CUSTOMER_KEY_COLUMNS, "product"]
    aggs = [
        money_sum("amount").alias("amount"),
        money_sum("quantity").alias("quantity"),
        F.max("order_date").alias("order_date"),
    ]
    with sized_shuffles(lines.sparkSession, estimate_input_size(lines)):
        totals = materialize(
            lines.groupBy(*order_keys, "product_id")
            .agg(*aggs)
            .withColumn("product", null_to_empty("product_id"))
            .groupingSets([order_keys, product_keys], *order_keys, "product")
            .agg(*aggs, F.count("product_id").alias("product_count"))
        )
    return SalesTotals(
        totals.filter("product IS NULL").drop("product", "quantity"),
        totals.filter("product IS NOT NULL").selectExpr(
            *CUSTOMER_KEY_COLUMNS,
            "product AS product_id",
            "amount",
            "quantity",
            "order_date AS last_bought",
        ),
    )


def order_totals(invoiced_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate invoiced orders to one row per customer, order and seller, merging duplicate headers."""
    return invoiced_orders.groupBy(
        *by, *CUSTOMER_KEY_COLUMNS, "order_id", "rep_id"
    ).agg(
        F.max("order_date").alias("order_date"),
        money_sum("amount").alias("amount"),
        F.max("product_count").alias("product_count"),
    )


def latest_sale() -> Column:
    """Return the aggregate that determines ownership: latest date, then highest order and rep ID."""
    return F.max(F.struct("order_date", "order_id", "rep_id"))


def compute_customer_metrics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, product mix, order count and last order per customer, across all sellers.

    `rep_id` is the seller of the latest order, so the owner is resolved in the same pass.
    """
    return totals.groupBy(*by, *CUSTOMER_KEY_COLUMNS).agg(
        monthly_mean(F.sum("amount")).alias("avg_monthly_revenue"),
        exact_ratio(F.sum("product_count"), F.count("*"))
        .cast("decimal(8,1)")
        .alias("avg_mix"),
        money_sum("amount").alias("revenue_12m"),
        F.count("*").alias("order_count"),
        F.max("order_date").alias("last_order"),
        latest_sale()["rep_id"].alias("rep_id"),
    )


def get_active_customers(invoiced_orders: DataFrame, as_of: date) -> DataFrame:
    """Return customers with a recent invoiced sale, with the owning rep as `rep_id`."""
    recent_orders = filter_recent_orders(invoiced_orders, as_of)
    return recent_orders.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        latest_sale()["rep_id"].alias("rep_id")
    )


def get_latest_seller(invoiced_orders: DataFrame, as_of: date) -> DataFrame:
    """Return each active customer's latest sale, its seller and the count of distinct recent sellers."""
    return (
        filter_recent_orders(invoiced_orders, as_of)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            latest_sale().alias("sale"),
            F.count_distinct("rep_id").alias("seller_count"),
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "sale.rep_id",
            "sale.order_id",
            "sale.order_date",
            "seller_count",
        )
    )


def summarise_daily_purchases(invoiced_orders: DataFrame) -> DataFrame:
    """Aggregate sales per customer and day; `rep_id` is the seller of that day's last sale.

    The daily grain bounds the row count per customer, so windows partitioned by customer are safe.
    """
    return invoiced_orders.groupBy(*CUSTOMER_KEY_COLUMNS, "order_date").agg(
        money_sum("amount").alias("amount"), latest_sale()["rep_id"].alias("rep_id")
    )


def compute_invoicing_backlog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute invoiced and open amounts per seller and month, with order counts by invoicing state."""
    is_invoiced = F.col("invoiced")
    item_totals = (
        get_usable_items(items)
        .groupBy("order_id")
        .agg(
            money_sum(F.when(is_invoiced, F.col("amount"))).alias("invoiced_amount"),
            money_sum(F.when(~is_invoiced, F.col("amount"))).alias("open_amount"),
            F.when(F.bool_and(is_invoiced), "full")
            .when(F.bool_or(is_invoiced), "partial")
            .otherwise("open")
            .alias("state"),
        )
    )
    amount_sums = [
        money_sum(name).alias(name) for name in ("invoiced_amount", "open_amount")
    ]
    order_counts = [
        F.count_if(F.col("state") == state).alias(f"{state}_orders")
        for state in ("full", "partial", "open")
    ]
    return (
        orders.withColumns(
            {"rep_id": null_to_empty("rep_id"), "month": month_key("order_date")}
        )
        .join(item_totals, "order_id")
        .groupBy("rep_id", "month", "order_id", "state")
        .agg(*amount_sums)
        .groupBy("rep_id", "month")
        .agg(*amount_sums, *order_counts)
    )


def summarise_monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate `build_sales_lines` output to line count, distinct orders and revenue per month."""
    return lines.groupBy(month_key("order_date").alias("month")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("amount").alias("revenue"),
    )
