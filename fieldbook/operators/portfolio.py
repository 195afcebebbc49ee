"""The portfolio: active customers eligible for visits, with their owners and sales metrics.

The owner is the rep who made the latest invoiced sale, not the rep on the customer's record. It is
assigned before rep exclusions are applied, so ownership never falls back to an earlier seller.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import in_range
from fieldbook.functions.numbers import parse_number, whole_monthly_revenue
from fieldbook.functions.text import (
    clean_text,
    customer_key,
    decimal_point,
    replace_double_quotes,
)
from fieldbook.operators import sales
from fieldbook.operators.erp import get_latest_records
from fieldbook.operators.exclusions import (
    exclude_customers,
    exclude_sectors,
    get_excluded_customers,
    get_excluded_sectors,
)
from fieldbook.operators.skew import lookup, number_rows
from fieldbook.rules import (
    ACTIVE_DAYS,
    BLOCKED,
    CUSTOMER_KEY_COLUMNS,
    HISTORY_MONTHS,
    get_sales_window,
)
from fieldbook.sources.tables import Tables

OPTIONAL_TEXT_COLUMNS = ["sales_class", "customer_type", "tax_id"]
CUSTOMER_TEXT_COLUMNS = [
    "customer_name",
    "city",
    "latitude",
    "longitude",
    *OPTIONAL_TEXT_COLUMNS,
]
METRICS = ["avg_monthly_revenue", "avg_mix", "revenue_12m", "order_count", "last_order"]

# ERP placeholder values for customers that were never geocoded.
MISSING_COORDINATES = ("", "0")


def is_active(as_of: date | Column) -> Column:
    """Check whether a customer's last order is at most `ACTIVE_DAYS` days before `as_of`."""
    return F.col("last_order") >= F.date_sub(F.lit(as_of), ACTIVE_DAYS)


def is_unblocked() -> Column:
    """Check that a customer is not blocked for sales. A null flag counts as blocked."""
    return F.expr(f"coalesce(blocked != '{BLOCKED}', false)")


def is_geocoded() -> Column:
    """Check that both coordinates are set. Compares strings, so '0.0' and malformed values pass."""
    predicate = f"latitude NOT IN {MISSING_COORDINATES} AND longitude NOT IN {MISSING_COORDINATES}"
    return F.expr(f"coalesce({predicate}, false)")


def buyers(
    tables: Tables, as_of: date, order_totals: DataFrame | None = None
) -> DataFrame:
    """Return `sales.compute_customer_metrics` for all buyers in the twelve months to `as_of`."""
    if order_totals is None:
        order_totals = sales.order_totals(sales.get_trailing_year_sales(tables, as_of))
    return sales.compute_customer_metrics(order_totals)


def build_portfolio(
    tables: Tables, as_of: date, order_totals: DataFrame | None = None
) -> DataFrame:
    """Return one row per portfolio customer, with sales metrics and customer and rep master data.

    Pass the trailing year's precomputed `order_totals` to avoid reading the order tables.
    """
    return _join_eligible_master_data(
        buyers(tables, as_of, order_totals).filter(is_active(as_of)), tables
    )


def get_portfolio_members(tables: Tables, as_of: date) -> DataFrame:
    """Return the rows of `build_portfolio` without the metrics, reading only recent orders."""
    recent_sales = sales.get_sales_between(
        tables, get_sales_window(as_of).active_since, as_of
    )
    return _join_eligible_master_data(
        sales.get_active_customers(recent_sales, as_of), tables
    )


def build_portfolios(tables: Tables, dates: Sequence[date]) -> DataFrame:
    """Build a portfolio snapshot for each date, keyed by `as_of`, in one pass over the sales."""
    orders = sales.filter_orders_between(
        tables["order_headers"], get_sales_window(min(dates)).first_day, max(dates)
    )
    as_of = F.col("as_of")
    invoiced_orders = (
        sales.build_invoiced_orders(orders, tables["order_items"])
        .withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
        .filter(
            F.col("order_date").between(F.add_months(as_of, -HISTORY_MONTHS), as_of)
        )
    )
    metrics = sales.compute_customer_metrics(
        sales.order_totals(invoiced_orders, ["as_of"]), ["as_of"]
    )
    return _join_eligible_master_data(metrics.filter(is_active(as_of)), tables)


def _join_eligible_master_data(
    active_customers: DataFrame, tables: Tables
) -> DataFrame:
    exclusions = tables["exclusions"]
    customers = (
        get_latest_records(tables["customers"], "customers")
        .filter(is_unblocked() & is_geocoded())
        .transform(exclude_customers, exclusions)
        .fillna("", OPTIONAL_TEXT_COLUMNS)
        .drop("rec_no", "blocked")
    )
    reps = exclude_sectors(get_latest_records(tables["reps"], "reps"), exclusions).drop(
        "rec_no"
    )
    return lookup(
        active_customers.join(customers, CUSTOMER_KEY_COLUMNS), reps, "rep_id", "inner"
    )


def in_portfolio(df: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Filter to rows whose customer is in the portfolio."""
    return df.join(
        portfolio.select(*CUSTOMER_KEY_COLUMNS), CUSTOMER_KEY_COLUMNS, "left_semi"
    )


def select_portfolio_columns(portfolio: DataFrame) -> DataFrame:
    """Select the planner-facing columns. Consumers expect the two placeholder visit columns."""
    return portfolio.withColumn(
        "last_order", F.col("last_order").cast("string")
    ).select(
        "rep_id",
        "rep_name",
        "sector",
        *CUSTOMER_KEY_COLUMNS,
        *CUSTOMER_TEXT_COLUMNS,
        *METRICS,
        F.lit("").alias("last_visit"),
        F.lit(0).cast("bigint").alias("visit_count"),
    )


def rank_portfolio(portfolio: DataFrame) -> DataFrame:
    """Add `rank_in_rep`, which ranks each rep's customers by descending revenue."""
    ranked = number_rows(
        portfolio,
        ["rep_id"],
        [F.desc("revenue_12m"), *CUSTOMER_KEY_COLUMNS],
        "rank_in_rep",
    )
    return ranked.withColumn("rank_in_rep", F.col("rank_in_rep").cast("int"))


def sort_portfolio(portfolio: DataFrame) -> DataFrame:
    """Sort customers by owner, then in `rank_portfolio` order."""
    return portfolio.orderBy("rep_id", F.desc("revenue_12m"), *CUSTOMER_KEY_COLUMNS)


def filter_by_rep(df: DataFrame, rep_id: str) -> DataFrame:
    """Filter any DataFrame with a `rep_id` column to a single rep."""
    return df.filter(F.col("rep_id") == rep_id)


def clean_portfolio(portfolio: DataFrame) -> DataFrame:
    """Normalise padding, nulls, decimal commas and quotes in customer text for publication."""
    cleaned_columns = {name: clean_text(name) for name in CUSTOMER_TEXT_COLUMNS}
    cleaned_columns["customer_name"] = replace_double_quotes(
        cleaned_columns["customer_name"]
    )
    cleaned_columns["latitude"] = decimal_point(cleaned_columns["latitude"])
    cleaned_columns["longitude"] = decimal_point(cleaned_columns["longitude"])
    return portfolio.withColumns(cleaned_columns)


def parse_customer_positions(portfolio: DataFrame) -> DataFrame:
    """Parse coordinates into `lat` and `lon`, dropping rows where either is zero or non-numeric.

    Out-of-range positions are kept with `in_range` set to false. Also adds `customer_key`.
    """
    coordinates = {
        "lat": parse_number(clean_text("latitude")),
        "lon": parse_number(clean_text("longitude")),
    }
    return (
        portfolio.withColumns(coordinates)
        .filter((F.col("lat") != 0) & (F.col("lon") != 0))
        .withColumns({"customer_key": customer_key(), "in_range": in_range()})
    )


def build_stop_candidates(portfolio: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `parse_customer_positions` rows with their stop details and `extra_columns`."""
    return clean_portfolio(parse_customer_positions(portfolio)).select(
        "customer_key",
        "rep_id",
        "customer_name",
        "city",
        "lat",
        "lon",
        "in_range",
        whole_monthly_revenue("revenue_12m").alias("monthly_revenue"),
        "sales_class",
        F.col("avg_mix").cast("double").alias("mix"),
        *extra_columns,
    )


def find_ineligible_customers(tables: Tables, as_of: date) -> DataFrame:
    """Return buyers excluded from the portfolio, each with the first eligibility rule it fails."""

    def with_flag(df: DataFrame, flag_column: str) -> DataFrame:
        return df.drop("rec_no").withColumn(flag_column, F.lit(True))

    exclusions = tables["exclusions"]
    customers = with_flag(
        get_latest_records(tables["customers"], "customers"), "known_customer"
    ).join(
        with_flag(get_excluded_customers(exclusions).distinct(), "listed_customer"),
        CUSTOMER_KEY_COLUMNS,
        "left",
    )
    reps = with_flag(get_latest_records(tables["reps"], "reps"), "known_rep").join(
        with_flag(get_excluded_sectors(exclusions).distinct(), "listed_sector"),
        "sector",
        "left",
    )
    reason = (
        F.when(~is_active(as_of), "inactive")
        .when(F.isnull("known_customer"), "unknown_customer")
        .when(F.isnull("known_rep"), "unknown_rep")
        .when(~is_unblocked(), "blocked")
        .when(~is_geocoded(), "no_coordinates")
        .when(F.col("listed_customer"), "excluded_customer")
        .when(F.isnull("sector") | F.col("listed_sector"), "excluded_sector")
    )
    return (
        buyers(tables, as_of)
        .join(customers, CUSTOMER_KEY_COLUMNS, "left")
        .transform(lookup, reps, "rep_id")
        .select(
            *CUSTOMER_KEY_COLUMNS,
            reason.alias("reason"),
            F.when(is_active(as_of), F.col("rep_id")).alias("rep_id"),
            "revenue_12m",
            "last_order",
        )
        .filter(F.isnotnull("reason"))
    )
