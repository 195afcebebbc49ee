"""Queries on orders and order lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.jobs import extract
from fieldbook.jobs.sales_history import SalesHistory, read_trailing_year_lines
from fieldbook.operators import bridge, ownership, reach, sales
from fieldbook.operators.portfolio import buyers
from fieldbook.plans.defaults import LAST_QUARTER, PRIOR_YEAR_QUARTER, REPORT_DATE
from fieldbook.rules import get_sales_window
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import resolve_output_folder


def extract_erp_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Extract the five ERP tables into clean, typed tables and count the kept and rejected rows."""
    output = resolve_output_folder(spark, output)
    extract.extract_tables(spark, open_tables(spark, source, check=True), output)
    return extract.count_extract_rows(spark, output)


def invoiced_lines(
    spark: SparkSession,
    source: Source,
    *,
    history: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return the main branch's non-deleted, invoiced order lines for the trailing twelve months.

    If a sales `history` is provided, read only those months from it instead of the order tables.
    """
    return read_trailing_year_lines(spark, open_tables(spark, source), as_of, history)


def sales_history(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    since: date | None = None,
) -> DataFrame:
    """Write all invoiced lines, partitioned by order month, and return the monthly totals.

    If `since` is provided, existing partitions for earlier months are left unchanged.
    """
    history = SalesHistory(spark, resolve_output_folder(spark, output))
    history.load(open_tables(spark, source), as_of, since)
    return sales.summarise_monthly_sales(history.between(date.min, date.max))


def revenue_bridge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    since: date | None = None,
    old_period: Sequence[date] = PRIOR_YEAR_QUARTER,
    new_period: Sequence[date] = LAST_QUARTER,
) -> DataFrame:
    """Break down each customer's revenue change by products gained and lost, price and volume.

    Loads the history in `output` as `sales_history` does, then reads only the two periods from it.
    """
    if any(
        len(period) != 2 or period[0] > period[1] for period in (old_period, new_period)
    ):
        raise ValueError("A period is given as its first and its last day")
    history = SalesHistory(spark, resolve_output_folder(spark, output))
    history.load(open_tables(spark, source), as_of, since)
    return bridge.build_revenue_bridge(
        history.between(*old_period), history.between(*new_period)
    )


def order_totals(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the invoiced amount and distinct product count per order in the trailing year."""
    return sales.order_totals(
        sales.get_trailing_year_sales(open_tables(spark, source), as_of)
    )


def customer_metrics(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute trailing-year revenue, product mix and order count for each customer with sales."""
    return buyers(open_tables(spark, source), as_of).drop("rep_id")


def latest_seller(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each active customer with the rep who made its latest invoiced sale."""
    since = get_sales_window(as_of).active_since
    return sales.get_latest_seller(
        sales.get_sales_between(open_tables(spark, source), since, as_of), as_of
    )


def ownership_periods(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build each customer's rep ownership history as periods that end on reassignment or lapse."""
    sales_lines = sales.get_sales_between(open_tables(spark, source), date.min, as_of)
    return ownership.build_ownership_periods(sales_lines, as_of)


def invoicing_backlog(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the uninvoiced order amount per rep and month."""
    tables = open_tables(spark, source)
    orders = sales.filter_trailing_months(tables["order_headers"], as_of)
    return sales.compute_invoicing_backlog(orders, tables["order_items"])


def approx_active_customers(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the daily active customer count for the year to date."""
    year_start = as_of.replace(month=1, day=1)
    since = get_sales_window(year_start).active_since
    sales_lines = sales.get_sales_between(open_tables(spark, source), since, as_of)
    return reach.estimate_active_customers_by_day(sales_lines, year_start, as_of)
