"""Queries for portfolio membership, exclusions and change history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.jobs import history, publish
from fieldbook.operators import ownership, portfolio, sales
from fieldbook.operators.portfolio import build_portfolio
from fieldbook.plans.defaults import REPORT_DATE, get_refresh_timestamp
from fieldbook.rules import month_end, shift_months
from fieldbook.sources.publication import Publication
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize, resolve_output_folder

PAST_MONTH_ENDS = tuple(
    month_end(date(REPORT_DATE.year, month, 1)) for month in range(1, REPORT_DATE.month)
)


def customer_portfolio(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return active, unblocked, geocoded customers with their rep and twelve-month revenue."""
    customers = build_portfolio(open_tables(spark, source), as_of)
    return portfolio.rank_portfolio(portfolio.select_portfolio_columns(customers))


def publish_portfolio(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    stamp: str | None = None,
) -> DataFrame:
    """Publish the customer and rep datasets, unless empty, and return the published customers."""
    publication = Publication(spark, resolve_output_folder(spark, output))
    tables = open_tables(spark, source)
    publish.publish_portfolio(
        tables, publication, as_of, stamp or get_refresh_timestamp(as_of)
    )
    return publication.read("customers")


def stop_candidates(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return portfolio customers as candidate stops with numeric coordinates and integer revenue."""
    return portfolio.build_stop_candidates(
        build_portfolio(open_tables(spark, source), as_of)
    )


def portfolio_dropouts(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the exclusion reason and unrouted revenue for non-portfolio customers with sales."""
    return portfolio.find_ineligible_customers(open_tables(spark, source), as_of)


def portfolio_history(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dates: Sequence[date] = PAST_MONTH_ENDS,
) -> DataFrame:
    """Backfill portfolio snapshots for `dates` into the history table and return its contents."""
    history_table = history.open_history(spark, resolve_output_folder(spark, output))
    history.backfill_history(open_tables(spark, source), history_table, dates)
    return history_table.read()


def merge_portfolio_changes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Merge the `as_of` snapshot into the stored portfolio and return inserts, deletes and updates.

    If the target table does not exist, it is first seeded with the snapshot from a month earlier.
    """
    target_table = history.open_stored_portfolio(
        spark, resolve_output_folder(spark, output)
    )
    dates = [as_of] if target_table.exists() else [shift_months(as_of, -1), as_of]
    snapshots = materialize(
        portfolio.build_portfolios(open_tables(spark, source), dates)
    )

    def get_snapshot(snapshot_date: date) -> DataFrame:
        return portfolio.select_portfolio_columns(
            snapshots.filter(F.col("as_of") == snapshot_date)
        )

    if not target_table.exists():
        target_table.upsert(get_snapshot(dates[0]))
    return history.merge_portfolio(target_table, get_snapshot(as_of))


def split_chains(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find chains with stores assigned to multiple reps, and each chain's top rep by revenue."""
    return ownership.find_multi_owner_chains(
        build_portfolio(open_tables(spark, source), as_of)
    )


def owner_mismatches(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find customers whose assigned rep differs from the rep who sells to them."""
    tables = open_tables(spark, source)
    trailing_sales = materialize(
        sales.get_trailing_year_sales(tables, as_of).drop("products")
    )
    customers = build_portfolio(tables, as_of, sales.order_totals(trailing_sales))
    return ownership.find_owner_mismatches(customers, trailing_sales)
