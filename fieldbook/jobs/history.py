"""Maintain historical portfolio snapshots and the current portfolio with its change report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.ownership import diff_portfolios
from fieldbook.operators.portfolio import METRICS, build_portfolios
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.keyed import KeyedTable
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.publication import require_rows
from fieldbook.sources.tables import Tables

HISTORY_SCHEMA = """
    as_of date, customer_id string, store_id string, rep_id string,
    avg_monthly_revenue decimal(14,2), avg_mix decimal(8,1), revenue_12m decimal(18,2),
    order_count bigint, last_order date"""
PORTFOLIO_SCHEMA = """
    rep_id string, rep_name string, sector string, customer_id string, store_id string,
    customer_name string, city string, latitude string, longitude string, sales_class string,
    customer_type string, tax_id string, avg_monthly_revenue decimal(14,2), avg_mix decimal(8,1),
    revenue_12m decimal(18,2), order_count bigint, last_order string, last_visit string,
    visit_count bigint"""


def open_history(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the portfolio history table at `root`, partitioned by ISO date."""
    return PartitionedTable(
        spark, root, HISTORY_SCHEMA, "date", F.col("as_of").cast("string")
    )


def backfill_history(
    tables: Tables, history: PartitionedTable, dates: Sequence[date]
) -> None:
    """Overwrite only the partitions for `dates`, as if the refresh had run on each date.

    Master data, invoice numbers and delete flags use current values, not point-in-time values.
    """
    if dates:
        snapshots_df = build_portfolios(tables, dates).select(
            "as_of", *CUSTOMER_KEY_COLUMNS, "rep_id", *METRICS
        )
        history.replace(snapshots_df, [day.isoformat() for day in dates])


def open_stored_portfolio(spark: SparkSession, root: str) -> KeyedTable:
    """Open the current portfolio table at `root`, keyed by customer."""
    return KeyedTable(spark, root, PORTFOLIO_SCHEMA, CUSTOMER_KEY_COLUMNS)


def merge_portfolio(target: KeyedTable, portfolio_df: DataFrame) -> DataFrame:
    """Merge a new portfolio into the target table and return the applied changes.

    Only changed customers are inserted, updated or deleted, and the same commit stores the changes
    in a side table. The new portfolio is read several times and must not be empty.
    """
    old_df = target.read()
    new_df = require_rows(portfolio_df, "new portfolio")
    changes_df = diff_portfolios(old_df, new_df)
    target.upsert(
        new_df.select(old_df.columns).exceptAll(old_df),
        cleared=old_df.join(new_df, CUSTOMER_KEY_COLUMNS, "left_anti"),
        report=changes_df,
    )
    return target.read_report(changes_df.schema)
