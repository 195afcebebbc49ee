"""Store invoiced lines with their order's customer, rep and date, partitioned by month.

ERP order lines have no date, so any date-range query must scan and join all of them. This
denormalized table performs the join once, so downstream jobs read only the partitions they need.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import month_key
from fieldbook.operators import sales
from fieldbook.rules import get_sales_window
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.tables import Tables

LINES_SCHEMA = """
    item_rec_no bigint, header_rec_no bigint, order_id string, customer_id string, store_id string,
    rep_id string, order_date date, product_id string, amount decimal(18,2),
    quantity decimal(18,2)"""


class SalesHistory:
    """Sales history table at `root`, holding the output of `sales.build_sales_lines`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._table = PartitionedTable(
            spark, root, LINES_SCHEMA, "month", month_key("order_date")
        )

    def load(self, tables: Tables, as_of: date, since: date | None = None) -> None:
        """Atomically overwrite the history with ERP sales up to `as_of`.

        With `since`, the load is incremental: months before the one containing `since` are treated
        as closed and their files are left unchanged. The initial load is always a full load.
        """
        is_incremental = since is not None and self._table.exists()
        start_date = since.replace(day=1) if is_incremental else date.min
        orders_df = sales.filter_orders_between(
            tables["order_headers"], start_date, as_of
        )
        stored_months = self._months(start_date, date.max)
        months = (
            [*stored_months, *self._table.partitions_of(orders_df)]
            if is_incremental
            else None
        )
        lines_df = sales.build_sales_lines(orders_df, tables["order_items"])
        # Rebalance by month, or every join task would write a small file to every partition.
        rebalanced_df = lines_df.withColumn("month", month_key("order_date")).hint(
            "rebalance", "month"
        )
        self._table.replace(rebalanced_df, months)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the lines in an inclusive date range without listing files in other partitions."""
        if not self._table.exists():
            raise FileNotFoundError(f"No sales history was loaded into {self._root}")
        lines_df = self._table.read(self._months(start_date, end_date))
        return lines_df.filter(
            F.col("order_date").between(start_date.isoformat(), end_date.isoformat())
        )

    def _months(self, start_date: date, end_date: date) -> list[str]:
        start_month, end_month = (day.isoformat()[:7] for day in (start_date, end_date))
        return [
            month
            for month in self._table.partitions()
            if start_month <= month <= end_month
        ]


def read_trailing_year_lines(
    spark: SparkSession, tables: Tables, as_of: date, history_path: str | None = None
) -> DataFrame:
    """Read the trailing 12 months of invoiced lines from `history_path` if given, else the ERP."""
    if history_path:
        return SalesHistory(spark, history_path).between(
            get_sales_window(as_of).first_day, as_of
        )
    orders_df = sales.filter_trailing_months(tables["order_headers"], as_of)
    return sales.build_sales_lines(orders_df, tables["order_items"])
