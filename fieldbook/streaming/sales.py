"""Incremental updates to the portfolio, daily revenue and customer master from ERP records."""

from collections import ChainMap
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import compact_date, month_key
from fieldbook.functions.numbers import money_sum
from fieldbook.functions.text import null_to_empty
from fieldbook.jobs.publish import (
    build_validated_portfolio,
    build_portfolio_datasets,
    add_run_stamp,
)
from fieldbook.operators.erp import filter_usable_rows
from fieldbook.operators.portfolio import METRICS
from fieldbook.operators.sales import (
    get_invoiced_items,
    order_totals,
    filter_orders_until,
    filter_trailing_months,
)
from fieldbook.operators.skew import lookup
from fieldbook.rules import CUSTOMER_KEY_COLUMNS, get_sales_window
from fieldbook.sources.files import get_path_size
from fieldbook.sources.keyed import KeyedTable
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.publication import Publication
from fieldbook.sources.schemas import ORDER_CHANGES
from fieldbook.sources.sizing import sized_shuffles, configured
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize
from fieldbook.streaming import retractions
from fieldbook.streaming.runner import (
    append_to_log,
    run_available_now,
    for_each_batch,
    read_inbox,
    disk_state_store,
)

SELLER_DAY_COLUMNS = ["rep_id", "order_date"]
ORDER_DAY_COLUMNS = ["order_id", *SELLER_DAY_COLUMNS]
SUMMARY_DATASET = "portfolio_summary"

DAILY_REVENUE_SCHEMA = """
    rep_id string, order_date date, revenue decimal(18,2), line_count bigint, order_count bigint"""
ORDER_DAYS_SCHEMA = """
    order_id string, rep_id string, order_date date, headers bigint, revenue decimal(18,2),
    line_count bigint"""
CUSTOMER_MASTER_SCHEMA = """
    customer_id string, store_id string, rec_no bigint, customer_name string, city string,
    latitude string, longitude string, sales_class string, blocked string"""


def refresh_portfolio(
    spark: SparkSession,
    source: Source,
    *,
    inbox: str,
    output: str,
    as_of: date,
    stamp: str,
) -> DataFrame:
    """Ingest new order lines, then publish the portfolio built from all lines ingested so far.

    Use this for append-only feeds and `apply_order_changes` for feeds with corrections. Lines are
    persisted exactly once. Publishes the customer and rep datasets plus a summary of owners and
    metrics, and returns the summary. Raises `EmptyResultError` if the portfolio is empty.
    """
    items_df = read_inbox(spark, inbox, "order_items")
    items_path = f"{output}/order_items"
    run_available_now(
        items_df.writeStream.format("parquet").option("path", items_path), output
    )
    tables = ChainMap(
        {"order_items": spark.read.schema(items_df.schema).parquet(items_path)},
        open_tables(spark, source),
    )
    publication = Publication(spark, output)
    _publish(
        publication, build_validated_portfolio(tables, as_of), SUMMARY_DATASET, stamp
    )
    return publication.read(SUMMARY_DATASET).drop("generated_at")


def apply_order_changes(
    spark: SparkSession,
    source: Source,
    *,
    inbox: str,
    output: str,
    as_of: date,
    stamp: str,
) -> DataFrame:
    """Ingest new versions of order headers and lines, then publish the portfolio for `as_of`.

    The inbox contains `ORDER_CHANGES` records; the source provides only master data. The first
    stream retracts each record superseded by a newer version. The second converts the signed lines
    into order total deltas. Both access state only for changed keys and append to their logs
    exactly once. The portfolio is then aggregated from those totals and the headers in its
    twelve-month window, so lines are never reprocessed and `as_of` can change between runs.

    Returns the summaries for all dates published so far, identified by the `as_of` column. If the
    portfolio is empty, raises `EmptyResultError` without publishing; the changes remain persisted.
    """
    signed_df = retractions.to_signed_records(read_inbox(spark, inbox, ORDER_CHANGES))
    signed_df = signed_df.withColumn("month", month_key(compact_date("order_date")))
    input_bytes = get_path_size(spark, inbox)
    with sized_shuffles(spark, input_bytes), disk_state_store(spark), configured(
        spark, retractions.SETTINGS
    ):
        records_path = append_to_log(
            signed_df, f"{output}/records", "source_table", "month"
        )
        items_df = spark.readStream.schema(signed_df.schema).parquet(records_path)
        deltas_df = retractions.compute_order_deltas(
            items_df.filter("source_table = 'order_items'")
        )
        totals_path = append_to_log(deltas_df, f"{output}/order_totals")

    month_bounds = (
        f"{day:%Y-%m}" for day in (get_sales_window(as_of).first_day, as_of)
    )
    in_window = (F.col("source_table") == "order_headers") & F.col("month").between(
        *month_bounds
    )
    headers_df = (
        spark.read.schema(signed_df.schema).parquet(records_path).filter(in_window)
    )
    invoiced_df = retractions.net_invoiced_orders(
        filter_trailing_months(headers_df, as_of),
        spark.read.schema(deltas_df.schema).parquet(totals_path),
    )
    with sized_shuffles(spark, input_bytes):
        portfolio_df = build_validated_portfolio(
            open_tables(spark, source), as_of, order_totals(invoiced_df)
        )
    publication = Publication(spark, output)
    _publish(publication, portfolio_df, f"{SUMMARY_DATASET}-{as_of}", stamp)
    return _read_dated_summaries(publication)


def update_customer_master(
    spark: SparkSession, *, inbox: str, output: str
) -> DataFrame:
    """Upsert the latest usable record for each customer, ignoring late-arriving older records."""
    master_table = KeyedTable(
        spark, f"{output}/customers", CUSTOMER_MASTER_SCHEMA, CUSTOMER_KEY_COLUMNS
    )
    record = F.struct(*master_table.read().drop(*CUSTOMER_KEY_COLUMNS).columns)
    latest_df = (
        filter_usable_rows(read_inbox(spark, inbox, "customers"), "customers")
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(F.max_by(record, "rec_no").alias("record"))
        .select(*CUSTOMER_KEY_COLUMNS, "record.*")
    )
    for_each_batch(latest_df, output, master_table.upsert)
    return master_table.read()


def update_daily_revenue(
    spark: SparkSession,
    *,
    headers_inbox: str,
    items_inbox: str,
    output: str,
    as_of: date,
) -> DataFrame:
    """Update invoiced revenue per seller and day, and return the twelve months up to `as_of`.

    A header and its lines can arrive arbitrarily far apart, so a stream-stream join would have to
    retain every line in state indefinitely. Instead, the state holds the `_aggregate_orders`
    result. Each batch upserts the changed orders and recomputes their monthly partitions without
    reading any others, which is idempotent. All dates are stored, so `as_of` can vary between runs.
    """

    def open_monthly_table(name: str, schema: str) -> PartitionedTable:
        return PartitionedTable(
            spark, f"{output}/{name}", schema, "month", month_key("order_date")
        )

    orders_table = open_monthly_table("orders", ORDER_DAYS_SCHEMA)
    revenue_table = open_monthly_table("daily_revenue", DAILY_REVENUE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        totals_df = batch_df.filter("order_date IS NULL")
        header_counts_df = batch_df.dropna(subset="order_date")
        if months := orders_table.partitions_of(
            totals_df.withColumn("order_date", F.explode("months"))
        ):
            orders_table.replace(
                _merge_order_days(
                    orders_table.read(months), header_counts_df, totals_df
                ),
                months,
            )
            revenue_table.replace(
                _aggregate_daily_revenue(orders_table.read(months)), months
            )

    headers_df = filter_orders_until(
        read_inbox(spark, headers_inbox, "order_headers"), date.max
    )
    items_df = get_invoiced_items(read_inbox(spark, items_inbox, "order_items"))
    with sized_shuffles(
        spark, get_path_size(spark, headers_inbox) + get_path_size(spark, items_inbox)
    ):
        for_each_batch(_aggregate_orders(headers_df, items_df), output, process_batch)
    return revenue_table.read().filter(
        F.col("order_date").between(get_sales_window(as_of).first_day, as_of)
    )


def _aggregate_orders(headers_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count `headers` per order, seller and day, plus an order-level row with null seller and day.

    The order-level row holds the line totals and the distinct header `months`. This keeps rows from
    growing with the header count and spreads a skewed order's headers across state partitions.
    """
    input_dfs = [
        headers_df.select(
            "order_id", null_to_empty("rep_id").alias("rep_id"), "order_date"
        ),
        headers_df.select("order_id", F.trunc("order_date", "month").alias("month")),
        items_df.select("order_id", "amount"),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    return combined_df.groupBy(ORDER_DAY_COLUMNS).agg(
        F.count("order_date").alias("headers"),
        F.collect_set("month").alias("months"),
        money_sum("amount").alias("revenue"),
        F.count("amount").alias("line_count"),
    )


def _merge_order_days(
    existing_df: DataFrame, header_counts_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Merge updated header counts and line totals into the stored orders by seller and day."""
    metric_cols = ["revenue", "line_count"]
    combined_df = existing_df.unionByName(
        header_counts_df.select(*ORDER_DAY_COLUMNS, "headers"), allowMissingColumns=True
    )
    order_days_df = combined_df.groupBy(ORDER_DAY_COLUMNS).agg(
        *[F.max(c).alias(c) for c in ("headers", *metric_cols)]
    )
    updates_df = totals_df.select("order_id", F.struct(*metric_cols).alias("newer"))
    merged_metrics = {name: F.coalesce(f"newer.{name}", name) for name in metric_cols}
    return (
        lookup(order_days_df, updates_df, "order_id")
        .withColumns(merged_metrics)
        .drop("newer")
    )


def _aggregate_daily_revenue(order_days_df: DataFrame) -> DataFrame:
    """Aggregate revenue per seller and day. Duplicate headers multiply their order's lines."""
    return (
        order_days_df.filter("line_count > 0")
        .groupBy(SELLER_DAY_COLUMNS)
        .agg(
            money_sum(F.col("revenue") * F.col("headers")).alias("revenue"),
            F.sum(F.col("line_count") * F.col("headers")).alias("line_count"),
            F.count("*").alias("order_count"),
        )
    )


def _publish(
    publication: Publication, portfolio_df: DataFrame, summary_name: str, stamp: str
) -> None:
    summary_df = portfolio_df.select(
        *CUSTOMER_KEY_COLUMNS, "rep_id", "sector", *METRICS
    )
    publication.publish(
        add_run_stamp(
            build_portfolio_datasets(portfolio_df) | {summary_name: summary_df}, stamp
        )
    )


def _read_dated_summaries(publication: Publication) -> DataFrame:
    summary_dfs = [
        publication.read(name).select(F.lit(day).cast("date").alias("as_of"), "*")
        for name in publication
        if (day := name.removeprefix(f"{SUMMARY_DATASET}-")) != name
    ]
    return reduce(DataFrame.union, summary_dfs).drop("generated_at")
