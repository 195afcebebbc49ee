"""Customer ownership history, change detection and reconciliation against master data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.numbers import money_sum, null_to_zero
from fieldbook.operators.sales import summarise_daily_purchases
from fieldbook.operators.skew import lookup
from fieldbook.rules import ACTIVE_DAYS, CUSTOMER_KEY_COLUMNS


def build_ownership_periods(invoiced_orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per contiguous period in which a customer was active under the same owner.

    `ended_by` is 'current' if the period extends to `as_of`, 'reassigned' if another rep takes
    over the next day, and 'lapsed' otherwise.
    """
    customer_window = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy("order_date")
    next_sale = F.lead("order_date").over(customer_window)
    days_since_sale = F.datediff(
        "order_date", F.lag("order_date").over(customer_window)
    )
    is_same_owner = F.col("rep_id").eqNullSafe(F.lag("rep_id").over(customer_window))
    intervals = summarise_daily_purchases(invoiced_orders).withColumns(
        {
            "starts_run": F.when(
                is_same_owner & (days_since_sale <= ACTIVE_DAYS + 1), 0
            ).otherwise(1),
            "next_sale": next_sale,
            "owned_until": F.least(
                F.date_add("order_date", ACTIVE_DAYS),
                F.date_sub(next_sale, 1),
                F.lit(as_of),
            ),
        }
    )
    end_reason = (
        F.when(F.col("valid_to") == as_of, "current")
        .when(F.datediff("next_sale", "valid_to") == 1, "reassigned")
        .otherwise("lapsed")
    )
    return (
        intervals.withColumn("run", F.sum("starts_run").over(customer_window))
        .groupBy(*CUSTOMER_KEY_COLUMNS, "run", "rep_id")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.max("owned_until").alias("valid_to"),
            F.max("next_sale").alias("next_sale"),
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "valid_from",
            "valid_to",
            "rep_id",
            end_reason.alias("ended_by"),
        )
    )


def diff_portfolios(old_portfolio: DataFrame, new_portfolio: DataFrame) -> DataFrame:
    """Return the changed customers, labelled 'entered', 'left', 'reassigned' or 'updated'."""
    tracked_fields = F.struct(
        "rep_id", "revenue_12m", "avg_mix", "order_count", "last_order"
    )
    change_type = (
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "left")
        .when(F.col("old.rep_id") != F.col("new.rep_id"), "reassigned")
        .when(F.col("old") != F.col("new"), "updated")
    )
    return (
        old_portfolio.select(*CUSTOMER_KEY_COLUMNS, tracked_fields.alias("old"))
        .join(
            new_portfolio.select(*CUSTOMER_KEY_COLUMNS, tracked_fields.alias("new")),
            CUSTOMER_KEY_COLUMNS,
            "full",
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            change_type.alias("change"),
            F.col("old.rep_id").alias("old_rep_id"),
            F.col("new.rep_id").alias("new_rep_id"),
            F.col("old.revenue_12m").alias("old_revenue_12m"),
            F.col("new.revenue_12m").alias("new_revenue_12m"),
        )
        .filter(F.isnotnull("change"))
    )


def find_multi_owner_chains(portfolio: DataFrame) -> DataFrame:
    """Return per-rep totals for chains with multiple owners. The top rep by revenue is the lead."""
    rep_totals = portfolio.groupBy("customer_id", "rep_id").agg(
        F.count("*").alias("store_count"), money_sum("revenue_12m").alias("revenue_12m")
    )
    chain_totals = (
        rep_totals.groupBy("customer_id")
        .agg(
            F.count("*").alias("rep_count"),
            F.sum("store_count").alias("chain_store_count"),
            money_sum("revenue_12m").alias("chain_revenue_12m"),
            F.min_by("rep_id", F.struct(-F.col("revenue_12m"), "rep_id")).alias("lead"),
        )
        .filter(F.col("rep_count") > 1)
    )
    return lookup(rep_totals, chain_totals, "customer_id", "inner").select(
        *rep_totals.columns,
        "chain_store_count",
        "chain_revenue_12m",
        (F.col("rep_id") == F.col("lead")).alias("is_lead"),
    )


def find_owner_mismatches(
    portfolio: DataFrame, invoiced_orders: DataFrame
) -> DataFrame:
    """Return customers whose listed rep is not their owner, with the listed rep's sales to them."""
    sales_by_rep = (
        invoiced_orders.filter(F.col("rep_id") != "")
        .groupBy(*CUSTOMER_KEY_COLUMNS, F.col("rep_id").alias("listed_rep_id"))
        .agg(
            F.max("order_date").alias("listed_rep_last_sale"),
            money_sum("amount").alias("amount"),
        )
    )
    return (
        portfolio.fillna("", "listed_rep_id")
        .filter(F.col("listed_rep_id") != F.col("rep_id"))
        .join(sales_by_rep, [*CUSTOMER_KEY_COLUMNS, "listed_rep_id"], "left")
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "rep_id",
            "listed_rep_id",
            "revenue_12m",
            "listed_rep_last_sale",
            null_to_zero("amount").alias("listed_rep_revenue"),
        )
    )
