"""Approximate distinct customer counts over overlapping time windows.

One theta sketch is built per day or month, and longer windows union those sketches. A sketch has a
fixed size, is exact until it reaches capacity, and is unaffected by duplicates or input order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import month_key
from fieldbook.rules import ACTIVE_DAYS, CUSTOMER_KEY_COLUMNS

# A sketch retains 2 ** bits hashes, giving standard errors of 1.6% and 0.8% respectively.
PRODUCT_SKETCH_BITS = 12
DAY_SKETCH_BITS = 14


def estimate_product_reach(order_lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct buyers per product, by month and overall ('all')."""
    monthly_sketches = order_lines.groupBy(
        "product_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.count("*").alias("line_count"), _customer_sketch(PRODUCT_SKETCH_BITS))
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_key("month"), F.lit("all")))
        )
        .groupBy("product_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            _union_estimate(PRODUCT_SKETCH_BITS).alias("customer_estimate"),
        )
    )


def estimate_active_customers_by_day(
    invoiced_orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count order lines and estimate active customers over each date's trailing activity window."""
    daily_sketches = invoiced_orders.groupBy("order_date").agg(
        F.sum("line_count").alias("line_count"), _customer_sketch(DAY_SKETCH_BITS)
    )
    active_dates = F.sequence("order_date", F.date_add("order_date", ACTIVE_DAYS))
    rolling_totals = (
        daily_sketches.withColumn("as_of", F.explode(active_dates))
        .filter(F.col("as_of").between(start_date, end_date))
        .groupBy("as_of")
        .agg(
            F.sum("line_count").alias("line_count"),
            _union_estimate(DAY_SKETCH_BITS).alias("active_estimate"),
        )
    )
    date_spine = invoiced_orders.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("as_of"))
    return date_spine.join(rolling_totals, "as_of", "left").fillna(0)


def _customer_sketch(bits: int) -> Column:
    return F.theta_sketch_agg(F.xxhash64(*CUSTOMER_KEY_COLUMNS), bits).alias("sketch")


def _union_estimate(bits: int) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", bits))
