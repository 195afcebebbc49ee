"""Visit log audits: customer master mismatches, overlapping visits and sales conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import MICROS_PER_MINUTE, epoch_micros
from fieldbook.functions.numbers import MONEY_TYPE, money_sum, null_to_zero
from fieldbook.operators.erp import trim_text
from fieldbook.operators.skew import join_many_to_many, lookup
from fieldbook.operators.visits import repaired_customer_id
from fieldbook.rules import CUSTOMER_KEY_COLUMNS, MIN_VISIT_MINUTES
from fieldbook.sources.workspace import materialize


def find_unmatched_visits(
    visits: DataFrame, portfolio: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return visited customer keys missing from the portfolio, with a repaired ID and a reason.

    'mangled_code' means the spreadsheet parsed the ID as a number and the repaired ID matches.
    Otherwise the reason is 'outside_portfolio' if the customer exists in the ERP, or 'unknown'.
    """
    erp_customers = trim_text(customers.select(*CUSTOMER_KEY_COLUMNS)).withColumn(
        "in_portfolio", F.lit(False)
    )
    known_customers = materialize(
        portfolio.select(*CUSTOMER_KEY_COLUMNS, F.lit(True).alias("in_portfolio"))
        .unionByName(erp_customers)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(F.bool_or("in_portfolio").alias("in_portfolio"))
    )
    reason = (
        F.when(F.col("in_portfolio"), "mangled_code")
        .when(~F.col("in_portfolio"), "outside_portfolio")
        .otherwise("unknown")
    )
    return (
        visits.groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(F.count("*").alias("visit_count"))
        .join(known_customers.filter("in_portfolio"), CUSTOMER_KEY_COLUMNS, "left_anti")
        .withColumn("repaired_customer_id", repaired_customer_id())
        .join(
            known_customers.withColumnRenamed("customer_id", "repaired_customer_id"),
            ["repaired_customer_id", "store_id"],
            "left",
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "visit_count",
            "repaired_customer_id",
            reason.alias("reason"),
        )
    )


def find_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Find pairs of visits on the same sheet that overlap in time, using a binned range join.

    Two visits overlap when the later one starts before the earlier one ends, so each visit is only
    compared with those in progress during the time slot it starts in. The slot width is the minimum
    valid visit duration, so comparisons scale with the number of overlaps rather than sheet size.
    """

    def to_time_slot(micros_col: str) -> Column:
        return F.floor(F.col(micros_col) / (MIN_VISIT_MINUTES * MICROS_PER_MINUTE))

    start = epoch_micros("check_in").alias("start")
    end = epoch_micros("check_out").alias("end")
    intervals = materialize(
        visits.select("sheet", F.struct(start, end, *CUSTOMER_KEY_COLUMNS), "row_no")
    )
    start_slots = intervals.toDF("sheet", "late", "late_row").withColumn(
        "slot", to_time_slot("late.start")
    )
    covered_slots = intervals.toDF("sheet", "early", "early_row").withColumn(
        "slot",
        F.explode(F.sequence(to_time_slot("early.start"), to_time_slot("early.end"))),
    )
    overlap_micros = F.least("early.end", "late.end") - F.col("late.start")
    return (
        join_many_to_many(start_slots, covered_slots, ["sheet", "slot"])
        .filter(
            "early.start < late.start OR (early.start = late.start AND early_row < late_row)"
        )
        .filter(overlap_micros > 0)
        .select(
            "sheet",
            F.least("early_row", "late_row").alias("row_a"),
            F.greatest("early_row", "late_row").alias("row_b"),
            (overlap_micros / MICROS_PER_MINUTE).alias("overlap_minutes"),
            (F.col("early") == F.col("late")).alias("is_repeat"),
        )
    )


def compute_visit_conversion(
    visits: DataFrame, invoiced_orders: DataFrame, within_days: int
) -> DataFrame:
    """Return each visit's previous and next order dates, and any conversion within `within_days`.

    Orders and visits are first aggregated to one row per customer and day. The windows run at that
    grain, so their cost is bounded by the number of days, even for a customer with millions of orders.
    """
    dated_visits = visits.select(
        "sheet",
        "row_no",
        *CUSTOMER_KEY_COLUMNS,
        F.col("check_in").cast("date").alias("day"),
    )
    daily_activity = (
        invoiced_orders.select(
            *CUSTOMER_KEY_COLUMNS,
            F.col("order_date").alias("day"),
            "order_date",
            "amount",
        )
        .unionByName(
            dated_visits.select(
                *CUSTOMER_KEY_COLUMNS, "day", F.lit(True).alias("visited")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*CUSTOMER_KEY_COLUMNS, "day")
        .agg(
            F.max("order_date").alias("order_date"),
            money_sum("amount").alias("amount"),
            F.bool_or("visited").alias("visited"),
        )
    )
    ascending_window = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy(
        F.unix_date("day")
    )
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy(F.desc("day"))
    conversion_window = ascending_window.rangeBetween(0, within_days)
    outcomes = daily_activity.withColumns(
        {
            "previous_order_date": F.max("order_date").over(preceding_window),
            "next_order_date": F.min("order_date").over(descending_window),
            "order_amount": null_to_zero(F.sum("amount").over(conversion_window)).cast(
                MONEY_TYPE
            ),
        }
    ).filter("visited")
    is_converted = F.coalesce(
        F.datediff("next_order_date", "day") <= within_days, F.lit(False)
    )
    return lookup(
        dated_visits, outcomes, [*CUSTOMER_KEY_COLUMNS, "day"], "inner"
    ).select(
        "sheet",
        "row_no",
        *CUSTOMER_KEY_COLUMNS,
        F.col("day").alias("visit_date"),
        "previous_order_date",
        "next_order_date",
        is_converted.alias("converted"),
        "order_amount",
    )
