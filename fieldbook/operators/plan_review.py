"""Validation of saved route plans against the portfolio, the calendar and logged visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import MICROS_PER_MINUTE, is_weekend
from fieldbook.functions.geo import in_range
from fieldbook.functions.labels import matching_condition_names
from fieldbook.functions.numbers import money_sum, null_to_zero, fraction_matching
from fieldbook.functions.text import customer_key
from fieldbook.operators.exclusions import get_holidays
from fieldbook.operators.routes import (
    compute_route_day_totals,
    filter_routes_by_month,
    with_leg,
)
from fieldbook.rules import ACTIVE_DAYS, CUSTOMER_KEY_COLUMNS, ROUTE_DAY_COLUMNS

REP_CUSTOMER_KEY = ["rep_id", "customer_key"]


def compute_plan_coverage(
    portfolio: DataFrame, stops: DataFrame, month: date
) -> DataFrame:
    """Compute the share of each rep's portfolio in their own plan for `month`, by sales class."""
    planned_visits = (
        filter_routes_by_month(stops, month)
        .groupBy(*REP_CUSTOMER_KEY)
        .agg(F.count("*").alias("visits"))
    )
    unplanned_revenue = F.when(F.isnull("visits"), F.col("avg_monthly_revenue"))
    return (
        portfolio.withColumn("customer_key", customer_key())
        .join(planned_visits, REP_CUSTOMER_KEY, "left")
        .groupBy("rep_id", "sales_class")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("visits").alias("planned_customers"),
            null_to_zero(F.sum("visits")).alias("planned_visits"),
            money_sum(unplanned_revenue).alias("unplanned_monthly_revenue"),
        )
        .withColumn("coverage", F.col("planned_customers") / F.col("customer_count"))
    )


def build_plan_scorecard(
    stops: DataFrame, candidates: DataFrame, homes: DataFrame
) -> DataFrame:
    """Compute plan coverage and travel metrics for each rep with candidate customers.

    `km_per_visit` is the median of the rep's daily averages, so one mislocated stop cannot skew it.
    """
    route_metrics = (
        compute_route_day_totals(with_leg(stops, homes), F.avg("km").alias("km"))
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("planned_days"),
            F.sum("stop_count").alias("visits"),
            F.median("km").alias("km_per_visit"),
        )
    )
    is_planned = F.isnotnull("count")
    revenue = F.greatest("monthly_revenue", F.lit(0))
    planned_revenue = F.sum(F.when(is_planned, revenue).otherwise(0))
    return (
        candidates.join(
            stops.groupBy(*REP_CUSTOMER_KEY).count(), REP_CUSTOMER_KEY, "left"
        )
        .groupBy("rep_id")
        .agg(
            fraction_matching(is_planned).alias("customer_share"),
            F.try_divide(planned_revenue, F.sum(revenue)).alias("revenue_share"),
        )
        .join(route_metrics, "rep_id", "left")
        .fillna(0, ["planned_days", "visits"])
    )


def find_lapsing_customers(
    portfolio: DataFrame, stops: DataFrame, as_of: date, warning_days: int
) -> DataFrame:
    """Return customers about to become inactive, and whether their owner plans a visit in time."""
    next_visits = (
        stops.filter(F.col("route_date") >= as_of)
        .groupBy(*REP_CUSTOMER_KEY)
        .agg(F.min("route_date").alias("next_planned"))
    )
    is_planned_in_time = F.coalesce(
        F.col("next_planned") <= F.col("last_active_day"), F.lit(False)
    )
    return (
        portfolio.withColumn("customer_key", customer_key())
        .withColumn("last_active_day", F.date_add("last_order", ACTIVE_DAYS))
        .withColumn("days_left", F.datediff("last_active_day", F.lit(as_of)))
        .filter(F.col("days_left") <= warning_days)
        .join(next_visits, REP_CUSTOMER_KEY, "left")
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "rep_id",
            "avg_monthly_revenue",
            "last_active_day",
            "days_left",
            "next_planned",
            is_planned_in_time.alias("planned_in_time"),
        )
    )


def find_stale_stops(
    stops: DataFrame, portfolio: DataFrame, exclusions: DataFrame, as_of: date
) -> DataFrame:
    """Return upcoming stops that are no longer valid, with one row per stop and failed check."""
    owners = portfolio.select(
        customer_key().alias("customer_key"), F.col("rep_id").alias("owner_rep_id")
    )
    holidays = get_holidays(exclusions).distinct().withColumn("holiday", F.lit(True))
    failed_checks = matching_condition_names(
        not_in_portfolio=F.isnull("owner_rep_id"),
        other_owner=F.col("owner_rep_id") != F.col("rep_id"),
        non_working_day=is_weekend("route_date") | F.col("holiday"),
        bad_position=~in_range(),
    )
    return (
        stops.filter(F.col("route_date") >= as_of)
        .join(holidays, "route_date", "left")
        .join(owners, "customer_key", "left")
        .withColumn("problem", F.explode(failed_checks))
        .select(
            *ROUTE_DAY_COLUMNS, "stop_no", "problem", "customer_key", "owner_rep_id"
        )
    )


def compute_plan_adherence(
    stops: DataFrame, visits: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each customer and day with a stop or visit as 'kept', 'missed' or 'unplanned'."""
    planned_stops = stops.select(
        "customer_key", F.col("route_date").alias("visit_date"), "stop_no"
    )
    logged_visits = visits.select(
        customer_key().alias("customer_key"),
        F.col("check_in").cast("date").alias("visit_date"),
        "micros",
    )
    status = (
        F.when(F.col("logged_visits") == 0, "missed")
        .when(F.col("planned_stops") == 0, "unplanned")
        .otherwise("kept")
    )
    return (
        planned_stops.unionByName(logged_visits, allowMissingColumns=True)
        .filter(F.col("visit_date").between(start_date, end_date))
        .groupBy("customer_key", "visit_date")
        .agg(
            F.count("stop_no").alias("planned_stops"),
            F.count("micros").alias("logged_visits"),
            (null_to_zero(F.sum("micros")) / MICROS_PER_MINUTE).alias("logged_minutes"),
        )
        .withColumn("status", status)
    )
