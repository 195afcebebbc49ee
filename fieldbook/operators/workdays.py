"""Business days and per-rep route calendars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.labels import day_label
from fieldbook.operators.exclusions import get_holidays
from fieldbook.operators.routes import compute_route_day_totals, filter_routes_by_month
from fieldbook.operators.territory import distinct_reps
from fieldbook.rules import ROUTE_DAY_COLUMNS, month_end


def get_business_days(exclusions: DataFrame, month: date) -> list[date]:
    """Return the month's weekdays (Monday to Friday), excluding holidays."""
    holidays = filter_routes_by_month(get_holidays(exclusions), month).distinct()
    holiday_dates = {row.route_date for row in holidays.collect()}
    days = (month.replace(day=offset + 1) for offset in range(month_end(month).day))
    return [day for day in days if day.weekday() < 5 and day not in holiday_dates]


def to_date_array(days: Sequence[date]) -> Column:
    """Build an `array<date>` literal that keeps its type even when empty."""
    return F.lit(list(days)).cast("array<date>")


def route_calendar(
    portfolio: DataFrame, stops: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the day label, stop count and revenue per rep and day, with 0 for unplanned days."""
    daily_totals = compute_route_day_totals(
        stops.filter(F.col("route_date").isin(list(days)))
    )
    return (
        distinct_reps(portfolio)
        .withColumn("route_date", F.explode(to_date_array(days)))
        .withColumn("day_label", day_label("route_date"))
        .join(daily_totals, ROUTE_DAY_COLUMNS, "left")
        .fillna(0)
    )
