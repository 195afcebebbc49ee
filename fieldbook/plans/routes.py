"""Queries on the saved routes.

When a `store` is provided, queries read the required months from that route store, including all
saved edits, instead of the source's `route_stops` table.
"""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.jobs import publish
from fieldbook.operators import plan_review, routes, workdays
from fieldbook.operators.portfolio import build_portfolio, get_portfolio_members
from fieldbook.operators.territory import get_listed_homes, resolve_rep_homes
from fieldbook.operators.visits import service_times, extract_valid_visits
from fieldbook.plans.defaults import EXPORT_TIMESTAMP, PLAN_MONTH, REPORT_DATE
from fieldbook.rules import DEFAULT_HOME
from fieldbook.sources.publication import Publication
from fieldbook.sources.route_store import open_route_store
from fieldbook.sources.tables import Source, Tables, open_tables
from fieldbook.sources.workspace import resolve_output_folder


def route_store(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite the route store with the source's stops and return its monthly totals."""
    store = open_route_store(spark, resolve_output_folder(spark, output))
    store.replace(open_tables(spark, source)["route_stops"])
    return routes.compute_route_month_totals(store.read())


def route_calendar(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
) -> DataFrame:
    """Return each rep's planned stop count and revenue for every business day of the month."""
    tables = _open_tables_with_routes(spark, source, store, month)
    business_days = workdays.get_business_days(tables["exclusions"], month)
    return workdays.route_calendar(
        get_portfolio_members(tables, as_of), tables["route_stops"], business_days
    )


def route_export(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    output: str | None = None,
    month: date = PLAN_MONTH,
    exported_at: str = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Export the month's routes as one JSON document per rep, then read back the stops."""
    tables = _open_tables_with_routes(spark, source, store, month)
    publication = Publication(spark, resolve_output_folder(spark, output))
    return routes.unnest_routes(
        publish.export_routes(tables, publication, month, exported_at)
    )


def route_legs(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Return the legs of each saved route and their distances, starting from the rep's home."""
    tables = _open_tables_with_routes(spark, source, store)
    return routes.build_route_legs(
        tables["route_stops"], get_listed_homes(tables["sectors"]), DEFAULT_HOME
    )


def route_sheet(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Format each saved route as a printable sheet with numbered stops, labels and daily totals."""
    return routes.build_route_sheet(
        _open_tables_with_routes(spark, source, store)["route_stops"]
    )


def route_day_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the stop count and revenue per rep and route date, including non-business days."""
    return routes.compute_route_day_totals(open_tables(spark, source)["route_stops"])


def route_day_workload(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the service time, distance and revenue per rep and route date."""
    tables = open_tables(spark, source)
    stops = tables["route_stops"]
    service_durations = service_times(
        extract_valid_visits(tables["visit_rows"]), get_portfolio_members(tables, as_of)
    )
    return routes.compute_route_day_workload(
        stops, resolve_rep_homes(stops, tables["sectors"]), service_durations
    )


def plan_coverage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
) -> DataFrame:
    """Compute the share of each rep's portfolio covered by the month's plan, by sales class."""
    tables = open_tables(spark, source)
    return plan_review.compute_plan_coverage(
        build_portfolio(tables, as_of), tables["route_stops"], month
    )


def lapsing_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    warning_days: int = 30,
) -> DataFrame:
    """Find portfolio customers about to lapse and flag whether a visit is planned in time."""
    tables = open_tables(spark, source)
    portfolio = build_portfolio(tables, as_of)
    return plan_review.find_lapsing_customers(
        portfolio, tables["route_stops"], as_of, warning_days
    )


def stale_stops(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find upcoming stops that are no longer valid for the current portfolio or calendar."""
    tables = open_tables(spark, source)
    members = get_portfolio_members(tables, as_of)
    return plan_review.find_stale_stops(
        tables["route_stops"], members, tables["exclusions"], as_of
    )


def plan_adherence(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report month-to-date completed, missed and unplanned visits by customer and day."""
    tables = open_tables(spark, source)
    visits = extract_valid_visits(tables["visit_rows"])
    return plan_review.compute_plan_adherence(
        tables["route_stops"], visits, as_of.replace(day=1), as_of
    )


def _open_tables_with_routes(
    spark: SparkSession, source: Source, store: str | None, month: date | None = None
) -> Tables:
    tables = open_tables(spark, source)
    if store is None:
        return tables
    stops = open_route_store(spark, store).read(month and [f"{month:%Y-%m}"])
    return ChainMap({"route_stops": stops}, tables)
