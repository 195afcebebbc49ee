"""Queries for the visits logged by field agents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.jobs import publish
from fieldbook.operators import field_work, sales, visit_audit, visits
from fieldbook.operators.coordinates import get_valid_customer_positions
from fieldbook.operators.ownership import build_ownership_periods
from fieldbook.operators.portfolio import get_portfolio_members
from fieldbook.operators.visits import extract_valid_visits
from fieldbook.plans.defaults import REPORT_DATE, get_refresh_timestamp
from fieldbook.sources.publication import Publication
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.visit_exports import read_visit_exports
from fieldbook.sources.workspace import materialize, resolve_output_folder


def parse_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Parse workbook rows into typed visits, each with a status of 'ok' or a rejection reason."""
    cells = visits.extract_visit_cells(open_tables(spark, source)["visit_rows"])
    return visits.decode_visits(cells).drop("micros")


def mean_service_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the visit count, mean visit duration and latest visit for each visited customer."""
    return visits.compute_mean_service_minutes(
        extract_valid_visits(open_tables(spark, source)["visit_rows"])
    )


def service_times(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    exports: str | None = None,
    as_of: date = REPORT_DATE,
    stamp: str | None = None,
) -> DataFrame:
    """Publish each portfolio customer's mean visit duration and return the published table.

    Uses the customers published in `output`, first publishing the `as_of` portfolio if that table
    is missing. Visits are read from the CSV folder `exports` if given, otherwise from the source.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    stamp = stamp or get_refresh_timestamp(as_of)
    publication = Publication(spark, output)
    if "customers" not in publication:
        publish.publish_portfolio(tables, publication, as_of, stamp)
    if exports is None:
        cells = visits.extract_visit_cells(tables["visit_rows"])
    else:
        cells = read_visit_exports(spark, exports)
    publish.publish_service_times(visits.parse_valid_visits(cells), output, stamp)
    return Publication(spark, output).read("service_times").drop("generated_at")


def repaired_service_times(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute mean visit durations after restoring missing leading zeros in customer codes."""
    tables = open_tables(spark, source)
    valid_visits = extract_valid_visits(tables["visit_rows"])
    repaired_visits = valid_visits.withColumn(
        "customer_id", visits.repaired_customer_id()
    )
    return visits.service_times(repaired_visits, get_portfolio_members(tables, as_of))


def portfolio_visits(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarise visit frequency, duration and recency for each portfolio customer."""
    tables = open_tables(spark, source)
    members = get_portfolio_members(tables, as_of)
    return visits.summarize_portfolio_visits(
        members, extract_valid_visits(tables["visit_rows"]), as_of
    )


def unmatched_visits(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find visits that match no portfolio customer, flagging codes corrupted by the spreadsheet."""
    tables = open_tables(spark, source)
    return visit_audit.find_unmatched_visits(
        extract_valid_visits(tables["visit_rows"]),
        get_portfolio_members(tables, as_of),
        tables["customers"],
    )


def overlapping_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Find visits by the same agent that overlap in time, which indicates errors or duplicates."""
    return visit_audit.find_overlapping_visits(
        extract_valid_visits(open_tables(spark, source)["visit_rows"])
    )


def visit_conversion(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    within_days: int = 3,
) -> DataFrame:
    """Match each visit to the customer's previous and next orders to measure sales conversion."""
    tables = open_tables(spark, source)
    return visit_audit.compute_visit_conversion(
        extract_valid_visits(tables["visit_rows"]),
        sales.get_trailing_year_sales(tables, as_of),
        within_days,
    )


def approx_visit_quantiles(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate visit duration quantiles per sales class, for use as planning defaults."""
    tables = open_tables(spark, source)
    members = get_portfolio_members(tables, as_of)
    return visits.estimate_visit_quantiles(
        extract_valid_visits(tables["visit_rows"]), members
    )


def city_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Derive observed travel times within and between cities from the gaps between visits."""
    tables = open_tables(spark, source)
    parsed_visits = visits.decode_visits(
        visits.extract_visit_cells(tables["visit_rows"])
    )
    positions = materialize(get_valid_customer_positions(tables["customers"]))
    return field_work.summarise_city_travel_times(
        materialize(field_work.extract_trips(parsed_visits, positions))
    )


def credit_visits_to_reps(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish the sheet-to-rep mapping and return each rep's monthly actual vs. planned visits."""
    tables = open_tables(spark, source)
    valid_visits = extract_valid_visits(tables["visit_rows"]).filter(
        F.col("check_in").cast("date") <= as_of
    )
    periods = build_ownership_periods(
        sales.get_sales_between(tables, date.min, as_of), as_of
    )
    attributed_visits = materialize(
        field_work.attribute_visits_to_owners(valid_visits, periods)
    )
    publication = Publication(spark, resolve_output_folder(spark, output))
    publication.publish({"sheet_reps": field_work.sheet_reps(attributed_visits)})
    stops = tables["route_stops"].filter(F.col("route_date") <= as_of)
    return field_work.summarise_monthly_field_work(
        attributed_visits, publication.read("sheet_reps"), stops
    )
