"""Queries for reps, sectors and their access control."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import access, territory
from fieldbook.operators.erp import get_latest_records
from fieldbook.operators.portfolio import build_portfolio, get_portfolio_members
from fieldbook.operators.skew import lookup
from fieldbook.plans.defaults import REPORT_DATE
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize


def rep_directory(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return reps who own customers, with normalised sector names, region and customer count."""
    tables = open_tables(spark, source)
    return territory.build_rep_directory(
        get_portfolio_members(tables, as_of), tables["sectors"]
    )


def rep_homes(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the manually maintained sector, home and label of each rep in the ERP or a route."""
    tables = open_tables(spark, source)
    erp_reps = tables["reps"].select(F.trim("rep_id"))
    reps = tables["route_stops"].select("rep_id").union(erp_reps)
    return territory.resolve_rep_homes(reps, tables["sectors"])


def check_lookups(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return reps whose manually maintained lookup data is incomplete or conflicts with the ERP."""
    tables = open_tables(spark, source)
    directory = materialize(rep_directory(spark, tables, as_of=as_of))
    return territory.check_lookups(directory, tables["sectors"])


def revenue_rollup(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up portfolio revenue and per-class customer counts by rep, sector, region and total."""
    tables = open_tables(spark, source)
    return territory.build_revenue_rollup(
        build_portfolio(tables, as_of), tables["sectors"]
    )


def sector_overview(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the reps in each viewer's access scope, with sector, region and customer count."""
    tables = open_tables(spark, source)
    directory = rep_directory(spark, tables, as_of=as_of).drop(
        "sector_key", "sector_slug"
    )
    return access.apply_row_level_access(directory, tables["viewers"])


def viewer_customers(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the portfolio customers owned by the reps in each viewer's access scope."""
    tables = open_tables(spark, source)
    regions = territory.with_region(
        get_latest_records(tables["reps"], "reps"), tables["sectors"]
    )
    customers = lookup(
        build_portfolio(tables, as_of), regions.select("rep_id", "region"), "rep_id"
    )
    projected = customers.select(
        *CUSTOMER_KEY_COLUMNS, "rep_id", "sales_class", "avg_monthly_revenue", "region"
    )
    return access.apply_row_level_access(projected, tables["viewers"]).drop("region")


def access_decisions(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check sign-in attempts against the stored sector and manager digests and access scopes."""
    tables = open_tables(spark, source)
    return access.authorize_attempts(
        access.build_sign_in_attempts(tables["access_requests"]),
        access.get_viewers_by_digest(tables["viewers"]),
        access.build_sector_access_rules(
            rep_directory(spark, tables, as_of=as_of), tables["sectors"]
        ),
    ).drop("requested_at")


def resolve_rep_links(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Resolve each deep link, by rep code or sector, to the rep whose plan it opens."""
    tables = open_tables(spark, source)
    homes = territory.resolve_rep_homes(
        get_portfolio_members(tables, as_of), tables["sectors"]
    )
    return access.resolve_links(
        tables["access_requests"], materialize(homes.select("rep_id", "sector"))
    )
