"""Geospatial queries on customer and rep locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import centres, coordinates, geography, neighbourhoods
from fieldbook.operators.portfolio import (
    parse_customer_positions,
    get_portfolio_members,
)
from fieldbook.operators.territory import resolve_rep_homes
from fieldbook.plans.defaults import REPORT_DATE
from fieldbook.plans.portfolio import stop_candidates
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize


def coordinate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each current customer's coordinates, flagging invalid values and outliers."""
    return coordinates.audit_coordinates(open_tables(spark, source)["customers"])


def repair_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Correct customer coordinates that are swapped or missing a sign or decimal point."""
    return coordinates.repair_coordinates(open_tables(spark, source)["customers"])


def nearest_rep_home(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the nearest rep home to each customer, to identify those assigned to a distant rep."""
    tables = open_tables(spark, source)
    customers = materialize(
        get_portfolio_members(tables, as_of).select(
            *CUSTOMER_KEY_COLUMNS, "rep_id", "latitude", "longitude"
        )
    )
    homes = resolve_rep_homes(customers, tables["sectors"])
    return geography.find_nearest_rep_home(parse_customer_positions(customers), homes)


def nearby_unplanned_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    max_km: float = 2.0
) -> DataFrame:
    """For each customer missing from the monthly plan, find the day of its rep's nearest stop."""
    tables = open_tables(spark, source)
    candidates = stop_candidates(spark, tables, as_of=as_of)
    return geography.find_nearby_unplanned_customers(
        candidates, tables["route_stops"], as_of, max_km
    )


def customer_neighbourhoods(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    walk_km: float = 0.5
) -> DataFrame:
    """Cluster customers within walking distance and count the reps serving each cluster."""
    return neighbourhoods.cluster_neighbourhoods(
        _load_customer_positions(spark, source, as_of), walk_km
    )


def customer_day_groups(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    group_count: int = 5
) -> DataFrame:
    """Cluster each rep's customers into compact geographic groups, by default one per weekday."""
    return centres.cluster_day_groups(
        _load_customer_positions(spark, source, as_of), group_count
    )


def rep_base_points(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the centroid and geometric median of each rep's customer locations."""
    return centres.compute_base_points(_load_customer_positions(spark, source, as_of))


def _load_customer_positions(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    return parse_customer_positions(
        get_portfolio_members(open_tables(spark, source), as_of)
    )
