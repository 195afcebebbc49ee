"""Queries for route optimisation, monthly planning and territory balancing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import balancing, habits, month_plan, plan_review, sequencing
from fieldbook.operators.month_plan import VisitPolicy
from fieldbook.operators.portfolio import build_portfolio, build_stop_candidates
from fieldbook.operators.routes import filter_routes_by_month
from fieldbook.operators.territory import get_listed_homes, resolve_rep_homes
from fieldbook.operators.visits import extract_valid_visits, with_service_minutes
from fieldbook.operators.workdays import get_business_days
from fieldbook.plans.defaults import PLAN_MONTH, REPORT_DATE
from fieldbook.sources.tables import Source, Tables, open_tables
from fieldbook.sources.workspace import materialize

# The planners do not need these. Dropping `mix` lets Spark skip reading line-item products.
DISPLAY_COLUMNS = ["customer_name", "city", "mix"]


def order_stops_by_proximity(spark: SparkSession, source: Source) -> DataFrame:
    """Reorder each saved daily route using the nearest-neighbour heuristic."""
    ordered_stops = sequencing.order_by_proximity(*_load_stops_and_homes(spark, source))
    return ordered_stops.drop("stored_km", "new_km")


def shorten_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Shorten each saved daily route by local search, reporting the original and new distances."""
    return sequencing.shorten_routes(*_load_stops_and_homes(spark, source)).drop(
        "leg_km"
    )


def learn_routing_habits(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise how each rep manually groups and orders visits, for a planner to replicate."""
    tables = open_tables(spark, source)
    return habits.summarise_routing_habits(
        tables["route_stops"], get_listed_homes(tables["sectors"])
    )


def draft_month_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
    budget_minutes: int = 240,
) -> DataFrame:
    """Draft each rep's monthly plan, filling business days city by city up to a daily time budget."""
    tables = open_tables(spark, source)
    business_days = get_business_days(tables["exclusions"], month)
    return month_plan.draft_month_plan(
        _get_candidates_with_service_minutes(tables, as_of),
        business_days,
        budget_minutes,
    )


def automatic_month_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
    day_minutes: int = VisitPolicy.day_minutes,
    km_per_hour: float = VisitPolicy.km_per_hour,
) -> DataFrame:
    """Optimise each rep's daily routes for the month, visiting higher-value customers more often."""
    tables = open_tables(spark, source)
    business_days = get_business_days(tables["exclusions"], month)
    policy = VisitPolicy(day_minutes=day_minutes, km_per_hour=km_per_hour)
    candidates, homes = _materialize_candidates_and_homes(
        _get_candidates_with_service_minutes(tables, as_of).drop(*DISPLAY_COLUMNS),
        tables,
    )
    return month_plan.optimise_month_plan(candidates, homes, business_days, policy)


def compare_month_plans(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    month: date = PLAN_MONTH,
) -> DataFrame:
    """Compare each rep's manual and automatic monthly plans by customer coverage and distance."""
    tables = open_tables(spark, source)
    candidates, homes = _materialize_candidates_and_homes(
        _get_candidates_with_service_minutes(tables, as_of), tables
    )
    business_days = get_business_days(tables["exclusions"], month)
    automatic_plan = month_plan.optimise_month_plan(
        candidates, homes, business_days, VisitPolicy()
    )

    def score_plan(plan_name: str, stops: DataFrame) -> DataFrame:
        return plan_review.build_plan_scorecard(stops, candidates, homes).withColumn(
            "plan", F.lit(plan_name)
        )

    manual_scorecard = score_plan(
        "hand_made", filter_routes_by_month(tables["route_stops"], month)
    )
    return manual_scorecard.union(
        score_plan(
            "automatic",
            materialize(month_plan.plan_to_stops(automatic_plan, candidates)),
        )
    )


def rebalance_territories(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    reach_km: float = 60.0,
) -> DataFrame:
    """Propose customer reassignments that balance workload and revenue while limiting travel."""
    tables = open_tables(spark, source)
    candidates, homes = _materialize_candidates_and_homes(
        _get_candidates_with_service_minutes(tables, as_of).drop(*DISPLAY_COLUMNS),
        tables,
    )
    return balancing.rebalance_territories(candidates, homes, VisitPolicy(), reach_km)


def territory_balance(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    reach_km: float = 60.0,
) -> DataFrame:
    """Report each rep's workload, revenue and distance before and after the proposed rebalancing."""
    assignments = rebalance_territories(spark, source, as_of=as_of, reach_km=reach_km)
    return balancing.summarise_territory_balance(assignments)


def _load_stops_and_homes(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source)
    return tables["route_stops"], resolve_rep_homes(
        tables["route_stops"], tables["sectors"]
    )


def _get_candidates_with_service_minutes(tables: Tables, as_of: date) -> DataFrame:
    enriched_portfolio = with_service_minutes(
        build_portfolio(tables, as_of), extract_valid_visits(tables["visit_rows"])
    )
    return build_stop_candidates(enriched_portfolio, "service_minutes")


def _materialize_candidates_and_homes(
    candidates: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(candidates)
    return materialized, materialize(
        month_plan.get_starting_points(materialized, tables["sectors"])
    )
