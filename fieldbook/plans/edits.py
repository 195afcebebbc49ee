"""Queries that apply the route edit log.

Queries that take an `output` modify the route store at that path. An uninitialised store is first
seeded from the source's `route_stops`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.jobs import publish, route_updates
from fieldbook.operators import route_edits
from fieldbook.operators.portfolio import build_portfolio, build_stop_candidates
from fieldbook.operators.routes import STOP_DETAILS, number_stops
from fieldbook.plans.defaults import EXPORT_TIMESTAMP, PLAN_MONTH, REPORT_DATE
from fieldbook.rules import ROUTE_DAY_COLUMNS, shift_months
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.publication import Publication
from fieldbook.sources.route_store import open_route_store
from fieldbook.sources.run_log import RunLog
from fieldbook.sources.tables import Source, Tables, open_tables
from fieldbook.sources.workspace import materialize, resolve_output_folder


def replay_route_edits(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Replay the full edit log against the route store and return the saved stops for every day.

    New stops are enriched from the `as_of` portfolio, falling back to the customer's latest stop.
    Stops that match neither are returned with null details and written to a side table instead
    of the main store.
    """
    tables = open_tables(spark, source)
    store = _build_edited_store(spark, tables, output, build_portfolio(tables, as_of))
    saved_stops = number_stops(store.read().unionByName(store.read_side("set_aside")))
    return saved_stops.select(
        *ROUTE_DAY_COLUMNS, "position", "customer_key", *STOP_DETAILS
    )


def publish_edited_plans(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    output: str | None = None,
    months: Sequence[date] = (PLAN_MONTH, shift_months(PLAN_MONTH, 1)),
    as_of: date = REPORT_DATE,
    exported_at: str = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Apply the edit log to the store, then publish each month's calendar and plan documents.

    `store` defaults to the `routes` folder under `output`. Other published months are unchanged.
    Returns the requested months as read back from the publication: one row per exported stop,
    plus one per day with no stops.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    portfolio = materialize(build_portfolio(tables, as_of))
    route_store = _build_edited_store(
        spark, tables, store or f"{output}/routes", portfolio
    )
    publication, months = Publication(spark, output), sorted(
        {day.replace(day=1) for day in months}
    )
    for month in months:
        stops = route_store.read([f"{month:%Y-%m}"])
        publish.publish_month(stops, portfolio, tables, publication, month, exported_at)
    return publish.read_published_months(publication, months)


def save_route_days(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Overwrite days in the route store with uploaded stop lists and return the store's contents."""
    tables = open_tables(spark, source)
    store = _seed_route_store(spark, tables, output)
    candidates = build_stop_candidates(build_portfolio(tables, as_of))
    route_updates.apply_uploads(store, tables["route_edits"], candidates)
    return store.read()


def clear_routes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Delete cleared days and months from the route store and return the remaining stops."""
    tables = open_tables(spark, source)
    store = _seed_route_store(spark, tables, output)
    route_updates.apply_clears(store, tables["route_edits"])
    return store.read()


def toggle_stops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the saved daily routes with toggled customers added or removed."""
    tables = open_tables(spark, source)
    return route_edits.toggle_stops(tables["route_stops"], tables["route_edits"])


def rearrange_stops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the saved routes after index-based removes and moves, with original stop numbers."""
    tables = open_tables(spark, source)
    return route_edits.rearrange_stops(tables["route_stops"], tables["route_edits"])


def _seed_route_store(
    spark: SparkSession, tables: Tables, output: str | None
) -> PartitionedTable:
    store = open_route_store(spark, resolve_output_folder(spark, output))
    if not store.exists():
        store.replace(tables["route_stops"])
    return store


def _build_edited_store(
    spark: SparkSession, tables: Tables, root: str | None, portfolio: DataFrame
) -> PartitionedTable:
    root = resolve_output_folder(spark, root)
    with RunLog(spark, root, "replay_route_edits") as run_log:
        store = _seed_route_store(spark, tables, root)
        route_updates.apply_edit_log(
            store, tables["route_edits"], build_stop_candidates(portfolio)
        )
        run_log.record("saved", stops_set_aside=store.read_side("set_aside").count())
    return store
