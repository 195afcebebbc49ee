"""Process route editor events, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import route_edits
from fieldbook.operators.edit_sessions import (
    build_edit_sessions,
    summarise_edit_slots,
    assign_edit_slots,
)
from fieldbook.operators.route_edits import CLEAR_MONTH, mark_edited
from fieldbook.operators.routes import number_stops
from fieldbook.rules import ROUTE_DAY_COLUMNS
from fieldbook.sources.batch_log import BatchLog
from fieldbook.sources.keyed import KeyedTable
from fieldbook.sources.schemas import SCHEMAS
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize
from fieldbook.streaming.runner import (
    for_each_batch,
    filter_to_affected_slots,
    read_inbox,
)

ROUTES_SCHEMA = "rep_id string, route_date date, position int, customer_key string"
ACTIONS_SCHEMA = """
    seq bigint, rep_id string, edited_at timestamp_ntz, route_date date, op string,
    slot timestamp_ntz"""
SLOTS_SCHEMA = """
    rep_id string, slot timestamp_ntz, first_edit timestamp_ntz, last_edit timestamp_ntz,
    edit_count bigint, save_count bigint, days array<date>, last_seq bigint,
    last_draft_seq bigint"""
SESSIONS_SCHEMA = """
    rep_id string, session_start timestamp_ntz, session_end timestamp_ntz, edit_count bigint,
    day_count bigint, save_count bigint, ended_unsaved boolean"""


def update_saved_routes(
    spark: SparkSession, source: Source, *, inbox: str, output: str
) -> DataFrame:
    """Incrementally update every rep's saved routes, starting from the source's `route_stops`.

    A late edit changes the effect of all subsequent edits, so every edit is logged and each day
    affected by a batch is replayed from its initial state. This also preserves unsaved drafts
    across batches. The initial stops must not change between runs.
    """
    stops = open_tables(spark, source)["route_stops"]
    edit_log = BatchLog(spark, f"{output}/edits", SCHEMAS["route_edits"].toDDL())
    routes = KeyedTable(spark, f"{output}/routes", ROUTES_SCHEMA, ROUTE_DAY_COLUMNS)
    if not routes.exists():
        routes.upsert(number_stops(stops).select(routes.read().columns))

    def process_batch(edits: DataFrame, batch_id: int) -> None:
        new_edits = edit_log.append(edits, batch_id)
        edited_days = materialize(route_edits.get_edited_days(new_edits))
        # A literal date predicate can be pushed down, letting scans skip files of earlier months.
        (first_month,) = new_edits.agg(F.trunc(F.min("route_date"), "month")).first()
        in_date_range = F.col("route_date") >= first_month
        is_edited = F.col("edited")
        is_clear_month = F.col("op") == CLEAR_MONTH
        initial_stops = mark_edited(stops.filter(in_date_range), edited_days).filter(
            is_edited
        )
        edit_history = mark_edited(
            edit_log.read().filter(in_date_range), edited_days
        ).filter(is_edited | is_clear_month)
        affected_days = initial_stops.select(*ROUTE_DAY_COLUMNS).union(
            edit_history.filter(is_edited).select(*ROUTE_DAY_COLUMNS)
        )
        saved_routes = route_edits.replay_route_edits(initial_stops, edit_history).drop(
            "stored_stop_no"
        )
        routes.upsert(saved_routes, batch_id, cleared=affected_days.distinct())

    for_each_batch(
        route_edits.filter_usable_edits(read_inbox(spark, inbox, "route_edits")),
        output,
        process_batch,
    )
    return routes.read()


def update_edit_sessions(spark: SparkSession, *, inbox: str, output: str) -> DataFrame:
    """Incrementally update each rep's planning sessions, including open ones.

    Edits are logged and the time slots affected by a batch are reaggregated, so duplicate edits
    count once. A late edit may merge two sessions, so all sessions of each affected rep are rebuilt
    from the slot aggregates.
    """
    action_log = BatchLog(spark, f"{output}/actions", ACTIONS_SCHEMA)
    slots = KeyedTable(spark, f"{output}/slots", SLOTS_SCHEMA, ["rep_id", "slot"])
    sessions = KeyedTable(spark, f"{output}/sessions", SESSIONS_SCHEMA, ["rep_id"])

    def process_batch(actions: DataFrame, batch_id: int) -> None:
        new_actions = action_log.append(actions, batch_id)
        slots.upsert(
            summarise_edit_slots(
                filter_to_affected_slots(action_log.read(), new_actions)
            ),
            batch_id,
        )
        affected_reps = new_actions.select("rep_id").distinct()
        sessions.upsert(
            build_edit_sessions(
                slots.read().join(affected_reps, "rep_id", "left_semi")
            ),
            batch_id,
        )

    for_each_batch(
        assign_edit_slots(read_inbox(spark, inbox, "route_edits")),
        output,
        process_batch,
    )
    return sessions.read()
