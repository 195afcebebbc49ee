"""DuckDB SQL reference queries for `fieldbook.plans.edits`."""

from fieldbook.plans.common_sql import day
from fieldbook.plans.defaults import PLAN_MONTH
from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO, STOP_CANDIDATES

_DAY_EDITS = """
    SELECT DISTINCT * FROM route_edits WHERE rep_id IS NOT NULL AND route_date IS NOT NULL"""


def _remove_stop_at(position: str) -> str:
    return f"list_filter(draft, lambda stop, place: place <> {position})"


def _replay_edits(days_query: str, edits_query: str) -> str:
    """Replay edits in order to build each day's `draft` and `saved` (customer, stop_no) lists."""
    toggled_position = "list_position([stop.customer FOR stop IN draft], customer_key)"
    remaining_stops = _remove_stop_at("from_index + 1")
    uploaded_stops = """[{'customer': key, 'stop_no': NULL::INT} FOR key IN list_filter(
                    coalesce(customer_keys, []),
                    lambda key, place: key IS NOT NULL
                                           AND list_position(customer_keys, key) = place)]"""
    return f"""
        WITH RECURSIVE steps AS (
            SELECT *, row_number() OVER (PARTITION BY rep_id, route_date ORDER BY seq) AS step
            FROM ({edits_query})),
        stored AS (
            SELECT rep_id, route_date,
                   list({{'customer': customer_key, 'stop_no': stop_no}} ORDER BY stop_no) AS stops
            FROM route_stops GROUP BY ALL),
        states(rep_id, route_date, done, draft, saved) AS (
            SELECT rep_id, route_date, 0::BIGINT, coalesce(stops, []), coalesce(stops, [])
            FROM (SELECT DISTINCT rep_id, route_date FROM ({days_query}))
            LEFT JOIN stored USING (rep_id, route_date)
            UNION ALL
            SELECT rep_id, route_date, step,
                   CASE WHEN op = 'toggle' AND customer_key IS NULL THEN draft
                        WHEN op = 'toggle' AND {toggled_position} > 0 THEN {_remove_stop_at(toggled_position)}
                        WHEN op = 'toggle'
                            THEN list_append(draft, {{'customer': customer_key, 'stop_no': NULL}})
                        WHEN op = 'remove' AND from_index IS NOT NULL THEN {remaining_stops}
                        WHEN op = 'move' AND from_index BETWEEN 0 AND len(draft) - 1
                                         AND to_index BETWEEN 0 AND len(draft) - 1
                            THEN {remaining_stops}[:to_index] || [draft[from_index + 1]]
                                 || {remaining_stops}[to_index + 1:]
                        WHEN op = 'discard' OR (op = 'leave' AND len(draft) = 0) THEN saved
                        WHEN op IN ('clear', 'clear_month') THEN []
                        WHEN op = 'replace' THEN {uploaded_stops}
                        ELSE draft END,
                   CASE WHEN op = 'save' OR (op = 'leave' AND len(draft) > 0) THEN draft
                        WHEN op IN ('clear', 'clear_month') THEN []
                        WHEN op = 'replace' THEN {uploaded_stops}
                        ELSE saved END
            FROM states JOIN steps USING (rep_id, route_date) WHERE step = done + 1)
        FROM states QUALIFY done = max(done) OVER (PARTITION BY rep_id, route_date)"""


_ALL_DAYS = f"""SELECT rep_id, route_date FROM route_stops
                UNION SELECT rep_id, route_date FROM ({_DAY_EDITS})"""
_EDITS_PER_DAY = f"""
    SELECT e.* REPLACE (d.route_date AS route_date)
    FROM ({_DAY_EDITS}) e JOIN ({_ALL_DAYS}) d
      ON d.rep_id = e.rep_id AND last_day(d.route_date) = last_day(e.route_date)
    WHERE d.route_date = e.route_date OR op = 'clear_month'"""
_TOGGLES = f"{_DAY_EDITS} AND op = 'toggle' AND customer_key IS NOT NULL"
_REARRANGEMENTS = f"{_DAY_EDITS} AND op IN ('remove', 'move')"

_STOP_DETAILS = (
    "struct_pack(customer_name, city, lat, lon, monthly_revenue, sales_class, mix)"
)

REPLAY_ROUTE_EDITS = f"""
    WITH replayed AS (
        SELECT rep_id, route_date, generate_subscripts(saved, 1)::INT AS position,
               unnest(saved).customer AS customer_key, unnest(saved).stop_no AS stop_no
        FROM ({_replay_edits(_ALL_DAYS, _EDITS_PER_DAY)})),
    kept AS (SELECT rep_id, route_date, stop_no, {_STOP_DETAILS} AS as_stored FROM route_stops),
    candidates AS (SELECT customer_key, {_STOP_DETAILS} AS as_now FROM ({STOP_CANDIDATES})),
    latest AS (
        SELECT customer_key, last({_STOP_DETAILS} ORDER BY route_date, rep_id, stop_no) AS as_last
        FROM route_stops GROUP BY ALL)
    SELECT rep_id, route_date, position, customer_key, unnest(coalesce(as_stored, as_now, as_last))
    FROM replayed LEFT JOIN kept USING (rep_id, route_date, stop_no)
    LEFT JOIN candidates USING (customer_key) LEFT JOIN latest USING (customer_key)"""

PUBLISH_EDITED_PLANS = f"""
    WITH dates AS (
        SELECT range::DATE AS route_date, month(range) AS month
        FROM range({day(PLAN_MONTH)}, {day(PLAN_MONTH)} + INTERVAL 2 MONTH, INTERVAL 1 DAY)),
    stops AS (
        SELECT * REPLACE (
            row_number() OVER (PARTITION BY rep_id, route_date ORDER BY position) AS position)
        FROM ({REPLAY_ROUTE_EDITS}) JOIN dates USING (route_date) WHERE lat IS NOT NULL),
    calendar AS (
        SELECT rep_id, route_date, month, count(position) AS day_stops,
               coalesce(sum(monthly_revenue), 0)::BIGINT AS day_revenue
        FROM (SELECT DISTINCT rep_id, dates.* FROM ({CUSTOMER_PORTFOLIO}), dates
              WHERE isodow(route_date) <= 5 AND NOT EXISTS (
                  FROM exclusions WHERE kind = 'holiday' AND holiday = route_date))
        LEFT JOIN stops USING (rep_id, route_date, month) GROUP BY ALL),
    totals AS (
        SELECT rep_id, month, count(DISTINCT route_date) AS total_days, count(*) AS total_visits
        FROM stops GROUP BY ALL)
    SELECT rep_id, route_date, coalesce(position, 0)::INT AS position, customer_key, lat, lon,
           day_stops, day_revenue, total_days, total_visits
    FROM (FROM stops FULL JOIN calendar USING (rep_id, route_date, month))
    LEFT JOIN totals USING (rep_id, month)"""

TOGGLE_STOPS = f"""
    SELECT rep_id, route_date, generate_subscripts(draft, 1)::INT AS position,
           unnest(draft).customer AS customer_key, unnest(draft).stop_no IS NULL AS added
    FROM ({_replay_edits(_TOGGLES, _TOGGLES)})"""

REARRANGE_STOPS = f"""
    SELECT rep_id, route_date, generate_subscripts(draft, 1)::INT AS position,
           unnest(draft).stop_no AS stored_stop_no, unnest(draft).customer AS customer_key
    FROM ({_replay_edits(_REARRANGEMENTS, _REARRANGEMENTS)})"""

SAVE_ROUTE_DAYS = f"""
    WITH uploads AS (
        FROM ({_DAY_EDITS} AND op = 'replace')
        QUALIFY seq = max(seq) OVER (PARTITION BY rep_id, route_date)),
    listed AS (
        SELECT rep_id, route_date, customer_key, min(place) AS place
        FROM (SELECT rep_id, route_date, unnest(customer_keys) AS customer_key,
                     generate_subscripts(customer_keys, 1) AS place FROM uploads)
        GROUP BY ALL)
    FROM route_stops ANTI JOIN uploads USING (rep_id, route_date)
    UNION ALL
    SELECT rep_id, route_date,
           row_number() OVER (PARTITION BY rep_id, route_date ORDER BY place)::INT,
           customer_key, customer_name, city, lat, lon, monthly_revenue, sales_class, mix
    FROM listed JOIN ({STOP_CANDIDATES}) USING (rep_id, customer_key)"""

CLEAR_ROUTES = """
    FROM route_stops s WHERE NOT EXISTS (
        FROM route_edits e WHERE e.rep_id = s.rep_id AND (
            (op = 'clear' AND e.route_date = s.route_date)
            OR (op = 'clear_month' AND last_day(e.route_date) = last_day(s.route_date))))"""
