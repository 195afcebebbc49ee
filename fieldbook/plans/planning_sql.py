"""DuckDB SQL reference queries for `fieldbook.plans.planning` results with a unique solution."""

from fieldbook.plans.common_sql import km, is_valid_position
from fieldbook.plans.portfolio_sql import STOP_CANDIDATES
from fieldbook.plans.routes_sql import WORKING_DAYS
from fieldbook.plans.territory_sql import REP_HOMES
from fieldbook.plans.visits_sql import SERVICE_TIMES

DRAFT_MONTH_PLAN = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT customer_key, rep_id, coalesce(t.service_minutes, 60) AS service_minutes,
               row_number() OVER (PARTITION BY rep_id
                   ORDER BY upper(city), monthly_revenue DESC, customer_key) AS turn
        FROM ({STOP_CANDIDATES}) LEFT JOIN ({SERVICE_TIMES}) t USING (customer_key)),
    filled(rep_id, turn, day_no, position, used) AS (
        SELECT DISTINCT rep_id, 0::BIGINT, 1, 0, 0::BIGINT FROM queue
        UNION ALL
        SELECT q.rep_id, q.turn, if(used + service_minutes <= 240, day_no, day_no + 1),
               if(used + service_minutes <= 240, position + 1, 1),
               if(used + service_minutes <= 240, used, 0) + service_minutes
        FROM filled f JOIN queue q ON q.rep_id = f.rep_id AND q.turn = f.turn + 1)
    SELECT customer_key, rep_id, service_minutes, route_date,
           if(route_date IS NULL, NULL, position) AS position
    FROM queue JOIN filled USING (rep_id, turn)
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY route_date) AS day_no FROM ({WORKING_DAYS}))
        USING (day_no)"""

ORDER_STOPS_BY_PROXIMITY = f"""
    WITH RECURSIVE stops AS MATERIALIZED (FROM route_stops WHERE {is_valid_position()}),
    walk(rep_id, route_date, stop_no, customer_key, leg_km, lat, lon, visited) AS (
        SELECT DISTINCT rep_id, route_date, NULL::INT, NULL::VARCHAR, NULL::DOUBLE,
                        home_lat, home_lon, []::INT[]
        FROM stops JOIN ({REP_HOMES}) USING (rep_id)
        UNION ALL
        SELECT rep_id, route_date, s.stop_no, s.customer_key,
               {km("w.lat", "w.lon", "s.lat", "s.lon")} AS km, s.lat, s.lon,
               list_append(visited, s.stop_no)
        FROM walk w JOIN stops s USING (rep_id, route_date)
        WHERE NOT list_contains(visited, s.stop_no)
        QUALIFY 1 = row_number() OVER (PARTITION BY rep_id, route_date ORDER BY km, s.stop_no))
    SELECT rep_id, route_date, stop_no, customer_key, len(visited)::INT AS position, leg_km
    FROM walk WHERE stop_no IS NOT NULL"""
