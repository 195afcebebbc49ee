"""DuckDB SQL equivalents of the transformations in `fieldbook.plans.routes`."""

from fieldbook.plans.common_sql import (
    CUSTOMER_KEY,
    IN_PLAN_MONTH,
    TODAY,
    km,
    to_money,
    is_valid_position,
)
from fieldbook.plans.portfolio_sql import KEYED_PORTFOLIO
from fieldbook.plans.territory_sql import REP_HOMES
from fieldbook.plans.visits_sql import SERVICE_TIMES, VALID_VISITS

_DAY_WINDOW = "(PARTITION BY rep_id, route_date ORDER BY stop_no)"
_DAY_LABEL = """['Dom', 'Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb'][dayofweek(route_date) + 1]
                || strftime(route_date, ' %-d/%m')"""
_IS_NON_WORKING_DAY = """(isodow(route_date) > 5
               OR EXISTS (FROM exclusions WHERE kind = 'holiday' AND holiday = route_date))"""

WORKING_DAYS = f"""
    FROM (SELECT {TODAY} + shift::INT AS route_date FROM range(-31, 32) AS days(shift))
    WHERE {IN_PLAN_MONTH} AND NOT {_IS_NON_WORKING_DAY}"""

ROUTE_CALENDAR = f"""
    SELECT rep_id, route_date, {_DAY_LABEL} AS day_label, count(stop_no) AS stop_count,
           coalesce(sum(monthly_revenue), 0)::BIGINT AS monthly_revenue
    FROM (SELECT DISTINCT rep_id, route_date FROM ({KEYED_PORTFOLIO}), ({WORKING_DAYS}))
    LEFT JOIN route_stops USING (rep_id, route_date)
    GROUP BY ALL"""

ROUTE_EXPORT = f"""
    SELECT rep_id, label, strftime(route_date, '%Y-%m') AS month,
           '2026-07-20T09:00:00.000Z' AS exported_at,
           count(DISTINCT route_date) OVER (PARTITION BY rep_id) AS total_days,
           count(*) OVER (PARTITION BY rep_id) AS total_visits, home_lat, home_lon, route_date,
           row_number() OVER {_DAY_WINDOW}::INT AS position, customer_key, customer_name, city, lat,
           lon, monthly_revenue, mix, sales_class
    FROM route_stops JOIN ({REP_HOMES}) USING (rep_id) WHERE {IN_PLAN_MONTH}"""

ROUTE_STORE = """
    SELECT rep_id, strftime(route_date, '%Y-%m') AS month,
           count(DISTINCT route_date) AS total_days, count(*) AS total_visits,
           count(DISTINCT customer_key) AS customer_count,
           sum(monthly_revenue)::BIGINT AS monthly_revenue
    FROM route_stops GROUP BY ALL"""

ROUTE_LEGS = f"""
    SELECT *, {km("from_lat", "from_lon", "to_lat", "to_lon")} AS km
    FROM (SELECT rep_id, route_date, (row_number() OVER route)::INT AS leg_no,
                 lag(customer_key) OVER route AS from_key, customer_key AS to_key,
                 coalesce(lag(lat) OVER route, home_lat) AS from_lat,
                 coalesce(lag(lon) OVER route, home_lon) AS from_lon, lat AS to_lat, lon AS to_lon
          FROM route_stops JOIN ({REP_HOMES}) USING (rep_id)
          WINDOW route AS {_DAY_WINDOW})"""

ROUTE_SHEET = f"""
    SELECT rep_id, route_date, row_number() OVER {_DAY_WINDOW}::INT AS position,
           {_DAY_LABEL} AS day_label,
           if(length(customer_name) > 26, customer_name[1:25] || '…', customer_name) AS name_label,
           city, coalesce(nullif(sales_class, ''), '?') AS class_label,
           'R$' || if(monthly_revenue > 999, ((monthly_revenue + 50) // 100 * 0.1) || 'k',
                      monthly_revenue::VARCHAR) AS revenue_label,
           count(*) OVER route AS day_stop_count,
           replace(format('{{:,}}', (sum(monthly_revenue) OVER route)::BIGINT), ',', '.')
               AS day_revenue_label
    FROM route_stops WINDOW route AS (PARTITION BY rep_id, route_date)"""

ROUTE_DAY_TOTALS = """
    SELECT rep_id, route_date, count(*) AS stop_count,
           sum(monthly_revenue)::BIGINT AS monthly_revenue
    FROM route_stops GROUP BY ALL"""

ROUTE_DAY_WORKLOAD = f"""
    FROM (SELECT rep_id, route_date, count(*) AS stop_count,
                 sum(monthly_revenue)::BIGINT AS monthly_revenue,
                 coalesce(sum(t.service_minutes), 0)::BIGINT AS service_minutes,
                 count(*) - count(t.service_minutes) AS untimed_stops
          FROM route_stops LEFT JOIN ({SERVICE_TIMES}) t USING (customer_key) GROUP BY ALL)
    JOIN (SELECT rep_id, route_date, coalesce(sum(l.km), 0) AS km,
                 count(*) - count(l.km) AS unmeasured_legs
          FROM ({ROUTE_LEGS}) l GROUP BY ALL) USING (rep_id, route_date)"""

PLAN_COVERAGE = f"""
    SELECT rep_id, sales_class, count(*) AS customer_count,
           count(*) FILTER (visits > 0) AS planned_customers, sum(visits)::BIGINT AS planned_visits,
           {to_money("sum(avg_monthly_revenue) FILTER (visits = 0)")} AS unplanned_monthly_revenue,
           planned_customers / customer_count AS coverage
    FROM (SELECT *, (SELECT count(*) FROM route_stops s WHERE {IN_PLAN_MONTH}
                     AND s.rep_id = p.rep_id AND s.customer_key = p.customer_key) AS visits
          FROM ({KEYED_PORTFOLIO}) p)
    GROUP BY rep_id, sales_class"""

LAPSING_CUSTOMERS = f"""
    SELECT *, coalesce(next_planned <= last_active_day, false) AS planned_in_time
    FROM (SELECT customer_id, store_id, rep_id, avg_monthly_revenue,
                 last_order::DATE + 120 AS last_active_day,
                 (last_active_day - {TODAY})::INT AS days_left,
                 (SELECT min(route_date) FROM route_stops s WHERE route_date >= {TODAY}
                  AND s.rep_id = p.rep_id AND s.customer_key = p.customer_key) AS next_planned
          FROM ({KEYED_PORTFOLIO}) p)
    WHERE days_left <= 30"""

STALE_STOPS = f"""
    FROM (SELECT s.rep_id, route_date, stop_no,
                 unnest([if(p.rep_id IS NULL, 'not_in_portfolio', NULL),
                         if(p.rep_id <> s.rep_id, 'other_owner', NULL),
                         if({_IS_NON_WORKING_DAY}, 'non_working_day', NULL),
                         if({is_valid_position()}, NULL, 'bad_position')]) AS problem,
                 customer_key, p.rep_id AS owner_rep_id
          FROM route_stops s LEFT JOIN ({KEYED_PORTFOLIO}) p USING (customer_key)
          WHERE route_date >= {TODAY})
    WHERE problem IS NOT NULL"""

PLAN_ADHERENCE = f"""
    SELECT customer_key, visit_date, coalesce(stops, 0) AS planned_stops,
           coalesce(visits, 0) AS logged_visits, coalesce(spent, 0) AS logged_minutes,
           CASE WHEN visits IS NULL THEN 'missed' WHEN stops IS NULL THEN 'unplanned'
                ELSE 'kept' END AS status
    FROM (SELECT customer_key, route_date AS visit_date, count(*) AS stops
          FROM route_stops GROUP BY ALL)
    FULL JOIN (SELECT {CUSTOMER_KEY} AS customer_key, check_in::DATE AS visit_date,
                      count(*) AS visits, sum(minutes) AS spent
               FROM ({VALID_VISITS}) GROUP BY ALL) USING (customer_key, visit_date)
    WHERE visit_date BETWEEN date_trunc('month', {TODAY}) AND {TODAY}"""
