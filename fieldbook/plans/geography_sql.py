"""DuckDB SQL reference queries for `fieldbook.plans.geography`, using all-pairs comparison."""

from fieldbook.plans.common_sql import (
    IN_PLAN_MONTH,
    TODAY,
    km,
    number,
    is_valid_position,
)
from fieldbook.plans.portfolio_sql import (
    CURRENT_CUSTOMERS,
    CUSTOMER_PORTFOLIO,
    STOP_CANDIDATES,
)
from fieldbook.plans.territory_sql import REP_HOMES

GEOCODED_CUSTOMERS = f"FROM ({STOP_CANDIDATES}) WHERE in_range"

COORDINATE_AUDIT = f"""
    WITH graded AS (
        SELECT *, CASE
            WHEN coalesce(latitude, '') IN ('', '0') OR coalesce(longitude, '') IN ('', '0')
                THEN 'missing'
            WHEN lat IS NULL OR lon IS NULL THEN 'unreadable'
            WHEN lat = 0 OR lon = 0 THEN 'zero'
            WHEN NOT {is_valid_position()} THEN 'out_of_range' END AS fault
        FROM (SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon
              FROM ({CURRENT_CUSTOMERS}))),
    centres AS (
        SELECT upper(city) AS town, median(lat) AS town_lat, median(lon) AS town_lon
        FROM graded WHERE fault IS NULL AND city <> '' GROUP BY ALL HAVING count(*) >= 3)
    SELECT customer_id, store_id, lat, lon,
           coalesce(fault, if(city_km > 50, 'far_from_city', 'ok')) AS status, city_km
    FROM (SELECT *, {km("lat", "lon", "town_lat", "town_lon")} AS city_km
          FROM graded LEFT JOIN centres ON town = upper(city) AND fault IS NULL)"""

NEAREST_REP_HOME = f"""
    WITH homes AS (
        FROM ({REP_HOMES}) SEMI JOIN ({CUSTOMER_PORTFOLIO}) USING (rep_id) WHERE has_home)
    SELECT customer_key, rep_id, first(resident ORDER BY km, resident) AS nearest_rep_id,
           min(km) AS nearest_km, min(km) FILTER (resident = rep_id) AS owner_km
    FROM (SELECT customer_key, c.rep_id, h.rep_id AS resident,
                 {km("lat", "lon", "home_lat", "home_lon")} AS km
          FROM ({GEOCODED_CUSTOMERS}) c LEFT JOIN homes h ON true)
    GROUP BY ALL"""

NEARBY_UNPLANNED_CUSTOMERS = f"""
    WITH planned AS (FROM route_stops WHERE {IN_PLAN_MONTH})
    SELECT c.customer_key, rep_id, route_date, stop_no, s.customer_key AS anchor_key,
           {km("c.lat", "c.lon", "s.lat", "s.lon")} AS km, c.monthly_revenue
    FROM (FROM ({GEOCODED_CUSTOMERS}) ANTI JOIN planned USING (rep_id, customer_key)) c
    JOIN planned s USING (rep_id)
    WHERE route_date >= {TODAY} AND km <= 2
    QUALIFY row_number() OVER (PARTITION BY c.customer_key ORDER BY km, route_date, stop_no) = 1"""

CUSTOMER_NEIGHBOURHOODS = f"""
    WITH RECURSIVE placed AS MATERIALIZED ({GEOCODED_CUSTOMERS}),
    neighbours AS MATERIALIZED (
        SELECT a.customer_key AS here, b.customer_key AS there FROM placed a JOIN placed b
          ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
        WHERE {km("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.5),
    reachable(customer_key, here) AS (
        SELECT customer_key, customer_key FROM placed
        UNION SELECT customer_key, there FROM reachable JOIN neighbours USING (here))
    SELECT customer_key, rep_id, neighbourhood_key, count(*) OVER area AS customer_count,
           count(DISTINCT rep_id) OVER area AS rep_count
    FROM (SELECT customer_key, min(here) AS neighbourhood_key FROM reachable GROUP BY ALL)
    JOIN placed USING (customer_key)
    WINDOW area AS (PARTITION BY neighbourhood_key)"""
