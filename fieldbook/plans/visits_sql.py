"""DuckDB SQL equivalents of the queries in `fieldbook.plans.visits`."""

from fieldbook.plans.common_sql import (
    CUSTOMER_KEY,
    TODAY,
    km,
    to_money,
    strip_columns,
    tidy,
    zero_pad,
)
from fieldbook.plans.geography_sql import COORDINATE_AUDIT
from fieldbook.plans.portfolio_sql import CURRENT_CUSTOMERS, CUSTOMER_PORTFOLIO
from fieldbook.plans.sales_sql import INVOICED_LINES, OWNERSHIP_PERIODS

_TIME_FORMATS = [
    date_format + time_format
    for date_format in ("%d/%m/%Y", "%Y-%m-%d")
    for time_format in ("", " %H:%M", "T%H:%M", " %H:%M:%S", "T%H:%M:%S")
]


def _parse_timestamp(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '[0-9.]+') AND try_cast({column} AS DOUBLE) < 100000
        THEN TIMESTAMP '1899-12-30'
             + to_milliseconds(round(try_cast({column} AS DECIMAL(26,20)) * 86400000)::BIGINT)
        WHEN regexp_full_match({column},
            '(\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d)([ T]\d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime({column}, {_TIME_FORMATS}) END"""


_CELLS = f"""
    SELECT sheet, row_no, coalesce(cells[9], '') AS activity, {tidy("cells[16]")} AS customer_id,
           {tidy("cells[17]")} AS store, {tidy("cells[7]")} AS arrived, {tidy("cells[8]")} AS gone
    FROM visit_rows WHERE row_no > 0 AND coalesce(array_to_string(cells, ''), '') <> ''"""

_NORMALIZED_STORE_ID = r"""coalesce(CASE WHEN regexp_full_match(store, '[-+]?\d*\.\d*')
                            THEN round_even(try_cast(store AS DOUBLE), 0)::BIGINT::VARCHAR
                            END, store)"""

PARSE_VISITS = f"""
    SELECT *, date_diff('microsecond', check_in, check_out) / 60000000 AS minutes,
           CASE WHEN activity NOT ILIKE 'VISITA%' THEN 'not_visit'
                WHEN customer_id = '' THEN 'no_customer'
                WHEN check_in IS NULL OR check_out IS NULL THEN 'no_time'
                WHEN minutes < 5 THEN 'too_short'
                WHEN minutes > 180 THEN 'too_long'
                ELSE 'ok' END AS status
    FROM (SELECT sheet, row_no, activity, customer_id, {zero_pad(_NORMALIZED_STORE_ID, 4)} AS store_id,
                 {_parse_timestamp("arrived")} AS check_in, {_parse_timestamp("gone")} AS check_out
          FROM ({_CELLS}))"""

VALID_VISITS = f"FROM ({PARSE_VISITS}) WHERE status = 'ok'"

_REPAIRED_CODE = rf"""CASE WHEN regexp_full_match(customer_id, '[0-9]+(\.0+)?')
    THEN {zero_pad("split_part(customer_id, '.', 1)", 8)} ELSE customer_id END"""


def _mean_minutes(visits_sql: str) -> str:
    return f"""
        SELECT customer_id, store_id, count(*) AS visit_count,
               round_even(sum(date_diff('microsecond', check_in, check_out))
                          / (count(*) * 60000000), 0)::BIGINT AS service_minutes,
               max(check_in) AS last_check_in
        FROM ({visits_sql}) GROUP BY ALL"""


def _service_times(visits_sql: str) -> str:
    return f"""
        SELECT {CUSTOMER_KEY} AS customer_key, service_minutes FROM ({_mean_minutes(visits_sql)})
        SEMI JOIN ({CUSTOMER_PORTFOLIO}) USING (customer_id, store_id)"""


MEAN_SERVICE_MINUTES = _mean_minutes(VALID_VISITS)
SERVICE_TIMES = _service_times(VALID_VISITS)
REPAIRED_SERVICE_TIMES = _service_times(
    f"SELECT * REPLACE ({_REPAIRED_CODE} AS customer_id) FROM ({VALID_VISITS})"
)

PORTFOLIO_VISITS = f"""
    SELECT customer_id, store_id, rep_id, count(check_in) AS visit_count,
           coalesce(sum(minutes), 0) AS visit_minutes, max(check_in)::DATE AS last_visit,
           ({TODAY} - max(check_in)::DATE)::INT AS days_since_visit
    FROM ({CUSTOMER_PORTFOLIO})
    LEFT JOIN (SELECT DISTINCT customer_id, store_id, check_in, check_out, minutes
               FROM ({VALID_VISITS})
               WHERE check_in::DATE BETWEEN {TODAY} - INTERVAL 12 MONTH AND {TODAY})
        USING (customer_id, store_id)
    GROUP BY ALL"""

UNMATCHED_VISITS = f"""
    WITH portfolio AS ({CUSTOMER_PORTFOLIO}),
    on_file AS (SELECT {strip_columns("customer_id", "store_id")} FROM customers)
    SELECT *, CASE
        WHEN EXISTS (FROM portfolio c WHERE c.customer_id = repaired_customer_id
                                        AND c.store_id = v.store_id) THEN 'mangled_code'
        WHEN EXISTS (FROM on_file c WHERE c.customer_id = repaired_customer_id
                                      AND c.store_id = v.store_id) THEN 'outside_portfolio'
        ELSE 'unknown' END AS reason
    FROM (SELECT customer_id, store_id, count(*) AS visit_count,
                 {_REPAIRED_CODE} AS repaired_customer_id
          FROM ({VALID_VISITS}) ANTI JOIN portfolio USING (customer_id, store_id)
          GROUP BY ALL) v"""

OVERLAPPING_VISITS = f"""
    WITH visits AS ({VALID_VISITS})
    SELECT a.sheet, a.row_no AS row_a, b.row_no AS row_b,
           date_diff('microsecond', greatest(a.check_in, b.check_in),
                     least(a.check_out, b.check_out)) / 60000000 AS overlap_minutes,
           (a.customer_id, a.store_id, a.check_in, a.check_out)
               = (b.customer_id, b.store_id, b.check_in, b.check_out) AS is_repeat
    FROM visits a JOIN visits b ON a.sheet = b.sheet AND a.row_no < b.row_no
    WHERE a.check_in < b.check_out AND b.check_in < a.check_out"""

VISIT_CONVERSION = f"""
    SELECT sheet, row_no, customer_id, store_id, visit_date,
           max(order_date) FILTER (order_date < visit_date) AS previous_order_date,
           min(order_date) FILTER (order_date >= visit_date) AS next_order_date,
           count(*) FILTER (order_date - visit_date BETWEEN 0 AND 3) > 0 AS converted,
           {to_money("sum(amount) FILTER (order_date - visit_date BETWEEN 0 AND 3)")} AS order_amount
    FROM (SELECT *, check_in::DATE AS visit_date FROM ({VALID_VISITS}))
    LEFT JOIN ({INVOICED_LINES}) USING (customer_id, store_id)
    GROUP BY ALL"""

SORTED_VISIT_MINUTES = f"""
    SELECT sales_class, list(minutes ORDER BY minutes) AS minutes
    FROM ({VALID_VISITS}) JOIN ({CUSTOMER_PORTFOLIO}) USING (customer_id, store_id)
    GROUP BY ALL"""

CITY_TRAVEL_TIMES = f"""
    WITH places AS (
        SELECT customer_id, store_id, lat, lon, upper(coalesce(city, '')) AS city
        FROM ({COORDINATE_AUDIT}) JOIN ({CURRENT_CUSTOMERS}) USING (customer_id, store_id)
        WHERE status = 'ok'),
    turns AS (
        SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY check_in, check_out, row_no) AS n
        FROM ({PARSE_VISITS}) WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
    calls AS (FROM turns JOIN places USING (customer_id, store_id) WHERE status = 'ok'),
    trips AS (
        SELECT a.city AS from_city, b.city AS to_city,
               {km("a.lat", "a.lon", "b.lat", "b.lon")} AS km,
               date_diff('microsecond', a.check_out, b.check_in) / 60000000 AS gap
        FROM calls a JOIN calls b ON a.sheet = b.sheet AND a.n + 1 = b.n
        WHERE (a.customer_id, a.store_id) <> (b.customer_id, b.store_id)
          AND a.check_out < b.check_in AND a.check_out::DATE = b.check_in::DATE)
    SELECT from_city, to_city, count(*) AS trip_count, median(gap) AS median_minutes,
           sum(km) / sum(gap) * 60 AS km_per_hour
    FROM trips GROUP BY ALL"""

CREDIT_VISITS_TO_REPS = f"""
    WITH owned AS (
        SELECT sheet, v.customer_id || '_' || v.store_id AS customer_key, minutes,
               check_in::DATE AS route_date, nullif(p.rep_id, '') AS owner
        FROM ({VALID_VISITS}) v LEFT JOIN ({OWNERSHIP_PERIODS}) p
          ON v.customer_id = p.customer_id AND v.store_id = p.store_id
         AND check_in::DATE BETWEEN valid_from AND valid_to
        WHERE check_in::DATE <= {TODAY}),
    winners AS (
        SELECT sheet, owner AS winner FROM owned WHERE owner IS NOT NULL GROUP BY sheet, owner
        QUALIFY row_number() OVER (PARTITION BY sheet ORDER BY count(*) DESC, owner) = 1),
    credited AS (
        SELECT *, coalesce(winner, '') AS rep_id FROM owned LEFT JOIN winners USING (sheet)),
    events AS (
        SELECT rep_id, route_date, owner = rep_id AS own, minutes, NULL AS kept FROM credited
        UNION ALL
        SELECT rep_id, route_date, NULL, NULL, EXISTS (
            FROM credited c WHERE c.rep_id = s.rep_id AND c.route_date = s.route_date
                              AND c.customer_key = s.customer_key)
        FROM route_stops s WHERE route_date <= {TODAY})
    SELECT rep_id, strftime(route_date, '%Y-%m') AS month, count(minutes) AS visit_count,
           count(*) FILTER (own) AS own_visits, coalesce(sum(minutes), 0) AS visit_minutes,
           count(kept) AS planned_stops, count(*) FILTER (kept) AS kept_stops
    FROM events GROUP BY ALL"""
