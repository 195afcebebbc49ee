"""DuckDB SQL equivalents of the queries in `fieldbook.plans.portfolio`."""

from datetime import date

from fieldbook.plans.common_sql import (
    CUSTOMER_KEY,
    TODAY,
    current,
    day,
    to_money,
    number,
    is_valid_position,
    strip_columns,
    tidy,
)
from fieldbook.plans.sales_sql import (
    CUSTOMER_METRICS,
    INVOICED_LINES,
    LATEST_SELLER,
    customer_metrics,
    latest_seller,
)

CURRENT_CUSTOMERS = current(
    "customers",
    ["customer_id", "store_id"],
    *["customer_name", "city", "latitude", "longitude", "sales_class", "customer_type"],
    *["tax_id", "listed_rep_id", "blocked"],
)
CURRENT_REPS = current("reps", ["rep_id"], "rep_name", "sector")

_EXCLUSIONS = f"(SELECT {strip_columns('kind', 'customer_id', 'store_id', 'sector')} FROM exclusions) x"
_BLOCKED = "coalesce(blocked, '1') = '1'"
_NO_COORDINATES = (
    "(coalesce(latitude, '') IN ('', '0') OR coalesce(longitude, '') IN ('', '0'))"
)
_EXCLUDED_CUSTOMER = f"""EXISTS (FROM {_EXCLUSIONS} WHERE kind = 'customer'
                                 AND x.customer_id = c.customer_id AND x.store_id = c.store_id)"""
_EXCLUDED_SECTOR = f"""(r.sector IS NULL OR
                        EXISTS (FROM {_EXCLUSIONS}
                                WHERE kind = 'sector' AND x.sector = r.sector))"""


def portfolio(as_of: str = TODAY) -> str:
    """Return SQL for the customer portfolio as of the given date."""
    return f"""
        SELECT rep_id, rep_name, sector, customer_id, store_id, customer_name, city, latitude,
               longitude, coalesce(sales_class, '') AS sales_class,
               coalesce(customer_type, '') AS customer_type, coalesce(tax_id, '') AS tax_id,
               avg_monthly_revenue, avg_mix, revenue_12m, order_count,
               last_order::VARCHAR AS last_order, '' AS last_visit, 0::BIGINT AS visit_count,
               row_number() OVER (PARTITION BY rep_id
                   ORDER BY revenue_12m DESC, customer_id, store_id)::INT AS rank_in_rep
        FROM ({latest_seller(as_of)})
        JOIN ({customer_metrics(as_of)}) USING (customer_id, store_id)
        JOIN ({CURRENT_CUSTOMERS}) c USING (customer_id, store_id)
        JOIN ({CURRENT_REPS}) r USING (rep_id)
        WHERE NOT ({_BLOCKED} OR {_NO_COORDINATES} OR {_EXCLUDED_CUSTOMER} OR {_EXCLUDED_SECTOR})"""


CUSTOMER_PORTFOLIO = portfolio()
KEYED_PORTFOLIO = (
    f"SELECT {CUSTOMER_KEY} AS customer_key, * FROM ({CUSTOMER_PORTFOLIO})"
)

PUBLISH_PORTFOLIO = f"""
    SELECT rep_id, customer_id, store_id,
           replace({tidy("customer_name")}, '"', '''') AS customer_name, {tidy("city")} AS city,
           replace({tidy("latitude")}, ',', '.') AS latitude,
           replace({tidy("longitude")}, ',', '.') AS longitude,
           {tidy("sales_class")} AS sales_class, {tidy("customer_type")} AS customer_type,
           {tidy("tax_id")} AS tax_id, avg_monthly_revenue, avg_mix, revenue_12m, order_count,
           last_order, last_visit, visit_count, '20/07/2026 06:00' AS generated_at
    FROM ({CUSTOMER_PORTFOLIO})"""

STOP_CANDIDATES = f"""
    SELECT {CUSTOMER_KEY} AS customer_key, rep_id, customer_name, city, lat, lon,
           {is_valid_position()} AS in_range, floor((revenue_12m + 6) / 12)::BIGINT AS monthly_revenue,
           sales_class, avg_mix::DOUBLE AS mix
    FROM (SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon
          FROM ({PUBLISH_PORTFOLIO}))
    WHERE lat <> 0 AND lon <> 0"""

PORTFOLIO_DROPOUTS = f"""
    SELECT customer_id, store_id,
           CASE WHEN order_id IS NULL THEN 'inactive'
                WHEN c.rec_no IS NULL THEN 'unknown_customer'
                WHEN r.rec_no IS NULL THEN 'unknown_rep'
                WHEN {_BLOCKED} THEN 'blocked'
                WHEN {_NO_COORDINATES} THEN 'no_coordinates'
                WHEN {_EXCLUDED_CUSTOMER} THEN 'excluded_customer'
                ELSE 'excluded_sector' END AS reason,
           rep_id, revenue_12m, last_order
    FROM ({CUSTOMER_METRICS})
    ANTI JOIN ({CUSTOMER_PORTFOLIO}) USING (customer_id, store_id)
    LEFT JOIN ({LATEST_SELLER}) USING (customer_id, store_id)
    LEFT JOIN ({CURRENT_CUSTOMERS}) c USING (customer_id, store_id)
    LEFT JOIN ({CURRENT_REPS}) r USING (rep_id)"""

PORTFOLIO_HISTORY = " UNION ALL ".join(
    f"""SELECT {as_of} AS as_of, customer_id, store_id, rep_id, avg_monthly_revenue, avg_mix,
               revenue_12m, order_count, last_order::DATE AS last_order
        FROM ({portfolio(as_of)})"""
    for as_of in (f"last_day({day(date(2026, month, 1))})" for month in range(1, 7))
)

MERGE_PORTFOLIO_CHANGES = f"""
    SELECT customer_id, store_id,
           CASE WHEN a.rep_id IS NULL THEN 'entered'
                WHEN b.rep_id IS NULL THEN 'left'
                WHEN a.rep_id <> b.rep_id THEN 'reassigned'
                WHEN a.revenue_12m <> b.revenue_12m OR a.avg_mix <> b.avg_mix
                  OR a.order_count <> b.order_count OR a.last_order <> b.last_order THEN 'updated'
           END AS change,
           a.rep_id AS old_rep_id, b.rep_id AS new_rep_id,
           a.revenue_12m AS old_revenue_12m, b.revenue_12m AS new_revenue_12m
    FROM ({portfolio(day(date(2026, 6, 20)))}) a
    FULL JOIN ({CUSTOMER_PORTFOLIO}) b USING (customer_id, store_id)
    WHERE change IS NOT NULL"""

SPLIT_CHAINS = f"""
    SELECT *, (sum(store_count) OVER chain)::BIGINT AS chain_store_count,
           {to_money("sum(revenue_12m) OVER chain")} AS chain_revenue_12m,
           row_number() OVER (chain ORDER BY revenue_12m DESC, rep_id) = 1 AS is_lead
    FROM (SELECT customer_id, rep_id, count(*) AS store_count,
                 {to_money("sum(revenue_12m)")} AS revenue_12m
          FROM ({CUSTOMER_PORTFOLIO}) GROUP BY ALL)
    WINDOW chain AS (PARTITION BY customer_id)
    QUALIFY count(*) OVER chain > 1"""

OWNER_MISMATCHES = f"""
    SELECT p.customer_id, p.store_id, p.rep_id, coalesce(c.listed_rep_id, '') AS listed_rep_id,
           revenue_12m, max(order_date) AS listed_rep_last_sale,
           {to_money("sum(amount)")} AS listed_rep_revenue
    FROM ({CUSTOMER_PORTFOLIO}) p
    JOIN ({CURRENT_CUSTOMERS}) c USING (customer_id, store_id)
    LEFT JOIN ({INVOICED_LINES}) l ON l.customer_id = p.customer_id AND l.store_id = p.store_id
                                  AND l.rep_id = nullif(c.listed_rep_id, '')
    WHERE coalesce(c.listed_rep_id, '') <> p.rep_id
    GROUP BY ALL"""
