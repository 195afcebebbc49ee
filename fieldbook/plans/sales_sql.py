"""DuckDB SQL equivalents of the queries in `fieldbook.plans.sales`."""

from datetime import date

from fieldbook.plans.common_sql import (
    TODAY,
    day,
    to_money,
    strip,
    strip_columns,
    divide_by_twelve,
)
from fieldbook.plans.defaults import LAST_QUARTER, PRIOR_YEAR_QUARTER

ORDER_DATE = f"""CASE WHEN regexp_full_match({strip("order_date")}, '[0-9]{{8}}')
                 THEN try_strptime({strip("order_date")}, '%Y%m%d')::DATE END"""


def order_lines(as_of: str = TODAY, months: int | None = 12) -> str:
    """Return SQL for non-deleted order lines, invoiced or not, in the `months` up to `as_of`."""
    start_date_filter = (
        f"AND order_date >= {as_of} - INTERVAL {months} MONTH" if months else ""
    )
    row_filter = f"WHERE {strip('deleted')} = '' AND {strip('branch')} = '01'"
    return f"""
        SELECT i.rec_no AS item_rec_no, h.rec_no AS header_rec_no, order_id, customer_id, store_id,
               rep_id, order_date, product_id, {to_money("amount")} AS amount,
               {to_money("quantity")} AS quantity, coalesce(invoice_no, '') <> '' AS invoiced
        FROM (SELECT rec_no, {strip_columns("order_id", "customer_id", "store_id", "rep_id")},
                     {ORDER_DATE} AS order_date FROM order_headers {row_filter}) h
        JOIN (SELECT rec_no, {strip_columns("order_id", "product_id", "invoice_no")}, amount, quantity
              FROM order_items {row_filter}) i USING (order_id)
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date <= {as_of} {start_date_filter}"""


def invoiced_lines(as_of: str = TODAY, months: int | None = 12) -> str:
    """Return SQL for invoiced order lines in the `months` up to `as_of`."""
    return f"SELECT * EXCLUDE (invoiced) FROM ({order_lines(as_of, months)}) WHERE invoiced"


def customer_metrics(as_of: str = TODAY) -> str:
    """Return SQL for per-customer sales metrics over the twelve months up to `as_of`."""
    return f"""
        SELECT customer_id, store_id, {divide_by_twelve("sum(amount)")} AS avg_monthly_revenue,
               ((20 * sum(products) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(8,1) AS avg_mix,
               {to_money("sum(amount)")} AS revenue_12m, count(*) AS order_count,
               max(order_date) AS last_order
        FROM (SELECT customer_id, store_id, order_id, rep_id, max(order_date) AS order_date,
                     sum(amount) AS amount, count(DISTINCT product_id) AS products
              FROM ({invoiced_lines(as_of)}) GROUP BY ALL)
        GROUP BY ALL"""


def latest_seller(as_of: str = TODAY) -> str:
    """Return SQL for each customer active on `as_of` and the rep on its latest invoiced sale."""
    return f"""
        SELECT customer_id, store_id, rep_id, order_id, order_date,
               count(DISTINCT rep_id) OVER (PARTITION BY customer_id, store_id) AS seller_count
        FROM ({invoiced_lines(as_of)})
        WHERE order_date >= {as_of} - 120
        QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, store_id
                        ORDER BY order_date DESC, order_id DESC, rep_id DESC NULLS LAST)"""


def _product_totals(start_date: date, end_date: date) -> str:
    """Return SQL for a period's totals per customer and product, in integer hundredths."""
    return f"""
        SELECT customer_id, store_id, coalesce(product_id, '') AS product,
               (sum(amount) * 100)::HUGEINT AS cents, (sum(quantity) * 100)::HUGEINT AS units
        FROM ({invoiced_lines(months=None)})
        WHERE order_date BETWEEN {day(start_date)} AND {day(end_date)} GROUP BY ALL"""


def _count_row_statuses(table: str, branch: str, *key_exprs: str) -> str:
    """Return SQL that counts an ERP table's rows by status. Master tables use a blank branch."""
    partition_keys = ", ".join(key_exprs)
    return f"""
        SELECT '{table}' AS source_table, status, count(*) AS row_count
        FROM (SELECT CASE WHEN tested = 'kept' AND '{branch}' = ''
                           AND rec_no < max(rec_no) OVER (PARTITION BY tested, {partition_keys})
                          THEN 'superseded' ELSE tested END AS status
              FROM (SELECT *, CASE
                        WHEN {strip("deleted")} IS DISTINCT FROM '' THEN 'deleted'
                        WHEN {strip("branch")} IS DISTINCT FROM '{branch}' THEN 'other_branch'
                        WHEN {" OR ".join(f"({expr}) IS NULL" for expr in key_exprs)} THEN 'invalid'
                        ELSE 'kept' END AS tested
                    FROM {table}))
        GROUP BY ALL"""


INVOICED_LINES = invoiced_lines()
CUSTOMER_METRICS = customer_metrics()
LATEST_SELLER = latest_seller()

ORDER_TOTALS = f"""
    SELECT customer_id, store_id, order_id, rep_id, max(order_date) AS order_date,
           {to_money("sum(amount)")} AS amount, count(DISTINCT product_id)::INT AS product_count
    FROM ({INVOICED_LINES}) GROUP BY ALL"""

_ORDER, _CODE, _STORE = map(strip, ["order_id", "customer_id", "store_id"])
EXTRACT_ERP_TABLES = f"""
    {_count_row_statuses("order_headers", "01", _ORDER, _CODE, _STORE, ORDER_DATE)}
    UNION ALL {_count_row_statuses("order_items", "01", _ORDER)}
    UNION ALL {_count_row_statuses("customers", "", _CODE, _STORE)}
    UNION ALL {_count_row_statuses("reps", "", strip("rep_id"))}
    UNION ALL {_count_row_statuses("products", "", strip("product_id"))}"""

SALES_HISTORY = f"""
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, {to_money("sum(amount)")} AS revenue
    FROM ({invoiced_lines(months=None)}) GROUP BY ALL"""

REVENUE_BRIDGE = f"""
    WITH compared AS (
        SELECT customer_id, store_id, o.cents * 0.01 AS earlier, n.cents * 0.01 AS later,
               CASE WHEN o.units > 0 AND n.units > 0 THEN sign(o.cents) * 0.01
                    * ((2 * abs(o.cents) * n.units + o.units) // (2 * o.units)) END AS expected
        FROM ({_product_totals(*PRIOR_YEAR_QUARTER)}) o
        FULL JOIN ({_product_totals(*LAST_QUARTER)}) n USING (customer_id, store_id, product)),
    summed AS (
        SELECT customer_id, store_id, {to_money("sum(earlier)")} AS old_revenue,
               {to_money("sum(later) FILTER (earlier IS NULL)")} AS gained_revenue,
               {to_money("sum(earlier) FILTER (later IS NULL)")} AS lost_revenue,
               {to_money("sum(later - expected)")} AS price_effect, {to_money("sum(later)")} AS later
        FROM compared GROUP BY ALL)
    SELECT * EXCLUDE (later),
           {to_money("later - old_revenue - gained_revenue + lost_revenue - price_effect")}
               AS volume_effect,
           later AS new_revenue
    FROM summed"""

INVOICING_BACKLOG = f"""
    SELECT seller AS rep_id, month, {to_money("sum(billed)")} AS invoiced_amount,
           {to_money("sum(unbilled)")} AS open_amount,
           count(*) FILTER (unbilled IS NULL) AS full_orders,
           count(*) FILTER (billed IS NOT NULL AND unbilled IS NOT NULL) AS partial_orders,
           count(*) FILTER (billed IS NULL) AS open_orders
    FROM (SELECT coalesce(rep_id, '') AS seller, strftime(order_date, '%Y-%m') AS month, order_id,
                 sum(amount) FILTER (invoiced) AS billed,
                 sum(amount) FILTER (NOT invoiced) AS unbilled
          FROM ({order_lines()}) GROUP BY ALL)
    GROUP BY ALL"""

OWNERSHIP_PERIODS = f"""
    WITH sales AS (
        SELECT DISTINCT customer_id, store_id, order_date, order_id, rep_id
        FROM ({invoiced_lines(months=None)})),
    owned_days AS (
        SELECT customer_id, store_id, rep_id, order_date + later::INT AS day
        FROM sales, range(121) AS days(later)
        WHERE day <= {TODAY}
        QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, store_id, day
                        ORDER BY order_date DESC, order_id DESC, rep_id DESC NULLS LAST)),
    runs AS (
        SELECT customer_id, store_id, min(day) AS valid_from, max(day) AS valid_to, rep_id
        FROM (SELECT *, day - row_number() OVER (PARTITION BY customer_id, store_id, rep_id
                                                 ORDER BY day)::INT AS run
              FROM owned_days)
        GROUP BY customer_id, store_id, rep_id, run)
    SELECT *, CASE
        WHEN valid_to = {TODAY} THEN 'current'
        WHEN lead(valid_from) OVER (PARTITION BY customer_id, store_id ORDER BY valid_from)
             = valid_to + 1 THEN 'reassigned'
        ELSE 'lapsed' END AS ended_by
    FROM runs"""

EXACT_ACTIVE_CUSTOMERS = f"""
    SELECT day::DATE AS as_of, count(order_date) AS line_count,
           count(DISTINCT (customer_id, store_id)) FILTER (order_date IS NOT NULL) AS active_count
    FROM generate_series(date_trunc('year', {TODAY}), {TODAY}, INTERVAL 1 DAY) AS days(day)
    LEFT JOIN ({INVOICED_LINES}) ON order_date BETWEEN day::DATE - 120 AND day::DATE
    GROUP BY ALL"""
