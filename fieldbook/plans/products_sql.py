"""DuckDB SQL equivalents of the queries in `fieldbook.plans.products`."""

from fieldbook.plans.common_sql import (
    CUSTOMER_KEY,
    current,
    to_money,
    tidy,
    divide_by_twelve,
)
from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO
from fieldbook.plans.sales_sql import INVOICED_LINES, LATEST_SELLER

CATALOGUE = current("products", ["product_id"], "description")
PRODUCT_LINES = f"FROM ({INVOICED_LINES}) WHERE product_id <> ''"

CUSTOMER_PRODUCTS = f"""
    SELECT customer_id, store_id, product_id, coalesce(description, '') AS description,
           {divide_by_twelve("amount")} AS avg_monthly_value, {divide_by_twelve("quantity")} AS avg_monthly_quantity,
           order_count,
           row_number() OVER (PARTITION BY customer_id, store_id
                              ORDER BY amount DESC, product_id)::INT AS product_rank
    FROM (SELECT customer_id, store_id, coalesce(product_id, '') AS product_id,
                 sum(amount) AS amount, sum(quantity) AS quantity,
                 count(DISTINCT order_id) AS order_count
          FROM ({INVOICED_LINES}) GROUP BY 1, 2, 3)
    SEMI JOIN ({LATEST_SELLER}) USING (customer_id, store_id)
    LEFT JOIN ({CATALOGUE}) USING (product_id)"""

PUBLISH_PRODUCT_PROFILES = f"""
    SELECT {CUSTOMER_KEY} AS customer_key, product_rank AS position, product_id AS p,
           replace({tidy("description")}, '"', '''') AS d, avg_monthly_value AS v,
           avg_monthly_quantity AS q
    FROM ({CUSTOMER_PRODUCTS}) SEMI JOIN ({CUSTOMER_PORTFOLIO}) USING (customer_id, store_id)"""

TOP_PRODUCTS_PER_REP = f"""
    SELECT rep_id,
           row_number() OVER (PARTITION BY rep_id
                              ORDER BY amount_12m DESC, product_id)::INT AS product_rank,
           product_id, coalesce(description, '') AS description, amount_12m, buyer_count
    FROM (SELECT p.rep_id, product_id, {to_money("sum(amount)")} AS amount_12m,
                 count(DISTINCT (customer_id, store_id)) AS buyer_count
          FROM ({PRODUCT_LINES}) JOIN ({CUSTOMER_PORTFOLIO}) p USING (customer_id, store_id)
          GROUP BY ALL)
    LEFT JOIN ({CATALOGUE}) USING (product_id)
    QUALIFY product_rank <= 10"""

PRODUCT_GAPS = f"""
    SELECT customer_id, store_id, product_id, rep_id, product_rank,
           buyer_count / owned AS buyer_share
    FROM (SELECT *, count(*) OVER (PARTITION BY rep_id) AS owned FROM ({CUSTOMER_PORTFOLIO}))
    JOIN ({TOP_PRODUCTS_PER_REP}) USING (rep_id)
    ANTI JOIN ({INVOICED_LINES}) USING (customer_id, store_id, product_id)"""

PRODUCT_PAIRS = f"""
    WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({PRODUCT_LINES})),
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5"""

EXACT_SIMILAR_CUSTOMERS = f"""
    WITH ranges AS (
        SELECT *, count(*) OVER (PARTITION BY customer) AS size
        FROM (SELECT DISTINCT {CUSTOMER_KEY} AS customer, product_id FROM ({PRODUCT_LINES}))
        QUALIFY size >= 10)
    SELECT a.customer AS key_a, b.customer AS key_b, count(*) AS shared_products,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM ranges a JOIN ranges b ON a.product_id = b.product_id AND a.customer < b.customer
    GROUP BY a.customer, b.customer, a.size, b.size HAVING similarity >= 0.5"""

EXACT_PRODUCT_REACH = f"""
    SELECT product_id, period, count(*) AS line_count,
           count(DISTINCT (customer_id, store_id)) AS customer_count
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM ({PRODUCT_LINES}))
    GROUP BY ALL"""
