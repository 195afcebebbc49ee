"""DuckDB SQL equivalent of the query in `fieldbook.plans.refresh`."""

from fieldbook.plans.common_sql import TODAY, to_money
from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO
from fieldbook.plans.products_sql import CUSTOMER_PRODUCTS, PUBLISH_PRODUCT_PROFILES

DAILY_REFRESH = f"""
    WITH entries AS ({PUBLISH_PRODUCT_PROFILES})
    SELECT {TODAY} AS as_of, '20/07/2026 06:00' AS generated_at, count(*) AS customer_count,
           count(DISTINCT rep_id) AS rep_count,
           (SELECT count(DISTINCT customer_key) FROM entries) AS profile_count,
           (SELECT count(*) FROM entries) AS product_entries,
           (SELECT count(*) FROM ({CUSTOMER_PRODUCTS})) AS product_rows,
           {to_money("sum(revenue_12m)")} AS revenue_12m
    FROM ({CUSTOMER_PORTFOLIO})"""
