"""DuckDB SQL equivalents of the queries in `fieldbook.plans.territory`."""

from fieldbook.plans.common_sql import (
    WHITESPACE_PATTERN,
    to_money,
    is_valid_position,
    strip,
    tidy,
    divide_by_twelve,
)
from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO

_NORMALIZED_SECTOR = tidy("upper(strip_accents(sector))")
_SECTOR_REPS = "SELECT DISTINCT sector, unnest(rep_ids) AS rep_id FROM sectors"

REP_DIRECTORY = f"""
    SELECT rep_id, rep_name, r.sector, sector_key, sector_slug, region, customer_count
    FROM (SELECT rep_id, {tidy("rep_name")} AS rep_name, {tidy("sector")} AS sector,
                 {_NORMALIZED_SECTOR} AS sector_key,
                 regexp_replace(lower(sector), '{WHITESPACE_PATTERN}', '', 'g') AS sector_slug,
                 count(*) AS customer_count
          FROM ({CUSTOMER_PORTFOLIO}) GROUP BY ALL) r
    LEFT JOIN sectors s ON s.sector = sector_key"""

REP_HOMES = f"""
    SELECT rep_id, r.sector,
           CASE WHEN s.sector IS NULL THEN r.sector
                ELSE coalesce(display_name, '') || ' (' || r.sector || ')' END AS label,
           s.sector IS NOT NULL AS has_home,
           coalesce(s.home_lat, -20.5386) AS home_lat, coalesce(s.home_lon, -47.4005) AS home_lon
    FROM (SELECT rep_id, coalesce(min(sector), rep_id) AS sector
          FROM (SELECT {strip("rep_id")} AS rep_id FROM reps UNION SELECT rep_id FROM route_stops)
          LEFT JOIN ({_SECTOR_REPS}) USING (rep_id)
          WHERE rep_id IS NOT NULL GROUP BY rep_id) r
    LEFT JOIN sectors s ON s.sector = r.sector AND {is_valid_position("s.home_lat", "s.home_lon")}"""

CHECK_LOOKUPS = f"""
    WITH directory AS ({REP_DIRECTORY}), listings AS ({_SECTOR_REPS})
    SELECT rep_id, 'no_region' AS problem, sector FROM directory WHERE region IS NULL
    UNION SELECT rep_id, 'no_digest', sector FROM directory WHERE sector_key NOT IN (
        SELECT sector FROM sectors WHERE digest IS NOT NULL OR list_count(alias_digests) > 0)
    UNION SELECT rep_id, 'not_listed', sector FROM directory ANTI JOIN listings USING (rep_id)
    UNION SELECT rep_id, 'listed_twice', d.sector FROM directory d JOIN listings USING (rep_id)
          GROUP BY ALL HAVING count(*) > 1
    UNION SELECT rep_id, 'other_sector', d.sector FROM directory d JOIN listings l USING (rep_id)
          WHERE l.sector <> sector_key
    UNION SELECT rep_id, 'no_home', d.sector FROM directory d JOIN ({REP_HOMES}) USING (rep_id)
          WHERE NOT has_home"""

REVENUE_ROLLUP = f"""
    WITH owned AS (
        SELECT coalesce(region, '') AS region, sector_key, rep_id, sales_class, revenue_12m AS total
        FROM ({CUSTOMER_PORTFOLIO}) JOIN ({REP_DIRECTORY}) USING (rep_id))
    SELECT level, region, sector_key, rep_id, count(*) AS customer_count,
           count(*) FILTER (sales_class = 'A') AS class_a,
           count(*) FILTER (sales_class = 'B') AS class_b,
           count(*) FILTER (sales_class = 'C') AS class_c,
           count(*) FILTER (sales_class NOT IN ('A', 'B', 'C')) AS class_other,
           {to_money("sum(total)")} AS revenue_12m, {divide_by_twelve("sum(total)")} AS avg_monthly_revenue
    FROM (SELECT 'rep' AS level, * FROM owned
          UNION ALL SELECT 'sector', region, sector_key, '', sales_class, total FROM owned
          UNION ALL SELECT 'region', region, '', '', sales_class, total FROM owned
          UNION ALL SELECT 'total', '', '', '', sales_class, total FROM owned)
    GROUP BY ALL"""

SECTOR_OVERVIEW = f"""
    SELECT viewer_id, d.rep_id, rep_name, sector, d.region, customer_count
    FROM viewers v JOIN ({REP_DIRECTORY}) d
      ON role = 'management' OR (role = 'regional' AND v.region = d.region)
      OR (role = 'rep' AND v.rep_id = d.rep_id)"""

VIEWER_CUSTOMERS = f"""
    SELECT viewer_id, customer_id, store_id, rep_id, sales_class, avg_monthly_revenue
    FROM ({SECTOR_OVERVIEW}) JOIN ({CUSTOMER_PORTFOLIO}) USING (rep_id)"""

ACCESS_DECISIONS = f"""
    SELECT request_id, kind, rep_id, outcome,
           CASE WHEN outcome IN ('management', 'regional') THEN holder END AS viewer_id
    FROM (SELECT request_id, kind, q.rep_id, v.viewer_id AS holder, CASE
              WHEN coalesce(access_code, '') = '' THEN 'empty'
              WHEN kind = 'manager_login' AND role IN ('management', 'regional') THEN role
              WHEN kind = 'manager_login' THEN 'denied'
              WHEN d.rep_id IS NULL THEN 'unknown_rep'
              WHEN s.digest = typed OR list_contains(s.alias_digests, typed) THEN 'rep'
              WHEN role = 'management' OR (role = 'regional' AND v.region = d.region) THEN role
              ELSE 'denied' END AS outcome
          FROM (SELECT DISTINCT *, sha256(lower({tidy("access_code")})) AS typed
                FROM access_requests WHERE kind IN ('sector_login', 'manager_login')) q
          LEFT JOIN (FROM viewers QUALIFY viewer_id = min(viewer_id) OVER (PARTITION BY digest)) v
              ON v.digest = typed
          LEFT JOIN ({REP_DIRECTORY}) d ON d.rep_id = q.rep_id
          LEFT JOIN sectors s ON s.sector = d.sector_key)"""

RESOLVE_REP_LINKS = f"""
    SELECT request_id, min(h.rep_id) AS resolved_rep_id,
           arg_min(h.sector, h.rep_id) AS resolved_sector
    FROM access_requests q
    LEFT JOIN (FROM ({REP_HOMES}) SEMI JOIN ({CUSTOMER_PORTFOLIO}) USING (rep_id)) h
        ON h.rep_id = nullif(q.rep_id, '') OR upper(h.sector) = upper(nullif(q.sector, ''))
    WHERE kind = 'link' GROUP BY ALL"""
