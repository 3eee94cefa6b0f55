"""Reference SQL (DuckDB dialect) stating what the online-sales jobs return."""

from __future__ import annotations

DISTINCT_SALES = """
s AS (SELECT DISTINCT transaction_id, date, product_category, product_name, units_sold,
             unit_price, total_revenue, region, payment_method FROM online_sales)
"""
MEASURES = """count(*) AS transactions, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue"""

SALES_BY_REGION_SQL = f"""
WITH {DISTINCT_SALES}, g AS (SELECT region, {MEASURES} FROM s GROUP BY region)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF((SELECT CAST(sum(revenue) AS DOUBLE) FROM g), 0)
  AS revenue_share
FROM g
"""

SALES_TREND_SQL = f"""
WITH {DISTINCT_SALES}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, region, {MEASURES}
FROM s GROUP BY 1, 2
"""

SALES_METRICS_SQL = f"""
WITH {DISTINCT_SALES}
SELECT product_category, {MEASURES},
       CAST(sum(total_revenue) AS DOUBLE) / NULLIF(count(total_revenue), 0) AS avg_transaction_value
FROM s GROUP BY 1
"""

SALES_REVENUE_MISMATCHES_SQL = f"""
WITH {DISTINCT_SALES}
SELECT transaction_id, units_sold, unit_price, total_revenue,
       CAST(units_sold * unit_price AS DECIMAL(22,2)) AS expected_revenue
FROM s
WHERE total_revenue IS NULL
   OR (units_sold IS NOT NULL AND unit_price IS NOT NULL AND total_revenue <> units_sold * unit_price)
"""
