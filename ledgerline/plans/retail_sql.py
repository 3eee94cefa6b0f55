"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant is an independent statement of a job's result over the raw tables,
registered as views under their own names. Tests run these in DuckDB and compare with
the Spark jobs. Money is handled in whole cents and rounded half up with integer
division, so both engines produce the same decimals.
"""

from __future__ import annotations

from ledgerline.plans.retail import DEFAULT_AS_OF, DEFAULT_NOW

AS_OF = DEFAULT_AS_OF.isoformat()

_TRIM_WS = r"regexp_replace({c}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"
_STATUS = "lower(" + _TRIM_WS.format(c="{c}") + ")"

PRODUCTS_ACCEPTED = r"""
SELECT d.* FROM (SELECT DISTINCT product_id, product_name, category, price, cost,
                 current_inventory, supplier_id, created_at, updated_at FROM products) d
JOIN (SELECT product_id, count(*) AS n
      FROM (SELECT DISTINCT product_id, product_name, category, price, cost,
            current_inventory, supplier_id, created_at, updated_at FROM products)
      GROUP BY product_id) v USING (product_id)
WHERE v.n = 1 AND d.product_name IS NOT NULL AND d.category IS NOT NULL
  AND d.price IS NOT NULL AND d.price > 0
  AND length(d.product_name) <= 255 AND length(d.category) <= 100
"""

ORDERS_ACCEPTED = f"""
SELECT d.order_id, d.customer_id, d.order_date, {_STATUS.format(c='d.status')} AS status,
       d.shipping_cost, d.payment_method, d.ingested_at
FROM (SELECT DISTINCT order_id, customer_id, order_date, status, shipping_cost,
      payment_method, ingested_at FROM shop_orders) d
JOIN (SELECT order_id, count(*) AS n
      FROM (SELECT DISTINCT order_id, customer_id, order_date, status, shipping_cost,
            payment_method, ingested_at FROM shop_orders)
      GROUP BY order_id) v USING (order_id)
WHERE v.n = 1 AND d.customer_id IS NOT NULL AND d.order_date IS NOT NULL
  AND d.status IS NOT NULL
  AND {_STATUS.format(c='d.status')} IN ('completed', 'returned', 'canceled', 'shipped')
  AND (d.payment_method IS NULL OR length(d.payment_method) <= 50)
"""

ITEMS_ACCEPTED = r"""
SELECT d.* FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price,
                 returned, return_reason FROM order_items) d
JOIN (SELECT order_item_id, count(*) AS n
      FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price,
            returned, return_reason FROM order_items)
      GROUP BY order_item_id) v USING (order_item_id)
WHERE v.n = 1 AND d.order_id IS NOT NULL AND d.product_id IS NOT NULL
  AND d.quantity IS NOT NULL AND d.price IS NOT NULL
  AND d.quantity > 0 AND d.price >= 0
  AND (d.return_reason IS NULL OR length(d.return_reason) <= 100)
  AND d.order_id IN (SELECT order_id FROM orders_acc)
  AND d.product_id IN (SELECT product_id FROM products_acc)
"""

ACCEPTED_CTES = f"""
products_acc AS ({PRODUCTS_ACCEPTED}),
orders_acc AS ({ORDERS_ACCEPTED}),
items_acc AS ({ITEMS_ACCEPTED})
"""

LOAD_PRODUCTS_SQL = f"WITH {ACCEPTED_CTES} SELECT * FROM products_acc"
LOAD_SHOP_ORDERS_SQL = f"WITH {ACCEPTED_CTES} SELECT * FROM orders_acc"
LOAD_ORDER_ITEMS_SQL = f"WITH {ACCEPTED_CTES} SELECT * FROM items_acc"

RETAIL_NOT_NULL_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, c AS column_name
  FROM products, (VALUES ('product_id'), ('product_name'), ('category'), ('price')) t(c)
  WHERE (c = 'product_id' AND product_id IS NULL) OR (c = 'product_name' AND product_name IS NULL)
     OR (c = 'category' AND category IS NULL) OR (c = 'price' AND price IS NULL)
  UNION ALL
  SELECT 'shop_orders', CAST(order_id AS BIGINT), c
  FROM shop_orders, (VALUES ('order_id'), ('customer_id'), ('order_date'), ('status')) t(c)
  WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
     OR (c = 'order_date' AND order_date IS NULL) OR (c = 'status' AND status IS NULL)
  UNION ALL
  SELECT 'order_items', CAST(order_item_id AS BIGINT), c
  FROM order_items, (VALUES ('order_item_id'), ('order_id'), ('product_id'), ('quantity'),
                            ('price')) t(c)
  WHERE (c = 'order_item_id' AND order_item_id IS NULL) OR (c = 'order_id' AND order_id IS NULL)
     OR (c = 'product_id' AND product_id IS NULL) OR (c = 'quantity' AND quantity IS NULL)
     OR (c = 'price' AND price IS NULL)
)
"""

RETAIL_CHECK_VIOLATIONS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'status_allowed' AS rule
  FROM shop_orders
  WHERE {_STATUS.format(c='status')} NOT IN ('completed', 'returned', 'canceled', 'shipped')
  UNION ALL
  SELECT 'order_items', order_item_id, 'quantity_positive' FROM order_items WHERE quantity <= 0
  UNION ALL
  SELECT 'order_items', order_item_id, 'line_price_nonnegative' FROM order_items WHERE price < 0
  UNION ALL
  SELECT 'products', product_id, 'product_price_positive' FROM products WHERE price <= 0
)
"""

ORDER_ITEM_KEY_VIOLATIONS_SQL = """
WITH counts AS (SELECT order_item_id, count(*) AS row_count FROM order_items GROUP BY 1),
versions AS (
  SELECT order_item_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price, returned,
        return_reason FROM order_items)
  GROUP BY 1)
SELECT c.order_item_id, c.row_count, v.distinct_rows
FROM counts c JOIN versions v ON c.order_item_id IS NOT DISTINCT FROM v.order_item_id
WHERE c.row_count > 1 OR c.order_item_id IS NULL
"""

ORDER_ITEM_ORPHANS_SQL = """
WITH lines AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price, returned,
               return_reason FROM order_items)
SELECT order_item_id, order_id, product_id, 'order' AS missing FROM lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders
                                                WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_item_id, order_id, product_id, 'product' FROM lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                    WHERE product_id IS NOT NULL)
"""

RECENT_COMPLETED_ORDERS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM orders_acc
WHERE status = 'completed' AND order_date >= TIMESTAMP '{AS_OF}' - INTERVAL 8 DAY
"""

COMPLETED_LINES = """
completed_lines AS (
  SELECT i.product_id, o.order_date, CAST(o.order_date AS DATE) AS metric_date, o.order_id,
         o.ingested_at, i.quantity, i.price, i.returned
  FROM orders_acc o JOIN items_acc i USING (order_id)
  WHERE o.status = 'completed')
"""

DAILY_PRODUCT_SALES_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES}
SELECT product_id, metric_date, CAST(sum(quantity * price) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(CASE WHEN returned THEN quantity ELSE 0 END) AS BIGINT) AS returned_units
FROM completed_lines GROUP BY product_id, metric_date
"""


def _round_half_up(num: str, den: str, scale: int) -> str:
    """Exact half-up rounding of num/den (whole numbers) to ``scale`` places, as a decimal."""
    q = (
        f"(sign({num}) * sign({den}) * ((2 * abs({num}) * {10 ** scale} + abs({den})) "
        f"// (2 * abs({den}))))"
    )
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({max(scale, 1)},{scale})))"


def _mart_candidates(line_filter: str) -> str:
    """Product-day mart measures over completed lines matching ``line_filter``."""
    return f"""
totals AS (
  SELECT product_id, metric_date,
         CAST(sum(quantity * CAST(price * 100 AS BIGINT)) AS HUGEINT) AS rev_c,
         CAST(sum(quantity) AS HUGEINT) AS units,
         CAST(sum(CASE WHEN returned THEN quantity ELSE 0 END) AS HUGEINT) AS ret
  FROM completed_lines WHERE {line_filter} GROUP BY product_id, metric_date),
win AS (
  SELECT *, sum(rev_c) OVER w AS wsum, CAST(count(*) OVER w AS HUGEINT) AS wn
  FROM totals
  WINDOW w AS (PARTITION BY product_id ORDER BY metric_date
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
cand AS (
  SELECT w.metric_date, w.product_id,
    CAST(w.rev_c AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(2,2)) AS gross_revenue,
    {_round_half_up('w.wsum', 'w.wn', 0)} * CAST(0.01 AS DECIMAL(2,2)) AS avg_7d_revenue,
    {_round_half_up('w.ret', 'w.units', 4)} AS return_rate,
    CASE WHEN w.wsum <> 0 THEN
      {_round_half_up('(CAST(p.current_inventory AS HUGEINT) * CAST(p.price * 100 AS HUGEINT) * w.wn)', 'w.wsum', 1)}
    END AS inventory_days,
    CAST(w.rev_c AS DOUBLE) / 100 AS gross_revenue_exact,
    CAST(w.wsum AS DOUBLE) / CAST(w.wn AS DOUBLE) / 100 AS avg_7d_revenue_exact,
    CAST(w.ret AS DOUBLE) / CAST(w.units AS DOUBLE) AS return_rate_exact,
    CASE WHEN w.wsum <> 0 THEN
      CAST(CAST(p.current_inventory AS HUGEINT) * CAST(p.price * 100 AS HUGEINT) * w.wn AS DOUBLE)
      / CAST(w.wsum AS DOUBLE) END AS inventory_days_exact
  FROM win w JOIN products_acc p USING (product_id)),
mart AS (
  SELECT metric_date, CAST(product_id AS BIGINT) AS product_id,
         CAST(gross_revenue AS DECIMAL(12,2)) AS gross_revenue,
         CAST(avg_7d_revenue AS DECIMAL(12,2)) AS avg_7d_revenue,
         CAST(return_rate AS DECIMAL(5,4)) AS return_rate,
         CAST(inventory_days AS DECIMAL(5,1)) AS inventory_days
  FROM cand WHERE inventory_days IS NULL OR inventory_days <= 9999.9)
"""


_WEEK_FILTER = f"order_date >= TIMESTAMP '{AS_OF}' - INTERVAL 8 DAY"

REFRESH_MART_WEEK_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES}, {_mart_candidates(_WEEK_FILTER)}
SELECT * FROM mart WHERE metric_date >= DATE '{AS_OF}' - INTERVAL 7 DAY
"""

REFRESH_MART_DAILY_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES}, {_mart_candidates(_WEEK_FILTER)}
SELECT * FROM mart WHERE metric_date = DATE '{AS_OF}' - INTERVAL 1 DAY
"""

MART_HISTORY_CTES = f"{ACCEPTED_CTES}, {COMPLETED_LINES}, {_mart_candidates('order_date IS NOT NULL')}"

REBUILD_MART_HISTORY_SQL = f"WITH {MART_HISTORY_CTES} SELECT * FROM mart"

MART_TYPE_VIOLATIONS_SQL = f"""
WITH {MART_HISTORY_CTES}
SELECT metric_date, CAST(product_id AS BIGINT) AS product_id, column_name, value FROM (
  SELECT metric_date, product_id, 'gross_revenue' AS column_name, gross_revenue_exact AS value
  FROM cand WHERE gross_revenue > 9999999999.99
  UNION ALL
  SELECT metric_date, product_id, 'avg_7d_revenue', avg_7d_revenue_exact
  FROM cand WHERE avg_7d_revenue > 9999999999.99
  UNION ALL
  SELECT metric_date, product_id, 'return_rate', return_rate_exact FROM cand WHERE return_rate > 9.9999
  UNION ALL
  SELECT metric_date, product_id, 'inventory_days', inventory_days_exact
  FROM cand WHERE inventory_days > 9999.9)
"""

_STATUS_FLAG = """CASE WHEN m.return_rate > 0.1 THEN 'High Returns'
       WHEN m.inventory_days > 60 THEN 'Overstocked'
       WHEN m.inventory_days < 7 THEN 'Low Stock' ELSE 'Normal' END"""

WEEKLY_PRODUCT_ATTENTION_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES}, {_mart_candidates(_WEEK_FILTER)}
SELECT m.product_id, p.product_name, p.category, m.metric_date, m.gross_revenue,
       m.avg_7d_revenue, m.return_rate, m.inventory_days, {_STATUS_FLAG} AS status_flag
FROM mart m JOIN products_acc p USING (product_id)
WHERE m.metric_date >= DATE '{AS_OF}' - INTERVAL 7 DAY
"""


def _growth(offset: int) -> str:
    prev = f"CAST(lag(m.gross_revenue, {offset}) OVER w AS DOUBLE)"
    return f"CAST(m.gross_revenue AS DOUBLE) / NULLIF({prev}, 0) - 1"


DASHBOARD = f"""
dashboard AS (
  SELECT m.product_id, p.product_name, p.category, m.metric_date, m.gross_revenue,
         m.avg_7d_revenue, CAST(m.return_rate * 100 AS DECIMAL(7,2)) AS return_pct,
         m.inventory_days, {_STATUS_FLAG} AS status_flag,
         {_growth(7)} AS wow_growth, {_growth(365)} AS yoy_growth
  FROM mart m JOIN products_acc p USING (product_id)
  WINDOW w AS (PARTITION BY m.product_id ORDER BY m.metric_date))
"""

PRODUCT_DASHBOARD_SQL = f"WITH {MART_HISTORY_CTES}, {DASHBOARD} SELECT * FROM dashboard"

PRODUCT_PERFORMANCE_7D_SQL = f"""
WITH {MART_HISTORY_CTES}, {DASHBOARD}
SELECT product_id, product_name, category, metric_date, gross_revenue, avg_7d_revenue,
       return_pct, inventory_days, yoy_growth
FROM dashboard WHERE metric_date >= DATE '{AS_OF}' - INTERVAL 7 DAY
"""

LATEST_DASHBOARD_ROWS_SQL = f"""
WITH {MART_HISTORY_CTES}, {DASHBOARD}
SELECT * FROM dashboard ORDER BY metric_date DESC, product_id ASC LIMIT 100
"""

EXPORT_METRICS_CSV_SQL = f"""
WITH {MART_HISTORY_CTES}
SELECT m.product_id, p.product_name, p.category, m.metric_date, m.gross_revenue,
       m.avg_7d_revenue, m.return_rate, m.inventory_days
FROM mart m JOIN products_acc p USING (product_id)
"""


def _mart_growth_sql(offset: int, name: str) -> str:
    return f"""
WITH {MART_HISTORY_CTES}
SELECT m.metric_date, m.product_id, m.gross_revenue, {_growth(offset)} AS {name}
FROM mart m WINDOW w AS (PARTITION BY m.product_id ORDER BY m.metric_date)
"""


WOW_GROWTH_SQL = _mart_growth_sql(7, "wow_growth")
YOY_GROWTH_SQL = _mart_growth_sql(365, "yoy_growth")
DOD_GROWTH_SQL = _mart_growth_sql(1, "dod_growth")

INVENTORY_TURNOVER_SQL = f"""
WITH {MART_HISTORY_CTES}
SELECT metric_date, product_id, inventory_days,
       365.0 / NULLIF(CAST(inventory_days AS DOUBLE), 0) AS inventory_turnover
FROM mart
"""

INVENTORY_DAYS_BY_UNITS_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES},
daily AS (SELECT product_id, metric_date, CAST(sum(quantity) AS BIGINT) AS total_units
          FROM completed_lines GROUP BY 1, 2),
avgd AS (
  SELECT d.product_id, d.metric_date, d.total_units, p.current_inventory,
         avg(CAST(d.total_units AS DOUBLE)) OVER (PARTITION BY d.product_id ORDER BY d.metric_date
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d_units
  FROM daily d JOIN products_acc p USING (product_id))
SELECT product_id, metric_date, total_units, avg_7d_units,
       CAST(current_inventory AS DOUBLE) / NULLIF(avg_7d_units, 0) AS inventory_days
FROM avgd
"""

DAILY_ORDER_COUNTS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT i.product_id, CAST(o.order_date AS DATE) AS metric_date,
       count(DISTINCT o.order_id) AS order_count, CAST(sum(i.quantity) AS BIGINT) AS total_units,
       CAST(sum(i.quantity * i.price) AS DECIMAL(22,2)) AS revenue
FROM orders_acc o JOIN items_acc i USING (order_id)
WHERE o.order_date >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY
GROUP BY 1, 2
"""

RETURN_REASONS_SQL = f"""
WITH {ACCEPTED_CTES},
r AS (SELECT p.category, lower({_TRIM_WS.format(c='i.return_reason')}) AS reason, i.quantity, i.price
      FROM items_acc i JOIN products_acc p USING (product_id) WHERE i.returned)
SELECT category, CASE WHEN reason IS NULL OR reason = '' THEN 'unspecified' ELSE reason END AS reason,
       count(*) AS returned_lines, CAST(sum(quantity) AS BIGINT) AS returned_units,
       CAST(sum(quantity * price) AS DECIMAL(22,2)) AS returned_revenue
FROM r GROUP BY 1, 2
"""

CATEGORY_DAILY_REVENUE_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES},
daily AS (SELECT product_id, metric_date, sum(quantity * price) AS gross_revenue,
                 sum(quantity) AS total_units,
                 sum(CASE WHEN returned THEN quantity ELSE 0 END) AS returned_units
          FROM completed_lines GROUP BY 1, 2)
SELECT p.category, d.metric_date, CAST(sum(d.gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(d.total_units) AS BIGINT) AS total_units,
       CAST(sum(d.returned_units) AS BIGINT) AS returned_units,
       count(DISTINCT d.product_id) AS products_sold
FROM daily d JOIN products_acc p USING (product_id)
GROUP BY 1, 2
"""

LATE_ORDER_IMPACT_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES}
SELECT product_id, metric_date, count(DISTINCT order_id) AS late_orders,
       CAST(sum(quantity) AS BIGINT) AS late_units,
       CAST(sum(quantity * price) AS DECIMAL(22,2)) AS late_revenue,
       CAST(max(floor(epoch(ingested_at - CAST(metric_date AS TIMESTAMP)) / 86400)) AS INTEGER)
         AS max_delay_days
FROM completed_lines
WHERE ingested_at >= CAST(metric_date AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY 1, 2
"""

UPSERT_PRODUCT_DIMENSION_SQL = f"""
WITH valid AS (
  SELECT * FROM product_updates
  WHERE product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND price > 0),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC,
           product_name DESC, price DESC, cost DESC NULLS LAST,
           current_inventory DESC NULLS LAST, supplier_id DESC NULLS LAST, category DESC) AS rn
    FROM valid) WHERE rn = 1),
cur AS (SELECT *, TRUE AS present FROM products)
SELECT coalesce(c.product_id, l.product_id) AS product_id,
  CASE WHEN l.product_id IS NOT NULL AND (c.present IS NULL OR
       c.product_name IS DISTINCT FROM l.product_name OR c.category IS DISTINCT FROM l.category OR
       c.price IS DISTINCT FROM l.price OR c.cost IS DISTINCT FROM l.cost OR
       c.current_inventory IS DISTINCT FROM l.current_inventory OR
       c.supplier_id IS DISTINCT FROM l.supplier_id) THEN 1 ELSE 0 END AS take,
  c.present, c.product_name AS c_name, l.product_name AS l_name, c.category AS c_cat,
  l.category AS l_cat, c.price AS c_price, l.price AS l_price, c.cost AS c_cost, l.cost AS l_cost,
  c.current_inventory AS c_inv, l.current_inventory AS l_inv, c.supplier_id AS c_sup,
  l.supplier_id AS l_sup, c.created_at, c.updated_at
FROM cur c FULL OUTER JOIN latest l ON c.product_id = l.product_id
"""

UPSERT_PRODUCT_DIMENSION_SQL = f"""
WITH u AS ({UPSERT_PRODUCT_DIMENSION_SQL})
SELECT product_id,
  CASE WHEN take = 1 THEN l_name ELSE c_name END AS product_name,
  CASE WHEN take = 1 THEN l_cat ELSE c_cat END AS category,
  CASE WHEN take = 1 THEN l_price ELSE c_price END AS price,
  CASE WHEN take = 1 THEN l_cost ELSE c_cost END AS cost,
  CASE WHEN take = 1 THEN l_inv ELSE c_inv END AS current_inventory,
  CASE WHEN take = 1 THEN l_sup ELSE c_sup END AS supplier_id,
  CASE WHEN present IS NULL THEN TIMESTAMP '{DEFAULT_NOW.isoformat(sep=' ')}' ELSE created_at END
    AS created_at,
  CASE WHEN present IS NULL THEN NULL
       WHEN take = 1 THEN TIMESTAMP '{DEFAULT_NOW.isoformat(sep=' ')}' ELSE updated_at END
    AS updated_at
FROM u
"""

PRODUCT_MARGINS_SQL = f"""
WITH {ACCEPTED_CTES}, {COMPLETED_LINES},
m AS (SELECT product_id, CAST(date_trunc('month', metric_date) AS DATE) AS month,
             CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(quantity * price) AS DECIMAL(22,2)) AS revenue
      FROM completed_lines GROUP BY 1, 2)
SELECT product_id, month, product_name, category, units, revenue,
       CAST(units * cost AS DECIMAL(28,2)) AS cost_total,
       CAST(revenue - units * cost AS DECIMAL(29,2)) AS margin,
       CAST(revenue - units * cost AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) AS margin_rate
FROM m JOIN products_acc USING (product_id)
"""

PRODUCT_DIMENSION_HISTORY_SQL = """
WITH versions AS (
  SELECT product_id, product_name, category, price, cost, current_inventory, supplier_id,
         coalesce(updated_at, created_at) AS valid_from, 0 AS changed FROM products
  UNION ALL
  SELECT product_id, product_name, category, price, cost, current_inventory, supplier_id,
         changed_at, 1 FROM product_updates
  WHERE product_name IS NOT NULL AND category IS NOT NULL AND price > 0),
one AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from
    ORDER BY changed DESC, product_name DESC NULLS LAST, price DESC NULLS LAST,
             category DESC NULLS LAST, cost DESC NULLS LAST, current_inventory DESC NULLS LAST,
             supplier_id DESC NULLS LAST) = 1),
steps AS (
  SELECT *, row(product_name, category, price, cost, current_inventory, supplier_id) AS v,
         lag(v) OVER w AS before, row_number() OVER w AS n
  FROM one WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, product_name, category, price, cost, current_inventory, supplier_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM steps WHERE n = 1 OR v IS DISTINCT FROM before
"""
