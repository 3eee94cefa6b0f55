"""Reference SQL for daily traffic. Counts are exact, as are sketches of few customers."""

from ledgerline.plans.retail_sql import ACCEPTED_CTES

APPROX_DAILY_CUSTOMERS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS approx_customers
FROM orders_acc GROUP BY 1
"""
