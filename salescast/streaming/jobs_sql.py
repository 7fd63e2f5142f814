"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from salescast.plans.inputs_sql import WITH_MASTER

DAILY_REVENUE = f"""{WITH_MASTER}
SELECT date, count(*) AS item_rows, sum(paid)::DOUBLE AS revenue FROM master WHERE date IS NOT NULL GROUP BY date"""

ROLLING_CATEGORY_REVENUE = f"""{WITH_MASTER}
SELECT category_en, master.date + later AS date, count(*) AS item_rows, sum(paid)::DOUBLE AS revenue_7,
       sum(paid) / 7 AS rolling_mean_7
FROM master, (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS later)
WHERE master.date IS NOT NULL AND category_en IS NOT NULL GROUP BY 1, 2"""

ORDER_PAYMENT_MATCH = """
SELECT order_id, coalesce(o.n, 0) AS order_rows, coalesce(p.n, 0) AS payment_rows, paid::DOUBLE AS payment_value,
       CASE WHEN p.n IS NULL THEN 'unpaid' WHEN o.n IS NULL THEN 'no_order' ELSE 'matched' END AS match_state
FROM (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY 1) o
FULL JOIN (SELECT order_id, count(*) AS n, coalesce(sum(payment_value), 0) AS paid FROM order_payments GROUP BY 1) p
    USING (order_id)"""
