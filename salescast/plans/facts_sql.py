"""DuckDB queries for the fact table, the daily series and their audits."""

from salescast.plans.inputs_sql import PURCHASE_TIMES, WITH_MASTER, with_series

MASTER_TABLE = f"{WITH_MASTER} SELECT * EXCLUDE (paid) FROM master"

MASTER_OVERVIEW = f"""{WITH_MASTER}
SELECT count(*) AS row_count, 23 AS column_count, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT category_en) AS category_count
FROM master"""

MISSING_VALUES = f"""{WITH_MASTER},
counts AS (SELECT count(*) AS n, count(*) - count(COLUMNS(* EXCLUDE (paid))) FROM master),
shares AS (
    SELECT column_name, null_count, n, 10000 * null_count // nullif(n, 0) AS hundredths,
           2 * (10000 * null_count % nullif(n, 0)) AS twice_rest
    FROM counts UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (n)))))
SELECT column_name, null_count,
       (hundredths + (twice_rest > n OR (twice_rest = n AND hundredths % 2 = 1))::INT) / 100 AS missing_pct,
       null_count > 0 AS has_missing
FROM shares"""

DELIVERED_ORDERS = (
    f"SELECT *, {PURCHASE_TIMES} FROM shop_orders WHERE order_status = 'delivered'"
)

PRODUCT_CATALOG = """
SELECT product_id, product_category_name, coalesce(product_category_name_english, product_category_name) AS category_en
FROM products LEFT JOIN category_translation USING (product_category_name)"""

PAYMENT_TOTALS = """
SELECT order_id, count(*) AS payment_rows, coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM order_payments GROUP BY order_id"""

DAILY_SERIES = f"{with_series()} SELECT date, revenue::DOUBLE AS revenue FROM series"

DAILY_SUMMARY = f"""{with_series()}
SELECT count(*) AS day_count, avg(revenue) AS mean_revenue, max(revenue)::DOUBLE AS max_revenue,
       count(*) FILTER (revenue = 0) AS zero_days
FROM series"""

PRODUCT_DAILY_SERIES = f"""{with_series("product_id")}
SELECT product_id, date, revenue::DOUBLE AS revenue, item_rows FROM series"""

DROPPED_ORDERS_AUDIT = """
SELECT * FROM (
    SELECT order_id, customer_id, order_status,
           CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN NOT EXISTS (FROM order_items i WHERE i.order_id = o.order_id) THEN 'no_items'
                WHEN NOT EXISTS (FROM order_items i JOIN products USING (product_id) WHERE i.order_id = o.order_id)
                    THEN 'unknown_product'
                WHEN NOT EXISTS (FROM order_payments p WHERE p.order_id = o.order_id) THEN 'no_payment'
                WHEN NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
           END AS reason
    FROM shop_orders o)
WHERE reason IS NOT NULL"""

JOIN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{join_name}' AS link,
           (SELECT count(*) FROM {left}) AS left_rows,
           (SELECT count(*) FROM {right}) AS right_rows,
           (SELECT count(*) FROM {left} ANTI JOIN {right} USING ({key})) AS left_unmatched,
           (SELECT count(*) FROM {right} ANTI JOIN {left} USING ({key})) AS right_unmatched,
           (SELECT count(*) FROM (SELECT 1 FROM {left} GROUP BY {key} HAVING count({key}) > 1)) AS left_repeated_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {right} GROUP BY {key} HAVING count({key}) > 1)) AS right_repeated_keys,
           (SELECT count(*) FROM {left} JOIN {right} USING ({key})) AS matched_pairs"""
    for join_name, left, right, key in (
        ("orders_items", "shop_orders", "order_items", "order_id"),
        ("orders_payments", "shop_orders", "order_payments", "order_id"),
        ("orders_customers", "shop_orders", "shop_customers", "customer_id"),
        ("items_products", "order_items", "products", "product_id"),
        (
            "products_translation",
            "products",
            "category_translation",
            "product_category_name",
        ),
    )
)
