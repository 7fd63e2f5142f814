"""DuckDB reference queries that fully recompute the expected contents of the incrementally maintained tables."""

from salescast.plans.inputs_sql import WITH_MASTER, master_sql, series_sql, with_series

CURRENT_ORDER_VERSIONS = """
SELECT * EXCLUDE (update_id), update_id, count(DISTINCT update_id) OVER (PARTITION BY order_id) AS versions
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1"""

MERGED_ORDERS = f"""
WITH winners AS (SELECT * EXCLUDE (update_id, versions) FROM ({CURRENT_ORDER_VERSIONS}))
SELECT o.*, 'kept' AS outcome
FROM shop_orders o ANTI JOIN winners w ON w.order_id = o.order_id AND w.exported_at > o.exported_at
UNION ALL
SELECT w.*, 'updated' FROM shop_orders o JOIN winners w ON w.order_id = o.order_id AND w.exported_at > o.exported_at
UNION ALL
SELECT w.*, 'inserted' FROM winners w ANTI JOIN shop_orders USING (order_id)"""

RESTATED_DAILY_SERIES = f"""{with_series()},
merged AS ({MERGED_ORDERS}),
merged_master AS ({master_sql("merged")})
SELECT date, series.revenue::DOUBLE AS revenue_before, restated.revenue::DOUBLE AS revenue_after,
       (coalesce(restated.revenue, 0) - coalesce(series.revenue, 0))::DOUBLE AS revenue_change
FROM series FULL JOIN ({series_sql(master="merged_master")}) restated USING (date)"""

REFRESHED_CATEGORY_FEATURES = f"""{with_series("category_en")},
first_load AS (FROM master WHERE exported_at < '2018-10-01'),
outcomes AS (
    SELECT category_en, date,
           CASE WHEN was.revenue IS NULL THEN 'inserted'
                WHEN bool_or(was.revenue IS DISTINCT FROM series.revenue)
                    OVER (PARTITION BY category_en ORDER BY date ROWS 30 PRECEDING) THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM series LEFT JOIN ({series_sql("category_en", master="first_load")}) was USING (category_en, date))
SELECT * FROM history JOIN outcomes USING (category_en, date)"""

MASTER_MONTH_TOTALS = f"""{WITH_MASTER}
SELECT coalesce(strftime(date, '%Y-%m'), 'undated') AS month_label, count(*) AS item_rows,
       count(DISTINCT order_id) AS order_count, sum(paid)::DOUBLE AS revenue
FROM master GROUP BY 1"""
