"""DuckDB queries for the feature tables and their correlations."""

from salescast.operators.features import MODEL_FEATURES
from salescast.plans.inputs_sql import (
    DATE_FEATURES,
    HOLIDAYS,
    master_sql,
    pearson_sql,
    series_sql,
    with_series,
)
from salescast.plans.maintenance_sql import MERGED_ORDERS

_VARIABLES = (*MODEL_FEATURES, "revenue")

FEATURE_MATRIX = f"{with_series()} SELECT * FROM matrix"

FEATURE_MATRIX_SUMMARY = f"""
WITH described AS (SELECT list(column_name) AS names FROM (DESCRIBE {FEATURE_MATRIX}))
SELECT count(*) AS row_count, (SELECT len(names)::INT FROM described) AS column_count,
       min(date) AS first_date, max(date) AS last_date,
       (SELECT array_to_string(names[3:], ', ') FROM described) AS feature_names
FROM ({FEATURE_MATRIX})"""

DAILY_LAG_ROLLING_FEATURES = f"{with_series()} SELECT * FROM history"

MODEL_INPUT = f"""{with_series()}
SELECT date, row_number() OVER (ORDER BY date) - 1 AS row_index,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in _VARIABLES)}
FROM matrix"""

ORDER_CALENDAR_FEATURES = f"""
WITH holidays AS ({HOLIDAYS})
SELECT *, {DATE_FEATURES}
FROM (SELECT order_id, order_purchase_timestamp::DATE AS date, hour(order_purchase_timestamp)::INT AS hour
      FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)"""

PRODUCT_LAG_ROLLING_FEATURES = f"{with_series('product_id')} SELECT * FROM history"

CATEGORY_STATE_FEATURE_MATRIX = (
    f"{with_series('category_en', 'customer_state')} SELECT * FROM matrix"
)

_TARGET_CORRELATION_SELECT = f"""
SELECT unnest({list(MODEL_FEATURES)}) AS feature, count(*) AS row_count,
       unnest([{", ".join(pearson_sql(name, "revenue") for name in MODEL_FEATURES)}]) AS correlation
FROM matrix"""

TARGET_CORRELATIONS = f"""{with_series()}
SELECT feature, correlation,
       (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature))::INT AS correlation_rank
FROM ({_TARGET_CORRELATION_SELECT})"""

POOLED_TARGET_CORRELATIONS = f"{with_series('product_id')} {_TARGET_CORRELATION_SELECT}"

CORRELATION_MATRIX = f"""{with_series()},
cells AS (
    SELECT date, unnest([{", ".join(f"{name}::DOUBLE" for name in _VARIABLES)}]) AS value,
           unnest({list(_VARIABLES)}) AS name
    FROM matrix),
variables AS (SELECT unnest({list(_VARIABLES)}) AS name, unnest(range({len(_VARIABLES)})) AS place)
SELECT r.name AS row_variable, c.name AS column_variable, {pearson_sql("x.value", "y.value")} AS correlation
FROM variables r JOIN variables c ON r.place > c.place
LEFT JOIN cells x ON x.name = r.name
LEFT JOIN cells y ON y.name = c.name AND y.date = x.date
GROUP BY 1, 2"""

_POINT_IN_TIME_FEATURE_EXPRS = [f"revenues[{k}] AS lag_{k}" for k in (7, 14, 30)] + [
    f"list_avg(revenues[:{k}]) AS rolling_mean_{k}, list_stddev_samp(revenues[:{k}]) AS rolling_std_{k}"
    for k in (7, 14, 30)
]

POINT_IN_TIME_FEATURES = f"""
WITH merged AS ({MERGED_ORDERS}),
master AS ({master_sql("merged")}),
mornings AS (SELECT date AS morning, revenue FROM ({series_sql()}) QUALIFY row_number() OVER (ORDER BY date) > 30),
known_rows AS (SELECT morning, o.* FROM mornings JOIN shop_orders o ON exported_at < morning),
known_updates AS (
    SELECT morning, u.* EXCLUDE (update_id) FROM mornings JOIN order_updates u ON exported_at < morning
    QUALIFY row_number() OVER (PARTITION BY morning, order_id ORDER BY exported_at DESC, update_id DESC) = 1),
known_orders AS (
    SELECT o.* FROM known_rows o ANTI JOIN known_updates u
        ON u.morning = o.morning AND u.order_id = o.order_id AND u.exported_at > o.exported_at
    UNION ALL
    SELECT u.* FROM known_rows o JOIN known_updates u
        ON u.morning = o.morning AND u.order_id = o.order_id AND u.exported_at > o.exported_at
    UNION ALL
    SELECT u.* FROM known_updates u ANTI JOIN known_rows USING (morning, order_id)),
known_revenue AS (
    SELECT morning, morning - date AS age, sum(paid) AS known FROM ({master_sql("known_orders")}) GROUP BY ALL)
SELECT morning AS date, revenue::DOUBLE AS revenue, {", ".join(_POINT_IN_TIME_FEATURE_EXPRS)}
FROM (SELECT morning, revenue, list(coalesce(known, 0)::DOUBLE ORDER BY age) AS revenues
      FROM (SELECT *, unnest(range(1, 31)) AS age FROM mornings) LEFT JOIN known_revenue USING (morning, age)
      GROUP BY ALL)"""
