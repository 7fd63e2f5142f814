"""Common table expressions shared by the jobs' DuckDB reference queries.

The SQL favours direct definitions over scalability, so it validates the jobs independently instead of
duplicating their implementation.
"""

PURCHASE_TIMES = """
    order_purchase_timestamp::DATE AS date,
    year(order_purchase_timestamp)::INT AS year,
    month(order_purchase_timestamp)::INT AS month,
    quarter(order_purchase_timestamp)::INT AS quarter,
    hour(order_purchase_timestamp)::INT AS hour,
    (isodow(order_purchase_timestamp) - 1)::INT AS dayofweek,
    floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400)::INT AS delivery_days"""


def master_sql(orders_table: str = "shop_orders") -> str:
    """Build the item-level fact query for ``orders_table``, with the exact payment total as ``paid``."""
    return f"""
    SELECT o.*, i.product_id, i.price, i.freight_value, p.product_category_name,
           coalesce(t.product_category_name_english, p.product_category_name) AS category_en,
           pay.paid::DOUBLE AS payment_value, c.customer_state, c.customer_city,
           {PURCHASE_TIMES}, pay.paid
    FROM {orders_table} o
    JOIN order_items i ON i.order_id = o.order_id
    JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM order_payments GROUP BY 1) pay
        ON pay.order_id = o.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'"""


def series_sql(*keys: str, master: str = "master") -> str:
    """Build a query for daily ``revenue`` and ``item_rows`` per ``keys``, with missing days filled in."""
    key_prefix = "".join(f"{key}, " for key in keys)
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in (*keys, "date"))
    return f"""
    SELECT {key_prefix} date, coalesce(sum(paid), 0) AS revenue, count(paid) AS item_rows
    FROM (SELECT {key_prefix} unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
          FROM (SELECT {key_prefix} min(date) AS first_day, max(date) AS last_day
                FROM {master} WHERE {not_null_filter} GROUP BY ALL))
    LEFT JOIN {master} USING ({key_prefix} date)
    GROUP BY {key_prefix} date"""


def lag_rolling_sql(*keys: str) -> str:
    """Build a query that adds lag and rolling features to the ``series`` relation."""
    key_prefix = "".join(f"{key}, " for key in keys)
    window_spec = f"PARTITION BY {key_prefix} 1 ORDER BY date"
    lag_columns = ", ".join(
        f"(lag(revenue, {k}) OVER ({window_spec}))::DOUBLE AS lag_{k}"
        for k in (7, 14, 30)
    )
    rolling_columns = ", ".join(
        f"""CASE WHEN row_number() OVER ({window_spec}) > {k} THEN list_{function}(
                list(revenue::DOUBLE) OVER ({window_spec} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)
            ) END AS rolling_{name}_{k}"""
        for k in (7, 14, 30)
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    )
    return f"SELECT {key_prefix} date, revenue::DOUBLE AS revenue, {lag_columns}, {rolling_columns} FROM series"


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation expression that returns null where the correlation is undefined."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def error_metrics_sql(actual: str, prediction: str) -> str:
    """Build the aggregate expressions for MAE, RMSE and MAPE."""
    error = f"({actual} - {prediction})"
    return f"""avg(abs({error})) AS mae, sqrt(avg({error} * {error})) AS rmse,
               100 * avg(abs({error} / ({actual} + 1e-8))) AS mape"""


# Eight fixed-date holidays plus Black Friday for each year from 2016 to 2018.
HOLIDAYS = """
    SELECT (year || '-' || day)::DATE AS holiday_date, 'fixed' AS kind
    FROM (SELECT unnest(['2016', '2017', '2018']) AS year),
         (SELECT unnest(['01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25']) AS day)
    UNION ALL
    SELECT unnest(['2016-11-25', '2017-11-24', '2018-11-23'])::DATE, 'black_friday'"""

DATE_FEATURES = """
    month(date)::INT AS month, quarter(date)::INT AS quarter, (isodow(date) - 1)::INT AS dayofweek,
    day(date)::INT AS day, (isodow(date) > 5)::INT AS is_weekend,
    (last_day(date) - date)::INT AS days_to_month_end, week(date)::INT AS week_of_year,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_cos,
    (date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
    (date + 1 IN (SELECT holiday_date FROM holidays))::INT AS is_pre_holiday,
    (date - 1 IN (SELECT holiday_date FROM holidays))::INT AS is_post_holiday"""

WITH_MASTER = f"WITH master AS ({master_sql()})"


def with_series(*keys: str) -> str:
    """Build a ``WITH`` clause that defines ``master``, ``holidays``, ``series``, ``history`` and ``matrix``."""
    return f"""{WITH_MASTER},
    holidays AS ({HOLIDAYS}),
    series AS ({series_sql(*keys)}),
    history AS ({lag_rolling_sql(*keys)}),
    matrix AS (SELECT *, {DATE_FEATURES} FROM history WHERE lag_30 IS NOT NULL)"""
