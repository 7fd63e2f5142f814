"""DuckDB reference queries for the revenue reports."""

from salescast.plans.inputs_sql import WITH_MASTER, with_series

PAYMENT_DESCRIBE = f"""{WITH_MASTER}
SELECT count(*) AS row_count, avg(paid) AS mean_value, stddev_samp(payment_value) AS std_value,
       min(payment_value) AS min_value, quantile_cont(payment_value, 0.25) AS q25,
       quantile_cont(payment_value, 0.5) AS q50, quantile_cont(payment_value, 0.75) AS q75,
       max(payment_value) AS max_value
FROM master"""

_HISTOGRAM_SQL = """
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM points HAVING count(*) > 0),
bins AS (SELECT unnest(range(1, 61))::INT AS bin, low, high - low AS width FROM span)
SELECT bin, low + width * (bin - 1) / 60 AS lower_edge, low + width * bin / 60 AS upper_edge, count(x) AS row_count
FROM bins LEFT JOIN points ON 60 * (x - low) >= width * (bin - 1) AND (60 * (x - low) < width * bin OR bin = 60)
GROUP BY ALL"""

PAYMENT_HISTOGRAM = (
    f"{WITH_MASTER}, points AS (SELECT paid AS x FROM master), {_HISTOGRAM_SQL}"
)

PAYMENT_LOG_HISTOGRAM = f"""{WITH_MASTER},
points AS (SELECT ln(1 + paid) AS x FROM master WHERE paid > -1), {_HISTOGRAM_SQL}"""

MONTHLY_REVENUE = f"""{WITH_MASTER}
SELECT date_trunc('month', date)::DATE AS month_start, sum(paid)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY sum(paid) DESC, month_start) = 1 AS is_peak
FROM master WHERE date IS NOT NULL GROUP BY month_start"""

WEEKDAY_REVENUE = f"""{WITH_MASTER}
SELECT dayofweek, strftime(date, '%a') AS day_name, sum(paid)::DOUBLE AS revenue,
       sum(paid)::DOUBLE / 1e6 AS revenue_millions
FROM master WHERE date IS NOT NULL GROUP BY ALL"""

_HOUR_COLUMNS = ", ".join(
    f"(sum(paid) FILTER (hour = {hour}))::DOUBLE AS hour_{hour}" for hour in range(24)
)

WEEKDAY_HOUR_REVENUE = f"""{WITH_MASTER}
SELECT dayofweek, strftime(date, '%a') AS day_name, {_HOUR_COLUMNS} FROM master WHERE date IS NOT NULL GROUP BY ALL"""

CATEGORY_REVENUE = f"""{WITH_MASTER}
SELECT category_en, sum(paid)::DOUBLE AS revenue FROM master WHERE category_en IS NOT NULL GROUP BY category_en"""

TOP_CATEGORIES = f"""{WITH_MASTER}
SELECT category_en, (row_number() OVER (ORDER BY sum(paid) DESC, category_en))::INT AS revenue_rank,
       sum(paid)::DOUBLE AS revenue, sum(paid)::DOUBLE / 1e6 AS revenue_millions
FROM master WHERE category_en IS NOT NULL GROUP BY category_en QUALIFY revenue_rank <= 15"""

STATE_MONTH_TOP_CATEGORIES = f"""{WITH_MASTER},
totals AS (
    SELECT customer_state, date_trunc('month', date)::DATE AS month_start, category_en, sum(paid) AS total
    FROM master WHERE date IS NOT NULL AND category_en IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL)
SELECT customer_state, month_start, category_en,
       (row_number() OVER (PARTITION BY customer_state, month_start ORDER BY total DESC, category_en))::INT
           AS revenue_rank,
       total::DOUBLE AS revenue,
       100 * total / nullif(sum(total) OVER (PARTITION BY customer_state, month_start), 0) AS revenue_pct
FROM totals QUALIFY revenue_rank <= 15"""

PRODUCT_PEAK_MONTH = f"""{WITH_MASTER},
months AS (
    SELECT product_id, date_trunc('month', date)::DATE AS month_start, sum(paid) AS total
    FROM master WHERE date IS NOT NULL GROUP BY ALL)
SELECT product_id, first(month_start ORDER BY total DESC, month_start) AS peak_month,
       max(total)::DOUBLE AS peak_revenue, count(*)::INT AS active_months, sum(total)::DOUBLE AS total_revenue
FROM months GROUP BY product_id"""

DELIVERY_DAYS_BY_STATE = f"""{WITH_MASTER}
SELECT customer_state, count(*) AS deliveries, avg(days) AS mean_days, stddev_samp(days) AS std_days,
       min(days) AS min_days, quantile_cont(days, 0.25) AS q25, quantile_cont(days, 0.5) AS q50,
       quantile_cont(days, 0.75) AS q75, max(days) AS max_days
FROM (SELECT DISTINCT order_id, customer_state, delivery_days AS days FROM master)
WHERE customer_state IS NOT NULL AND days IS NOT NULL GROUP BY customer_state"""

DAILY_SERIES_ORDER_GRAIN = f"""{with_series()},
sold AS (SELECT order_id, min(date) AS date, any_value(paid) AS paid FROM master GROUP BY order_id)
SELECT date, count(order_id) AS order_count, coalesce(sum(paid), 0)::DOUBLE AS revenue,
       any_value(series.revenue)::DOUBLE AS item_revenue
FROM series LEFT JOIN sold USING (date) GROUP BY date"""

CATEGORY_REVENUE_ORDER_GRAIN = f"""{WITH_MASTER}
SELECT category_en, count(DISTINCT order_id) AS order_count, sum(portion) AS revenue, sum(paid)::DOUBLE AS item_revenue
FROM (SELECT *, payment_value / count(*) OVER (PARTITION BY order_id) AS portion FROM master)
WHERE category_en IS NOT NULL GROUP BY category_en"""
