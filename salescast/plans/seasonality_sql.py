"""DuckDB reference queries for the seasonality reports."""

from salescast.plans.inputs_sql import pearson_sql, with_series

MONTH_OF_YEAR_AVERAGE = f"""{with_series()}
SELECT month(date)::INT AS month, strftime(date, '%b') AS month_name, count(*) AS day_count,
       avg(revenue) AS mean_revenue
FROM series GROUP BY ALL"""

WEEKEND_AVERAGE = f"""{with_series()}
SELECT (isodow(date) > 5)::INT AS is_weekend, if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type,
       count(*) AS day_count, avg(revenue) AS mean_revenue
FROM series GROUP BY ALL"""

_FLAGGED_DAYS = "SELECT *, isodow(date) > 5 AS weekend, date IN (SELECT holiday_date FROM holidays) AS off FROM series"

HOLIDAY_UPLIFT = f"""{with_series()}
SELECT count(*) FILTER (off) AS holiday_days, count(*) FILTER (NOT off) AS normal_days,
       avg(revenue) FILTER (off) AS holiday_mean, avg(revenue) FILTER (NOT off) AS normal_mean,
       (holiday_mean / nullif(normal_mean, 0) - 1) * 100 AS uplift_pct
FROM ({_FLAGGED_DAYS})"""

HOLIDAY_CALENDAR_REVENUE = f"""{with_series()}
SELECT holiday_date, kind, today.revenue::DOUBLE AS revenue, eve.revenue::DOUBLE AS revenue_day_before,
       morrow.revenue::DOUBLE AS revenue_day_after,
       today.revenue / (SELECT nullif(avg(revenue), 0) FROM series) AS times_mean
FROM holidays
LEFT JOIN series today ON today.date = holiday_date
LEFT JOIN series eve ON eve.date = holiday_date - 1
LEFT JOIN series morrow ON morrow.date = holiday_date + 1"""

CATEGORY_CALENDAR_EFFECTS = f"""{with_series("category_en")}
SELECT category_en, year(date)::INT AS year,
       avg(revenue) FILTER (NOT weekend) AS weekday_mean, avg(revenue) FILTER (weekend) AS weekend_mean,
       (weekend_mean / nullif(weekday_mean, 0) - 1) * 100 AS weekend_gap_pct,
       avg(revenue) FILTER (NOT off) AS normal_mean, avg(revenue) FILTER (off) AS holiday_mean,
       (holiday_mean / nullif(normal_mean, 0) - 1) * 100 AS holiday_uplift_pct
FROM ({_FLAGGED_DAYS}) GROUP BY 1, 2"""


def _autocorrelation_ctes(series_key: str) -> str:
    return f"""
    centred AS (
        SELECT {series_key} AS name, date, revenue - avg(revenue) OVER (PARTITION BY {series_key}) AS x FROM series),
    lags AS (
        SELECT name, n, spread, unnest(range(1, least(60, n) + 1))::INT AS lag_days
        FROM (SELECT name, count(*) AS n, if(min(x) < max(x), sum(x * x), NULL) AS spread FROM centred GROUP BY 1)),
    coefficients AS (
        SELECT lags.name, lag_days, n, coalesce(sum(a.x * b.x), 0) / any_value(spread) AS autocorrelation
        FROM lags JOIN centred a ON a.name = lags.name
        LEFT JOIN centred b ON b.name = a.name AND b.date = a.date + lag_days
        GROUP BY 1, 2, 3)"""


AUTOCORRELATION = f"""{with_series()}, {_autocorrelation_ctes("'shop'")}
SELECT lag_days, autocorrelation, 1.959963984540054 / sqrt(n) AS band_95, 2.5758293035489004 / sqrt(n) AS band_99
FROM coefficients"""

CATEGORY_AUTOCORRELATION = f"""{with_series("category_en")}, {_autocorrelation_ctes("category_en")}
SELECT name AS category_en, lag_days, n AS day_count, autocorrelation, 1.959963984540054 / sqrt(n) AS band_95
FROM coefficients"""

LAG_CORRELATION = f"""{with_series()},
pairs AS (SELECT b.date - a.date AS lag_days, a.revenue AS x, b.revenue AS y FROM series a, series b)
SELECT lags.lag_days, count(x) AS pair_count, {pearson_sql("x", "y")} AS correlation
FROM (SELECT unnest([7, 14, 30]) AS lag_days) lags LEFT JOIN pairs USING (lag_days) GROUP BY 1"""
