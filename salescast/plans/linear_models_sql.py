"""DuckDB reference queries for time series splits and baseline error metrics."""

from salescast.operators.features import MODEL_FEATURES
from salescast.plans.inputs_sql import error_metrics_sql, with_series

TIME_SERIES_FOLDS = f"""{with_series()},
days AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM matrix)
SELECT fold, date, if(i < n - (6 - fold) * (n // 6), 'train', 'test') AS role
FROM days, (SELECT unnest([1, 2, 3, 4, 5]) AS fold)
WHERE i < n - (5 - fold) * (n // 6)"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM training) AS {name}"""
    for name in MODEL_FEATURES
)

STANDARDIZED_FEATURES = f"""{with_series()},
days AS (SELECT *, if(row_number() OVER (ORDER BY date DESC) <= 90, 'test', 'train') AS role FROM matrix),
training AS (FROM days WHERE role = 'train')
SELECT date, role, {_STANDARDIZED_COLUMNS}, revenue FROM days"""

BASELINE_LAST_WEEK = f"{with_series()} SELECT count(*) AS scored_days, {error_metrics_sql('revenue', 'lag_7')} FROM matrix"

PRODUCT_BASELINE_METRICS = f"""{with_series("product_id")}
SELECT product_id, count(*) AS scored_days, {error_metrics_sql("revenue", "lag_7")},
       count(*) FILTER (revenue <> 0) AS nonzero_days,
       100 * avg(abs((revenue - lag_7) / (revenue + 1e-8))) FILTER (revenue <> 0) AS mape_nonzero
FROM history WHERE lag_7 IS NOT NULL GROUP BY product_id"""
