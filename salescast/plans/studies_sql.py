"""DuckDB reference queries for the key metrics of the end-to-end analysis jobs."""

from salescast.plans import (
    customers_sql,
    facts_sql,
    features_sql,
    revenue_sql,
    seasonality_sql,
)

REVENUE_HEADLINES = f"""
SELECT 'overview' AS report, unnest(['rows', 'orders', 'customers', 'categories']) AS label,
       unnest([row_count, order_count, customer_count, category_count])::DOUBLE AS value
FROM ({facts_sql.MASTER_OVERVIEW})
UNION ALL SELECT 'monthly', strftime(month_start, '%Y-%m'), revenue FROM ({revenue_sql.MONTHLY_REVENUE})
UNION ALL SELECT 'peak_month', strftime(month_start, '%Y-%m'), revenue
          FROM ({revenue_sql.MONTHLY_REVENUE}) WHERE is_peak
UNION ALL SELECT 'weekday', day_name, revenue FROM ({revenue_sql.WEEKDAY_REVENUE})
UNION ALL SELECT 'weekday_hour', strftime(order_purchase_timestamp, '%a %H'), sum(payment_value)
          FROM ({facts_sql.MASTER_TABLE}) WHERE date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'top_category', category_en, revenue FROM ({revenue_sql.TOP_CATEGORIES})"""

FEATURE_HEADLINES = f"""
SELECT 'autocorrelation' AS report, lag_days::VARCHAR AS label, autocorrelation AS value
FROM ({seasonality_sql.AUTOCORRELATION})
UNION ALL SELECT 'lag_correlation', 'lag_' || lag_days, correlation FROM ({seasonality_sql.LAG_CORRELATION})
UNION ALL SELECT 'month_of_year_average', month_name, mean_revenue FROM ({seasonality_sql.MONTH_OF_YEAR_AVERAGE})
UNION ALL SELECT 'weekend_average', day_type, mean_revenue FROM ({seasonality_sql.WEEKEND_AVERAGE})
UNION ALL SELECT 'holiday_uplift', unnest(['normal_mean', 'holiday_mean', 'uplift_pct']),
                 unnest([normal_mean, holiday_mean, uplift_pct])
          FROM ({seasonality_sql.HOLIDAY_UPLIFT})
UNION ALL SELECT 'target_correlations', feature, correlation FROM ({features_sql.TARGET_CORRELATIONS})
UNION ALL SELECT unnest(['segment_customers', 'segment_revenue']), segment, unnest([customers, revenue])
          FROM ({customers_sql.SEGMENT_SUMMARY})
UNION ALL SELECT 'feature_matrix', unnest(['rows', 'columns']), unnest([count(*), 25])
          FROM ({features_sql.FEATURE_MATRIX})"""
