"""DuckDB query for cohort retention by state, the only estimation job with exact results."""

from salescast.plans.inputs_sql import WITH_MASTER

STATE_COHORT_RETENTION = f"""{WITH_MASTER},
cells AS (
    SELECT customer_state, date_trunc('month', first_date)::DATE AS cohort_month,
           date_diff('month', first_date, date)::INT AS cohort_index, count(DISTINCT customer_id) AS active_estimate
    FROM (SELECT *, min(date) OVER (PARTITION BY customer_state, customer_id) AS first_date
          FROM master WHERE date IS NOT NULL AND customer_state IS NOT NULL)
    GROUP BY ALL)
SELECT cells.*, 100 * cells.active_estimate / origin.active_estimate AS retention_pct
FROM cells JOIN cells origin USING (customer_state, cohort_month) WHERE origin.cohort_index = 0"""
