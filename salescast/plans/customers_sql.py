"""DuckDB queries for customer RFM scores, segments and cohorts."""

from salescast.plans.inputs_sql import WITH_MASTER


def _rfm_measures_sql(fact_table: str = "master", peers: str = "'shop'") -> str:
    return f"""
    SELECT {peers} AS peers, customer_id, min(date) AS first_date, max(date) AS last_date,
           ((SELECT max(date) FROM {fact_table}) + 1 - max(date))::INT AS recency,
           count(DISTINCT order_id) AS frequency, sum(paid)::DECIMAL(38, 4) AS spent, sum(paid)::DOUBLE AS monetary
    FROM {fact_table} WHERE {peers} IS NOT NULL GROUP BY 1, 2 HAVING count(date) > 0"""


def _rfm_scores_sql(fact_table: str = "master", peers: str = "'shop'") -> str:
    return f"""
    SELECT *,
           (4 - len(list_filter(recency_cuts, lambda cut: cut < recency)))::INT AS r_score,
           greatest(1, ceil(4 * (frequency_rank - 1) / nullif(n - 1, 0)))::INT AS f_score,
           (1 + len(list_filter(cent_cuts, lambda cut: cut < 100 * spent)))::INT AS m_score,
           r_score + f_score + m_score AS rfm_total,
           CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal'
                WHEN r_score >= 3 THEN 'Recent'
                WHEN f_score >= 3 THEN 'At Risk'
                WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
                ELSE 'Needs Attention' END AS segment
    FROM (SELECT *, row_number() OVER (PARTITION BY peers ORDER BY frequency, customer_id) AS frequency_rank,
                 count(*) OVER everyone AS n,
                 quantile_cont(recency, [0.25, 0.5, 0.75]) OVER everyone AS recency_cuts,
                 quantile_cont((100 * spent)::BIGINT, [0.25, 0.5, 0.75]) OVER everyone AS cent_cuts
          FROM ({_rfm_measures_sql(fact_table, peers)}) WINDOW everyone AS (PARTITION BY peers))"""


_SCORE_COLUMNS = "customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_total, segment"

_WITH_CUSTOMERS = f"""{WITH_MASTER},
measures AS ({_rfm_measures_sql()}),
scores AS ({_rfm_scores_sql()}),
months AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS order_month, first_date,
           date_trunc('month', first_date)::DATE AS cohort_month,
           date_diff('month', first_date, date)::INT AS cohort_index, count(DISTINCT order_id) AS order_count
    FROM master JOIN measures USING (customer_id) WHERE date IS NOT NULL GROUP BY ALL)"""

CUSTOMER_MEASURES = f"""{_WITH_CUSTOMERS}
SELECT customer_id, first_date, last_date, recency, frequency, monetary FROM measures"""

RFM_BASE = (
    f"{_WITH_CUSTOMERS} SELECT customer_id, recency, frequency, monetary FROM measures"
)

RFM_TABLE = f"{_WITH_CUSTOMERS} SELECT {_SCORE_COLUMNS} FROM scores"

RFM_BY_STATE = f"""{WITH_MASTER}
SELECT peers AS customer_state, {_SCORE_COLUMNS} FROM ({_rfm_scores_sql(peers="customer_state")})"""

RFM_QUARTILE_EDGES = f"""{_WITH_CUSTOMERS},
hundredths AS (
    SELECT 'recency' AS measure, 100 * recency::BIGINT AS value FROM measures
    UNION ALL SELECT 'monetary', (100 * spent)::BIGINT FROM measures),
edges AS (
    SELECT measure, unnest([0, 1, 2, 3, 4]) AS edge,
           unnest(quantile_cont(value, [0, 0.25, 0.5, 0.75, 1])) / 100 AS edge_value
    FROM hundredths GROUP BY measure)
SELECT *, coalesce(edge_value = lag(edge_value) OVER (PARTITION BY measure ORDER BY edge), false) AS repeats_previous
FROM edges"""

FREQUENCY_RANK = f"{_WITH_CUSTOMERS} SELECT customer_id, frequency, frequency_rank, f_score FROM scores"

SEGMENT_SUMMARY = f"""{_WITH_CUSTOMERS}
SELECT segment, count(*) AS customers, sum(spent)::DOUBLE AS revenue,
       (row_number() OVER (ORDER BY count(*) DESC, segment))::INT AS size_rank,
       (row_number() OVER (ORDER BY sum(spent), segment))::INT AS revenue_rank
FROM scores GROUP BY segment"""

SEGMENT_CUSTOMER_LISTS = f"""{_WITH_CUSTOMERS}
SELECT customer_id, segment, recency, monetary,
       row_number() OVER (PARTITION BY segment ORDER BY spent DESC, customer_id) AS value_rank
FROM scores"""

MONETARY_QUARTILE_REVENUE = f"""{_WITH_CUSTOMERS}
SELECT m_score, count(*) AS customers, count(*) FILTER (frequency > 1) AS repeat_customers,
       sum(spent)::DOUBLE AS revenue,
       100 * sum(spent) / (SELECT nullif(sum(spent), 0) FROM scores) AS revenue_pct,
       sum(spent) / (SELECT nullif(sum(spent), 0) FROM scores WHERE m_score = 1) AS times_bottom
FROM scores GROUP BY m_score"""

SEGMENT_RETENTION = f"""{_WITH_CUSTOMERS},
eligible AS (
    SELECT customer_id, segment,
           unnest(range(date_diff('month', first_date, (SELECT max(date) FROM master)) + 1))::INT AS cohort_index
    FROM scores)
SELECT segment, cohort_index, count(*) AS eligible_customers, count(order_month) AS active_customers,
       100 * count(order_month) / count(*) AS retention_pct
FROM eligible LEFT JOIN months USING (customer_id, cohort_index) GROUP BY ALL"""

SEGMENT_MIGRATION = f"""{_WITH_CUSTOMERS},
earlier AS (FROM master WHERE date <= (SELECT max(date) - 90 FROM master))
SELECT coalesce(was.segment, 'New') AS from_segment, scores.segment AS to_segment, count(*) AS customers,
       sum(scores.spent - coalesce(was.spent, 0))::DOUBLE AS monetary_change
FROM scores LEFT JOIN ({_rfm_scores_sql("earlier")}) was USING (customer_id) GROUP BY 1, 2"""

CUSTOMER_COHORTS = f"{_WITH_CUSTOMERS} SELECT * FROM months"

COHORT_RETENTION_MATRIX = f"""{_WITH_CUSTOMERS},
cells AS (SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers FROM months GROUP BY ALL)
SELECT cohort_month, cohort_index, active_customers, cohort_size, 100 * active_customers / cohort_size AS retention_pct
FROM (FROM (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE cohort_index = 0),
           (SELECT DISTINCT cohort_index FROM cells))
LEFT JOIN cells USING (cohort_month, cohort_index)"""

MONTHLY_CUSTOMER_CHURN = f"""{_WITH_CUSTOMERS},
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months),
states AS (
    SELECT month_start, cohort_index, cohort_index IS NOT NULL AS is_active, coalesce(was_active, false) AS was_active
    FROM (SELECT customer_id, order_month AS month_start, cohort_index FROM months)
    FULL JOIN (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
               FROM months) USING (customer_id, month_start))
SELECT month_start, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (cohort_index = 0) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (cohort_index > 0 AND NOT was_active) AS returned_customers,
       count(*) FILTER (was_active AND NOT is_active) AS churned_customers,
       100 * churned_customers / nullif(count(*) FILTER (was_active), 0) AS churn_pct
FROM calendar LEFT JOIN states USING (month_start) GROUP BY month_start"""
