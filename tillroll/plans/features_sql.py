"""Reference SQL (DuckDB dialect) stating what the customer-feature queries return."""

from __future__ import annotations

from tillroll.plans.reporting_sql import ORDERS_CTE, STAGED_CTE, money_over_count

SNAPSHOT = "DATE '2011-12-09'"
FORWARD_SNAPSHOT = "DATE '2011-09-10'"


def _features_cte(snapshot: str = SNAPSHOT) -> str:
    cut = f"CAST({snapshot} - INTERVAL 12 MONTH AS DATE)"
    return f"""agg AS (
  SELECT customer_id, max(invoice_date) AS last_d, min(invoice_date) AS first_d,
         count(DISTINCT invoice_no) AS total_orders,
         count(DISTINCT CASE WHEN invoice_date >= {cut} THEN invoice_no END) AS frequency_12m,
         CAST(coalesce(sum(CASE WHEN invoice_date >= {cut} THEN order_amount END), 0) AS DECIMAL(38,9))
           AS monetary_12m,
         CAST(sum(order_amount) AS DECIMAL(38,9)) AS lifetime_revenue,
         count(DISTINCT date_trunc('month', invoice_date)) AS active_months
  FROM orders GROUP BY customer_id
), features AS (
  SELECT customer_id,
         CAST(date_diff('day', last_d, {snapshot}) AS BIGINT) AS recency_days,
         total_orders, frequency_12m, monetary_12m, lifetime_revenue,
         {money_over_count('monetary_12m', 'frequency_12m')} AS avg_order_value_12m,
         CAST(date_diff('day', first_d, last_d) AS BIGINT) AS customer_lifetime_days,
         active_months,
         CAST(CASE WHEN last_d >= CAST({snapshot} - INTERVAL 90 DAY AS DATE) THEN 1 ELSE 0 END AS BIGINT)
           AS is_active_90d
  FROM agg
)"""


FEATURES_CTES = f"{STAGED_CTE}, {ORDERS_CTE}, {_features_cte()}"

CUSTOMER_FEATURES_SQL = f"""
WITH {FEATURES_CTES}
SELECT * FROM features
"""

CUSTOMER_FEATURES_CORE_SQL = f"""
WITH {FEATURES_CTES}
SELECT customer_id, recency_days, total_orders, frequency_12m, monetary_12m, is_active_90d FROM features
"""

CUSTOMER_FEATURES_MULTI_SNAPSHOT_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE},
req AS (
  SELECT CAST(snapshot_id AS BIGINT) AS snapshot_id, snapshot_date,
         CAST(snapshot_date - to_months(lookback_months) AS DATE) AS recent_cut,
         CAST(snapshot_date - to_days(active_days) AS DATE) AS active_cut
  FROM snapshot_dates
), agg AS (
  SELECT r.snapshot_id, r.snapshot_date, r.active_cut, o.customer_id,
         max(invoice_date) AS last_d, min(invoice_date) AS first_d,
         count(DISTINCT invoice_no) AS total_orders,
         count(DISTINCT CASE WHEN invoice_date >= r.recent_cut THEN invoice_no END) AS frequency_12m,
         CAST(coalesce(sum(CASE WHEN invoice_date >= r.recent_cut THEN order_amount END), 0) AS DECIMAL(38,9))
           AS monetary_12m,
         CAST(sum(order_amount) AS DECIMAL(38,9)) AS lifetime_revenue,
         count(DISTINCT date_trunc('month', invoice_date)) AS active_months
  FROM orders o CROSS JOIN req r
  GROUP BY r.snapshot_id, r.snapshot_date, r.active_cut, o.customer_id
)
SELECT snapshot_id, snapshot_date, customer_id,
       CAST(date_diff('day', last_d, snapshot_date) AS BIGINT) AS recency_days,
       total_orders, frequency_12m, monetary_12m, lifetime_revenue,
       {money_over_count('monetary_12m', 'frequency_12m')} AS avg_order_value_12m,
       CAST(date_diff('day', first_d, last_d) AS BIGINT) AS customer_lifetime_days,
       active_months,
       CAST(CASE WHEN last_d >= active_cut THEN 1 ELSE 0 END AS BIGINT) AS is_active_90d
FROM agg
"""

FORWARD_ACTIVITY_FEATURES_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE},
agg AS (
  SELECT customer_id,
         max(CASE WHEN invoice_date <= {SNAPSHOT} THEN invoice_date END) AS last_d,
         count(DISTINCT CASE WHEN invoice_date <= {SNAPSHOT} THEN invoice_no END) AS total_orders,
         count(DISTINCT CASE WHEN invoice_date <= {SNAPSHOT}
                              AND invoice_date >= CAST({SNAPSHOT} - INTERVAL 12 MONTH AS DATE)
                             THEN invoice_no END) AS frequency_12m,
         CAST(coalesce(sum(CASE WHEN invoice_date <= {SNAPSHOT}
                                 AND invoice_date >= CAST({SNAPSHOT} - INTERVAL 12 MONTH AS DATE)
                                THEN order_amount END), 0) AS DECIMAL(38,9)) AS monetary_12m,
         max(CASE WHEN invoice_date > {SNAPSHOT} AND invoice_date <= CAST({SNAPSHOT} + INTERVAL 90 DAY AS DATE)
                  THEN 1 ELSE 0 END) AS ahead
  FROM orders GROUP BY customer_id
)
SELECT customer_id, CAST(date_diff('day', last_d, {SNAPSHOT}) AS BIGINT) AS recency_days,
       total_orders, frequency_12m, monetary_12m, CAST(ahead AS BIGINT) AS active_next_90d
FROM agg WHERE last_d IS NOT NULL
"""

FEATURES_PROFILE_SQL = f"""
WITH {FEATURES_CTES},
p AS (
  SELECT count(*) AS nb_customers, min(recency_days) AS min_recency, max(recency_days) AS max_recency,
         sum(monetary_12m) AS m_sum, count(monetary_12m) AS m_n, avg(CAST(is_active_90d AS DOUBLE)) AS active_rate
  FROM features
)
SELECT nb_customers, min_recency, max_recency, {money_over_count('m_sum', 'm_n')} AS avg_monetary, active_rate
FROM p
"""

FEATURES_PREVIEW_SQL = f"""
WITH {FEATURES_CTES}
SELECT * FROM features ORDER BY customer_id LIMIT 10
"""

FEATURE_NULL_AUDIT_SQL = f"""
WITH {FEATURES_CTES}
SELECT count(*) FILTER (WHERE recency_days IS NULL) AS null_recency,
       count(*) FILTER (WHERE total_orders IS NULL) AS null_total_orders,
       count(*) FILTER (WHERE frequency_12m IS NULL) AS null_frequency_12m,
       count(*) FILTER (WHERE monetary_12m IS NULL) AS null_monetary_12m
FROM features
"""

FEATURE_INVARIANT_CHECK_SQL = f"""
WITH {FEATURES_CTES}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE frequency_12m > total_orders) AS freq_above_total,
       count(*) FILTER (WHERE is_active_90d IS DISTINCT FROM (CASE WHEN recency_days <= 90 THEN 1 ELSE 0 END))
         AS label_mismatch,
       count(*) FILTER (WHERE monetary_12m > lifetime_revenue) AS monetary_above_lifetime,
       count(*) FILTER (WHERE recency_days < 0) AS negative_recency
FROM features
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {FEATURES_CTES},
c AS (SELECT is_active_90d, count(*) AS n FROM features GROUP BY is_active_90d)
SELECT is_active_90d, n, round(CAST(n AS DOUBLE) / sum(n) OVER (), 4) AS share FROM c
"""

CUSTOMER_BEHAVIOUR_FEATURES_SQL = f"""
WITH {STAGED_CTE},
days AS (SELECT DISTINCT customer_id, invoice_date FROM staged),
gaps AS (
  SELECT customer_id,
         date_diff('day', lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date), invoice_date) AS gap,
         row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC) AS rn
  FROM days
),
per_gap AS (
  SELECT customer_id, avg(gap) AS mean_gap_days, max(CASE WHEN rn = 1 THEN gap END) AS last_gap_days
  FROM gaps GROUP BY customer_id
),
per_customer AS (
  SELECT customer_id, count(DISTINCT invoice_date) AS order_days, count(DISTINCT invoice_no) AS orders,
         count(*) AS lines, sum(quantity) AS units, count(DISTINCT stock_code) AS distinct_products
  FROM staged GROUP BY customer_id
)
SELECT c.customer_id, c.order_days, c.orders,
       CAST(g.mean_gap_days AS DOUBLE) AS mean_gap_days, CAST(g.last_gap_days AS BIGINT) AS last_gap_days,
       CASE WHEN c.orders > 0 THEN CAST(c.lines AS DOUBLE) / c.orders END AS avg_lines_per_order,
       CASE WHEN c.orders > 0 THEN CAST(c.units AS DOUBLE) / c.orders END AS avg_units_per_order,
       c.distinct_products
FROM per_customer c JOIN per_gap g ON c.customer_id = g.customer_id
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {FEATURES_CTES},
scored AS (
  SELECT customer_id,
         CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY frequency_12m) - 1) // count(*) OVER () AS INTEGER) AS f_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY monetary_12m NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS m_score
  FROM features
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_segment FROM scored
"""
