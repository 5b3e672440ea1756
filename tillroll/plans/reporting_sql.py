"""Reference SQL (DuckDB dialect) stating what the reporting queries return.

Each constant is a standalone query over the tables registered as views under
their own names (``invoice_lines``...). They serve as independent test oracles
for the DataFrame plans in ``reporting``; the plans never run them.

DuckDB differs from Spark in a few places, handled here: ``sum`` over integers
returns HUGEINT (cast back), decimal division returns DOUBLE (ratios of money
are done in integer units with half-up rounding), and ``trim`` strips spaces only
(white space is removed with an explicit Unicode class).
"""

from __future__ import annotations

# Unicode White_Space code points as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _clean(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def money_over_count(money: str, count: str) -> str:
    """SQL for money / count rounded half up to 9 decimals, NULL when count is 0."""
    units = f"CAST(CAST({money} AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"
    q = (
        f"CASE WHEN {units} >= 0 THEN (2 * {units} + {count}) // (2 * {count}) "
        f"ELSE -((2 * (-{units}) + {count}) // (2 * {count})) END"
    )
    return (
        f"CASE WHEN {count} = 0 THEN NULL ELSE "
        f"CAST(CAST({q} AS DECIMAL(28,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) END"
    )


KEEP_RULE_SQL = (
    "coalesce(quantity > 0 AND price > 0 AND NOT isnan(price) "
    "AND invoice_time IS NOT NULL AND customer_no IS NOT NULL, false)"
)

TYPED_LINE_SQL = f"""
    CAST(invoice AS VARCHAR) AS invoice_no,
    CAST(stock_code AS VARCHAR) AS stock_code,
    {_clean('description')} AS description,
    quantity,
    TRY_CAST(price AS DECIMAL(38,9)) AS unit_price,
    CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(TRY_CAST(price AS DECIMAL(38,9)) AS DECIMAL(19,9))
         AS DECIMAL(38,9)) AS line_amount,
    invoice_time AS invoice_ts,
    CAST(invoice_time AS DATE) AS invoice_date,
    CAST(CAST(round(customer_no) AS DECIMAL(38,0)) AS VARCHAR) AS customer_id,
    {_clean('country')} AS country"""

STAGED_CTE = f"""staged AS (
  SELECT {TYPED_LINE_SQL}
  FROM invoice_lines
  WHERE {KEEP_RULE_SQL}
)"""

ORDERS_CTE = """orders AS (
  SELECT invoice_no, invoice_date, customer_id, country,
         count(DISTINCT stock_code) AS distinct_products,
         CAST(sum(quantity) AS BIGINT) AS total_items,
         CAST(sum(line_amount) AS DECIMAL(38,9)) AS order_amount
  FROM staged
  GROUP BY invoice_no, invoice_date, customer_id, country
)"""

STAGE_LINES_MINIMAL_SQL = f"""
SELECT CAST(invoice AS VARCHAR) AS invoice_no, CAST(stock_code AS VARCHAR) AS stock_code, quantity,
       TRY_CAST(price AS DECIMAL(38,9)) AS unit_price,
       CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(TRY_CAST(price AS DECIMAL(38,9)) AS DECIMAL(19,9))
            AS DECIMAL(38,9)) AS line_amount,
       CAST(invoice_time AS DATE) AS invoice_date,
       CAST(CAST(round(customer_no) AS DECIMAL(38,0)) AS VARCHAR) AS customer_id,
       country
FROM invoice_lines
WHERE coalesce(quantity > 0 AND price > 0 AND NOT isnan(price) AND customer_no IS NOT NULL, false)
"""

STAGING_REJECTS_SQL = f"""
SELECT *, CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
               WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN 'price'
               WHEN invoice_time IS NULL THEN 'invoice_date'
               ELSE 'customer' END AS reason
FROM invoice_lines
WHERE NOT {KEEP_RULE_SQL}
"""

RAW_RULE_COUNTS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS qty_null,
       count(*) FILTER (WHERE quantity <= 0) AS qty_not_positive,
       count(*) FILTER (WHERE price IS NULL) AS price_null,
       count(*) FILTER (WHERE isnan(price)) AS price_nan,
       count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) AS price_not_positive,
       count(*) FILTER (WHERE invoice_time IS NULL) AS ts_null,
       count(*) FILTER (WHERE customer_no IS NULL) AS customer_null,
       count(*) FILTER (WHERE {KEEP_RULE_SQL}) AS kept_rows
FROM invoice_lines
"""

STAGING_PROFILE_SQL = f"""
WITH {STAGED_CTE}
SELECT count(*) AS rowss, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       min(invoice_date) AS min_date, max(invoice_date) AS max_date,
       CAST(sum(line_amount) AS DECIMAL(38,9)) AS revenue
FROM staged
"""

STAGING_VIOLATIONS_SQL = f"""
WITH {STAGED_CTE}
SELECT count(*) FILTER (WHERE quantity <= 0) AS bad_qty,
       count(*) FILTER (WHERE unit_price <= 0) AS bad_price,
       count(*) FILTER (WHERE invoice_ts IS NULL) AS bad_ts,
       count(*) FILTER (WHERE customer_id IS NULL) AS bad_customer
FROM staged
"""

LATEST_INVOICE_DATE_SQL = f"""
WITH {STAGED_CTE}
SELECT max(invoice_date) AS max_invoice_date FROM staged
"""

DUPLICATE_LINES_SQL = f"""
WITH {STAGED_CTE}
SELECT invoice_no, stock_code, description, quantity, unit_price, invoice_ts, customer_id, country,
       count(*) AS copies
FROM staged
GROUP BY invoice_no, stock_code, description, quantity, unit_price, invoice_ts, customer_id, country
HAVING count(*) > 1
"""

ARRIVAL_LAG_HISTOGRAM_SQL = """
WITH lags AS (
  SELECT CAST(date_diff('day', CAST(invoice_time AS DATE), ingestion_dt) AS BIGINT) AS lag_days
  FROM invoice_lines WHERE invoice_time IS NOT NULL
), counts AS (
  SELECT lag_days, count(*) AS lines FROM lags GROUP BY lag_days
)
SELECT lag_days, lines, CAST(lines AS DOUBLE) / sum(lines) OVER () AS share FROM counts
"""

DIM_CUSTOMER_SQL = f"""
WITH {STAGED_CTE}
SELECT customer_id, min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
       count(DISTINCT invoice_no) AS lifetime_invoices,
       CAST(sum(line_amount) AS DECIMAL(38,9)) AS lifetime_revenue, min(country) AS country
FROM staged GROUP BY customer_id
"""

DIM_PRODUCT_SQL = f"""
WITH {STAGED_CTE}
SELECT stock_code, min(description) AS description FROM staged GROUP BY stock_code
"""

DIM_DATE_SQL = f"""
WITH {STAGED_CTE},
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM staged) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT date,
       CAST(year(date) AS BIGINT) AS year,
       CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day_of_month,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
       strftime(date, '%A') AS day_name,
       strftime(date, '%B') AS month_name,
       CAST(weekofyear(date) AS BIGINT) AS iso_week,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM days
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH {STAGED_CTE}
SELECT invoice_no, invoice_date, invoice_ts, customer_id, country, stock_code, quantity, unit_price, line_amount
FROM staged
"""

FACT_ORDERS_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE}
SELECT * FROM orders
"""

FACT_ORDERS_LINE_COUNT_SQL = f"""
WITH {STAGED_CTE}
SELECT invoice_no, invoice_date, customer_id, count(*) AS total_items,
       CAST(sum(line_amount) AS DECIMAL(38,9)) AS order_amount
FROM staged GROUP BY invoice_no, invoice_date, customer_id
"""

SALES_DAILY_CTE = f"""daily AS (
  SELECT date, orders, customers, revenue, {money_over_count('revenue', 'orders')} AS aov
  FROM (
    SELECT invoice_date AS date, count(DISTINCT invoice_no) AS orders,
           count(DISTINCT customer_id) AS customers,
           CAST(sum(order_amount) AS DECIMAL(38,9)) AS revenue
    FROM orders GROUP BY invoice_date
  ) t
)"""

SALES_DAILY_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE}, {SALES_DAILY_CTE}
SELECT * FROM daily
"""

PRODUCT_SALES_CTE = """products AS (
  SELECT stock_code, CASE WHEN stock_code IS NOT NULL THEN min(description) END AS description,
         CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(line_amount) AS DECIMAL(38,9)) AS revenue
  FROM staged GROUP BY stock_code
), product_sales AS (
  SELECT stock_code, description, units_sold, revenue FROM products
)"""

TOP_PRODUCTS_SQL = f"""
WITH {STAGED_CTE}, {PRODUCT_SALES_CTE}
SELECT * FROM product_sales
"""

TOP_N_PRODUCTS_SQL = f"""
WITH {STAGED_CTE}, {PRODUCT_SALES_CTE}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, description, units_sold, revenue
FROM product_sales WHERE revenue IS NOT NULL
ORDER BY revenue DESC, stock_code ASC NULLS LAST
LIMIT 10
"""

SALES_CALENDAR_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE}, {SALES_DAILY_CTE},
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM staged) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT days.date, strftime(days.date, '%A') AS day_name, dayofweek(days.date) IN (0, 6) AS is_weekend,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(CASE WHEN daily.date IS NULL THEN 0 ELSE revenue END AS DECIMAL(38,9)) AS revenue, aov
FROM days LEFT JOIN daily ON days.date = daily.date
"""

SPLIT_INVOICES_SQL = f"""
WITH {STAGED_CTE}, {ORDERS_CTE}
SELECT invoice_no, count(*) AS fact_rows, count(DISTINCT invoice_date) AS dates,
       CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries,
       count(DISTINCT customer_id) AS customers
FROM orders WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING count(*) > 1
"""

CUSTOMER_MAIN_COUNTRY_SQL = f"""
WITH {STAGED_CTE},
per AS (SELECT customer_id, country, count(*) AS n FROM staged GROUP BY customer_id, country),
ranked AS (
  SELECT customer_id, country, n,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rk
  FROM per WHERE country IS NOT NULL
),
customers AS (SELECT customer_id, count(country) AS countries FROM per GROUP BY customer_id)
SELECT c.customer_id, r.country, CAST(coalesce(r.n, 0) AS BIGINT) AS lines, CAST(c.countries AS BIGINT) AS countries
FROM customers c LEFT JOIN ranked r ON c.customer_id = r.customer_id AND r.rk = 1
"""

_CONTENT = "invoice, stock_code, description, quantity, invoice_time, price, customer_no, country"

DEDUPE_REDELIVERED_LINES_SQL = f"""
WITH per_day AS (
  SELECT {_CONTENT}, ingestion_dt, count(*) AS n FROM invoice_lines GROUP BY {_CONTENT}, ingestion_dt
), per_content AS (
  SELECT {_CONTENT}, max(n) AS copies, min(ingestion_dt) AS first_dt FROM per_day GROUP BY {_CONTENT}
)
SELECT {_CONTENT}, first_dt AS ingestion_dt
FROM per_content, generate_series(1, per_content.copies) AS g(i)
"""

# Exact counts; the approximate report must equal them wherever a count is under 1,000.
APPROX_SALES_DAILY_SQL = SALES_DAILY_SQL

APPROX_TOP_PRODUCTS_SQL = f"""
WITH {STAGED_CTE},
units AS (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS units_estimate FROM staged GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY units_estimate DESC NULLS LAST, stock_code ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, units_estimate
FROM units
ORDER BY units_estimate DESC NULLS LAST, stock_code ASC NULLS LAST
LIMIT 20
"""

RETURN_RULE_SQL = (
    "coalesce(starts_with(invoice, 'C') AND quantity < 0 AND price > 0 AND NOT isnan(price) "
    "AND invoice_time IS NOT NULL AND customer_no IS NOT NULL, false)"
)

PRODUCT_RETURNS_SQL = f"""
WITH lines AS (
  SELECT CAST(stock_code AS VARCHAR) AS stock_code,
         CAST(date_trunc('month', CAST(invoice_time AS DATE)) AS DATE) AS month,
         quantity < 0 AS is_return,
         abs(quantity) AS units,
         CAST(CAST(abs(quantity) AS DECIMAL(18,0)) * CAST(TRY_CAST(price AS DECIMAL(38,9)) AS DECIMAL(19,9))
              AS DECIMAL(38,9)) AS amount
  FROM invoice_lines
  WHERE {KEEP_RULE_SQL} OR {RETURN_RULE_SQL}
),
per AS (
  SELECT stock_code, month,
         CAST(coalesce(sum(units) FILTER (WHERE NOT is_return), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(sum(units) FILTER (WHERE is_return), 0) AS BIGINT) AS units_returned,
         CAST(coalesce(sum(amount) FILTER (WHERE NOT is_return), 0) AS DECIMAL(38,9)) AS revenue,
         CAST(coalesce(sum(amount) FILTER (WHERE is_return), 0) AS DECIMAL(38,9)) AS refunds,
         count(*) FILTER (WHERE is_return) AS return_lines
  FROM lines
  GROUP BY stock_code, month
)
SELECT stock_code, month, units_sold, units_returned, units_sold - units_returned AS net_units,
       revenue, refunds, CAST(revenue - refunds AS DECIMAL(38,9)) AS net_revenue, return_lines,
       CASE WHEN units_sold > 0 THEN CAST(units_returned AS DOUBLE) / units_sold END AS return_rate
FROM per
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {STAGED_CTE},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM staged
),
cohorts AS (
  SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active
),
cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
         count(*) AS customers
  FROM cohorts GROUP BY cohort_month, month_offset
),
sized AS (
  SELECT *, max(CASE WHEN month_offset = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM cells
)
SELECT cohort_month, month_offset, customers, cohort_customers,
       CAST(customers AS DOUBLE) / cohort_customers AS retention
FROM sized
"""

SALES_CUBE_SQL = f"""
WITH {STAGED_CTE}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, country, stock_code,
       grouping(date_trunc('month', invoice_date)) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(stock_code) = 1 AS all_products,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_amount) AS DECIMAL(38,9)) AS revenue
FROM staged GROUP BY CUBE (date_trunc('month', invoice_date), country, stock_code)
HAVING count(*) > 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {STAGED_CTE}, baskets AS (
  SELECT DISTINCT invoice_no, stock_code FROM staged WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), products AS (
  SELECT stock_code, count(*) AS orders FROM baskets GROUP BY stock_code
), pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS orders_both,
         (SELECT count(DISTINCT invoice_no) FROM baskets) AS total
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY a.stock_code, b.stock_code
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both / total AS support, orders_both / a.orders AS confidence_ab,
       orders_both / b.orders AS confidence_ba, orders_both / a.orders / (b.orders / total) AS lift
FROM pairs JOIN products a ON a.stock_code = product_a JOIN products b ON b.stock_code = product_b
WHERE orders_both / total >= CAST(0.001 AS DOUBLE)
"""

LANDING_ALERTS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(ingestion_dt), max(ingestion_dt), INTERVAL 1 DAY)) AS DATE) AS landing_day
  FROM invoice_lines
), volumes AS (
  SELECT landing_day, count(ingestion_dt) AS lines,
         count(ingestion_dt) FILTER (WHERE {KEEP_RULE_SQL}) AS kept_lines
  FROM days LEFT JOIN invoice_lines ON ingestion_dt = landing_day GROUP BY landing_day
), compared AS (
  SELECT v.landing_day, v.lines, v.kept_lines, avg(w.lines) AS usual_lines
  FROM volumes v LEFT JOIN volumes w ON v.landing_day - w.landing_day IN (7, 14, 21, 28)
  GROUP BY v.landing_day, v.lines, v.kept_lines
)
SELECT *, CASE WHEN lines = 0 THEN 'missing' WHEN kept_lines < lines / 2 THEN 'rejects'
               WHEN lines < usual_lines / 2 THEN 'few' WHEN lines > usual_lines * 2 THEN 'many' END AS alert
FROM compared
"""

EXTRACT_CORRECTIONS_SQL = """
WITH lines AS (
  SELECT regexp_extract(file_name, '([^/]*)$', 1) AS extract_name, ingestion_dt, record
  FROM (SELECT file_name, ingestion_dt, record FROM landed_text
        UNION ALL SELECT file_name, ingestion_dt, record FROM relanded_text)
), landings AS (
  SELECT extract_name, ingestion_dt, lag(ingestion_dt) OVER (PARTITION BY extract_name ORDER BY ingestion_dt) AS earlier
  FROM (SELECT DISTINCT extract_name, ingestion_dt FROM lines)
)
SELECT g.extract_name, g.ingestion_dt, l.record,
       count(*) FILTER (WHERE l.ingestion_dt = g.earlier) AS copies_before,
       count(*) FILTER (WHERE l.ingestion_dt = g.ingestion_dt) AS copies_after
FROM landings g JOIN lines l ON l.extract_name = g.extract_name AND l.ingestion_dt IN (g.earlier, g.ingestion_dt)
WHERE g.earlier IS NOT NULL
GROUP BY g.extract_name, g.ingestion_dt, l.record
HAVING copies_before <> copies_after
"""
