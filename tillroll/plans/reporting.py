"""Staging, quality, star-schema and report queries over the landed invoice lines.

Each function takes a SparkSession and the folder holding the tables and covers the whole
of ``invoice_lines``. Queries named for a table or view of the warehouse replace it and
return its rows; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, dedupe, demand, quality, reports, returns, staging, star
from tillroll.sources.catalog import Warehouse
from tillroll.sources.tables import invoice_lines, landed_text, read_table

SALES_DAILY_VIEW_SQL = """
SELECT invoice_date AS date,
       count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(order_amount) AS DECIMAL(38,9)) AS revenue,
       CAST(try_divide(CAST(sum(order_amount) AS DECIMAL(38,9)), count(DISTINCT invoice_no)) AS DECIMAL(38,9)) AS aov
FROM {db}.fact_orders
GROUP BY invoice_date
"""

TOP_PRODUCTS_VIEW_SQL = """
WITH sold AS (
  SELECT stock_code, sum(quantity) AS units, sum(line_amount) AS amount
  FROM {db}.fact_order_items GROUP BY stock_code
)
SELECT stock_code, description, CAST(units AS BIGINT) AS units_sold, CAST(amount AS DECIMAL(38,9)) AS revenue
FROM sold LEFT JOIN {db}.dim_product USING (stock_code)
"""


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return invoice_lines(spark, root)


def staged_lines(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_lines(invoice_lines(spark, root))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_orders(staged_lines(spark, root))


def stage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale lines, typed, with the run's load time."""
    return Warehouse(spark).replace_table(staged_lines(spark, root), "stg_online_retail")


def stage_lines_minimal(spark: SparkSession, root: str) -> DataFrame:
    """The eight-column staging form that keeps lines without an invoice time."""
    return staging.stage_lines_minimal(invoice_lines(spark, root))


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that staging drops, with the first rule each breaks."""
    return Warehouse(spark).replace_table(staging.staging_rejects(invoice_lines(spark, root)), "stg_rejects")


def raw_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines breaking each staging rule on its own, and lines kept."""
    return staging.raw_rule_counts(invoice_lines(spark, root))


def staging_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct invoices and customers, date range and revenue of staged lines."""
    return quality.staging_profile(staged_lines(spark, root))


def staging_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that still hold an invalid value (all zero after correct staging)."""
    return quality.staging_violations(staged_lines(spark, root))


def latest_invoice_date(spark: SparkSession, root: str) -> DataFrame:
    """The last staged invoice date."""
    return quality.latest_invoice_date(staged_lines(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged line contents that occur more than once."""
    return quality.duplicate_lines(staged_lines(spark, root))


def arrival_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between invoice date and landing day."""
    return quality.arrival_lag_histogram(invoice_lines(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return Warehouse(spark).replace_table(star.dim_customer(staged_lines(spark, root)), "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return Warehouse(spark).replace_table(star.dim_product(staged_lines(spark, root)), "dim_product")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free calendar over the staged invoice dates."""
    return Warehouse(spark).replace_table(star.dim_date(staged_lines(spark, root)), "dim_date")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain sales fact."""
    return Warehouse(spark).replace_table(star.fact_order_items(staged_lines(spark, root)), "fact_order_items")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order-grain sales fact."""
    return Warehouse(spark).replace_table(order_fact(spark, root), "fact_orders")


def fact_orders_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Order fact counting lines instead of units, without country."""
    return star.fact_orders_line_count(staged_lines(spark, root))


def sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, customers, revenue and average order value."""
    wh = Warehouse(spark)
    wh.replace_table(order_fact(spark, root), "fact_orders")
    return wh.publish_view("vw_sales_daily", SALES_DAILY_VIEW_SQL.format(db=f"`{wh.database}`"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue for every product with its description."""
    wh = Warehouse(spark)
    stg = wh.replace_table(staged_lines(spark, root), "stg_online_retail")
    wh.replace_table(star.fact_order_items(stg), "fact_order_items")
    wh.replace_table(star.dim_product(stg), "dim_product")
    return wh.publish_view("vw_top_products", TOP_PRODUCTS_VIEW_SQL.format(db=f"`{wh.database}`"))


def top_n_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten best-selling products by revenue."""
    return reports.top_n_products(reports.product_sales(staged_lines(spark, root)), n)


def sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales on the gap-free calendar, zero on days without sales."""
    stg = staged_lines(spark, root)
    return reports.sales_calendar(star.dim_date(stg), reports.sales_daily(star.fact_orders(stg)))


def split_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices that the order fact splits over several dates or countries."""
    return reports.split_invoices(order_fact(spark, root))


def customer_main_country(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most frequent country."""
    return reports.customer_main_country(staged_lines(spark, root))


def dedupe_redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines without copies re-landed on later days."""
    return dedupe.dedupe_redelivered_lines(invoice_lines(spark, root))


def approx_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales report with estimated distinct orders and customers."""
    return approx.approx_sales_daily(Warehouse(spark).replace_table(order_fact(spark, root), "fact_orders"))


def approx_staging_profile(spark: SparkSession, root: str) -> DataFrame:
    """Staging profile with estimated distinct invoices and customers."""
    return approx.approx_staging_profile(staged_lines(spark, root))


def approx_top_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The twenty products with most units sold."""
    return approx.top_products_by_units(star.fact_order_items(staged_lines(spark, root)), n)


def product_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sales and cancellations netted per product and invoice month."""
    return reports.product_returns(invoice_lines(spark, root))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months."""
    return reports.customer_retention_cohorts(staged_lines(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, units and revenue by month, country and product, all subtotals."""
    return Warehouse(spark).replace_table(reports.sales_cube(staged_lines(spark, root)), "sales_cube")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy in the same order, for recommendations and bundles."""
    items = star.fact_order_items(staged_lines(spark, root))
    return reports.products_bought_together(Warehouse(spark).replace_table(reports.basket_items(items), "basket_items"))


def recommend_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Products that each customer has not bought yet but that go with what they have."""
    wh = Warehouse(spark)
    items = wh.replace_table(star.fact_order_items(staged_lines(spark, root)), "fact_order_items")
    baskets = wh.replace_table(reports.basket_items(items), "basket_items")
    pairs = wh.replace_table(reports.products_bought_together(baskets), "products_bought_together")
    return wh.replace_table(reports.recommend_products(items, pairs, n), "product_recommendations")


def orders_net_of_returns(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with the units and amounts that customers kept."""
    lines = returns.sales_and_returns(invoice_lines(spark, root))
    return Warehouse(spark).replace_table(returns.orders_net_of_returns(lines), "fact_orders_net")


def forecast_product_demand(spark: SparkSession, root: str, until: dt.date = dt.date(2011, 12, 9)) -> DataFrame:
    """Expected weekly units of every product, with the usual error, to plan stock."""
    return Warehouse(spark).replace_table(demand.forecast_product_demand(staged_lines(spark, root), until), "product_demand")


def landing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every landing day with its volume and alert; days with an alert are also stored."""
    days = reports.landing_alerts(invoice_lines(spark, root))
    Warehouse(spark).replace_table(days.filter("alert is not null"), "landing_alerts")
    return days


def extract_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each further landing of an extract adds or removes."""
    again = read_table(spark, root, "relanded_text").select("file_name", "line_no", "ingestion_dt", "record")
    return reports.extract_corrections(landed_text(spark, root).unionByName(again))
