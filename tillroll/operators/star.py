"""Star schema over staged lines: three dimensions and two facts.

Every builder is one aggregation keyed on its grain. Partial (map-side)
aggregation runs before each shuffle, so a hot customer or country is combined
locally instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum

ORDER_KEYS = ["invoice_no", "invoice_date", "customer_id", "country"]


def dim_customer(stg: DataFrame) -> DataFrame:
    """Per customer: first and last purchase date, distinct invoices, revenue, one country.

    The country is the smallest non-NULL value on the customer's lines: a member of
    the group, repeatable across runs, NULL only if every line lacks one. The smallest
    text needs a sort, so lines are first reduced to one row per invoice and country.
    """
    invoices = stg.groupBy("customer_id", "invoice_no", "country").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"), money_sum(F.col("line_amount")).alias("amount")
    )
    return invoices.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase_date"),
        F.max("last").alias("last_purchase_date"),
        F.count_distinct("invoice_no").alias("lifetime_invoices"),
        money_sum(F.col("amount")).alias("lifetime_revenue"),
        F.min("country").alias("country"),
    )


def dim_product(stg: DataFrame) -> DataFrame:
    """One description per stock code (the smallest non-NULL one, repeatable).

    Lines are first counted per code and description, which leaves few texts to sort;
    the optimizer would merge a plain distinct into the aggregation that follows.
    """
    named = stg.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 0")
    return named.groupBy("stock_code").agg(F.min("description").alias("description"))


def dim_date(stg: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last invoice date, both included.

    The bounds come from a one-row aggregate; the day sequence it expands to is
    bounded by the calendar span, not by the data volume.
    """
    bounds = stg.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dow = F.dayofweek("date").cast("bigint")
    return days.select(
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").cast("bigint").alias("iso_week"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def fact_order_items(stg: DataFrame) -> DataFrame:
    """Line-grain fact: every staged line without its description and load time."""
    return stg.select(
        "invoice_no",
        "invoice_date",
        "invoice_ts",
        "customer_id",
        "country",
        "stock_code",
        "quantity",
        "unit_price",
        "line_amount",
    )


def fact_orders(stg: DataFrame) -> DataFrame:
    """Order-grain fact per (invoice, date, customer, country).

    An invoice crossing midnight or listing two countries gives several rows.
    """
    return stg.groupBy(*ORDER_KEYS).agg(
        F.count_distinct("stock_code").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        money_sum(F.col("line_amount")).alias("order_amount"),
    )


def fact_orders_line_count(stg: DataFrame) -> DataFrame:
    """The short order fact: per (invoice, date, customer) the line count and amount."""
    return stg.groupBy("invoice_no", "invoice_date", "customer_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        money_sum(F.col("line_amount")).alias("order_amount"),
    )
