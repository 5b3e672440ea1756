"""Data-quality checks over staged lines and raw landings.

Each check is a single aggregation; one-row checks aggregate without grouping so
they return a row even for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.selection import split_by_keys


def staging_profile(stg: DataFrame) -> DataFrame:
    """Rows, distinct invoices and customers, date range and revenue of staged lines."""
    return stg.agg(
        F.count(F.lit(1)).alias("rowss"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        money_sum(F.col("line_amount")).alias("revenue"),
    )


def staging_violations(stg: DataFrame) -> DataFrame:
    """Staged rows with a non-positive quantity or price, or a missing time or customer."""
    return stg.agg(
        F.count_if(F.col("quantity") <= 0).alias("bad_qty"),
        F.count_if(F.col("unit_price") <= 0).alias("bad_price"),
        F.count_if(F.col("invoice_ts").isNull()).alias("bad_ts"),
        F.count_if(F.col("customer_id").isNull()).alias("bad_customer"),
    )


def latest_invoice_date(stg: DataFrame) -> DataFrame:
    """The last invoice date of the staged lines (NULL when there are none)."""
    return stg.agg(F.max("invoice_date").alias("max_invoice_date"))


DUPLICATE_KEY = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoice_ts",
    "customer_id",
    "country",
]


def duplicate_lines(stg: DataFrame) -> DataFrame:
    """Staged line contents that occur more than once, with their number of copies.

    Grouping treats NULL as a value, so copies with missing fields are found too. Lines are
    first counted by a hash of their content, which takes little memory; only those whose
    hash occurs again are grouped in full. Partial aggregation before each shuffle
    collapses a hot repeated line locally.
    """
    lines = stg.select(*DUPLICATE_KEY, F.xxhash64(*DUPLICATE_KEY).alias("content"))
    repeated = lines.groupBy("content").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    copies, _ = split_by_keys(lines, repeated, "content")
    return (
        copies.groupBy(*DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def arrival_lag_histogram(raw: DataFrame) -> DataFrame:
    """How many raw lines landed k days after their invoice date, and their share.

    The grouped result has one row per lag value, a count bounded by the calendar
    span, so the grand total is taken over it with an unpartitioned window.
    """
    lag = F.datediff(F.col("ingestion_dt"), F.to_date(F.col("invoice_time"))).cast("bigint")
    counts = (
        raw.filter(F.col("invoice_time").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("lag_days", "lines", (F.col("lines") / total).cast("double").alias("share"))
