"""Large-scale report variants with approximate distinct counts.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and need no shuffle of the counted values. Groups whose estimate
is small are recounted exactly: a small distinct count is cheap to get exactly
and an estimate would be visibly off there. With a relative standard deviation
of 1%, a true count below 1,000 is never estimated at 2,000 or more, so every
count under 1,000 is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_per_count, money_sum

RSD = 0.01
EXACT_BELOW = 2_000


def _hybrid(est: Column, exact: Column) -> Column:
    return F.when(est < EXACT_BELOW, exact).otherwise(est).cast("bigint")


def distinct_counts_by(df: DataFrame, keys: list[str], columns: dict[str, str], extra: list[Column]) -> DataFrame:
    """Per group: distinct counts (estimated, exact when small) plus extra aggregates.

    One aggregation computes the sketches and the extra aggregates; a second one,
    restricted by a semi-join to the groups with a small estimate, counts those
    exactly. Large groups are never counted exactly.
    """
    est = df.groupBy(*keys).agg(
        *[F.approx_count_distinct(col, RSD).alias(name) for name, col in columns.items()], *extra
    )
    small = est.filter(F.least(*[F.col(n) for n in columns]) < EXACT_BELOW).select(*keys)
    exact = (
        df.join(small, keys, "left_semi")
        .groupBy(*keys)
        .agg(*[F.count_distinct(col).alias(f"_exact_{name}") for name, col in columns.items()])
    )
    joined = est.join(exact, keys, "left")
    return joined.select(
        *keys,
        *[_hybrid(F.col(n), F.col(f"_exact_{n}")).alias(n) for n in columns],
        *[c for c in est.columns if c not in keys and c not in columns],
    )


def approx_sales_daily(orders: DataFrame) -> DataFrame:
    """Daily sales with estimated distinct orders and customers; revenue exact."""
    daily = distinct_counts_by(
        orders.withColumnRenamed("invoice_date", "date"),
        ["date"],
        {"orders": "invoice_no", "customers": "customer_id"},
        [money_sum(F.col("order_amount")).alias("revenue")],
    )
    return daily.select(
        "date", "orders", "customers", "revenue", money_per_count(F.col("revenue"), F.col("orders")).alias("aov")
    )


def approx_staging_profile(stg: DataFrame) -> DataFrame:
    """The staging profile with estimated distinct invoices and customers.

    A one-row aggregate has no groups to semi-join, so the estimates come back to
    the driver first (two numbers) and only a small count is recounted exactly.
    """
    spark = stg.sparkSession
    base = stg.agg(
        F.count(F.lit(1)).alias("rowss"),
        F.approx_count_distinct("invoice_no", RSD).alias("invoices"),
        F.approx_count_distinct("customer_id", RSD).alias("customers"),
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        money_sum(F.col("line_amount")).alias("revenue"),
    ).first()
    values = base.asDict()
    for name, col in [("invoices", "invoice_no"), ("customers", "customer_id")]:
        if values[name] < EXACT_BELOW:
            values[name] = stg.agg(F.count_distinct(col)).first()[0]
    return spark.createDataFrame(
        [tuple(values[c] for c in ["rowss", "invoices", "customers", "min_date", "max_date", "revenue"])],
        "rowss bigint, invoices bigint, customers bigint, min_date date, max_date date, revenue decimal(38,9)",
    )


def top_products_by_units(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most units sold, ranked; units are exact sums.

    Units are summed per stock code with map-side combining and the top ``n`` are
    taken by a per-partition top-k merge, so the ranking costs one shuffle of one
    row per product per partition.
    """
    units = items.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("units_estimate"))
    order = [F.col("units_estimate").desc_nulls_last(), F.col("stock_code").asc_nulls_last()]
    best = units.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "stock_code", "units_estimate"
    )
