"""Orders net of the units that customers sent back.

A return names no purchase. It is taken to cancel the customer's latest units of that
product, so units of a customer and product form a stack: sales put units on top, returns
take them off. How much of a sale is left follows from running sums and minima of the
stack's height, without walking through it unit by unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, money_times_count
from tillroll.operators.selection import split_by_keys
from tillroll.operators.staging import stage_lines
from tillroll.operators.star import ORDER_KEYS

_PRODUCT = ["customer_id", "stock_code"]
_DAY = [*_PRODUCT, "invoice_date"]


def sales_and_returns(raw: DataFrame) -> DataFrame:
    """Staged lines and the returns among ``raw``, which ``returned`` marks, with positive quantities."""
    flipped = raw.withColumn("returned", F.col("quantity") < 0).withColumn("quantity", F.abs("quantity"))
    return stage_lines(flipped, carry=("returned",))


def _with_units_left(steps: DataFrame, keys: list[str], order: list[Column], backwards: list[Column]) -> DataFrame:
    """What is left in the end of the units that each step adds to the stack of its ``keys``.

    A step first takes ``taken`` units off, as far as there are any, and then adds
    ``added``. Adds ``below``, the height under the added units, ``left``, and
    ``missing``, the units that this and earlier steps found no stock for.
    """
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*keys).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
    summed = steps.withColumn("_sum", F.sum(F.col("added") - F.col("taken")).over(so_far) - F.col("added"))
    lowest = summed.withColumn("missing", F.greatest(F.lit(0), -F.min("_sum").over(so_far)))
    height = lowest.withColumn("below", F.col("_sum") + F.col("missing"))
    top = F.least(F.col("below") + F.col("added"), F.min("below").over(later))
    return height.withColumn("left", F.greatest(F.lit(0), top - F.col("below"))).drop("_sum")


def orders_net_of_returns(lines: DataFrame) -> DataFrame:
    """The order fact with the units and amounts that were not returned.

    ``lines`` come from ``sales_and_returns``. Returns are taken in the order of their
    times and cancel the latest units sold before them; of sales at one time, the greatest
    invoice, country and price go first. Returns without a sale, and lines without a stock
    code, cancel nothing. An order that was returned whole stays, with zeros.

    Only products that a customer returned at some time have a stack to settle; all other
    sales count in full and go straight into their orders.

    Stacks are settled within each day first. A day then acts like a single step, so the
    rows of a customer and product never meet in one task, only their days do.
    """
    sold = ~F.col("returned")
    lines = lines.withColumn("product", F.xxhash64(*_PRODUCT))
    sent_back = lines.filter(F.col("returned") & F.col("stock_code").isNotNull()).select("product").distinct()
    lines, whole = split_by_keys(lines, sent_back, "product")
    details = [F.when(sold, F.col(c)).alias(c) for c in ("invoice_no", "country", "unit_price")]
    steps = lines.groupBy(*_DAY, "invoice_ts", "returned", *details).agg(F.sum("quantity").alias("units"), money_sum(F.col("line_amount")).alias("amount"))
    none = F.lit(0).cast("bigint")
    steps = steps.withColumns({"taken": F.when(sold, none).otherwise(F.col("units")), "added": F.when(sold, F.col("units")).otherwise(none)})

    ties = ["invoice_no", "country", "unit_price"]
    order = [F.asc("invoice_ts"), F.desc("returned"), *map(F.asc_nulls_first, ties)]
    backwards = [F.desc("invoice_ts"), F.asc("returned"), *map(F.desc_nulls_last, ties)]
    within = _with_units_left(steps.filter("stock_code is not null"), _DAY, order, backwards)

    days = within.groupBy(*_DAY).agg(F.max("missing").alias("taken"), F.sum("left").alias("added"))
    days = _with_units_left(days, _PRODUCT, [F.asc("invoice_date")], [F.desc("invoice_date")])
    kept = days.select(*[F.col(c).alias(f"_{c}") for c in _DAY], F.col("left").alias("day_left"))
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _DAY]
    left = F.least(F.col("left"), F.greatest(none, F.col("day_left") - F.col("below")))
    settled = within.filter(sold).join(kept, same_day).withColumn("left", left)

    amount = F.when(F.col("left") == F.col("units"), F.col("amount")).otherwise(money_times_count(F.col("left"), F.col("unit_price")))
    unnamed = steps.filter(sold & F.col("stock_code").isNull()).select(*ORDER_KEYS, F.col("units").alias("left"), "amount")
    in_full = whole.filter(sold).select(*ORDER_KEYS, F.col("quantity").alias("left"), F.col("line_amount").alias("amount"))
    net = settled.select(*ORDER_KEYS, "left", amount.alias("amount")).unionByName(unnamed).unionByName(in_full)
    return net.groupBy(*ORDER_KEYS).agg(F.sum("left").cast("bigint").alias("net_items"), money_sum(F.col("amount")).alias("net_amount"))
