"""Weekly demand forecasts per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = [tenth / 10 for tenth in range(1, 10)]
TIE = 1e-9  # sums of squared errors this close, relatively, count as equal


def _smoothed(units: Column, start: Column, weight: float) -> Column:
    """The last expectation and the squared errors of smoothing ``units`` with ``weight``."""

    def step(state: Column, sold: Column) -> Column:
        error = sold - state["level"]
        return F.struct((state["level"] + weight * error).alias("level"), (state["errors"] + error * error).alias("errors"))

    return F.aggregate(units, F.struct(start.alias("level"), F.lit(0.0).alias("errors")), step)


def forecast_product_demand(staged: DataFrame, until: dt.date) -> DataFrame:
    """Units that each product is expected to sell in a coming week, and the usual error.

    Weeks run from Monday to Sunday and count if they end by ``until``, from the product's
    first sale on; weeks without sales count as 0. The forecast is simple exponential
    smoothing that starts at the mean, with the weight that would have predicted the past
    weeks best (the smallest of equals). Lines without a stock code are left out.

    Lines are summed per product and week before a product's weeks are put in one row,
    whose length the calendar bounds.
    """
    end = F.date_trunc("week", F.date_add(F.lit(until), 1)).cast("date")  # the first day that is too late
    week = F.floor(F.datediff(F.date_sub(end, 1), "invoice_date") / 7).cast("int")  # 0 is the last week
    sales = staged.filter((F.col("invoice_date") < end) & F.col("stock_code").isNotNull())
    weekly = sales.groupBy("stock_code", week.alias("ago")).agg(F.sum("quantity").cast("double").alias("units"))
    history = weekly.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("sold"),
        (F.max("ago") + 1).cast("bigint").alias("weeks"),
        F.sum("units").alias("total"),
    )
    ago = F.sequence(F.col("weeks").cast("int") - 1, F.lit(0), F.lit(-1))
    filled = history.withColumn("units", F.transform(ago, lambda at: F.coalesce(F.try_element_at("sold", at), F.lit(0.0))))
    mean = F.col("total") / F.col("weeks")
    tried = filled.withColumn("tried", F.array(*[_smoothed(F.col("units"), mean, weight) for weight in WEIGHTS]))
    least = tried.withColumn("least", F.array_min(F.transform("tried", lambda one: one["errors"])))
    best = least.withColumn("best", F.filter("tried", lambda one: one["errors"] <= F.col("least") * (1 + TIE))[0])
    return best.select(
        "stock_code",
        "weeks",
        F.col("best.level").alias("forecast_units"),
        F.sqrt(F.col("best.errors") / F.col("weeks")).alias("typical_error"),
    )
