"""Recency, frequency and monetary (RFM) features per customer at a snapshot date.

With snapshot date S, an order is *recent* when its invoice date is on or after
S minus the look-back in calendar months (month ends clamp, so 2012-02-29 minus
12 months is 2011-02-28). There is no upper bound: orders after S count as recent
and give a negative recency. The label ``is_active_90d`` is 1 when the last
invoice date is on or after S minus the activity window in days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, money_per_count, money_sum

REFERENCE_SNAPSHOT = dt.date(2011, 12, 9)

FEATURE_COLUMNS = [
    "customer_id",
    "recency_days",
    "total_orders",
    "frequency_12m",
    "monetary_12m",
    "lifetime_revenue",
    "avg_order_value_12m",
    "customer_lifetime_days",
    "active_months",
    "is_active_90d",
]
CORE_FEATURE_COLUMNS = [
    "customer_id",
    "recency_days",
    "total_orders",
    "frequency_12m",
    "monetary_12m",
    "is_active_90d",
]
MODEL_FEATURES = ["total_orders", "frequency_12m", "monetary_12m"]


def _finish(
    snapshot: Column, active_cut: Column, last: Column, first: Column, monetary: Column, frequency: Column
) -> dict[str, Column]:
    return {
        "recency_days": F.datediff(snapshot, last).cast("bigint"),
        "monetary_12m": F.coalesce(monetary, F.lit(0).cast(MONEY)).cast(MONEY),
        "frequency_12m": F.coalesce(frequency, F.lit(0)).cast("bigint"),
        "avg_order_value_12m": money_per_count(F.coalesce(monetary, F.lit(0).cast(MONEY)), frequency),
        "customer_lifetime_days": F.datediff(last, first).cast("bigint"),
        "is_active_90d": F.when(last >= active_cut, 1).otherwise(0).cast("bigint"),
    }


def customer_features(
    orders: DataFrame,
    snapshot_date: dt.date = REFERENCE_SNAPSHOT,
    lookback_months: int = 12,
    active_days: int = 90,
) -> DataFrame:
    """The ten-column feature row per customer, from the order fact, in one aggregation."""
    s = F.lit(snapshot_date)
    recent = F.col("invoice_date") >= F.add_months(s, -lookback_months)
    agg = orders.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last"),
        F.min("invoice_date").alias("first"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct(F.when(recent, F.col("invoice_no"))).alias("frequency"),
        money_sum(F.when(recent, F.col("order_amount"))).alias("monetary"),
        money_sum(F.col("order_amount")).alias("lifetime_revenue"),
        F.count_distinct(F.trunc("invoice_date", "month")).alias("active_months"),
    )
    done = _finish(s, F.date_sub(s, active_days), F.col("last"), F.col("first"), F.col("monetary"), F.col("frequency"))
    return agg.select(
        "customer_id",
        done["recency_days"].alias("recency_days"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        done["frequency_12m"].alias("frequency_12m"),
        done["monetary_12m"].alias("monetary_12m"),
        F.col("lifetime_revenue").cast(MONEY).alias("lifetime_revenue"),
        done["avg_order_value_12m"].alias("avg_order_value_12m"),
        done["customer_lifetime_days"].alias("customer_lifetime_days"),
        F.col("active_months").cast("bigint").alias("active_months"),
        done["is_active_90d"].alias("is_active_90d"),
    )


def customer_features_core(
    orders: DataFrame,
    snapshot_date: dt.date = REFERENCE_SNAPSHOT,
    lookback_months: int = 12,
    active_days: int = 90,
) -> DataFrame:
    """The six-column snapshot the daily job writes; Catalyst prunes the unused aggregates."""
    return customer_features(orders, snapshot_date, lookback_months, active_days).select(*CORE_FEATURE_COLUMNS)


# Snapshot requests are a short list of dates by nature. The list is counted and
# handed to every task as one constant array, so this bounds its size; a longer
# list is processed in slices of at most this many requests.
MAX_REQUESTS_PER_PASS = 2_000


def customer_features_multi_snapshot(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Features for every requested (snapshot date, look-back, activity window) at once.

    Only recency, the recent-window counts and the label depend on the request;
    first and last dates, order counts, lifetime revenue and active months do not,
    because the recent window has no upper bound. So the request-independent part
    is one aggregation per customer, which is then expanded to one row per request
    from the size-checked request list (the output is that grid by definition).

    The recent part never pairs orders with requests. Orders are reduced to one
    row per customer and day carrying the day's revenue and the invoices that end
    on that day; a running sum from the latest day backwards gives, for every day,
    the revenue and invoice count on or after it. Each grid row then takes the
    running value of the earliest day on or after its cut, found by one sort of
    the customer's days and requests together. A customer has at most one row per
    calendar day plus one per request there, however many orders it holds.
    """
    reqs = requests.select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.add_months(F.col("snapshot_date"), -F.col("lookback_months")).alias("recent_cut"),
        F.date_sub(F.col("snapshot_date"), F.col("active_days")).alias("active_cut"),
    )
    n_requests = reqs.count()
    if n_requests <= MAX_REQUESTS_PER_PASS:
        return _multi_snapshot(orders, reqs.collect())
    n_slices = n_requests // MAX_REQUESTS_PER_PASS + 1
    ranked = reqs.withColumn("slice", F.floor(F.percent_rank().over(Window.orderBy("snapshot_id")) * n_slices))
    parts = [
        _multi_snapshot(orders, ranked.filter(F.col("slice") == s).drop("slice").collect()) for s in range(n_slices + 1)
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _request_array(rows: list) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(r["snapshot_id"]).cast("bigint").alias("snapshot_id"),
                F.lit(r["snapshot_date"]).cast("date").alias("snapshot_date"),
                F.lit(r["recent_cut"]).cast("date").alias("recent_cut"),
                F.lit(r["active_cut"]).cast("date").alias("active_cut"),
            )
            for r in rows
        ]
    )


def _multi_snapshot(orders: DataFrame, rows: list) -> DataFrame:
    base = orders.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last"),
        F.min("invoice_date").alias("first"),
        F.count_distinct("invoice_no").cast("bigint").alias("total_orders"),
        money_sum(F.col("order_amount")).alias("lifetime_revenue"),
        F.count_distinct(F.trunc("invoice_date", "month")).cast("bigint").alias("active_months"),
    )
    empty = {"snapshot_id": None, "snapshot_date": None, "recent_cut": None, "active_cut": None}
    grid = base.select("*", F.explode(_request_array(rows or [empty])).alias("r")).select(
        *base.columns, "r.snapshot_id", "r.snapshot_date", "r.recent_cut", "r.active_cut"
    )
    if not rows:
        grid = grid.filter(F.lit(False))

    dated = orders.filter(F.col("invoice_date").isNotNull())
    day_amount = dated.groupBy("customer_id", "invoice_date").agg(money_sum(F.col("order_amount")).alias("amount"))
    # An invoice is recent when any of its rows is, i.e. when its last day is.
    day_invoices = (
        dated.filter(F.col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.max("invoice_date").alias("invoice_date"))
        .groupBy("customer_id", "invoice_date")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    days = day_amount.join(day_invoices, ["customer_id", "invoice_date"], "left")
    latest_first = Window.partitionBy("customer_id").orderBy(F.col("invoice_date").desc())
    running = days.select(
        "customer_id",
        F.col("invoice_date").alias("key"),
        F.lit(1).alias("side"),
        F.sum("amount").over(latest_first).cast(MONEY).alias("amount_after"),
        F.coalesce(F.sum("invoices").over(latest_first), F.lit(0)).cast("bigint").alias("invoices_after"),
    )
    # Days sort before requests on the same date so that a cut picks its own day.
    sweep = grid.select(
        *grid.columns, F.col("recent_cut").alias("key"), F.lit(2).alias("side")
    ).unionByName(running, allowMissingColumns=True)
    upto = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("key").desc(), F.col("side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = sweep.select(
        "*",
        F.last("amount_after", ignorenulls=True).over(upto).alias("monetary_from"),
        F.last("invoices_after", ignorenulls=True).over(upto).alias("frequency_from"),
    ).filter(F.col("side") == 2)
    has_cut = F.col("recent_cut").isNotNull()
    joined = swept.select(
        "*",
        F.when(has_cut, F.col("monetary_from")).alias("monetary"),
        F.when(has_cut, F.col("frequency_from")).alias("frequency"),
    )
    done = _finish(
        F.col("snapshot_date"), F.col("active_cut"), F.col("last"), F.col("first"), F.col("monetary"), F.col("frequency")
    )
    return joined.select(
        "snapshot_id",
        "snapshot_date",
        "customer_id",
        done["recency_days"].alias("recency_days"),
        "total_orders",
        done["frequency_12m"].alias("frequency_12m"),
        done["monetary_12m"].alias("monetary_12m"),
        F.col("lifetime_revenue").cast(MONEY).alias("lifetime_revenue"),
        done["avg_order_value_12m"].alias("avg_order_value_12m"),
        done["customer_lifetime_days"].alias("customer_lifetime_days"),
        "active_months",
        done["is_active_90d"].alias("is_active_90d"),
    )


def forward_activity_features(
    orders: DataFrame,
    snapshot_date: dt.date = REFERENCE_SNAPSHOT,
    lookback_months: int = 12,
    horizon_days: int = 90,
) -> DataFrame:
    """Leak-free training rows: features from orders up to S, label from the next 90 days.

    One row per customer with an order on or before S; ``active_next_90d`` is 1 when
    the customer orders in (S, S + horizon]. One aggregation with conditional parts.
    """
    s = F.lit(snapshot_date)
    d = F.col("invoice_date")
    past = d <= s
    recent = past & (d >= F.add_months(s, -lookback_months))
    ahead = (d > s) & (d <= F.date_add(s, horizon_days))
    agg = orders.groupBy("customer_id").agg(
        F.max(F.when(past, d)).alias("last"),
        F.count_distinct(F.when(past, F.col("invoice_no"))).alias("total_orders"),
        F.count_distinct(F.when(recent, F.col("invoice_no"))).alias("frequency"),
        money_sum(F.when(recent, F.col("order_amount"))).alias("monetary"),
        F.max(ahead.cast("int")).alias("ahead"),
    )
    return agg.filter(F.col("last").isNotNull()).select(
        "customer_id",
        F.datediff(s, F.col("last")).cast("bigint").alias("recency_days"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("frequency").cast("bigint").alias("frequency_12m"),
        F.coalesce(F.col("monetary"), F.lit(0).cast(MONEY)).cast(MONEY).alias("monetary_12m"),
        F.coalesce(F.col("ahead"), F.lit(0)).cast("bigint").alias("active_next_90d"),
    )


def forward_features_at(orders: DataFrame, requests: list[tuple[int, dt.date, int, int]]) -> DataFrame:
    """``forward_activity_features`` at many dates, from one pass over the orders.

    ``requests`` lists ``(request, snapshot date, look-back months, horizon days)``; the
    result has their number in ``request``. Orders are first reduced to one row per
    customer and day with the day's revenue, and one per customer and set of days with
    the number of invoices that fall on just these; only those rows are compared with
    the requests.
    """
    by_day = orders.groupBy("customer_id", "invoice_date").agg(money_sum(F.col("order_amount")).alias("amount"))
    invoices = orders.filter(F.col("invoice_no").isNotNull()).groupBy("customer_id", "invoice_no")
    by_days = invoices.agg(F.sort_array(F.collect_set("invoice_date")).alias("days")).groupBy("customer_id", "days").agg(F.count(F.lit(1)).alias("invoices"))
    reduced = by_day.select("customer_id", F.array("invoice_date").alias("days"), "amount").unionByName(by_days, allowMissingColumns=True)
    asked = F.array(
        *[
            F.struct(
                F.lit(number).cast("bigint").alias("request"),
                F.lit(day).alias("at"),
                F.add_months(F.lit(day), -months).alias("since"),
                F.date_add(F.lit(day), horizon).alias("until"),
            )
            for number, day, months, horizon in requests
        ]
    )
    rows = reduced.select("*", F.inline(asked))

    def falls(low: Column | None, high: Column) -> Column:
        return F.exists("days", lambda d: (d <= high) if low is None else (d >= low) & (d <= high))

    past, recent = falls(None, F.col("at")), falls(F.col("since"), F.col("at"))
    ahead = falls(F.date_add("at", 1), F.col("until"))
    found = rows.groupBy("request", "at", "customer_id").agg(
        F.max(F.when(F.col("invoices").isNull() & past, F.col("days")[0])).alias("last"),
        F.sum(F.when(past, F.col("invoices"))).alias("total_orders"),
        F.sum(F.when(recent, F.col("invoices"))).alias("frequency"),
        money_sum(F.when(recent, F.col("amount"))).alias("monetary"),
        F.max(ahead.cast("int")).alias("ahead"),
    )
    return found.filter(F.col("last").isNotNull()).select(
        "request",
        "customer_id",
        F.datediff("at", "last").cast("bigint").alias("recency_days"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency_12m"),
        F.coalesce("monetary", F.lit(0)).cast(MONEY).alias("monetary_12m"),
        F.coalesce("ahead", F.lit(0)).cast("bigint").alias("active_next_90d"),
    )


def features_profile(features: DataFrame) -> DataFrame:
    """Customer count, recency range, mean recent spend and share of active customers."""
    agg = features.agg(
        F.count(F.lit(1)).alias("nb_customers"),
        F.min("recency_days").cast("bigint").alias("min_recency"),
        F.max("recency_days").cast("bigint").alias("max_recency"),
        money_sum(F.col("monetary_12m")).alias("monetary_sum"),
        F.count("monetary_12m").alias("monetary_n"),
        F.avg(F.col("is_active_90d").cast("double")).alias("active_rate"),
    )
    return agg.select(
        "nb_customers",
        "min_recency",
        "max_recency",
        money_per_count(F.col("monetary_sum"), F.col("monetary_n")).alias("avg_monetary"),
        F.col("active_rate").cast("double").alias("active_rate"),
    )


def features_preview(features: DataFrame, n: int = 10) -> DataFrame:
    """``n`` feature rows, the first by customer id, for a repeatable look."""
    return features.orderBy("customer_id").limit(n)


def feature_null_audit(features: DataFrame) -> DataFrame:
    """Missing values in the four model features."""
    return features.agg(
        *[
            F.count_if(F.col(c).isNull()).alias(name)
            for c, name in [
                ("recency_days", "null_recency"),
                ("total_orders", "null_total_orders"),
                ("frequency_12m", "null_frequency_12m"),
                ("monetary_12m", "null_monetary_12m"),
            ]
        ]
    )


def feature_invariant_check(features: DataFrame) -> DataFrame:
    """Rows breaking the laws the feature definitions imply, and rows dated after S."""
    expected_label = F.when(F.col("recency_days") <= 90, 1).otherwise(0)
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("frequency_12m") > F.col("total_orders")).alias("freq_above_total"),
        F.count_if(~F.col("is_active_90d").eqNullSafe(expected_label)).alias("label_mismatch"),
        F.count_if(F.col("monetary_12m") > F.col("lifetime_revenue")).alias("monetary_above_lifetime"),
        F.count_if(F.col("recency_days") < 0).alias("negative_recency"),
    )


def label_distribution(features: DataFrame, label: str = "is_active_90d") -> DataFrame:
    """Customers per label value and each value's share of all rows, to 4 decimals.

    The grouped result has one row per class, so the grand total over it is a
    window on a handful of rows.
    """

    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("bigint").alias(label),
        "n",
        F.round(F.col("n") / total, 4).cast("double").alias("share"),
    )


def customer_behaviour_features(stg: DataFrame) -> DataFrame:
    """Order rhythm and basket shape per customer, from staged lines.

    ``mean_gap_days`` is the mean number of days between consecutive order days,
    which equals (last - first) / (order days - 1), and ``last_gap_days`` the gap
    between the last two order days. Both come from one aggregation: the last two
    order days are taken from the customer's set of order days, whose size is
    bounded by the calendar span, so no customer's orders are ever sorted or
    windowed in one task, however many orders it has.
    """
    agg = stg.groupBy("customer_id").agg(
        F.count_distinct("invoice_date").alias("order_days"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.slice(F.sort_array(F.collect_set("invoice_date"), asc=False), 1, 2).alias("last_two"),
    )
    two = F.col("order_days") >= 2
    return agg.select(
        "customer_id",
        F.col("order_days").cast("bigint").alias("order_days"),
        F.col("orders").cast("bigint").alias("orders"),
        F.when(two, F.datediff("last", "first") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"),
        F.when(two, F.datediff(F.col("last_two")[0], F.col("last_two")[1])).cast("bigint").alias("last_gap_days"),
        F.when(F.col("orders") > 0, F.col("lines") / F.col("orders")).cast("double").alias("avg_lines_per_order"),
        F.when(F.col("orders") > 0, F.col("units") / F.col("orders")).cast("double").alias("avg_units_per_order"),
        F.col("distinct_products").cast("bigint").alias("distinct_products"),
    )


def customer_rfm_scores(features: DataFrame, groups: int = 5) -> DataFrame:
    """Scores from 1 to ``groups`` for recency, recent orders and recent spend.

    A score is 1 plus the whole part of ``groups`` times the share of customers with a
    strictly worse value, so equal values score alike; a missing amount is the worst.
    Customers are counted per value, and the values are ranked in ranges of about equal
    numbers of values, so no task ranks all customers. The few values at which a score
    rises are all that reaches the driver.
    """
    measures = {
        "r": -F.col("recency_days").cast(MONEY),
        "f": F.col("frequency_12m").cast(MONEY),
        "m": F.coalesce(F.col("monetary_12m"), F.lit(-1).cast(MONEY)),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast(MONEY).alias("value")) for name, value in measures.items()])
    counts = features.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    edges = counts.groupBy("measure").agg(F.percentile_approx("value", [i / 200 for i in range(1, 200)]).alias("edges"))
    ranged = counts.join(edges, "measure").select("measure", "value", "n", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("range"))
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy("measure", "range")
        .agg(F.sum("n").alias("in_range"))
        .select("measure", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("skipped"), F.sum("in_range").over(Window.partitionBy("measure")).alias("all"))
    )
    lower = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = ranged.join(totals, ["measure", "range"]).withColumn("worse", F.col("skipped") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
    rises = [F.min(F.when(groups * F.col("worse") >= k * F.col("all"), F.col("value"))).alias(f"from_{k + 1}") for k in range(1, groups)]
    found = {row["measure"]: [v for v in row[1:] if v is not None] for row in worse.groupBy("measure").agg(*rises).collect()}

    def score(name: str) -> Column:
        total = F.lit(1)
        for start in found.get(name, []):
            total = total + (measures[name] >= F.lit(start)).cast("int")
        return total.cast("int").alias(f"{name}_score")

    scores = features.select("customer_id", score("r"), score("f"), score("m"))
    return scores.withColumn("rfm_segment", F.concat("r_score", "f_score", "m_score"))
