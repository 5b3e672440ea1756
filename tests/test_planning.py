"""Planning reports against plain step-by-step versions, and jobs run as of a past day."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shuffles import moved_rows
from tillroll.operators import demand, reports, returns, staging, star
from tillroll.plans import jobs, landing, reporting
from tillroll.sources.tables import RAW_LINE_SCHEMA, invoice_lines

LANDED = dt.date(2011, 12, 10)


def nulls_first(value):
    return (value is not None, value if value is not None else 0)


def net_by_stack(lines) -> dict:
    """Units and amounts left per order when single returns walk down a stack of sales."""
    net, stacks = {}, defaultdict(list)
    ties = ("invoice_no", "country", "unit_price")
    events = sorted(lines, key=lambda r: (r["invoice_ts"], not r["returned"], *[nulls_first(r[c]) for c in ties]))
    for r in events:
        stack = stacks[r["customer_id"], r["stock_code"]]
        if not r["returned"]:
            stack.append([r["quantity"], r["unit_price"], (r["invoice_no"], r["invoice_date"], r["customer_id"], r["country"])])
            continue
        units = r["quantity"] if r["stock_code"] is not None else 0
        for sale in reversed(stack):
            cancelled = min(units, sale[0])
            sale[0] -= cancelled
            units -= cancelled
    for stack in stacks.values():
        for units, price, order in stack:
            items, amount = net.get(order, (0, Decimal(0)))
            net[order] = items + units, amount + units * price
    return net


def random_lines(seed: int) -> list[tuple]:
    """Made-up lines of few customers and products, so that sales and returns often meet."""
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        when = dt.datetime(2011, 11, rng.randint(1, 6), rng.randint(9, 11), 0)
        units = rng.choice([-7, -3, -2, -1, 0, 1, 2, 3, 5])
        invoice, code = rng.choice([None, "1", "2", "C3", "é"]), rng.choice([None, "A", "a", "B"])
        rows.append((invoice, code, "x", units, when, rng.choice([0.5, 2.25, 0.0]), rng.choice([1.0, 2.0, float("nan")]), rng.choice([None, "UK", "FR"]), LANDED))
    return rows


@pytest.mark.parametrize("source", ["random", "odd"])
def test_returns_cancel_the_latest_units(spark, data_dir, source):
    raw = spark.createDataFrame(random_lines(7), RAW_LINE_SCHEMA) if source == "random" else invoice_lines(spark, os.path.join(data_dir, "odd"))
    lines = returns.sales_and_returns(raw)
    got = {tuple(r)[:4]: (r.net_items, r.net_amount) for r in returns.orders_net_of_returns(lines).collect()}
    assert got == net_by_stack([r.asDict() for r in lines.collect()])


def test_orders_without_returns_equal_the_order_fact(spark):
    raw = spark.createDataFrame([r for r in random_lines(8) if r[3] >= 0], RAW_LINE_SCHEMA)
    fact = star.fact_orders(staging.stage_lines(raw)).drop("distinct_products")
    net = returns.orders_net_of_returns(returns.sales_and_returns(raw))
    assert Counter(map(tuple, net.collect())) == Counter(map(tuple, fact.collect()))
    assert returns.orders_net_of_returns(returns.sales_and_returns(raw.limit(0))).count() == 0


def test_demand_is_smoothed_with_the_best_weight(spark, data_dir):
    staged = staging.stage_lines(invoice_lines(spark, os.path.join(data_dir, "odd")))
    until = dt.date(2011, 12, 9)
    weekly = defaultdict(Counter)
    for r in staged.select("stock_code", "invoice_date", "quantity").collect():
        monday = r.invoice_date - dt.timedelta(r.invoice_date.weekday())
        if r.stock_code is not None and monday + dt.timedelta(6) <= until:
            weekly[r.stock_code][monday] += r.quantity
    got = {r.stock_code: r for r in demand.forecast_product_demand(staged, until).collect()}
    assert got.keys() == weekly.keys()
    for code, sold in weekly.items():
        weeks = (dt.date(2011, 11, 28) - min(sold)).days // 7 + 1
        units = [sold[min(sold) + dt.timedelta(7 * week)] for week in range(weeks)]
        tried = []
        for weight in range(1, 10):
            level, errors = sum(units) / weeks, 0.0
            for u in units:
                errors += (u - level) ** 2
                level += weight / 10 * (u - level)
            tried.append((errors, level))
        least = min(tried)[0]
        errors, level = next(one for one in tried if one[0] <= least * (1 + 1e-9))
        assert got[code].weeks == weeks
        assert math.isclose(got[code].forecast_units, level, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[code].typical_error, math.sqrt(errors / weeks), rel_tol=1e-9, abs_tol=1e-9)


def test_steady_demand_is_expected_to_go_on(spark):
    # Made-up sales of 3 units every Sunday, and one line after the last whole week.
    sundays = [dt.datetime(2011, 11, day, 10) for day in (6, 13, 20, 27)] + [dt.datetime(2011, 12, 4, 10)]
    rows = [("1", "A", "x", 3, when, 1.0, 1.0, "UK", LANDED) for when in sundays] + [("2", "A", "x", 99, dt.datetime(2011, 12, 5), 1.0, 1.0, "UK", LANDED)]
    staged = staging.stage_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    assert [tuple(r) for r in demand.forecast_product_demand(staged, dt.date(2011, 12, 9)).collect()] == [("A", 5, 3.0, 0.0)]
    assert demand.forecast_product_demand(staged, dt.date(2011, 12, 11)).first().weeks == 6


def test_recommendations_follow_the_strongest_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r.customer_id, r.position): (r.stock_code, r.confidence, r.because_of) for r in reporting.recommend_products(spark, folder).collect()}
    lines = staging.stage_lines(invoice_lines(spark, folder)).filter("stock_code is not null").select("customer_id", "invoice_no", "stock_code").distinct().collect()
    baskets, bought = defaultdict(set), defaultdict(set)
    for customer, invoice, code in lines:
        bought[customer].add(code)
        if invoice is not None:
            baskets[invoice].add(code)
    single = Counter(code for codes in baskets.values() for code in codes)
    both = Counter((a, b) for codes in baskets.values() for a in codes for b in codes if a != b)
    partners = defaultdict(list)
    for (a, b), n in both.items():
        if n / len(baskets) >= 0.001:
            partners[a].append((b, n / single[a]))
    expected = {}
    for customer, codes in bought.items():
        best = {}
        for a in sorted(codes):
            for b, confidence in partners[a]:
                if b not in codes and confidence > best.get(b, (0.0,))[0]:
                    best[b] = confidence, a
        for position, b in enumerate(sorted(best, key=lambda b: (-best[b][0], b))[:10], 1):
            expected[customer, position] = b, *best[b]
    assert got == expected


def test_nothing_is_recommended_without_pairs(spark):
    # Made-up lines of one customer whose only order holds one product.
    staged = staging.stage_lines(spark.createDataFrame([("1", "A", "x", 1, dt.datetime(2011, 5, 1), 1.0, 1.0, "UK", LANDED)], RAW_LINE_SCHEMA))
    pairs = reports.products_bought_together(reports.basket_items(staged))
    assert reports.recommend_products(staged, pairs).count() == 0


def test_recommending_does_not_move_every_partner_of_a_product(spark):
    # Made-up pairs: 60 products that all go together, the higher numbers best. Most customers have bought five
    # of them, the last one the 55 best.
    pairs = spark.sql("""
        select string(a.id) product_a, string(b.id) product_b, b.id / 100 confidence_ab, a.id / 100 confidence_ba
        from range(10, 70) a join range(10, 70) b on a.id < b.id""").localCheckpoint()
    items = spark.sql("""
        select string(c.id) customer_id, string(p.id) stock_code from range(1001) c join range(10, 70) p
        on if(c.id = 1000, p.id >= 15, (c.id + p.id) % 12 = 0)""").localCheckpoint()
    found = reports.recommend_products(items, pairs).localCheckpoint()
    assert found.count() == 10_005
    last = found.filter("customer_id = '1000'").orderBy("position").collect()
    assert [(r.stock_code, r.because_of, r.confidence) for r in last] == [(str(p), "15", p / 100) for p in (14, 13, 12, 11, 10)]
    assert moved_rows(reports.recommend_products(items, pairs)) < 40_000


def test_unknown_revenue_is_no_day_without_sales(spark):
    # Made-up lines: the first day's price is too large for money, the second day has no sales.
    rows = [(str(day), "A", "x", 1, dt.datetime(2011, 5, day), price, 1.0, "UK", LANDED) for day, price in ((1, 1e35), (3, 2.0))]
    staged = staging.stage_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    days = reports.sales_calendar(star.dim_date(staged), reports.sales_daily(star.fact_orders(staged))).orderBy("date")
    assert [(r.orders, r.revenue) for r in days.collect()] == [(1, None), (0, Decimal(0)), (1, Decimal(2))]


def test_jobs_can_run_as_of_a_past_day(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    landed = sorted(r[0] for r in invoice_lines(spark, folder).select("ingestion_dt").distinct().collect())
    day = landed[len(landed) // 2]
    early = staging.stage_lines(invoice_lines(spark, folder).filter(f"ingestion_dt <= '{day}'"))
    got = {r.customer_id for r in jobs.daily_refresh(spark, folder, day).collect()}
    assert got and got <= {r[0] for r in early.select("customer_id").distinct().collect()}

    every = landing.load_raw_csv(spark, folder).groupBy("ingestion_dt").count().collect()
    day = sorted(r[0] for r in every)[len(every) // 2]
    some = landing.load_raw_csv(spark, folder, day).groupBy("ingestion_dt").count().collect()
    assert sorted(some) == sorted(r for r in every if r[0] <= day)


def test_sales_without_returns_are_only_summed_by_order(spark):
    # Made-up lines: one order of 4,000 products, one of which is sent back.
    lines = spark.range(4000).selectExpr(
        "'1' invoice", "string(id) stock_code", "'MUG' description", "2L quantity", "timestamp_ntz'2011-05-01 10:00:00' invoice_time",
        "2.5D price", "1D customer_no", "'UK' country", "date'2011-05-01' ingestion_dt",
    )
    back = lines.filter("stock_code = '7'").selectExpr(
        "'C2' invoice", "stock_code", "description", "-1L quantity", "timestamp_ntz'2011-05-02 10:00:00' invoice_time",
        "price", "customer_no", "country", "ingestion_dt",
    )
    net = returns.orders_net_of_returns(returns.sales_and_returns(lines.unionByName(back)))
    assert [(r.net_items, r.net_amount) for r in net.collect()] == [(7999, Decimal("19997.5"))]
    assert moved_rows(net) < 200
