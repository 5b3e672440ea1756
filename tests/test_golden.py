"""A 17-line extract that hits every staging rule and date boundary, with hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import features as feat
from tillroll.operators import landed, quality, reports, staging, star

# Made-up invoice lines for the test; snapshot 2011-12-09 puts the 12-month cut at
# 2010-12-09 and the 90-day cut at 2011-09-10.
GOLDEN_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1," MUG ",2,2010-12-08 10:00:00,2.5,1.0,France
1002,A1,MUG,4,2010-12-09 00:00:00,2.5,1.0,France
1003,B2,"  ",1,2011-09-10 09:00:00,10.0,1.0,Spain
1004,A1,MUG,3,2011-09-09 23:59:00,2.5,2.0,Italy
1004,A1,MUG,3,2011-09-09 23:59:00,2.5,2.0,Italy
1004,007,"FRAME 7"", OAK",1,2011-09-09 23:59:00,0.001,2.0,Italy
1005,A1,CUP,1,2010-01-03 12:00:00,3.0,3.0," "
1006,A1,,1,2011-12-08 23:59:00,2.5,4.0,Italy
1006,B2,,2,2011-12-09 00:01:00,10.0,4.0,Italy
1007,A1,MUG,2,2011-12-09 08:00:00,2.5,4.0,Italy
C1008,A1,MUG,-1,2011-10-01 10:00:00,2.5,2.0,Italy
1009,A1,MUG,0,2011-10-01 10:00:00,2.5,2.0,Italy
1010,A1,MUG,,2011-10-01 10:00:00,2.5,2.0,Italy
1011,A1,MUG,1,2011-10-01 10:00:00,0.0,2.0,Italy
1012,A1,MUG,1,2011-10-01 10:00:00,,2.0,Italy
1013,A1,MUG,1,2011-10-01 10:00:00,2.5,,Italy
1014,A1,MUG,1,,2.5,2.0,Italy"""

S = dt.date(2011, 12, 9)
LOAD_TS = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def raw(spark):
    day = dt.date(2011, 12, 10)
    rows = [("ingestion_dt=2011-12-10/golden.csv", i + 1, day, line) for i, line in enumerate(GOLDEN_CSV.split("\n"))]
    text = spark.createDataFrame(rows, "file_name string, line_no bigint, ingestion_dt date, record string")
    return landed.load_raw_csv(text).cache()


@pytest.fixture(scope="module")
def stg(raw):
    return staging.stage_lines(raw, LOAD_TS).cache()


@pytest.fixture(scope="module")
def orders(stg):
    return star.fact_orders(stg).cache()


def test_row_counts(raw, stg):
    assert raw.count() == 17
    assert stg.count() == 10
    assert staging.stage_lines_minimal(raw).count() == 11
    assert star.fact_order_items(stg).count() == 10
    assert staging.staging_rejects(raw).count() == 7


def test_profile_and_violations(stg):
    p = quality.staging_profile(stg).first()
    assert (p.rowss, p.invoices, p.customers) == (10, 7, 4)
    assert (p.min_date, p.max_date) == (dt.date(2010, 1, 3), S)
    assert p.revenue == Decimal("70.501000000")
    assert tuple(quality.staging_violations(stg).first()) == (0, 0, 0, 0)
    assert quality.latest_invoice_date(stg).first()[0] == S


def test_staged_text_and_money(stg):
    rows = {(r.invoice_no, r.stock_code): r for r in stg.collect()}
    assert rows[("1001", "A1")].description == "MUG"
    assert rows[("1003", "B2")].description is None
    assert rows[("1004", "007")].description == 'FRAME 7", OAK'
    assert rows[("1004", "007")].line_amount == Decimal("0.001000000")
    assert rows[("1005", "A1")].country is None
    assert rows[("1001", "A1")].customer_id == "1"
    assert all(r.load_ts == LOAD_TS for r in rows.values())


def test_dimensions(stg):
    customers = {r.customer_id: r for r in star.dim_customer(stg).collect()}
    assert len(customers) == 4
    c1 = customers["1"]
    assert (c1.first_purchase_date, c1.last_purchase_date, c1.lifetime_invoices) == (
        dt.date(2010, 12, 8),
        dt.date(2011, 9, 10),
        3,
    )
    assert c1.lifetime_revenue == Decimal("25.000000000") and c1.country == "France"
    assert customers["3"].country is None
    calendar = star.dim_date(stg).orderBy("date").collect()
    assert len(calendar) == 706
    assert tuple(calendar[0]) == (dt.date(2010, 1, 3), 2010, 1, 3, 1, "Sunday", "January", 53, True)


def test_products(stg):
    products = {r.stock_code: r for r in reports.product_sales(stg).collect()}
    assert (products["007"].description, products["007"].units_sold, products["007"].revenue) == (
        'FRAME 7", OAK',
        1,
        Decimal("0.001000000"),
    )
    assert (products["A1"].description, products["A1"].units_sold, products["A1"].revenue) == (
        "CUP",
        16,
        Decimal("40.500000000"),
    )
    assert (products["B2"].description, products["B2"].units_sold, products["B2"].revenue) == (
        None,
        3,
        Decimal("30.000000000"),
    )
    joined = reports.top_products(star.fact_order_items(stg), star.dim_product(stg))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, reports.product_sales(stg).collect()))


def test_orders_and_daily(stg, orders):
    rows = orders.collect()
    assert len(rows) == 8
    assert len([r for r in rows if r.invoice_no == "1006"]) == 2
    o1004 = [r for r in rows if r.invoice_no == "1004"][0]
    assert (o1004.distinct_products, o1004.total_items, o1004.order_amount) == (2, 7, Decimal("15.001000000"))
    short = star.fact_orders_line_count(stg).collect()
    assert len(short) == 8
    assert [r.total_items for r in short if r.invoice_no == "1004"] == [3]
    daily = {r.date: r for r in reports.sales_daily(orders).collect()}
    assert len(daily) == 7
    d = daily[S]
    assert (d.orders, d.customers, d.revenue, d.aov) == (2, 1, Decimal("25.000000000"), Decimal("12.500000000"))


def test_customer_features(orders):
    got = {r.customer_id: tuple(r)[1:] for r in feat.customer_features(orders, S).collect()}
    m = Decimal
    assert got == {
        "1": (90, 3, 2, m("20.000000000"), m("25.000000000"), m("10.000000000"), 276, 2, 1),
        "2": (91, 1, 1, m("15.001000000"), m("15.001000000"), m("15.001000000"), 0, 1, 0),
        "3": (705, 1, 0, m("0E-9"), m("3.000000000"), None, 0, 1, 0),
        "4": (0, 2, 2, m("27.500000000"), m("27.500000000"), m("13.750000000"), 1, 1, 1),
    }
    profile = feat.features_profile(feat.customer_features(orders, S)).first()
    assert tuple(profile) == (4, 0, 705, Decimal("15.625250000"), 0.5)
    dist = {r.is_active_90d: (r.n, r.share) for r in feat.label_distribution(feat.customer_features(orders, S)).collect()}
    assert dist == {0: (2, 0.5), 1: (2, 0.5)}
    assert tuple(feat.feature_null_audit(feat.customer_features(orders, S)).first()) == (0, 0, 0, 0)
    core = feat.customer_features_core(orders, S)
    assert core.columns == feat.CORE_FEATURE_COLUMNS


def test_snapshot_edges(spark, orders):
    # 2012-02-29 minus 12 months clamps to 2011-02-28; every order is then in the past.
    later = {r.customer_id: r for r in feat.customer_features(orders, dt.date(2012, 2, 29)).collect()}
    assert later["4"].recency_days == 82 and later["4"].is_active_90d == 1
    # An order after the snapshot gives a negative recency and counts as recent.
    early = {r.customer_id: r for r in feat.customer_features(orders, dt.date(2011, 12, 1)).collect()}
    assert early["4"].recency_days == -8 and early["4"].is_active_90d == 1 and early["4"].frequency_12m == 2


def test_multi_snapshot_equals_single(spark, orders):
    requests = spark.createDataFrame(
        [(1, S, 12, 90), (2, dt.date(2012, 2, 29), 12, 90), (3, S, 6, 30), (4, dt.date(2010, 6, 30), 24, 180)],
        "snapshot_id bigint, snapshot_date date, lookback_months int, active_days int",
    )
    multi = feat.customer_features_multi_snapshot(orders, requests)
    for sid, day, months, days in requests.collect():
        one = sorted(map(tuple, feat.customer_features(orders, day, months, days).collect()))
        got = sorted(tuple(r)[2:] for r in multi.filter(multi.snapshot_id == sid).collect())
        assert got == one


def test_multi_snapshot_in_slices_and_empty(spark, orders, monkeypatch):
    requests = spark.createDataFrame(
        [(1, S, 12, 90), (2, dt.date(2012, 2, 29), 12, 90), (3, S, 6, 30), (4, None, 12, 90), (5, S, 0, 0)],
        "snapshot_id bigint, snapshot_date date, lookback_months int, active_days int",
    )
    whole = sorted(map(tuple, feat.customer_features_multi_snapshot(orders, requests).collect()), key=repr)
    # A request without a date still gets one row per customer, with nothing recent.
    undated = [r for r in whole if r[0] == 4]
    assert len(undated) == orders.select("customer_id").distinct().count()
    assert all(r[5] == 0 and r[3] is None for r in undated)
    monkeypatch.setattr(feat, "MAX_REQUESTS_PER_PASS", 2)
    sliced = sorted(map(tuple, feat.customer_features_multi_snapshot(orders, requests).collect()), key=repr)
    assert sliced == whole
    assert feat.customer_features_multi_snapshot(orders, requests.limit(0)).count() == 0


def test_multi_snapshot_pairs_no_orders_with_requests(spark, orders):
    requests = spark.createDataFrame([(1, S, 12, 90)], "snapshot_id bigint, snapshot_date date, lookback_months int, active_days int")
    plan = feat.customer_features_multi_snapshot(orders, requests)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_forward_features(orders):
    fwd = {r.customer_id: r for r in feat.forward_activity_features(orders, dt.date(2011, 9, 10)).collect()}
    # Customer 4 only orders after the snapshot and so has no row.
    assert set(fwd) == {"1", "2", "3"}
    assert fwd["1"].recency_days == 0 and fwd["1"].active_next_90d == 0
    assert fwd["2"].recency_days == 1 and fwd["2"].total_orders == 1
