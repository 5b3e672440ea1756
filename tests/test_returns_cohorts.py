"""Returns netting and retention cohorts on small hand-built lines with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import reports, staging
from tillroll.sources.tables import RAW_LINE_SCHEMA

D = dt.date(2011, 7, 1)


def t(month: int, day: int = 3) -> dt.datetime:
    return dt.datetime(2011, month, day, 10, 0)


def test_returns_are_netted_per_product_and_month(spark):
    # Made-up lines: sales and cancellations of two codes, plus lines neither side keeps.
    rows = [
        ("1", "A", "mug", 3, t(5), 2.5, 1.0, "UK", D),
        ("2", "A", "mug", 1, t(5, 20), 2.5, 2.0, "UK", D),
        ("C3", "A", "mug", -1, t(5, 21), 2.5, 1.0, "UK", D),
        ("C4", "B", "cup", -2, t(6), 1.25, 1.0, "UK", D),
        ("C5", None, "x", -1, t(6), 4.0, 1.0, "UK", D),
        ("6", "A", "mug", -5, t(5), 2.5, 1.0, "UK", D),
        ("C7", "A", "mug", -1, t(5), float("nan"), 1.0, "UK", D),
        ("C8", "A", "mug", -1, t(5), 2.5, None, "UK", D),
        ("C9", "A", "mug", -1, None, 2.5, 1.0, "UK", D),
        ("A10", "A", "adjust", 1, t(5), -3.0, None, "UK", D),
        ("C11", "A", "mug", 2, t(5), 2.5, 1.0, "UK", D),
    ]
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    got = {(r.stock_code, r.month): r for r in reports.product_returns(raw).collect()}
    assert set(got) == {("A", dt.date(2011, 5, 1)), ("B", dt.date(2011, 6, 1)), (None, dt.date(2011, 6, 1))}

    a = got[("A", dt.date(2011, 5, 1))]
    # Lines 1, 2 and the positive C11 are sales (staging keeps them); C3 is the only valid return.
    assert (a.units_sold, a.units_returned, a.net_units, a.return_lines) == (6, 1, 5, 1)
    assert a.revenue == Decimal("15.000000000") and a.refunds == Decimal("2.500000000")
    assert a.net_revenue == Decimal("12.500000000")
    assert abs(a.return_rate - 1 / 6) < 1e-12

    b = got[("B", dt.date(2011, 6, 1))]
    assert (b.units_sold, b.units_returned, b.net_units) == (0, 2, -2)
    assert b.revenue == Decimal(0) and b.refunds == Decimal("2.500000000") and b.return_rate is None

    # Units sold here equal the staged units of the same code and month.
    staged = staging.stage_lines(raw).filter("stock_code = 'A'").groupBy().sum("quantity").first()[0]
    assert staged == a.units_sold


def test_retention_cohorts_follow_first_purchase_month(spark):
    # Made-up lines: customer 1 buys in January and March, 2 in January only, 3 in
    # February and March; customer 9 is a heavy buyer with many lines in January.
    rows = [
        ("1", "A", "x", 1, t(1), 1.0, 1.0, "UK", D),
        ("2", "A", "x", 1, t(3), 1.0, 1.0, "UK", D),
        ("3", "A", "x", 1, t(1, 9), 1.0, 2.0, "UK", D),
        ("4", "A", "x", 1, t(2), 1.0, 3.0, "UK", D),
        ("5", "A", "x", 1, t(3, 30), 1.0, 3.0, "UK", D),
        ("6", "A", "x", 0, t(4), 1.0, 2.0, "UK", D),
    ] + [(f"9{i}", "A", "x", 1, t(1, 1 + i % 28), 1.0, 9.0, "UK", D) for i in range(200)]
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    got = {
        (r.cohort_month.month, r.month_offset): (r.customers, r.cohort_customers, r.retention)
        for r in reports.customer_retention_cohorts(staging.stage_lines(raw)).collect()
    }
    assert got == {
        (1, 0): (3, 3, 1.0),
        (1, 2): (1, 3, 1 / 3),
        (2, 0): (1, 1, 1.0),
        (2, 1): (1, 1, 1.0),
    }
