"""Subtotals of the sales cube are built without multiplying the lines they come from."""

from __future__ import annotations

from shuffles import moved_rows
from tillroll.operators.reports import sales_cube


def test_lines_are_not_moved_for_every_subtotal(spark):
    # Made-up lines: 1,000 invoices of 10 products each, by 1,000 customers.
    lines = spark.range(10000).selectExpr(
        "date'2011-05-01' invoice_date", "'UK' country", "string(id % 10) stock_code", "string(id div 10) invoice_no",
        "string(id div 10) customer_id", "1L quantity", "cast(2 as decimal(38,9)) line_amount",
    ).localCheckpoint()
    cube = sales_cube(lines)
    total = cube.filter("all_months and all_countries and all_products").first()
    assert (total.orders, total.customers, total.units, total.revenue) == (1000, 1000, 10000, 20000)
    assert cube.count() == 44
    moved = moved_rows(cube)
    assert 20000 <= moved < 60000
