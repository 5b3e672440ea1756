"""Laws of the table-writing jobs: live views, idempotent reruns, incremental = full, landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tillroll.operators import staging, star
from tillroll.operators.landed import QUARANTINE_COLUMNS
from tillroll.plans import jobs, reporting
from tillroll.sources.catalog import Warehouse
from tillroll.sources.landing import land_files, read_landing
from tillroll.sources.tables import RAW_LINE_COLUMNS, invoice_lines, landed_text


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_views_follow_reloads(spark, data_dir):
    small, larger = os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"), database="tillroll_view_test")
    first = jobs.publish_star_schema(wh, invoice_lines(spark, small))
    assert rows(first) == rows(reporting.sales_daily(spark, small))
    jobs.publish_star_schema(wh, invoice_lines(spark, larger))
    view = spark.table("`tillroll_view_test`.`vw_sales_daily`")
    assert rows(view) == rows(reporting.sales_daily(spark, larger))
    products = spark.table("`tillroll_view_test`.`vw_top_products`")
    assert rows(products) == rows(reporting.top_products(spark, larger))


def test_incremental_refresh_matches_full_rebuild_and_reruns_are_noops(spark, sf001):
    lines = invoice_lines(spark, sf001)
    state = jobs.IncrementalOrders(spark, tempfile.mkdtemp(prefix="tillroll-inc-"))

    def full_until(day):
        return star.fact_orders(staging.stage_lines(lines.filter(lines.ingestion_dt <= day)))

    d0, d1, d2 = dt.date(2010, 6, 30), dt.date(2011, 3, 31), dt.date(2012, 12, 31)
    assert rows(state.run(lines, d0)) == rows(full_until(d0))
    assert rows(state.run(lines, d1)) == rows(full_until(d1))
    again = state.run(lines, d1)
    assert rows(again) == rows(full_until(d1))
    assert rows(state.run(lines, d2)) == rows(full_until(d2))


def test_incremental_refresh_rewrites_only_the_dates_of_new_lines(spark, sf001):
    lines = invoice_lines(spark, sf001)
    state = jobs.IncrementalOrders(spark, tempfile.mkdtemp(prefix="tillroll-inc-"))
    d0, d1 = dt.date(2011, 3, 31), dt.date(2011, 4, 7)
    state.run(lines, d0)
    before = state.orders.current()
    # A run that stopped after staging its lines leaves nothing that counts.
    state.staged.append(staging.stage_lines(lines), len(state.staged.segments()))
    found = rows(state.run(lines, d1))
    after = state.orders.current()
    new = staging.stage_lines(lines.filter(lines.ingestion_dt.between(d0 + dt.timedelta(1), d1)))
    touched = {f"invoice_date={r[0]}" for r in new.select("invoice_date").distinct().collect()}
    assert {day for day in after if after[day] != before.get(day)} == touched
    assert len(touched) < len(after) / 4
    assert found == rows(star.fact_orders(staging.stage_lines(lines.filter(lines.ingestion_dt <= d1))))


def test_daily_refresh_rerun_gives_same_tables(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-daily-"), database="tillroll_daily_test")
    lines = invoice_lines(spark, sf001)
    day = dt.date(2011, 6, 30)
    first = rows(jobs.refresh_until(wh, lines, day))
    orders_first = rows(wh.table("fact_orders"))
    second = rows(jobs.refresh_until(wh, lines, day))
    assert first == second and orders_first == rows(wh.table("fact_orders"))
    assert wh.table("raw_online_retail").filter("ingestion_dt > '2011-06-30'").count() == 0


def test_landing_replaces_one_file_and_leaves_others(spark, sf001):
    root = tempfile.mkdtemp(prefix="tillroll-landing-")
    text = landed_text(spark, sf001)
    files = sorted(r.file_name for r in text.select("file_name").distinct().collect())
    f1, f2 = text.filter(text.file_name == files[0]), text.filter(text.file_name == files[1])
    target, other = dt.date(2013, 1, 1), dt.date(2013, 1, 2)
    land_files(f1, root, target)
    once = rows(read_landing(spark, root, [target]).select("ingestion_dt", "line_no", "record"))
    land_files(f1, root, target)
    assert rows(read_landing(spark, root, [target]).select("ingestion_dt", "line_no", "record")) == once
    land_files(f2, root, other)
    assert rows(read_landing(spark, root, [target]).select("ingestion_dt", "line_no", "record")) == once
    expected = sorted(((target, r.line_no, r.record) for r in f1.collect()), key=repr)
    assert once == expected
    land_files(f2, root, target)
    both = read_landing(spark, root, [target]).select("line_no", "record")
    assert rows(both) == rows(f1.unionByName(f2).select("line_no", "record"))


def test_warehouses_in_one_session_stay_apart(spark):
    one, two = (Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-apart-")) for _ in range(2))
    one.replace_table(spark.range(3), "numbers")
    assert not two.has_table("numbers")
    two.replace_table(spark.range(5), "numbers")
    assert (one.table("numbers").count(), two.table("numbers").count()) == (3, 5)


def test_tables_of_one_write_are_found_by_a_new_session(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-split-"))
    wh.replace_tables_by(spark.range(10).selectExpr("id", "id < 4 as small"), "small", {"true": "small", "false": "large"})
    again = Warehouse(spark, wh.root, database="tillroll_other_session")
    assert (again.table("small").count(), again.table("large").count()) == (4, 6)


def test_landing_a_file_onto_itself_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="tillroll-landing-")
    day = dt.date(2011, 3, 1)
    rows = spark.createDataFrame([("in/a.csv", 1, day, "x"), ("in/b.csv", 1, day, "y")], "file_name string, line_no bigint, ingestion_dt date, record string")
    land_files(rows, root)
    assert land_files(read_landing(spark, root), root, source_root=root) is None
    land_files(rows.filter("record = 'x'"), root)
    assert sorted(r["record"] for r in read_landing(spark, root).collect()) == ["x", "y"]


def test_features_from_files_use_the_latest_landing_of_each_extract(spark):
    # Made-up extract lines for the test; the second landing corrects the first.
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    first = [header, "1,A,mug,2,2011-12-01 10:00:00,2.5,10.0,France", "2,A,mug,1,2011-12-02 10:00:00,2.5,11.0,France"]
    second = [header, "1,A,mug,4,2011-12-01 10:00:00,2.5,10.0,France", "3,A,mug,x,2011-12-02 10:00:00,2.5,11.0,France"]
    landings = [("in/a.csv", dt.date(2011, 12, 3), first), ("in/a.csv", dt.date(2011, 12, 5), second)]
    text = spark.createDataFrame(
        [(name, i, day, record) for name, day, records in landings for i, record in enumerate(records, 1)],
        "file_name string, line_no bigint, ingestion_dt date, record string",
    )
    folder = tempfile.mkdtemp(prefix="tillroll-files-")
    wh = Warehouse(spark, f"{folder}/tables")

    def spend(run_date):
        found = jobs.refresh_from_files(wh, text, f"{folder}/landing", run_date)
        return {r.customer_id: float(r.monetary_12m) for r in found.collect()}

    assert spend(dt.date(2011, 12, 4)) == {"10": 5.0, "11": 2.5}
    assert spend(None) == spend(None) == {"10": 10.0}
    again = Warehouse(spark, f"{folder}/tables", database="tillroll_files_again")
    for tables in (wh, again):
        assert tables.table("landed_quarantine").columns == QUARANTINE_COLUMNS
        assert [r.reason for r in tables.table("landed_quarantine").collect()] == ["quantity"]
        assert tables.table("raw_online_retail").columns == RAW_LINE_COLUMNS
