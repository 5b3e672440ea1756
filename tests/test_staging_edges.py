"""Edge cases of staging, checks and empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shuffles import moved_rows
from tillroll.operators.quality import duplicate_lines
from tillroll.operators.staging import stage_lines
from tillroll.operators import features as feat
from tillroll.operators import quality, reports, staging, star
from tillroll.sources.tables import RAW_LINE_SCHEMA

T = dt.datetime(2011, 5, 1, 10, 0)
D = dt.date(2011, 5, 2)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def test_exact_amount_and_tiny_price(spark):
    raw = raw_rows(
        spark,
        [
            ("1", "A", "x", 3, T, 0.123456789, 1.0, "UK", D),
            ("2", "A", "x", 1, T, 1e-10, 1.0, "UK", D),
            ("3", "A", "x", 1, T, float("nan"), 1.0, "UK", D),
            ("4", "A", "x", 90000, T, 2.675, 2.5, "UK", D),
        ],
    )
    stg = {r.invoice_no: r for r in staging.stage_lines(raw).collect()}
    assert stg["1"].line_amount == Decimal("0.370370367")
    assert stg["2"].unit_price == Decimal("0E-9")
    assert "3" not in stg
    assert stg["4"].unit_price == Decimal("2.675000000") and stg["4"].line_amount == Decimal("240750.000000000")
    assert stg["4"].customer_id == "3"
    assert tuple(quality.staging_violations(staging.stage_lines(raw)).first()) == (0, 1, 0, 0)


def test_unicode_whitespace_is_trimmed(spark):
    raw = raw_rows(
        spark,
        [
            ("1", "A", "\t MUG  ", 1, T, 1.0, 1.0, "　France ", D),
            ("2", "A", " \t ", 1, T, 1.0, 1.0, "", D),
        ],
    )
    stg = {r.invoice_no: r for r in staging.stage_lines(raw).collect()}
    assert stg["1"].description == "MUG" and stg["1"].country == "France"
    assert stg["2"].description is None and stg["2"].country is None


def test_identifiers_are_not_trimmed(spark):
    raw = raw_rows(spark, [(None, "12345A ", "x", 1, T, 1.0, 15500.0, "UK", D), ("9", None, "x", 1, T, 1.0, 15500.0, "UK", D)])
    stg = staging.stage_lines(raw).collect()
    assert {(r.invoice_no, r.stock_code) for r in stg} == {(None, "12345A "), ("9", None)}
    assert {r.customer_id for r in stg} == {"15500"}


def test_violations_count_each_rule(spark):
    staged = spark.createDataFrame(
        [
            (0, Decimal("1"), T, "1"),
            (1, Decimal("-1"), T, "1"),
            (1, Decimal("1"), None, "1"),
            (1, Decimal("1"), T, None),
            (None, None, T, "1"),
        ],
        "quantity bigint, unit_price decimal(38,9), invoice_ts timestamp_ntz, customer_id string",
    )
    assert tuple(quality.staging_violations(staged).first()) == (1, 1, 1, 1)


def test_feature_null_audit_counts_each_column(spark):
    rows = spark.createDataFrame(
        [(None, 1, 1, Decimal("1")), (1, None, 1, Decimal("1")), (1, 1, None, Decimal("1")), (1, 1, 1, None)],
        "recency_days bigint, total_orders bigint, frequency_12m bigint, monetary_12m decimal(38,9)",
    )
    assert tuple(feat.feature_null_audit(rows).first()) == (1, 1, 1, 1)


def test_empty_input(spark):
    raw = raw_rows(spark, [])
    stg = staging.stage_lines(raw)
    assert stg.count() == 0
    assert star.dim_date(stg).count() == 0
    assert star.fact_orders(stg).count() == 0
    p = quality.staging_profile(stg).first()
    assert (p.rowss, p.invoices, p.customers, p.min_date, p.max_date, p.revenue) == (0, 0, 0, None, None, None)
    assert tuple(quality.staging_violations(stg).first()) == (0, 0, 0, 0)
    assert quality.latest_invoice_date(stg).first()[0] is None
    assert tuple(staging.raw_rule_counts(raw).first()) == (0,) * 9
    profile = feat.features_profile(feat.customer_features(star.fact_orders(stg))).first()
    assert tuple(profile) == (0, None, None, None, None)
    assert reports.sales_daily(star.fact_orders(stg)).count() == 0


def test_results_do_not_depend_on_time_zone_or_partitions(spark, sf001):
    from tillroll.plans import reporting

    base = sorted(map(tuple, reporting.sales_daily(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, reporting.sales_daily(spark, sf001).collect())) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_only_repeated_lines_are_grouped_in_full(spark):
    # Made-up lines: 4,000 different ones, one of which comes twice.
    lines = spark.range(4000).selectExpr(
        "'1' invoice", "string(id) stock_code", "'MUG' description", "2L quantity", "timestamp_ntz'2011-05-01 10:00:00' invoice_time",
        "2.5D price", "1D customer_no", "'UK' country", "date'2011-05-01' ingestion_dt",
    )
    copies = duplicate_lines(stage_lines(lines.unionByName(lines.filter("stock_code = '7'"))))
    assert [(r.stock_code, r.copies) for r in copies.collect()] == [("7", 2)]
    assert moved_rows(copies) < 40
