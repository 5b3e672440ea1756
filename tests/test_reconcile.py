"""Queries checked against an exact or brute-force version of themselves: the
approximate profile against the exact one, revenue agreement across relations,
and split counts and scores recomputed in Python from the rows they summarise."""

from __future__ import annotations

import collections
import math

from tillroll.plans import modelling, reporting
from tillroll.plans.jobs import revenue_reconciliation


def test_approx_profile_agrees_with_exact_profile(spark, sf001):
    exact = reporting.staging_profile(spark, sf001).first().asDict()
    approx = reporting.approx_staging_profile(spark, sf001).first().asDict()
    for col in ["rowss", "min_date", "max_date", "revenue"]:
        assert approx[col] == exact[col], col
    for col in ["invoices", "customers"]:
        # Counts this small are recounted exactly; larger ones are within 3 RSD.
        if exact[col] < 1_000:
            assert approx[col] == exact[col], col
        else:
            assert abs(approx[col] - exact[col]) <= 0.03 * exact[col], col


def test_revenue_agrees_across_relations(spark, sf001):
    rows = {r["relation"]: r for r in revenue_reconciliation(spark, sf001).collect()}
    assert set(rows) == {
        "stage_lines",
        "fact_order_items",
        "fact_orders",
        "dim_customer",
        "sales_daily",
        "top_products",
        "customer_features",
    }
    staged = reporting.staging_profile(spark, sf001).first()["revenue"]
    assert all(r["matches"] for r in rows.values())
    assert all(r["revenue"] == staged for r in rows.values())


def test_split_label_counts_match_the_split_rows(spark, sf001):
    split = modelling.hash_split(spark, sf001).collect()
    expected = collections.Counter((r["split"], r["is_active_90d"]) for r in split)
    per_split = collections.Counter(r["split"] for r in split)
    got = modelling.split_label_counts(spark, sf001).collect()
    assert {(r["split"], r["is_active_90d"]): r["customers"] for r in got} == dict(expected)
    for r in got:
        assert math.isclose(r["share_in_split"], r["customers"] / per_split[r["split"]])


def test_every_customer_is_scored_once_with_a_consistent_class(spark, sf001):
    split = {r["customer_id"] for r in modelling.hash_split(spark, sf001).collect()}
    scores = modelling.score_customers(spark, sf001).collect()
    assert sorted(r["customer_id"] for r in scores) == sorted(split)
    for r in scores:
        probability = r["proba_active_90d"]
        assert 0.0 <= probability <= 1.0
        assert r["predicted_is_active_90d"] == (1 if probability > 0.5 else 0)
