"""Physical plans: filters and column pruning reach the scan, no Python in the hot path,
no cartesian products, and staged lines are hash-aggregated before anything is sorted."""

from __future__ import annotations

import pytest

from tillroll.operators import reports, star
from tillroll.plans import features, reporting


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "build",
    [
        reporting.sales_daily,
        reporting.dim_customer,
        reporting.top_products,
        reporting.staging_profile,
        features.customer_features,
        features.customer_features_multi_snapshot,
        reporting.dedupe_redelivered_lines,
    ],
)
def test_no_python_and_no_cartesian(spark, sf001, build):
    text = formatted(build(spark, sf001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]:
        assert forbidden not in text


def test_staging_filter_and_pruning_reach_the_scan(spark, sf001):
    text = formatted(reports.sales_daily(reporting.order_fact(spark, sf001)))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed
    for predicate in [
        "IsNotNull(quantity)",
        "IsNotNull(price)",
        "IsNotNull(invoice_time)",
        "IsNotNull(customer_no)",
        "GreaterThan(quantity,0)",
        "GreaterThan(price,0.0)",
    ]:
        assert predicate in pushed[0]
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("description" not in line and "ingestion_dt" not in line for line in scan)


@pytest.mark.parametrize("build", [reports.product_sales, star.dim_product, star.dim_customer])
def test_lines_are_reduced_by_hashing_in_one_pass(spark, sf001, build):
    text = formatted(build(reporting.staged_lines(spark, sf001)))
    nodes = [line for line in text.splitlines() if line.startswith("(")]
    assert len([n for n in nodes if "Scan parquet" in n]) == 1
    assert not [n for n in nodes if "Join" in n]
    first_shuffle = next(i for i, n in enumerate(nodes) if ") Exchange" in n)
    assert [n for n in nodes[:first_shuffle] if "HashAggregate" in n]
    assert not [n for n in nodes[:first_shuffle] if "Sort" in n]
