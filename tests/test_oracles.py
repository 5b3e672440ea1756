"""Every query that has reference SQL equals it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from tillroll.plans import features, features_sql, jobs, reporting, reporting_sql

CASES = {
    "sales_cube": (reporting.sales_cube, reporting_sql.SALES_CUBE_SQL),
    "landing_alerts": (reporting.landing_alerts, reporting_sql.LANDING_ALERTS_SQL),
    "extract_corrections": (reporting.extract_corrections, reporting_sql.EXTRACT_CORRECTIONS_SQL),
    "products_bought_together": (reporting.products_bought_together, reporting_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "stage_lines_minimal": (reporting.stage_lines_minimal, reporting_sql.STAGE_LINES_MINIMAL_SQL),
    "staging_rejects": (reporting.staging_rejects, reporting_sql.STAGING_REJECTS_SQL),
    "raw_rule_counts": (reporting.raw_rule_counts, reporting_sql.RAW_RULE_COUNTS_SQL),
    "staging_profile": (reporting.staging_profile, reporting_sql.STAGING_PROFILE_SQL),
    "staging_violations": (reporting.staging_violations, reporting_sql.STAGING_VIOLATIONS_SQL),
    "latest_invoice_date": (reporting.latest_invoice_date, reporting_sql.LATEST_INVOICE_DATE_SQL),
    "duplicate_lines": (reporting.duplicate_lines, reporting_sql.DUPLICATE_LINES_SQL),
    "arrival_lag_histogram": (reporting.arrival_lag_histogram, reporting_sql.ARRIVAL_LAG_HISTOGRAM_SQL),
    "dim_customer": (reporting.dim_customer, reporting_sql.DIM_CUSTOMER_SQL),
    "dim_product": (reporting.dim_product, reporting_sql.DIM_PRODUCT_SQL),
    "dim_date": (reporting.dim_date, reporting_sql.DIM_DATE_SQL),
    "fact_order_items": (reporting.fact_order_items, reporting_sql.FACT_ORDER_ITEMS_SQL),
    "fact_orders": (reporting.fact_orders, reporting_sql.FACT_ORDERS_SQL),
    "fact_orders_line_count": (reporting.fact_orders_line_count, reporting_sql.FACT_ORDERS_LINE_COUNT_SQL),
    "sales_daily": (reporting.sales_daily, reporting_sql.SALES_DAILY_SQL),
    "top_products": (reporting.top_products, reporting_sql.TOP_PRODUCTS_SQL),
    "top_n_products": (reporting.top_n_products, reporting_sql.TOP_N_PRODUCTS_SQL),
    "sales_calendar": (reporting.sales_calendar, reporting_sql.SALES_CALENDAR_SQL),
    "split_invoices": (reporting.split_invoices, reporting_sql.SPLIT_INVOICES_SQL),
    "customer_main_country": (reporting.customer_main_country, reporting_sql.CUSTOMER_MAIN_COUNTRY_SQL),
    "dedupe_redelivered_lines": (reporting.dedupe_redelivered_lines, reporting_sql.DEDUPE_REDELIVERED_LINES_SQL),
    "product_returns": (reporting.product_returns, reporting_sql.PRODUCT_RETURNS_SQL),
    "customer_retention_cohorts": (
        reporting.customer_retention_cohorts,
        reporting_sql.CUSTOMER_RETENTION_COHORTS_SQL,
    ),
    "approx_sales_daily": (reporting.approx_sales_daily, reporting_sql.APPROX_SALES_DAILY_SQL),
    "approx_top_products": (reporting.approx_top_products, reporting_sql.APPROX_TOP_PRODUCTS_SQL),
    "customer_features": (features.customer_features, features_sql.CUSTOMER_FEATURES_SQL),
    "customer_features_core": (features.customer_features_core, features_sql.CUSTOMER_FEATURES_CORE_SQL),
    "customer_features_multi_snapshot": (
        features.customer_features_multi_snapshot,
        features_sql.CUSTOMER_FEATURES_MULTI_SNAPSHOT_SQL,
    ),
    "forward_activity_features": (features.forward_activity_features, features_sql.FORWARD_ACTIVITY_FEATURES_SQL),
    "features_profile": (features.features_profile, features_sql.FEATURES_PROFILE_SQL),
    "features_preview": (features.features_preview, features_sql.FEATURES_PREVIEW_SQL),
    "feature_null_audit": (features.feature_null_audit, features_sql.FEATURE_NULL_AUDIT_SQL),
    "feature_invariant_check": (features.feature_invariant_check, features_sql.FEATURE_INVARIANT_CHECK_SQL),
    "label_distribution": (features.label_distribution, features_sql.LABEL_DISTRIBUTION_SQL),
    "customer_behaviour_features": (
        features.customer_behaviour_features,
        features_sql.CUSTOMER_BEHAVIOUR_FEATURES_SQL,
    ),
    "customer_rfm_scores": (features.customer_rfm_scores, features_sql.CUSTOMER_RFM_SCORES_SQL),
    "build_star_schema": (jobs.build_star_schema, reporting_sql.SALES_DAILY_SQL),
    "daily_refresh": (jobs.daily_refresh, features_sql.CUSTOMER_FEATURES_CORE_SQL),
    "incremental_refresh": (jobs.incremental_refresh, reporting_sql.FACT_ORDERS_SQL),
}


@pytest.fixture(scope="module")
def folders(data_dir):
    return {name: os.path.join(data_dir, name) for name in ["sf0.01", "odd"]}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    build, sql = CASES[name]
    assert_same(build(spark, folder), duck(folder), sql)
