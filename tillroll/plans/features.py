"""Customer-feature queries over the landed invoice lines.

All queries default to the reference snapshot date 2011-12-09 with a 12-month
recent window and a 90-day activity label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features as feat
from tillroll.plans.reporting import order_fact, staged_lines
from tillroll.sources.catalog import Warehouse
from tillroll.sources.tables import snapshot_requests

REFERENCE_SNAPSHOT = feat.REFERENCE_SNAPSHOT
FORWARD_SNAPSHOT = dt.date(2011, 9, 10)


def feature_rows(spark: SparkSession, root: str, snapshot_date: dt.date = REFERENCE_SNAPSHOT) -> DataFrame:
    return feat.customer_features(order_fact(spark, root), snapshot_date)


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten RFM and tenure features per customer with the 90-day activity label."""
    return Warehouse(spark).replace_table(feature_rows(spark, root), "customer_features")


def customer_features_core(spark: SparkSession, root: str) -> DataFrame:
    """The six-column customer snapshot."""
    rows = feat.customer_features_core(order_fact(spark, root), REFERENCE_SNAPSHOT)
    return Warehouse(spark).replace_table(rows, "customer_features_core")


def customer_features_multi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Features for every requested snapshot date and window."""
    orders = Warehouse(spark).replace_table(order_fact(spark, root), "fact_orders")
    return feat.customer_features_multi_snapshot(orders, snapshot_requests(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of every customer scored from 1 to 5 against all others."""
    return feat.customer_rfm_scores(customer_features(spark, root))


def forward_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Features up to the snapshot with a label for buying in the next 90 days."""
    return feat.forward_activity_features(order_fact(spark, root), REFERENCE_SNAPSHOT)


def features_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row sanity check of the feature table."""
    return feat.features_profile(feature_rows(spark, root))


def features_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten feature rows."""
    return feat.features_preview(feature_rows(spark, root))


def feature_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in the model features."""
    return feat.feature_null_audit(feature_rows(spark, root))


def feature_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows breaking the definitions' laws."""
    return feat.feature_invariant_check(feature_rows(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per activity class and their share."""
    return feat.label_distribution(feature_rows(spark, root))


def customer_behaviour_features(spark: SparkSession, root: str) -> DataFrame:
    """Order rhythm and basket shape per customer."""
    return feat.customer_behaviour_features(staged_lines(spark, root))
