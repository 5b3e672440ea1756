"""Activity-model queries: split, train, evaluate, weights and scoring.

Models and model-input tables are kept in the warehouse (see ``sources.catalog``);
a query that reports on "the stored model" trains and stores it first, then reads
it back, so every query is self-contained and the stored copy is what is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import features as feat
from tillroll.operators import ml
from tillroll.plans.features import FORWARD_SNAPSHOT, REFERENCE_SNAPSHOT, feature_rows
from tillroll.plans.reporting import order_fact
from tillroll.sources.catalog import Warehouse
from tillroll.sources.tables import snapshot_requests

ACTIVITY_MODEL = "model_active_90d_lr_v2"
RECENCY_MODEL = "model_active_90d_lr"
FORWARD_MODEL = "model_active_next_90d_lr"
BOOSTED_MODEL = "model_active_next_90d_gbt"


def split_rows(spark: SparkSession, root: str, wh: Warehouse | None = None,
               snapshot_date: dt.date = REFERENCE_SNAPSHOT) -> DataFrame:
    """Write the model-input table (features with their split) and return a scan of it."""
    wh = wh or Warehouse(spark)
    return wh.replace_table(ml.hash_split(feature_rows(spark, root, snapshot_date)), "ml_input")


def fit_and_store(wh: Warehouse, rows: DataFrame, name: str, features: list[str], label: str,
                  max_iter: int = 50, classifier=None) -> ml.TrainedModel:
    """Train on the split rows, store the model, and return the stored copy."""
    store = ml.ModelStore(wh)
    store.save(ml.train_classifier(rows, features, label, max_iter, classifier), name)
    return store.load(name)


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Customers' model inputs with a stable 80/20 split by a hash of their id."""
    return split_rows(spark, root)


def split_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per split and label."""
    return ml.split_label_counts(split_rows(spark, root))


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store the class-weighted activity model; return its terms."""
    wh = Warehouse(spark)
    model = fit_and_store(wh, split_rows(spark, root, wh), ACTIVITY_MODEL, ml.ACTIVITY_FEATURES, "is_active_90d")
    return ml.model_terms(model, spark)


def evaluate_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out metrics of the stored activity model."""
    wh = Warehouse(spark)
    rows = split_rows(spark, root, wh)
    model = fit_and_store(wh, rows, ACTIVITY_MODEL, ml.ACTIVITY_FEATURES, "is_active_90d")
    return ml.evaluate_classifier(model, rows)


def model_weights(spark: SparkSession, root: str) -> DataFrame:
    """The stored model's coefficients, largest absolute value first."""
    wh = Warehouse(spark)
    model = fit_and_store(wh, split_rows(spark, root, wh), ACTIVITY_MODEL, ml.ACTIVITY_FEATURES, "is_active_90d")
    return ml.model_weights(model, spark)


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and probability of activity for every customer."""
    wh = Warehouse(spark)
    model = fit_and_store(wh, split_rows(spark, root, wh), ACTIVITY_MODEL, ml.ACTIVITY_FEATURES, "is_active_90d")
    return wh.replace_table(ml.score_customers(model, feature_rows(spark, root)), "scoring_active_90d")


def score_customers_with_recency(spark: SparkSession, root: str) -> DataFrame:
    """Scoring with a model that also takes recency, which fixes the label exactly.

    The classes are separable, so the fit has no finite optimum; more iterations
    than the activity model's are allowed so that the training rows separate.
    """
    wh = Warehouse(spark)
    rows = split_rows(spark, root, wh)
    model = fit_and_store(wh, rows, RECENCY_MODEL, ml.ACTIVITY_FEATURES_WITH_RECENCY, "is_active_90d", max_iter=500)
    return wh.replace_table(ml.score_customers(model, rows), "scoring_active_90d_with_recency")


def train_evaluate_score(spark: SparkSession, root: str) -> DataFrame:
    """The modelling job: features, checks, split, training, metrics, weights, scoring.

    Every intermediate result is written as a warehouse table, so later steps read
    materialised inputs instead of recomputing the feature lineage.
    """
    wh = Warehouse(spark)
    features = wh.replace_table(feature_rows(spark, root), "features_customer_snapshot")
    return train_evaluate_score_on(spark, wh, features)


def train_evaluate_score_on(spark: SparkSession, wh: Warehouse, features: DataFrame) -> DataFrame:
    """Checks, split, training, metrics, weights and scoring over a written feature table."""
    wh.replace_table(feat.label_distribution(features), "label_distribution")
    wh.replace_table(feat.feature_null_audit(features), "feature_null_audit")
    rows = wh.replace_table(ml.hash_split(features), "ml_input")
    model = fit_and_store(wh, rows, ACTIVITY_MODEL, ml.ACTIVITY_FEATURES, "is_active_90d")
    wh.replace_table(ml.evaluate_classifier(model, rows), "model_metrics")
    wh.replace_table(ml.model_weights(model, spark), "model_weights")
    return wh.replace_table(ml.score_customers(model, features), "scoring_active_90d")


def forward_rows(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Write the training table of the leak-free forward label at 2011-09-10 and return a scan of it."""
    forward = feat.forward_activity_features(order_fact(spark, root), FORWARD_SNAPSHOT)
    return wh.replace_table(forward.withColumn("split", ml.split_column(F.col("customer_id"))), "ml_input_forward")


def train_forward_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the leak-free forward label at 2011-09-10 and report hold-out metrics."""
    wh = Warehouse(spark)
    rows = forward_rows(spark, root, wh)
    model = fit_and_store(wh, rows, FORWARD_MODEL, ml.ACTIVITY_FEATURES, "active_next_90d")
    return ml.evaluate_classifier(model, rows)


def train_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out customers scored by boosted trees trained on the forward label.

    The metrics of the trees and of the logistic model go to ``forward_model_metrics``.
    """
    wh, label = Warehouse(spark), "active_next_90d"
    rows = forward_rows(spark, root, wh)
    boosted = fit_and_store(wh, rows, BOOSTED_MODEL, ml.ACTIVITY_FEATURES_WITH_RECENCY, label, classifier=ml.boosted_trees())
    linear = fit_and_store(wh, rows, FORWARD_MODEL, ml.ACTIVITY_FEATURES, label)
    metrics = [ml.evaluate_classifier(m, rows).withColumn("model", F.lit(n)) for m, n in ((boosted, BOOSTED_MODEL), (linear, FORWARD_MODEL))]
    wh.replace_table(metrics[0].unionByName(metrics[1]), "forward_model_metrics")
    return ml.score_customers(boosted, ml.holdout_rows(boosted, rows), carry=(label,))


def backtest_on(wh: Warehouse, orders: DataFrame, requests: DataFrame, last_known: dt.date = REFERENCE_SNAPSHOT, least: int = 20) -> DataFrame:
    """Quality that the activity model would have had at each requested date.

    A request ``(snapshot_id, snapshot_date, lookback_months, active_days)`` is tested when
    the orders reach back far enough for training and ``last_known`` covers its label. The
    model is trained on the features and labels known at the snapshot, one label window
    earlier, and measured on what followed. With fewer than ``least`` training rows of a
    class no model is fitted and its metrics are NULL. The list of requests is short by
    nature, as each needs a model of its own.
    """
    label, spark = "active_next_90d", wh.spark
    begin = orders.agg(F.min("invoice_date")).first()[0]
    known = requests.withColumn("trained_at", F.date_sub("snapshot_date", F.col("active_days")))
    usable = known.filter((F.add_months("trained_at", -F.col("lookback_months")) >= F.lit(begin)) & (F.date_add("snapshot_date", F.col("active_days")) <= F.lit(last_known)))
    asked = usable.orderBy("snapshot_id").collect()
    dates = [(2 * i + side, day, r.lookback_months, r.active_days) for i, r in enumerate(asked) for side, day in enumerate((r.trained_at, r.snapshot_date))]
    shape = "snapshot_id bigint, snapshot_date date, customers bigint, active_share double, roc_auc double, accuracy double, precision double, recall double, f1_score double"
    if not asked:
        return wh.replace_table(spark.createDataFrame([], shape), "activity_backtest")
    rows = wh.replace_table(feat.forward_features_at(orders, dates), "ml_input_backtest")
    counts = {r.request: r for r in rows.groupBy("request").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("active")).collect()}
    found = []
    for i, request in enumerate(asked):
        before, after = counts.get(2 * i), counts.get(2 * i + 1)
        metrics = (None,) * 5
        if before and after and min(before.active, before.n - before.active) >= least:
            training, following = (rows.filter(F.col("request") == 2 * i + side) for side in (0, 1))
            pipeline, weights = ml.fit_weighted(training, ml.ACTIVITY_FEATURES, label, ml.logistic())
            model = ml.TrainedModel(pipeline, ml.ACTIVITY_FEATURES, label, weights, "ALL")
            metrics = tuple(ml.evaluate_classifier(model, following).first())
        customers = after.n if after else 0
        found.append((request.snapshot_id, request.snapshot_date, customers, after.active / customers if customers else None, *metrics))
    return wh.replace_table(spark.createDataFrame(found, shape), "activity_backtest")


def backtest_activity_model(spark: SparkSession, root: str) -> DataFrame:
    """The activity model trained and measured at every past snapshot, as it would have been used."""
    wh = Warehouse(spark)
    return backtest_on(wh, wh.replace_table(order_fact(spark, root), "fact_orders"), snapshot_requests(spark, root))
