"""Class-weighted logistic regression of customer activity, on Spark MLlib.

The split, class weights, fit, metrics and scoring are all distributed: only a
handful of numbers (class counts, coefficients, metric values) reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.fingerprint import fingerprint_bucket
from tillroll.sources.catalog import Warehouse, list_dirs, new_version, read_marker, write_marker

MODEL_INPUT_COLUMNS = [
    "customer_id",
    "is_active_90d",
    "recency_days",
    "total_orders",
    "frequency_12m",
    "monetary_12m",
]
ACTIVITY_FEATURES = ["total_orders", "frequency_12m", "monetary_12m"]
ACTIVITY_FEATURES_WITH_RECENCY = ["recency_days", "total_orders", "frequency_12m", "monetary_12m"]
WEIGHT_COL = "class_weight"


def split_column(key: Column, train_pct: int = 80) -> Column:
    """'TRAIN' when |fingerprint(key) mod 100| < train_pct, else 'TEST' (NULL key: 'TEST')."""
    bucket = fingerprint_bucket(key, 100)
    return F.when(key.isNotNull() & (bucket < train_pct), F.lit("TRAIN")).otherwise(F.lit("TEST"))


def hash_split(features: DataFrame, key: str = "customer_id", train_pct: int = 80) -> DataFrame:
    """Model input rows with a stable train/test label from a hash of the customer id.

    A customer's side depends only on its id, never on other rows, the run or the
    snapshot date.
    """
    return features.select(*MODEL_INPUT_COLUMNS).withColumn("split", split_column(F.col(key), train_pct))


def split_label_counts(split_rows: DataFrame, label: str = "is_active_90d") -> DataFrame:
    """Customers per (split, label) and their share within the split."""
    counts = split_rows.groupBy("split", label).agg(F.count(F.lit(1)).alias("customers"))
    in_split = F.sum("customers").over(Window.partitionBy("split"))
    return counts.select(
        "split",
        F.col(label).cast("bigint").alias(label),
        "customers",
        (F.col("customers") / in_split).cast("double").alias("share_in_split"),
    )


@dataclass
class TrainedModel:
    """A fitted pipeline with the rule that chose its training and hold-out rows."""

    pipeline: PipelineModel
    features: list[str]
    label: str
    class_weights: dict[int, float]
    holdout: str  # "TEST" or "ALL"
    train_pct: int = 80
    meta: dict = field(default_factory=dict)

    @property
    def lr(self):
        return self.pipeline.stages[-1]

    def metadata(self) -> dict:
        return {
            "features": self.features,
            "label": self.label,
            "class_weights": {str(k): v for k, v in self.class_weights.items()},
            "holdout": self.holdout,
            "train_pct": self.train_pct,
            **self.meta,
        }


def _class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def check_training_input(rows: DataFrame, features: list[str], label: str) -> dict[int, int]:
    """Raise a clear error on NULL features or labels, or a single class; return class counts."""
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in [*features, label]]).first()
    bad = {c: nulls[c] for c in [*features, label] if nulls[c]}
    if bad:
        raise ValueError(f"cannot train: NULL values in {bad}")
    counts = _class_counts(rows, label)
    if len(counts) < 2:
        raise ValueError(f"cannot train: only one class of {label} present ({counts})")
    return counts


def logistic(max_iter: int = 50, tol: float = 1e-12) -> LogisticRegression:
    """Unpenalised logistic regression."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol=WEIGHT_COL,
        family="binomial",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
    )


def boosted_trees(trees: int = 20, depth: int = 3) -> GBTClassifier:
    """Gradient-boosted trees, small ones as there are few features."""
    return GBTClassifier(
        featuresCol="features", labelCol="label", weightCol=WEIGHT_COL, maxIter=trees, maxDepth=depth, seed=17
    )


def fit_weighted(
    rows: DataFrame, features: list[str], label: str, classifier: LogisticRegression | GBTClassifier
) -> tuple[PipelineModel, dict[int, float]]:
    """``classifier`` fitted with a row of class c weighing n / (2 n_c)."""
    counts = _class_counts(rows, label)
    n = sum(counts.values())
    weights = {c: n / (len(counts) * k) for c, k in counts.items()}
    weight = F.lit(0.0)
    for c, w in weights.items():
        weight = F.when(F.col(label) == c, F.lit(w)).otherwise(weight)
    prepared = rows.select(
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("double").alias("label"),
        weight.alias(WEIGHT_COL),
    )
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), classifier])
    return pipeline.fit(prepared), weights


def train_classifier(
    split_rows: DataFrame,
    features: list[str] = ACTIVITY_FEATURES,
    label: str = "is_active_90d",
    max_iter: int = 50,
    classifier: GBTClassifier | None = None,
) -> TrainedModel:
    """Fit a logistic model, or ``classifier``, on TRAIN rows; if TRAIN or TEST lacks a class, fit and evaluate on all rows."""
    check_training_input(split_rows, features, label)
    per_side = split_rows.groupBy("split").agg(F.count_distinct(label).alias("classes")).collect()
    sides = {r["split"]: r["classes"] for r in per_side}
    both = sides.get("TRAIN", 0) >= 2 and sides.get("TEST", 0) >= 2
    train_rows = split_rows.filter(F.col("split") == "TRAIN") if both else split_rows
    pipeline, weights = fit_weighted(train_rows, features, label, classifier or logistic(max_iter))
    return TrainedModel(pipeline, list(features), label, weights, "TEST" if both else "ALL")


def holdout_rows(model: TrainedModel, split_rows: DataFrame) -> DataFrame:
    if model.holdout == "TEST":
        return split_rows.filter(F.col("split") == "TEST")
    return split_rows


def positive_probability(model: TrainedModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``p``, the model's probability of class 1 (by class, not position)."""
    assembled = rows.withColumns({c: F.col(c).cast("double") for c in model.features})
    scored = model.pipeline.transform(assembled)
    return scored.withColumn("p", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def binary_metrics(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """ROC AUC, accuracy, precision, recall and F1 of class 1 from labels and scores; one row.

    Positive means p > 0.5; a ratio with a zero denominator is NULL. AUC counts tied
    (positive, negative) pairs as one half; MLlib computes it over the full,
    un-binned score distribution with a distributed sort.
    """
    spark = scored.sparkSession
    rows = scored.select(F.col(y).cast("double").alias("y"), F.col(p).cast("double").alias("p"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("p") > 0.5) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("p") > 0.5) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("p") <= 0.5) & (F.col("y") == 0)).alias("tn"),
        F.count_if((F.col("p") <= 0.5) & (F.col("y") == 1)).alias("fn"),
    ).first()
    auc = None
    if counts["tp"] + counts["fn"] > 0 and counts["fp"] + counts["tn"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p", labelCol="y", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(rows))
    row = spark.createDataFrame(
        [(auc, counts["n"], counts["tp"], counts["fp"], counts["tn"], counts["fn"])],
        "roc_auc double, n long, tp long, fp long, tn long, fn long",
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return row.select(
        "roc_auc",
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("f1_score"),
    )


def evaluate_classifier(model: TrainedModel, split_rows: DataFrame) -> DataFrame:
    """Hold-out quality of the model for class 1 (TEST rows, or all rows in the fallback)."""
    scored = positive_probability(model, holdout_rows(model, split_rows))
    return binary_metrics(scored, y=model.label, p="p")


def model_terms(model: TrainedModel, spark: SparkSession) -> DataFrame:
    """One row per term (intercept first), coefficients in original feature units."""
    lr = model.lr
    terms = [("intercept", float(lr.intercept))] + [
        (name, float(w)) for name, w in zip(model.features, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "feature string, weight double")


def model_weights(model: TrainedModel, spark: SparkSession) -> DataFrame:
    """Coefficients ranked by absolute value, ties by feature name."""
    order = Window.orderBy(F.abs(F.col("weight")).desc(), F.col("feature").asc())
    return model_terms(model, spark).select(
        F.row_number().over(order).cast("int").alias("rank"), "feature", "weight"
    )


def score_customers(
    model: TrainedModel, features: DataFrame, key: str = "customer_id", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Predicted class (p > 0.5) and probability of class 1 for every feature row, after ``carry`` columns."""
    scored = positive_probability(model, features.select(key, *carry, *model.features))
    return scored.select(
        key,
        *carry,
        F.when(F.col("p") > 0.5, 1).otherwise(0).cast("bigint").alias(f"predicted_{model.label}"),
        F.col("p").cast("double").alias(f"proba_{model.label.removeprefix('is_')}"),
    )


class ModelStore:
    """Versioned model folders in the warehouse; the newest committed one is current."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.root = f"{warehouse.root}/_models"

    def save(self, model: TrainedModel, name: str) -> str:
        location = f"{self.root}/{name}/{new_version()}"
        model.pipeline.write().save(f"{location}/pipeline")
        write_marker(self.spark, f"{location}/_COMMITTED", json.dumps(model.metadata()))
        return location

    def load(self, name: str) -> TrainedModel:
        for version in reversed(list_dirs(self.spark, f"{self.root}/{name}")):
            location = f"{self.root}/{name}/{version}"
            text = read_marker(self.spark, f"{location}/_COMMITTED")
            if text is None:
                continue
            meta = json.loads(text)
            return TrainedModel(
                PipelineModel.load(f"{location}/pipeline"),
                meta["features"],
                meta["label"],
                {int(k): v for k, v in meta["class_weights"].items()},
                meta["holdout"],
                meta.get("train_pct", 80),
            )
        raise LookupError(f"no committed model {name} under {self.root}")
