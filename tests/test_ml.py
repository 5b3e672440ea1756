"""Model fixtures with closed-form answers, split stability and the model store."""

from __future__ import annotations

import math

import pytest

from tillroll.functions.fingerprint import fingerprint64, fingerprints
from tillroll.operators import ml
from tillroll.sources.catalog import Warehouse


@pytest.fixture(scope="module")
def two_point(spark):
    # x = 0: 30 rows of class 0 and 10 of class 1; x = 1: 30 and 30.
    rows = [(0.0, 0)] * 30 + [(0.0, 1)] * 10 + [(1.0, 0)] * 30 + [(1.0, 1)] * 30
    return spark.createDataFrame(rows, "x double, label bigint")


def test_class_weights_and_closed_form_coefficients(spark, two_point):
    pipeline, weights = ml.fit_weighted(two_point, ["x"], "label", ml.logistic())
    assert weights == pytest.approx({0: 5 / 6, 1: 5 / 4})
    model = ml.TrainedModel(pipeline, ["x"], "label", weights, "ALL")
    terms = {r.feature: r.weight for r in ml.model_terms(model, spark).collect()}
    assert terms["intercept"] == pytest.approx(math.log(0.5), rel=1e-6)
    assert terms["x"] == pytest.approx(math.log(3.0), rel=1e-6)
    probs = {r.x: r.p for r in ml.positive_probability(model, two_point.select("x").distinct()).collect()}
    assert probs[0.0] == pytest.approx(1 / 3, rel=1e-6)
    assert probs[1.0] == pytest.approx(0.6, rel=1e-6)
    ranked = ml.model_weights(model, spark).collect()
    assert [r.feature for r in ranked] == ["x", "intercept"] and [r.rank for r in ranked] == [1, 2]


def test_metrics_with_ties_and_threshold(spark):
    # Positives score 0.9, 0.6, 0.5, 0.3; negatives 0.6, 0.4, 0.2, 0.1.
    scored = spark.createDataFrame(
        [(1, 0.9), (1, 0.6), (1, 0.5), (1, 0.3), (0, 0.6), (0, 0.4), (0, 0.2), (0, 0.1)], "y bigint, p double"
    )
    m = ml.binary_metrics(scored).first()
    assert m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(1 / 2)
    assert m.accuracy == pytest.approx(5 / 8)
    assert m.f1_score == pytest.approx(4 / 7)
    assert m.roc_auc == pytest.approx(0.78125)


def test_metrics_with_one_class_are_null(spark):
    m = ml.binary_metrics(spark.createDataFrame([(1, 0.2), (1, 0.7)], "y bigint, p double")).first()
    assert m.roc_auc is None and m.precision == 1.0 and m.recall == 0.5


def test_training_input_errors(spark):
    with pytest.raises(ValueError, match="NULL"):
        ml.check_training_input(spark.createDataFrame([(1.0, 0), (None, 1)], "x double, label bigint"), ["x"], "label")
    with pytest.raises(ValueError, match="one class"):
        ml.check_training_input(spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, label bigint"), ["x"], "label")


def test_split_is_a_stable_hash_of_the_id(spark):
    ids = [str(i) for i in range(12340, 12400)] + [None]
    rows = spark.createDataFrame([(c,) for c in ids], "customer_id string")
    got = {r.customer_id: r.split for r in rows.select("customer_id", ml.split_column(rows.customer_id).alias("split")).collect()}
    for c in ids:
        if c is None:
            assert got[c] == "TEST"
            continue
        h = fingerprint64(c)
        r = abs(int(math.copysign(abs(h) % 100, h)))
        assert got[c] == ("TRAIN" if r < 80 else "TEST")


def test_fingerprint_known_values():
    # Published example values of the 64-bit fingerprint.
    assert fingerprint64("1footrue") == -1541654101129638711
    assert fingerprint64("2applefalse") == 2794438866806483259
    assert fingerprint64("3true") == -4880158226897771312
    assert fingerprint64("") == -7286425919675154353


def test_model_store_round_trip(spark, two_point):
    rows = two_point.withColumn("split", ml.split_column(two_point.label.cast("string")))
    model = ml.train_classifier(rows, ["x"], "label")
    store = ml.ModelStore(Warehouse(spark))
    store.save(model, "test_two_point")
    loaded = store.load("test_two_point")
    assert loaded.holdout == model.holdout and loaded.class_weights == pytest.approx(model.class_weights)
    before = sorted(tuple(r) for r in ml.positive_probability(model, two_point).select("x", "p").collect())
    after = sorted(tuple(r) for r in ml.positive_probability(loaded, two_point).select("x", "p").collect())
    assert before == after


def test_fingerprints_of_a_batch_equal_those_of_single_texts():
    texts = ["é" * (n // 2) + "x" * (n % 2) + str(n) for n in range(300)] * 2
    assert fingerprints(texts).tolist() == [fingerprint64(text) for text in texts]
    assert len(set(fingerprints(texts).tolist())) == 300
    assert fingerprints([]).tolist() == []
