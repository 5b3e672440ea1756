"""The modelling jobs' stored tables agree with an independent NumPy solution."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from tillroll.operators import features, ml
from tillroll.plans import jobs, modelling
from tillroll.sources.catalog import Warehouse


def ranked_above(positive, negative):
    """Share of (positive, negative) pairs in the right order, ties one half."""
    difference = np.asarray(positive, float)[:, None] - np.asarray(negative, float)[None, :]
    return (difference > 0).mean() + (difference == 0).mean() / 2


@pytest.mark.parametrize("job", [modelling.train_evaluate_score, jobs.full_refresh_and_score])
def test_weights_metrics_and_scores_match_a_newton_solution(spark, data_dir, job):
    scores = job(spark, os.path.join(data_dir, "sf0.01")).toPandas().set_index("customer_id")
    wh = Warehouse(spark)
    rows = wh.table("ml_input").toPandas().set_index("customer_id")
    x, y = rows[ml.ACTIVITY_FEATURES].astype(float).to_numpy(), rows["is_active_90d"].to_numpy(float)
    train = (rows["split"] == "TRAIN").to_numpy()
    mean, spread = x[train].mean(axis=0), x[train].std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    zt, yt = z[train], y[train]
    weight = np.where(yt == 1, len(yt) / (2 * yt.sum()), len(yt) / (2 * (1 - yt).sum()))
    beta = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-zt @ beta))
        beta += np.linalg.solve((zt.T * (weight * p * (1 - p))) @ zt, zt.T @ (weight * (yt - p)))
    p = 1 / (1 + np.exp(-z @ beta))

    stored = {r.feature: r.weight for r in wh.table("model_weights").collect()}
    for name, value in zip(ml.ACTIVITY_FEATURES, beta[1:] / spread, strict=True):
        assert stored[name] == pytest.approx(value, rel=1e-4)
    assert len(scores) == len(rows)
    assert scores.loc[rows.index, "proba_active_90d"].to_numpy() == pytest.approx(p, abs=1e-5)
    metrics = wh.table("model_metrics").first()
    pt, held = p[~train], y[~train]
    assert metrics.roc_auc == pytest.approx(ranked_above(pt[held == 1], pt[held == 0]), abs=1e-3)
    assert metrics.recall == pytest.approx((pt[held == 1] > 0.5).mean(), abs=1e-2)
    assert metrics.accuracy == pytest.approx(((pt > 0.5) == held).mean(), abs=1e-2)


def test_boosted_trees_rank_held_out_customers(spark, data_dir):
    found = modelling.train_boosted_classifier(spark, os.path.join(data_dir, "sf0.1")).toPandas().set_index("customer_id")
    wh = Warehouse(spark)
    rows = wh.table("ml_input_forward").toPandas().set_index("customer_id")
    assert set(found.index) == set(rows.index[rows["split"] == "TEST"])
    rows = rows.loc[found.index]
    active, proba = rows["active_next_90d"] == 1, found["proba_active_next_90d"]
    assert (found["active_next_90d"] == rows["active_next_90d"]).all()
    assert (found["predicted_active_next_90d"] == (proba > 0.5)).all()
    recency = -rows["recency_days"]
    auc = ranked_above(proba[active], proba[~active])
    assert auc >= ranked_above(recency[active], recency[~active]) - 0.05
    same = proba.groupby([rows[c].astype(float) for c in ml.ACTIVITY_FEATURES_WITH_RECENCY]).nunique()
    assert (same == 1).all()
    metrics = {r.model: r.roc_auc for r in wh.table("forward_model_metrics").collect()}
    assert metrics.keys() == {modelling.BOOSTED_MODEL, modelling.FORWARD_MODEL}
    assert metrics[modelling.BOOSTED_MODEL] == pytest.approx(auc)


def test_features_at_many_dates_equal_those_of_each_date(spark):
    """Made-up orders, some over midnight, with null amounts or without an invoice number."""
    rng = random.Random(3)
    orders = []
    for i in range(600):
        day = dt.date(2010, 1, 1) + dt.timedelta(days=rng.randrange(600))
        customer = f"c{rng.randrange(40)}"
        orders += [(rng.choice([f"i{i}", f"i{i}", None]), day + dt.timedelta(days=k), customer, rng.choice([None, "1.5", "20"])) for k in range(rng.choice([1, 1, 2]))]
    table = spark.createDataFrame(orders, "invoice_no string, invoice_date date, customer_id string, amount string").selectExpr("*", "cast(amount as decimal(38,9)) as order_amount")
    asked = [(7, dt.date(2010, 12, 31), 12, 90), (8, dt.date(2011, 2, 28), 1, 10), (9, dt.date(2010, 1, 5), 3, 400), (10, dt.date(2009, 1, 1), 3, 30)]
    found = features.forward_features_at(table, asked).collect()
    want = [(n, *row) for n, *request in asked for row in features.forward_activity_features(table, *request).collect()]
    assert len(want) > 60 and sorted(map(tuple, found)) == sorted(want)


def test_backtest_trains_on_the_past_only(spark, data_dir):
    found = {r.snapshot_id: r for r in modelling.backtest_activity_model(spark, os.path.join(data_dir, "sf0.01")).collect()}
    wh, requests = Warehouse(spark), spark.read.parquet(os.path.join(data_dir, "sf0.01", "snapshot_dates.parquet")).collect()
    orders = wh.table("fact_orders")
    begin, tested = orders.agg({"invoice_date": "min"}).first()[0], []
    for r in requests:
        trained_at = r.snapshot_date - dt.timedelta(days=r.active_days)
        months = trained_at.year * 12 + trained_at.month - 1 - r.lookback_months
        if (months // 12, months % 12 + 1, trained_at.day) >= (begin.year, begin.month, begin.day) and r.snapshot_date + dt.timedelta(days=r.active_days) <= dt.date(2011, 12, 9):
            tested.append((r, trained_at))
    assert tested and {r.snapshot_id for r, _ in tested} == found.keys()
    request, trained_at = tested[-1]
    train, test = (features.forward_activity_features(orders, day, request.lookback_months, request.active_days).toPandas() for day in (trained_at, request.snapshot_date))
    row = found[request.snapshot_id]
    assert (row.customers, row.active_share) == (len(test), pytest.approx(test["active_next_90d"].mean()))
    x, y = train[ml.ACTIVITY_FEATURES].astype(float).to_numpy(), train["active_next_90d"].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    z, weight, beta = np.column_stack([np.ones(len(x)), (x - mean) / spread]), np.where(y == 1, 1 / y.sum(), 1 / (1 - y).sum()), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve((z.T * (weight * p * (1 - p))) @ z, z.T @ (weight * (y - p)))
    later = (test[ml.ACTIVITY_FEATURES].astype(float).to_numpy() - mean) / spread
    p, active = 1 / (1 + np.exp(-np.column_stack([np.ones(len(later)), later]) @ beta)), test["active_next_90d"].to_numpy() == 1
    assert row.roc_auc == pytest.approx(ranked_above(p[active], p[~active]), abs=1e-3)
    assert row.recall == pytest.approx((p[active] > 0.5).mean(), abs=1e-2)
    assert row.accuracy == pytest.approx(((p > 0.5) == active).mean(), abs=1e-2)
