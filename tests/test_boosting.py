"""Boosted trees: joint fits, no look ahead, odd inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_model import _planted

from churnlens.ml import backtest as bt
from churnlens.ml import boosting
from churnlens.settings import ModelSettings

SETTINGS = ModelSettings(max_iter=10)


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (300, 3)).astype(float)
    y = ((x[:, 1] > 4) ^ (rng.random(300) < 0.2)).astype(float)
    w = np.where(y == 1, 5.0, 1.0)
    trees = boosting.grow(x, y, w, SETTINGS.with_(max_iter=1, max_depth=1))
    share = (w * y).sum() / w.sum()
    gains = {}
    for f in range(3):
        for cut in range(8):
            sides = [m for m in (x[:, f] <= cut, x[:, f] > cut)]
            gains[f, cut] = sum((w[m] * (share - y[m])).sum() ** 2 / (w[m] * share * (1 - share)).sum() for m in sides)
    assert (trees.feature[0, 0], trees.threshold[0, 0]) == max(gains, key=gains.get)
    left = x[:, 1] <= trees.threshold[0, 0]
    step = -0.1 * (w[left] * (share - y[left])).sum() / (w[left] * share * (1 - share)).sum()
    assert trees.value[0, 1] == pytest.approx(step, rel=1e-4)


def test_many_values_one_class_and_few_rows():
    x = np.random.default_rng(2).random((2000, 2))
    y = (x[:, 0] > 0.5).astype(float)
    trees = boosting.grow(x, y, np.ones(2000), SETTINGS.with_(max_bins=16, max_iter=40))
    assert ((trees.probabilities(x) > 0.5) == (y == 1)).mean() > 0.95
    alone = boosting.grow(x, np.zeros(2000), np.ones(2000), SETTINGS)
    assert (alone.feature == -1).all() and alone.probabilities(x).max() < 0.01
    assert (boosting.grow(x[:5], y[:5], np.ones(5), SETTINGS).feature == -1).all()


def test_joint_backtest_equals_fits_one_by_one(spark):
    prepared = bt.prepare(_planted(spark), 5.0)
    periods = bt.period_list(prepared)
    found = bt.boosted_backtest(prepared, periods, SETTINGS, [-1, 1, 2], [1.0, 5.0])
    assert len(found.models) < found.folds.count() + len(found.live_models)  # windows share fits
    rows = found.predictions(prepared).where("positive_weight = 5").collect()
    for window in (-1, 1, 2):
        folds, live = bt.plan_folds(periods, window)
        for fold in folds:
            model = boosting.BoostedTrees(SETTINGS).fit(bt._slice(prepared, fold))
            alone = bt._predictions(model, prepared.where(F.col("date") == F.lit(fold.predict_date)))
            expected = {r["client_id"]: r["probability"] for r in alone.collect()}
            assert {r["client_id"]: r["probability"] for r in rows if r["window"] == window and r["date"] == fold.predict_date} == expected
        assert np.array_equal(found.live_models[window, 5.0].trees.value, boosting.BoostedTrees(SETTINGS).fit(bt._slice(prepared, live)).trees.value)


def test_no_fold_sees_its_own_or_later_periods(spark):
    training = _planted(spark)
    periods = bt.period_list(training)
    later = F.col("date") >= F.lit(periods[2])
    # The same made-up rows with all labels turned round from the third period on.
    turned = training.withColumn("churn", F.when(later, 1 - F.col("churn")).otherwise(F.col("churn")))
    found = []
    for table in (training, turned.repartition(3)):
        prepared = bt.prepare(table, 5.0)
        preds = bt.backtest_predictions(prepared, periods, boosting.BoostedTrees(SETTINGS), [-1])
        found.append({r["client_id"]: r["probability"] for r in preds.where(F.col("date") <= F.lit(periods[2])).collect()})
    assert found[0] == found[1] and len(found[0]) == 200


def test_large_tables_take_the_distributed_learner(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MOST_ROWS", 100)
    prepared = bt.prepare(_planted(spark, n=120), 5.0)
    preds, models = bt.backtest_and_live_models(prepared, bt.period_list(prepared), boosting.BoostedTrees(SETTINGS.with_(max_iter=2)), [-1])
    assert preds.count() == 90 and type(models[-1]).__name__ == "GBTClassificationModel"
