"""Model stage: row laws of the boosted trees, window checks, baseline by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.ml import backtest as bt
from churnlens.ml.estimators import MeanChangeClassifier, weighted_gbt
from churnlens.ml.features import model_input
from churnlens.settings import ModelSettings


def _planted(spark, n=400, seed=3):
    """Made-up training rows: churn follows a strongly negative sales change."""
    import random

    rnd = random.Random(seed)
    rows = []
    periods = [dt.date(2021, 1, 1), dt.date(2021, 4, 1), dt.date(2021, 7, 1), dt.date(2021, 10, 1)]
    for i in range(n):
        change = rnd.uniform(-1.0, 1.0)
        churn = 1 if change < -0.6 or rnd.random() < 0.03 else 0
        rows.append(
            (periods[i % 4], i, 100.0, 10, 1, 1, 2, 3, 5, change, 0.1, 0.0, 0.0, 0.0, 0.2, churn, i % 3, 200)
        )
    schema = (
        "date date, client_id bigint, sales_net double, order_time bigint, n_channels bigint, n_branches bigint, "
        "n_products bigint, n_order bigint, payment_time bigint, sales_change double, order_time_change double, "
        "channel_change double, product_change double, order_n_change double, payment_time_change double, "
        "churn int, quali_relation int, client_age bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_plan_folds_expanding_and_sliding():
    p = [dt.date(2021, m, 1) for m in (1, 4, 7, 10)]
    folds, live = bt.plan_folds(p, -1)
    assert [(f.predict_date, f.fit_first, f.fit_last) for f in folds] == [
        (p[1], p[0], p[0]), (p[2], p[0], p[1]), (p[3], p[0], p[2])
    ]
    assert (live.fit_first, live.fit_last) == (p[0], p[3])
    folds, live = bt.plan_folds(p, 2)
    assert [(f.predict_date, f.fit_first, f.fit_last) for f in folds] == [(p[2], p[0], p[1]), (p[3], p[1], p[2])]
    assert (live.fit_first, live.fit_last) == (p[2], p[3])
    for bad in (3, 0, -2):
        with pytest.raises(ValueError):
            bt.plan_folds(p, bad)
    with pytest.raises(ValueError):
        bt.plan_folds(p[:1], -1)


def test_pooled_metrics_example(spark):
    rows = [(1, 1), (1, 0), (1, 1), (0, 1), (0, 1), (0, 0), (0, 0), (0, 0)]
    df = spark.createDataFrame(
        [(i, dt.date(2021, 1, 1), c, p) for i, (c, p) in enumerate(rows)], "client_id long, date date, churn int, predicted int"
    )
    m = bt.pooled_metrics(df).first()
    assert m["accuracy"] == pytest.approx(0.625)
    assert m["precision"] == pytest.approx(0.5)
    assert m["recall"] == pytest.approx(2 / 3)
    none_predicted = bt.pooled_metrics(df.withColumn("predicted", F.lit(0))).first()
    assert none_predicted["precision"] is None


def test_gbt_rows_stay_with_keys_and_probabilities_are_valid(spark):
    training = _planted(spark)
    prepared = model_input(training, 5.0)
    model = weighted_gbt(ModelSettings(max_iter=10)).fit(prepared)
    out = bt._predictions(model, prepared).collect()
    assert len(out) == training.count()
    assert len({(r["client_id"], r["date"]) for r in out}) == len(out)
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)
    assert all(r["predicted"] == (1 if r["probability"] > 0.5 else 0) for r in out if abs(r["probability"] - 0.5) > 1e-9)


def test_class_weight_raises_recall_on_planted_signal(spark):
    training = _planted(spark, n=600)
    periods = bt.period_list(training)
    recalls = []
    for w in (1.0, 8.0):
        prepared = model_input(training, w)
        preds = bt.backtest_predictions(prepared, periods, weighted_gbt(ModelSettings(max_iter=10)), [-1], 4)
        recalls.append(bt.pooled_metrics(preds).first()["recall"])
    assert recalls[1] >= recalls[0]
    assert recalls[0] > 0.5


def test_non_finite_features_are_replaced_only_in_model_input(spark):
    training = _planted(spark, n=8).withColumn(
        "sales_change",
        F.when(F.col("client_id") == 0, F.lit(float("inf")))
        .when(F.col("client_id") == 1, F.lit(float("-inf")))
        .when(F.col("client_id") == 2, F.lit(float("nan")))
        .otherwise(F.col("sales_change")),
    ).withColumn("quali_relation", F.when(F.col("client_id") == 3, F.lit(None)).otherwise(F.col("quali_relation")))
    rows = {r["client_id"]: r["features"].toArray().tolist() for r in model_input(training).collect()}
    assert rows[0][7] == 1e30 and rows[1][7] == -1e30 and rows[2][7] == 0.0
    assert rows[3][13] == -1.0
    model = weighted_gbt(ModelSettings(max_iter=3, min_instances_per_node=1)).fit(model_input(training))
    assert model.getNumTrees == 3


def test_baseline_estimator_by_value(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, 1.0), (3, float("nan")), (4, float("-inf")), (5, -2.0)], "client_id long, sales_change double"
    )
    model = MeanChangeClassifier().fit(df)
    assert model.mean == pytest.approx(-1 / 3)
    got = {r["client_id"]: r["prediction"] for r in model.transform(df).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: 1.0}
    empty = MeanChangeClassifier().fit(df.where("client_id = 3"))
    assert all(r["prediction"] == 0.0 for r in empty.transform(df).collect())


def test_calibration_bins_partition_the_predictions(spark):
    import datetime as dt

    rows = [(i, dt.date(2021, 1, 1), i % 2, 0, p) for i, p in enumerate([0.0, 0.05, 0.1, 0.55, 0.99, 1.0])]
    preds = spark.createDataFrame(rows, "client_id long, date date, churn int, predicted int, probability double")
    got = {r["bin"]: r for r in bt.calibration(preds).collect()}
    assert sum(r["n_rows"] for r in got.values()) == 6
    assert set(got) == {0, 1, 5, 9}
    assert got[9]["n_rows"] == 2 and got[0]["n_rows"] == 2
    assert got[0]["lower"] == 0.0 and got[9]["upper"] == 1.0


def test_evaluate_and_score_end_to_end_with_baseline(spark, odd):
    from churnlens.plans.feature_build import FeatureBuild
    from churnlens.plans.job import evaluate_and_score
    from churnlens.sources.readers import InputTables

    tables = InputTables(spark, odd)
    fb = FeatureBuild(tables.order_lines(), tables.relationships())
    result = evaluate_and_score(fb.training, fb.live, ModelSettings(window=-1), estimator=MeanChangeClassifier())
    m = result.metrics.first()
    assert m["model"] == "MeanChangeClassifier"
    for name in ("accuracy", "precision", "recall"):
        assert m[name] is None or 0.0 <= m[name] <= 1.0
    preds = result.predictions.collect()
    live_ids = sorted(r["client_id"] for r in fb.live.collect())
    assert sorted(r["client_id"] for r in preds) == live_ids
    assert all(r["predicted_churn"] in (0, 1) and 0.0 <= r["predicted_churn_proba"] <= 1.0 for r in preds)
    n_periods = fb.training.select("date").distinct().count()
    for bad in (0, -2, n_periods - 1):
        with pytest.raises(ValueError):
            evaluate_and_score(fb.training, fb.live, ModelSettings(window=bad), estimator=MeanChangeClassifier())
