"""What each feature does to a client's churn probability, against one score at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnlens.ml import backtest as bt
from churnlens.ml.boosting import BoostedTrees
from churnlens.ml.reasons import churn_reasons
from churnlens.operators.merge import FEATURE_COLUMNS
from churnlens.settings import ModelSettings
from test_model import _planted


def test_effects_equal_scores_with_one_value_replaced(spark):
    prepared = bt.prepare(_planted(spark), 5.0)
    model = BoostedTrees(ModelSettings(max_iter=10)).fit(prepared)
    found = churn_reasons(model, prepared, FEATURE_COLUMNS).collect()
    x = {r["client_id"]: r["v"] for r in prepared.select("client_id", vector_to_array("features").alias("v")).collect()}
    typical = [sorted(v[i] for v in x.values())[(len(x) + 1) // 2 - 1] for i in range(15)]
    assert len(found) == 15 * len(x)
    score = lambda values: model.trees.probabilities(np.array([values]))[0]
    by_client = {}
    for row in found:
        at, own = FEATURE_COLUMNS.index(row["feature"]), x[row["client_id"]]
        assert (row["value"], row["typical"]) == (own[at], typical[at])
        replaced = [*own[:at], typical[at], *own[at + 1 :]]
        assert row["predicted_churn_proba"] == pytest.approx(score(own))
        assert row["effect"] == pytest.approx(score(own) - score(replaced), abs=1e-12)
        by_client.setdefault(row["client_id"], []).append((row["place"], -row["effect"], at))
    for places in by_client.values():
        assert [p for p, *_ in sorted(places)] == list(range(1, 16))
        assert [rest for _, *rest in sorted(places)] == sorted(rest for _, *rest in places)


def test_no_live_rows_give_no_reasons(spark):
    prepared = bt.prepare(_planted(spark), 5.0)
    model = BoostedTrees(ModelSettings(max_iter=2)).fit(prepared)
    assert churn_reasons(model, prepared.where(F.lit(False)), FEATURE_COLUMNS).count() == 0
