"""Properties: results do not depend on row order or on how the input is split."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.ml import backtest as bt
from churnlens.plans.feature_build import FeatureBuild
from churnlens.settings import FeatureSettings
from churnlens.sources.readers import InputTables
from frames import assert_same_rows, spark_table


def test_panel_ignores_row_order_and_splits(spark, odd):
    tables = InputTables(spark, odd)
    lines, rel = tables.order_lines(), tables.relationships()
    base = spark_table(FeatureBuild(lines, rel).panel)
    shuffled_lines = lines.repartition(7).orderBy(F.rand(11))
    shuffled_rel = rel.repartition(3).orderBy(F.rand(5))
    other = spark_table(FeatureBuild(shuffled_lines, shuffled_rel).panel)
    assert_same_rows(other, base)


def test_split_laws(spark, odd):
    fb = FeatureBuild(*_inputs(spark, odd), FeatureSettings(n_clients=50))
    training, live = fb.training, fb.live
    per_period = training.groupBy("date").count().agg(F.max("count")).first()[0]
    assert per_period <= 50
    latest_training = training.agg(F.max("date")).first()[0]
    live_dates = [r[0] for r in live.select("date").distinct().collect()]
    assert len(live_dates) == 1 and latest_training < live_dates[0]
    keys = training.select("client_id", "date").union(live.select("client_id", "date"))
    assert keys.count() == keys.distinct().count()


def _inputs(spark, folder):
    tables = InputTables(spark, folder)
    return tables.order_lines(), tables.relationships()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=2, max_value=12), window=st.integers(min_value=-3, max_value=12))
def test_folds_never_look_ahead(n, window):
    import datetime as dt

    periods = [dt.date(2020, 1, 1) + dt.timedelta(days=91 * i) for i in range(n)]
    try:
        folds, live = bt.plan_folds(periods, window)
    except ValueError:
        assert window == 0 or window < -1 or window >= n - 1
        return
    for f in folds:
        assert f.fit_last < f.predict_date and f.fit_first <= f.fit_last
        assert (f.n_fit_periods == window) if window > 0 else (f.fit_first == periods[0])
    assert live.fit_last == periods[-1]
