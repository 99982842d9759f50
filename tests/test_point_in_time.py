"""Past runs rebuilt in one plan, against builds from the lines known at each run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_day
from churnlens.ml import backtest as bt
from churnlens.operators import labels, lines, retention
from churnlens.settings import ModelSettings
from frames import assert_same_rows, spark_table


def known_before(order_lines, run: dt.date):
    day = parse_day("date_order", order_lines.schema["date_order"].dataType)
    midnight = dt.datetime(run.year, run.month, run.day)
    return order_lines.where((F.col("ingested_at") < F.lit(midnight)) & (day < F.lit(run)))


def test_a_client_who_pauses_and_returns_counts_again(spark):
    # Made-up orders: client 1 skips a quarter, client 2 leaves, client 3 joins later.
    orders = [(1, "2021-01-05", 10.0), (1, "2021-01-05", 10.0), (1, "2021-08-01", 5.0), (2, "2021-02-01", None), (3, "2021-04-02", 7.0), (None, "2021-04-02", 1.0)]
    parsed = lines.parse_dates(spark.createDataFrame([(c, d, None, s) for c, d, s in orders], "client_id long, date_order string, date_invoice string, sales_net double"))
    q1, q2, q3 = dt.date(2021, 4, 1), dt.date(2021, 7, 1), dt.date(2021, 10, 1)
    assert {tuple(r) for r in retention.cohort_retention(parsed).collect()} == {
        (q1, q1, 0, 2, 2, 1.0, 20.0), (q1, q3, 2, 2, 1, 0.5, 5.0), (q2, q2, 0, 1, 1, 1.0, 7.0),
    }
    assert {tuple(r) for r in retention.sales_bridge(parsed).collect()} == {
        (q1, "new", 2, 0.0, 20.0), (q2, "new", 1, 0.0, 7.0), (q2, "left", 2, 20.0, 0.0), (q3, "left", 1, 7.0, 0.0), (q3, "returned", 1, 0.0, 5.0),
    }
    assert [tuple(r) for r in retention.order_silence(parsed).collect()] == [(1, dt.date(2021, 8, 1), 0, 1, 208, 208, 0.0)]


def test_scrambling_a_constant_feature_changes_nothing(spark):
    from test_model import _planted

    prepared = bt.prepare(_planted(spark), 5.0)
    found = bt.boosted_backtest(prepared, bt.period_list(prepared), ModelSettings(max_iter=10), [-1])
    names = [f"f{i}" for i in range(15)]
    report = {r["feature"]: r for r in bt.feature_importance(found, prepared, names).collect()}
    assert set(report) == {"none", *names}
    metrics = lambda r: (r["n_changed"], r["accuracy"], r["precision"], r["recall"])
    pooled = bt.pooled_metrics(found.predictions(prepared)).first()
    assert metrics(report["none"]) == (0, *pooled) == metrics(report["f0"])  # f0 holds one value
    assert report["f7"]["n_changed"] > 20 and report["f7"]["recall"] < pooled["recall"]  # churn follows f7


def test_the_cut_keeps_all_top_clients_and_few_others(spark):
    sales = [float("nan"), float("inf"), float("-inf"), None, 0.0, *[float(i * i - 50) for i in range(95)]]
    rows = spark.createDataFrame([(group, i, x) for group in (1, 2) for i, x in enumerate(sales)], "run int, client_id long, sales_net double")
    for n in (2, 10, 99):
        kept = labels.above_cut(rows, n, ("run",))
        assert_same_rows(spark_table(labels.top_clients(kept, n, by=("run",))), spark_table(labels.top_clients(rows, n, by=("run",))))
    assert labels.above_cut(rows, 10, ("run",)).count() < 40
