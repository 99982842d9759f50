"""A hand-checked fixture of 19 order lines covering the edge cases of the feature build."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlens.plans.feature_build import FeatureBuild
from churnlens.settings import FeatureSettings

# Made-up order lines: client, order day, invoice day, product, branch, channel, sales.
LINES = """\
1,2021-01-05,2021-01-05,10,1,web,999
1,2021-01-15,2021-01-15,10,1,web,60
1,2021-01-15,2021-01-15,11,1,web,20
1,2021-03-31,2021-03-31,10,2,phone,20
1,2021-04-01,2021-04-01,10,1,web,200
1,2021-07-10,2021-07-12,10,1,web,100
1,2021-10-20,2021-10-21,10,1,web,40
2,2021-01-10,2021-01-11,20,1,store,10
2,2021-02-10,2021-02-11,20,1,store,100
2,2021-05-10,2021-05-09,20,1,store,50
2,2021-05-10,2021-05-08,21,1,,50
2,2021-08-10,2021-08-11,20,1,store,50
3,2021-01-20,2021-01-21,30,3,web,10
3,2021-02-20,2021-02-21,30,3,web,100
3,2021-04-20,2021-04-21,30,3,web,100
3,2021-11-20,2021-11-21,30,3,web,40
4,2021-03-03,2021-03-04,40,1,web,500
5,2021-03-03,2021-03-04,50,1,web,500
5,2021-06-03,2021-06-04,50,1,web,500
"""
RELATIONS = [(1, "good"), (2, "bad"), (3, "good"), (4, "fair"), (6, "bad")]

RELATION_SCHEMA = "client_id long, quali_relation string"

D = dt.date
PANEL = [
    (1, D(2021, 4, 1), 100.0, 31, 2, 2, 2, 2, 0),
    (1, D(2021, 7, 1), 200.0, 1, 1, 1, 1, 1, 0),
    (1, D(2021, 10, 1), 100.0, 100, 1, 1, 1, 1, 2),
    (1, D(2022, 1, 1), 40.0, 102, 1, 1, 1, 1, 1),
    (2, D(2021, 4, 1), 100.0, 31, 1, 1, 1, 1, 1),
    (2, D(2021, 7, 1), 100.0, 89, 2, 1, 2, 2, -1),
    (2, D(2021, 10, 1), 50.0, 92, 1, 1, 1, 1, 1),
    (3, D(2021, 4, 1), 100.0, 31, 1, 1, 1, 1, 1),
    (3, D(2021, 7, 1), 100.0, 59, 1, 1, 1, 1, 1),
    (3, D(2022, 1, 1), 40.0, 214, 1, 1, 1, 1, 1),
]
# client, date, sales_change, order_time_change, count changes, payment_time_change, churn, client_age
CHANGES = [
    (1, D(2021, 7, 1), 1.0, -0.9677, -0.5, math.nan, 0, 177),
    (1, D(2021, 10, 1), -0.5, 99.0, 0.0, math.inf, 1, 269),
    (1, D(2022, 1, 1), -0.6, 0.02, 0.0, -0.5, None, 361),
    (2, D(2021, 7, 1), 0.0, 1.871, 1.0, -2.0, 0, 172),
    (2, D(2021, 10, 1), -0.5, 0.0337, -0.5, -2.0, None, 264),
    (3, D(2021, 7, 1), 0.0, 0.9032, 0.0, 0.0, 1, 162),
    (3, D(2022, 1, 1), -0.6, 2.6271, 0.0, 0.0, None, 346),
]


@pytest.fixture(scope="module")
def build(spark):
    rows = []
    for line in LINES.strip().splitlines():
        c, do, di, p, b, ch, s = line.split(",")
        rows.append((int(c), do, di, int(p), int(b), ch or None, float(s), None))
    lines = spark.createDataFrame(
        rows,
        "client_id long, date_order string, date_invoice string, product_id long, branch_id long, "
        "order_channel string, sales_net double, ingested_at timestamp",
    )
    rel = spark.createDataFrame(RELATIONS, RELATION_SCHEMA)
    return lines, rel


def _same(a, b, tol=1e-4):
    if a is None or b is None:
        return a is b
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    if isinstance(b, float):
        return a == b if math.isinf(b) else abs(a - b) <= tol
    return a == b


def test_codes_and_joins(build):
    lines, rel = build
    fb = FeatureBuild(lines, rel)
    assert {r["quali_relation"]: r["code"] for r in fb.codes.collect()} == {"good": 0, "bad": 1, "fair": 2}
    assert fb.joined.count() == 17
    assert fb.gap_lines.count() == 13
    assert sorted(r["client_id"] for r in fb.profile.collect()) == [1, 2, 3, 4]


def test_panel(build):
    lines, rel = build
    got = sorted(tuple(r) for r in FeatureBuild(lines, rel).panel.collect())
    assert got == PANEL


def test_parts_of_a_cent_and_values_of_the_first_day(spark):
    # Made-up lines: product 1 and the null branch stand on the first order day and later, product 2 only on the first.
    rows = [
        (1, "2021-01-05", None, 1, None, "web", 5.0), (1, "2021-01-05", None, 2, 7, "web", 5.0),
        (1, "2021-01-06", None, 1, None, "web", 0.004), (1, "2021-01-07", None, 3, None, None, 0.004),
        (1, "2021-01-08", None, 3, 8, "web", math.nan), (1, "2021-04-08", None, 3, 8, "web", 0.004),
        (1, "2021-04-09", None, 3, 8, "web", 0.004),
    ]
    lines = spark.createDataFrame(
        rows, "client_id long, date_order string, date_invoice string, product_id long, branch_id long, order_channel string, sales_net double"
    )
    # Two relationship rows count every line twice, but no value.
    build = FeatureBuild(lines, spark.createDataFrame([(1, "good"), (1, "bad")], RELATION_SCHEMA))
    first, second = build.panel.orderBy("date").collect()
    assert (first["n_products"], first["n_branches"], first["n_channels"], first["n_order"]) == (2, 2, 2, 1)
    assert math.isnan(first["sales_net"]) and second["sales_net"] == 0.016


def test_changes_labels_and_split(build):
    lines, rel = build
    fb = FeatureBuild(lines, rel)
    labelled = {(r["client_id"], r["date"]): r for r in fb.labelled.collect()}
    assert len(labelled) == len(CHANGES)
    for c, d, sc, oc, cc, pc, churn, _ in CHANGES:
        r = labelled[(c, d)]
        for name, want in [("sales_change", sc), ("order_time_change", oc), ("channel_change", cc),
                           ("product_change", cc), ("order_n_change", cc), ("payment_time_change", pc)]:
            assert _same(r[name], want), (c, d, name, r[name], want)
        assert r["churn"] == churn
    training = {(r["client_id"], r["date"]): r for r in fb.training.collect()}
    assert set(training) == {(1, D(2021, 10, 1)), (2, D(2021, 7, 1))}
    assert training[(1, D(2021, 10, 1))]["client_age"] == 269
    assert training[(1, D(2021, 10, 1))]["churn"] == 1
    live = {(r["client_id"], r["date"]) for r in fb.live.collect()}
    assert live == {(1, D(2022, 1, 1)), (3, D(2022, 1, 1))}


def test_top_one_client_per_period(build):
    lines, rel = build
    top = FeatureBuild(lines, rel, FeatureSettings(n_clients=1)).top.collect()
    assert sorted((r["date"], r["client_id"]) for r in top) == [
        (D(2021, 7, 1), 1), (D(2021, 10, 1), 1), (D(2022, 1, 1), 1)
    ]


def test_last_order_filter_bounds(spark):
    # Made-up rows: last orders exactly 89 and 90 days after the period end.
    from churnlens.operators.merge import last_order_filter

    end = D(2021, 7, 1)
    rows = [(1, end, D(2021, 1, 2), end + dt.timedelta(days=89)), (2, end, D(2021, 1, 2), end + dt.timedelta(days=90))]
    df = spark.createDataFrame(rows, "client_id long, date date, date_order_first date, date_order_last date")
    for col in ["sales_net", "sales_change", "order_time_change", "channel_change", "product_change",
                "order_n_change", "payment_time_change"]:
        df = df.withColumn(col, df["client_id"].cast("double"))
    for col in ["order_time", "n_channels", "n_branches", "n_products", "n_order", "payment_time"]:
        df = df.withColumn(col, df["client_id"])
    df = df.withColumn("churn", df["client_id"].cast("int")).withColumn("quali_relation", df["client_id"].cast("int"))
    kept = [r["client_id"] for r in last_order_filter(df, 90).collect()]
    assert kept == [1]
