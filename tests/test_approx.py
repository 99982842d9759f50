"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from churnlens.plans import datasets


def test_approx_distinct_counts_within_bounds(spark, odd):
    approx = {(r["client_id"], r["date"]): r for r in datasets.approx_period_distinct_counts(spark, odd).collect()}
    exact = {(r["client_id"], r["date"]): r for r in datasets.period_distinct_counts(spark, odd).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        for col in ("n_products", "n_branches"):
            tolerance = 1 if e[col] < 20 else 0.05 * e[col]
            assert abs(a[col] - e[col]) <= tolerance, (key, col, a[col], e[col])


def test_approx_quantiles_within_rank_bounds(spark, odd):
    changes = datasets.period_changes(spark, odd)
    finite = changes.where(~F.isnan("sales_change") & (F.abs("sales_change") != float("inf")))
    values = {}
    for r in finite.select("date", "sales_change").collect():
        values.setdefault(r["date"], []).append(r["sales_change"])
    got = {r["date"]: r for r in datasets.approx_sales_change_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for date, vals in values.items():
        vals.sort()
        n = len(vals)
        for frac, col in [(0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = got[date][col]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, (date, col, v)
            target = frac * n
            # Ranks 1..n of the value's occurrences; one of them must lie near the target rank.
            assert min(abs(rank - target) for rank in range(lo + 1, hi + 1)) <= 0.01 * n + 1, (date, col)
    assert not any(math.isnan(r[c]) for r in got.values() for c in ("q10", "q50", "q90"))
