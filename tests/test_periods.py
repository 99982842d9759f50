"""Period keys and day parsing against plain-Python computations."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_day
from churnlens.functions.periods import parse_period, period_end

EPOCH = dt.date(1970, 1, 1)


def expected_end(d: dt.date, spec: str) -> dt.date:
    unit, k = parse_period(spec)
    if unit == "months":
        m = d.year * 12 + d.month - 1
        end = m - m % k + k
        return dt.date(end // 12, end % 12 + 1, 1)
    n = (d - EPOCH).days
    if unit == "weeks":
        size = 7 * k
        return EPOCH + dt.timedelta(days=n - (n - 4) % size + size)
    return EPOCH + dt.timedelta(days=n - n % k + k)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=60),
    spec=st.sampled_from(["1mo", "3mo", "1y", "2mo", "5mo", "2q", "1w", "2w", "1d", "10d"]),
)
def test_period_end_matches_python(spark, days, spec):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(period_end("d", spec)).collect()]
    assert got == [expected_end(d, spec) for d in days]
    # The key is an exclusive end: the day lies in the period, the end does not.
    assert all(d < e for d, e in zip(days, got))


def test_weeks_end_on_monday_after(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(period_end("d", "1w")).collect()] == [dt.date(2024, 1, 8), dt.date(2024, 1, 15)]


def test_unsupported_period():
    with pytest.raises(ValueError):
        parse_period("3 fortnights")


def test_parse_day_is_strict(spark):
    # Made-up day texts: valid, unpadded, impossible, wrong separators, blanks.
    texts = ["2021-03-05", "2021-3-5", "2021-02-30", "2021/03/05", "05.03.2021", " 2021-03-05",
             "2021-03-05 ", "", None, "2021-003-1", "20210-1-1", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_day(F.col("s"))).collect()]
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, None, None, None,
                   None, None, None, None, None, dt.date(2024, 2, 29)]


def test_line_breaks_after_a_date_make_it_unreadable(spark):
    from churnlens.functions.dates import parse_day

    days = spark.createDataFrame([("2021-03-05",), ("2021-03-05\n",), ("2021-3-5\r\n",)], "d string")
    assert [row[0] is None for row in days.select(parse_day("d")).collect()] == [False, True, True]


def test_sums_keep_parts_of_a_cent(spark):
    from churnlens.functions.arithmetic import exact_sum

    sales = spark.createDataFrame([(0.004,), (0.004,), (0.125,)], "s double")
    assert sales.agg(exact_sum("s")).first()[0] == 0.133
