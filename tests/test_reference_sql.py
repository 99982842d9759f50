"""Each feature-build report equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from churnlens.plans import datasets
from frames import assert_same_rows, duck_query, spark_table

# Reports whose result is fully stated by SQL; their functions share the report's name.
NAMES = sorted(datasets.REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_sf001(spark, sf001, name):
    actual = spark_table(getattr(datasets, name)(spark, sf001))
    expected = duck_query(sf001, datasets.REFERENCE_SQL[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_odd(spark, odd, name):
    actual = spark_table(getattr(datasets, name)(spark, odd))
    expected = duck_query(odd, datasets.REFERENCE_SQL[name])
    assert_same_rows(actual, expected)
