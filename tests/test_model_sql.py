"""Model reports that SQL can state equal their reference SQL."""

from __future__ import annotations

import pytest

from churnlens.plans import modeling
from frames import assert_same_rows, duck_query, spark_table


@pytest.mark.parametrize("name", sorted(modeling.REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_report_matches_sql(spark, name, scale):
    from frames import data_root

    folder = str(data_root() / scale)
    actual = spark_table(getattr(modeling, name)(spark, folder))
    expected = duck_query(folder, modeling.REFERENCE_SQL[name])
    assert_same_rows(actual, expected)
