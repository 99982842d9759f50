"""Model reports over tables with too few orders for a backtest."""

from __future__ import annotations

import pytest

from churnlens.plans import modeling


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory):
    """The tables of a small folder without any rows."""
    path = str(tmp_path_factory.mktemp("no-orders"))
    for name in ("order_lines", "client_relations"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_reports_without_folds_are_empty(spark, folder):
    for report in (modeling.union_fold_predictions, modeling.confusion_flags, modeling.period_slice, modeling.window_sweep):
        assert report(spark, folder).count() == 0


def test_pooled_metrics_without_folds_are_null(spark, folder):
    for report in (modeling.backtest_accuracy, modeling.backtest_precision, modeling.backtest_recall):
        assert [tuple(row) for row in report(spark, folder).collect()] == [(None,)]


def test_a_boosted_backtest_without_folds_is_an_error(spark, folder):
    with pytest.raises(ValueError, match="two training periods"):
        modeling.backtest_expanding(spark, folder)
