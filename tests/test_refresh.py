"""Stored feature tables kept up to date with lines that arrive later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.plans import refresh
from churnlens.plans.feature_build import FeatureBuild
from churnlens.session import fresh_dir
from churnlens.sources import versions
from churnlens.sources.readers import InputTables
from frames import assert_same_rows, spark_table

SINCE = dt.datetime(2023, 3, 15, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tiny):
    return InputTables(spark, tiny)


@pytest.fixture(scope="module")
def refreshed(spark, tables):
    folder = fresh_dir(spark, "refresh-test")
    refresh.store_state(tables.order_lines(), tables.relationships(), SINCE, folder)
    return folder, *refresh.refresh_state(tables.order_lines(), tables.relationships(), folder)


def test_refreshed_tables_equal_a_full_rebuild(spark, tables, refreshed):
    _, earlier, newer = refreshed
    full = FeatureBuild(tables.order_lines(), tables.relationships()).combined()
    found = refresh.state_tables(spark, newer).select(full.columns)
    assert_same_rows(spark_table(found), spark_table(full))
    changes = refresh.changed_rows(refresh.state_tables(spark, earlier), found)
    assert {row["change"] for row in changes.collect()} == {"added", "removed", "changed"}


def test_nothing_new_changes_nothing(spark, tables, refreshed):
    folder, _, newer = refreshed
    assert refresh.refresh_state(tables.order_lines(), tables.relationships(), folder) == (newer, newer)
    same = refresh.state_tables(spark, newer)
    assert refresh.changed_rows(same, same).count() == 0


def test_a_stopped_refresh_leaves_the_earlier_state(spark, tables, refreshed):
    folder, _, newer = refreshed
    # A made-up version that lacks its last parts.
    spark.read.parquet(f"{newer}/panel").limit(1).write.parquet(f"{versions.new_version_path(folder)}/panel")
    assert versions.require_latest(spark, folder, refresh.PARTS) == newer


def test_rows_with_equal_nulls_and_nan_do_not_differ(spark, refreshed):
    rows = refresh.state_tables(spark, refreshed[2]).limit(3).withColumns({"sales_change": F.lit(float("nan")), "n_order": F.lit(None).cast("long")})
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    assert refresh.changed_rows(rows, rows).count() == 0
    assert refresh.changed_rows(rows, rows.withColumn("n_order", F.lit(0).cast("long"))).count() == 3
