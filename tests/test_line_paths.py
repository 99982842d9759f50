"""The line-grain operators and the per-day path give the same period features."""

from __future__ import annotations

from churnlens.operators import daily, panel
from churnlens.plans import datasets
from frames import assert_same_rows, spark_table


def test_line_grain_panel_equals_day_grain_panel(spark, odd):
    build = datasets.feature_build(spark, odd)
    from_lines = panel.period_features(build.gap_lines, "3mo")
    assert_same_rows(spark_table(from_lines), spark_table(build.panel))


def test_line_grain_buckets_equal_day_grain_buckets(spark, odd):
    build = datasets.feature_build(spark, odd)
    assert_same_rows(
        spark_table(panel.period_buckets(build.gap_lines, "3mo")), spark_table(datasets.period_buckets(spark, odd))
    )


def test_channel_counts_without_line_join_equal_joined_counts(spark, odd):
    from churnlens.operators import lines

    build = datasets.feature_build(spark, odd)
    assert_same_rows(spark_table(datasets.channel_category(spark, odd)), spark_table(lines.channel_category(build.joined)))


def test_lines_are_not_sorted_to_meet_their_relationship(spark, odd):
    build = datasets.feature_build(spark, odd)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = build.joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin [client_id" in plan


def test_each_column_is_reduced_to_its_distinct_values_on_its_own(spark, odd):
    build = datasets.feature_build(spark, odd)
    plan = build.panel._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
    kinds = {own.schema["value"].dataType.typeName() for own in daily.line_values(build.typed_lines)}
    assert kinds == {"string", "long", "date"}


def test_day_rows_are_spread_over_all_partitions(spark, odd):
    days = datasets.feature_build(spark, odd).days
    assert days.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
