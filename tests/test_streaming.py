"""Streaming jobs: final results equal the batch reports, restarts add nothing."""

from __future__ import annotations

import pytest

from churnlens.streaming import jobs
from frames import assert_same_rows, duck_query, spark_table


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_stream_matches_sql(spark, odd, name):
    actual = spark_table(getattr(jobs, name)(spark, odd))
    expected = duck_query(odd, jobs.REFERENCE_SQL[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_table_may_be_a_folder_of_files(spark, odd, name, tmp_path):
    for table in ("order_lines", "client_relations"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    actual = spark_table(getattr(jobs, name)(spark, str(tmp_path)))
    assert len(actual) > 0
    assert_same_rows(actual, duck_query(odd, jobs.REFERENCE_SQL[name]))


def test_features_across_batches_and_restart_equal_batch_panel(spark, odd):
    import tempfile

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from churnlens.operators import lines as line_ops
    from churnlens.plans.datasets import feature_build
    from churnlens.sources.readers import InputTables

    arrivals = tempfile.mkdtemp(prefix="churnlens-arrivals-") + "/lines"
    work = tempfile.mkdtemp(prefix="churnlens-stream-")
    tables = InputTables(spark, odd)
    # Four deliveries cut by ingestion time, so later deliveries carry late lines.
    deliveries = tables.order_lines().withColumn("_q", F.ntile(4).over(Window.orderBy("ingested_at")))
    relationships = tables.relationships()
    coded = line_ops.code_relationships(relationships, line_ops.encode_relationship(relationships)).checkpoint()

    def deliver(q: int) -> None:
        deliveries.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(arrivals)

    def run() -> None:
        stream = jobs.order_line_stream(spark, arrivals, file_glob="part-*.parquet")
        jobs.incremental_period_features(stream, coded, f"{work}/state", f"{work}/checkpoint", compact_every=2)

    deliver(1)
    deliver(2)
    run()
    deliver(3)
    deliver(4)
    run()
    run()

    from churnlens.sources import versions

    assert len(versions.child_folders(spark, f"{work}/state/days/compacted", prefix="upto-")) == 2
    got = spark_table(jobs.current_features(spark, f"{work}/state"))
    assert_same_rows(got, spark_table(feature_build(spark, odd).panel))


def test_ingest_across_deliveries_and_restarts_lands_each_row_once(spark, odd):
    import tempfile

    from pyspark.sql import functions as F

    from churnlens.plans.datasets import parse_dates

    arrivals = tempfile.mkdtemp(prefix="churnlens-arrivals-") + "/lines"
    work = tempfile.mkdtemp(prefix="churnlens-ingest-")
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    halves = lines.randomSplit([0.5, 0.5], seed=7)

    def run() -> None:
        stream = jobs.order_line_stream(spark, arrivals, file_glob="part-*.parquet")
        jobs.ingest_order_lines(stream, f"{work}/lines", f"{work}/quarantine", f"{work}/checkpoint")

    halves[0].write.mode("append").parquet(arrivals)
    run()
    run()
    halves[1].write.mode("append").parquet(arrivals)
    run()

    stored = spark.read.parquet(f"{work}/lines").select(*jobs.TYPED_COLUMNS)
    expected = parse_dates(spark, odd).where(F.col("client_id").isNotNull() & F.col("date_order").isNotNull())
    assert_same_rows(spark_table(stored), spark_table(expected))
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() + stored.count() == lines.count()
