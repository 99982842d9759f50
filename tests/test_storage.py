"""File round trips and the restartable feature-table store."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.sources import readers, sinks, versions
from churnlens.sources.schemas import SchemaMismatch
from churnlens.sources.store import FeatureTableStore, content_fingerprint


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="churnlens-test-")


def test_relationships_csv_reader_keeps_text_as_written(spark):
    # Made-up CSV text: blanks, accents, quotes, commas, a line break, empty fields.
    text = (
        "client_id,quali_relation\n"
        "1,good\n2, average\n3,Good \n4,très bien\n5,moyen–faible\n6,\n,weak\n"
        '7,"says ""fine"", mostly"\n8,"line one\nline two"\n1,good\n'
    )
    path = _tmp() + "/rel.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    back = readers.read_relationships_csv(spark, path)
    expected = [
        (1, "good"), (2, " average"), (3, "Good "), (4, "très bien"), (5, "moyen–faible"),
        (6, None), (None, "weak"), (7, 'says "fine", mostly'), (8, "line one\nline two"), (1, "good"),
    ]
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(expected, key=repr)


def test_predictions_csv_round_trip_is_exact_and_overwrites(spark):
    path = _tmp() + "/pred.csv"
    first = spark.createDataFrame([(1, 1, 0.1 + 0.2), (2, 0, 1 / 3)], "client_id long, predicted_churn int, predicted_churn_proba double")
    sinks.write_predictions_csv(first, path)
    second = spark.createDataFrame([(3, 0, 0.123456789012345678)], first.schema)
    sinks.write_predictions_csv(second, path)
    back = sinks.read_predictions_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [(3, 0, 0.123456789012345678)]
    sinks.write_predictions_csv(first, path)
    assert sorted(tuple(r) for r in sinks.read_predictions_csv(spark, path).collect()) == [(1, 1, 0.1 + 0.2), (2, 0, 1 / 3)]


def test_order_lines_schema_check_names_the_column(spark):
    path = _tmp() + "/lines"
    spark.createDataFrame([(1, "2021-01-01")], "client_id long, date_order string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="date_invoice"):
        readers.read_order_lines(spark, path)
    bad = _tmp() + "/bad"
    spark.createDataFrame(
        [("x", "2021-01-01", "2021-01-01", 1, 1, "web", 1.0)],
        "client_id string, date_order string, date_invoice string, product_id long, branch_id long, "
        "order_channel string, sales_net double",
    ).write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="client_id"):
        readers.read_order_lines(spark, bad)


def test_fingerprint_ignores_order_and_sees_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "k long, v string").repartition(3)
    c = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k long, v string")
    assert content_fingerprint(a) == content_fingerprint(b)
    assert content_fingerprint(a) != content_fingerprint(c)


def test_store_hit_miss_and_partial(spark):
    store = FeatureTableStore(spark, _tmp())
    calls = []
    t = spark.createDataFrame([(1, 0)], "client_id long, churn int").withColumn("date", F.lit("2021-01-01").cast("date"))
    l = spark.createDataFrame([(2,)], "client_id long").withColumn("date", F.lit("2021-04-01").cast("date"))

    def build():
        calls.append(1)
        return t, l

    cols_t, cols_l = ["date", "client_id", "churn"], ["date", "client_id"]
    _, _, reused = store.get_or_build("k1", build, cols_t, cols_l)
    assert not reused and len(calls) == 1
    tr, lv, reused = store.get_or_build("k1", build, cols_t, cols_l)
    assert reused and len(calls) == 1 and tr.count() == 1 and lv.count() == 1
    _, _, reused = store.get_or_build("k1", build, cols_t, cols_l, reuse=False)
    assert not reused and len(calls) == 2
    # A stop between the two writes leaves a version whose live table never committed.
    t.write.partitionBy("date").parquet(versions.new_version_path(store.folder("k2")) + "/training")
    assert not store.has("k2")
    _, _, reused = store.get_or_build("k2", build, cols_t, cols_l)
    assert not reused and store.has("k2")


def test_versioned_write_replaces_without_deleting(spark):
    folder = _tmp() + "/table"
    first = sinks.write_table(spark.createDataFrame([(1,)], "a long"), folder)
    second = sinks.write_table(spark.createDataFrame([(2,), (3,)], "a long"), folder)
    assert sorted(r[0] for r in sinks.read_table(spark, folder, ["a"]).collect()) == [2, 3]
    assert versions.complete_versions(spark, folder) == [first, second]


def test_empty_feature_tables_are_stored_and_read(spark, tmp_path):
    from churnlens.sources.store import FeatureTableStore

    store = FeatureTableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "client_id long, date date")
    training, live, reused = store.get_or_build("k", lambda: (empty, empty), ["client_id", "date"], ["client_id"])
    assert (training.count(), live.columns, reused) == (0, ["client_id"], False)


def test_changed_contents_change_the_key(spark):
    from churnlens.sources.store import store_key

    one, other = (spark.createDataFrame([(v,)], "k long") for v in (1, 2))
    assert store_key({}, {"t": one}) != store_key({}, {"t": other})


def test_table_name_stands_for_the_last_run(spark):
    name, other = "churnlens_test_published", "churnlens_test_managed"
    folder = _tmp() + "/it's a table"
    one, two = spark.range(3), spark.range(10, 12)
    first = sinks.write_table(one, folder, table=name)
    sinks.write_table(two, folder, table=name)
    assert sorted(r[0] for r in spark.table(name).collect()) == [10, 11]
    assert spark.read.parquet(first).count() == 3  # nothing was deleted
    sinks.write_table(two.withColumn("more", F.lit("x")), folder, table=name)
    assert spark.table(name).columns == ["id", "more"] and spark.table(name).count() == 2
    predictions = spark.createDataFrame([(1, 1, 0.1 + 0.2)], "client_id long, predicted_churn int, predicted_churn_proba double")
    sinks.write_predictions_csv(predictions, folder, table=name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 1, 0.1 + 0.2)]
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {other} (id long) USING parquet")
    with pytest.raises(ValueError, match="external"):
        versions.publish(spark, other, first)
    spark.sql(f"DROP TABLE {other}")


def test_fingerprint_sees_in_which_column_a_value_stands(spark):
    schema = "product_id long, branch_id long"
    one, other = (spark.createDataFrame([row], schema) for row in ((5, None), (None, 5)))
    assert content_fingerprint(one) != content_fingerprint(other)
