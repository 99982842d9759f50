"""Stored feature tables brought up to date with the order lines that arrived since.

A client's periods, changes and labels depend on that client's lines alone.  So the labelled
periods of all clients are stored beside the training and live tables, a refresh rebuilds
those of clients with new lines, and the cut to the top clients and the splits, which
compare clients, are made anew from the stored periods.

Each state is one new version folder with all its parts.  Readers take the newest version
whose last part is complete, so a stopped refresh leaves the earlier state in force.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import merge
from churnlens.plans.feature_build import FeatureBuild
from churnlens.settings import FeatureSettings
from churnlens.sources import versions

#: ``known`` holds the arrival time before which lines are part of the state.
PARTS = ("panel", "training", "live", "known")


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _store(panel: DataFrame, known_before: int, order_lines: DataFrame, relationships: DataFrame, folder: str, settings: FeatureSettings) -> str:
    spark, base = panel.sparkSession, versions.new_version_path(folder)
    panel.write.mode("errorifexists").parquet(f"{base}/panel")
    build = FeatureBuild(order_lines, relationships, settings)
    build.labelled_with_span = spark.read.parquet(f"{base}/panel")
    build.training.write.mode("errorifexists").parquet(f"{base}/training")
    build.live.write.mode("errorifexists").parquet(f"{base}/live")
    spark.range(1).select(F.lit(known_before).cast("long").alias("known_before")).write.parquet(f"{base}/known")
    return base


def store_state(order_lines: DataFrame, relationships: DataFrame, until: dt.datetime, folder: str, settings: FeatureSettings | None = None) -> str:
    """Build and store the tables from the lines that arrived before ``until``, a time with its zone."""
    settings, micros = settings or FeatureSettings(), _micros(until)
    known = order_lines.where(F.unix_micros("ingested_at") < micros)
    return _store(FeatureBuild(known, relationships, settings).labelled_with_span, micros, known, relationships, folder, settings)


def refresh_state(order_lines: DataFrame, relationships: DataFrame, folder: str, settings: FeatureSettings | None = None) -> tuple[str, str]:
    """Store the state that a full rebuild from ``order_lines`` would give; returns the earlier and the new version.

    ``relationships`` and ``settings`` must be those of the stored state.  Without lines that arrived
    since, nothing is written and both versions are the same.
    """
    spark, settings = order_lines.sparkSession, settings or FeatureSettings()
    earlier = versions.require_latest(spark, folder, PARTS)
    known_before = spark.read.parquet(f"{earlier}/known").first()["known_before"]
    arrived = order_lines.where(F.unix_micros("ingested_at") >= known_before)
    latest = arrived.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if latest is None:
        return earlier, earlier
    touched = arrived.where("client_id is not null").select("client_id").distinct()
    again = FeatureBuild(order_lines.join(touched, "client_id", "left_semi"), relationships, settings).labelled_with_span
    panel = spark.read.parquet(f"{earlier}/panel").join(touched, "client_id", "left_anti").unionByName(again)
    return earlier, _store(panel, latest + 1, order_lines, relationships, folder, settings)


def state_tables(spark: SparkSession, version: str) -> DataFrame:
    """Training and live rows of one stored version, told apart by ``split``."""
    training, live = (spark.read.parquet(f"{version}/{part}") for part in ("training", "live"))
    live = live.withColumns({"churn": F.lit(None).cast("int"), "split": F.lit("live")})
    return training.withColumn("split", F.lit("training")).unionByName(live)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows 'added', 'removed' or 'changed' between two tables with one row per client and date.

    Removed rows are shown as they were, others as they are.  Nulls equal nulls and NaN equals NaN.
    """
    key = ["client_id", "date"]
    columns = ["split", *[c for c in merge.MERGED_COLUMNS if c not in key]]
    was, now = (t.select(*key, F.struct(*columns).alias(name)) for t, name in ((before, "was"), (after, "now")))
    both = was.join(now, key, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")) for c in columns])
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").when(~same, "changed")
    found = both.select(change.alias("change"), *key, F.coalesce("now", "was").alias("row"))
    return found.where("change is not null").select("change", *key, "row.*")
