"""Monitoring reports over the feature build: label balance, stage counts, quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import is_finite, safe_ratio


def churn_rate_by_period(labelled: DataFrame) -> DataFrame:
    """Per period: rows, churners, stayers, unlabelled rows and churn rate."""
    churn = F.col("churn")
    return (
        labelled.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(churn == 1, 1)).alias("n_churn"),
            F.count(F.when(churn == 0, 1)).alias("n_stay"),
            F.count(F.when(churn.isNull(), 1)).alias("n_unlabelled"),
        )
        .withColumn("churn_rate", safe_ratio("n_churn", F.col("n_churn") + F.col("n_stay")))
    )


def churn_rate_by_relationship(training: DataFrame, codes: DataFrame) -> DataFrame:
    """Churn share of training rows per relationship code, with the code's label text."""
    per_code = training.groupBy("quali_relation").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("churn") == 1, 1)).alias("n_churn")
    )
    labels = codes.select(F.col("code").alias("quali_relation"), F.col("quali_relation").alias("label"))
    return per_code.join(labels, "quali_relation", "left").select(
        "quali_relation", "label", "n_rows", "n_churn", safe_ratio("n_churn", "n_rows").alias("churn_rate")
    )


def row_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count, as one query."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in stages]
    return reduce(DataFrame.unionByName, parts)


def approx_sales_change_quantiles(
    changes: DataFrame, fractions=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of finite sales changes per period.

    Quantile sketches merge map-side, so a period is summarised without sorting it.
    """
    q = F.percentile_approx("sales_change", list(fractions), accuracy)
    names = ["q" + str(int(round(f * 100))) for f in fractions]
    return (
        changes.where(is_finite("sales_change"))
        .groupBy("date")
        .agg(q.alias("_q"))
        .select("date", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def feature_drift_by_period(training: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """Per period, split and feature: rows, nulls, non-finite values, and the mean,
    minimum and maximum of finite values.

    Training and live rows are unpivoted to one row per feature value; both
    tables hold at most ``n_clients`` rows per period, so the long form stays
    small, and one aggregate summarises every feature at once.
    """
    def part(df: DataFrame, split: str) -> DataFrame:
        return df.select("date", F.lit(split).alias("split"), *[F.col(c).cast("double").alias(c) for c in features])

    long = part(training, "training").unionByName(part(live, "live")).unpivot(
        ["date", "split"], features, "feature", "value"
    )
    value = F.col("value")
    finite = value.isNotNull() & is_finite(value)
    return long.groupBy("date", "split", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(value.isNull(), 1)).alias("n_null"),
        F.count(F.when(value.isNotNull() & ~is_finite(value), 1)).alias("n_non_finite"),
        F.avg(F.when(finite, value)).alias("mean"),
        F.min(F.when(finite, value)).alias("min"),
        F.max(F.when(finite, value)).alias("max"),
    )


def feature_drift_sql(features: list[str]) -> str:
    """Reference SQL (DuckDB) of ``feature_drift_by_period`` over stages training and live."""
    parts = []
    for split in ("training", "live"):
        for c in features:
            parts.append(f"SELECT date, '{split}' AS split, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {split}")
    long = " UNION ALL ".join(parts)
    fin = "(value IS NOT NULL AND isfinite(value))"
    return (
        f"SELECT date, split, feature, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE value IS NOT NULL AND NOT isfinite(value)) AS n_non_finite, "
        f"avg(value) FILTER (WHERE {fin}) AS mean, min(value) FILTER (WHERE {fin}) AS min, "
        f"max(value) FILTER (WHERE {fin}) AS max FROM ({long}) GROUP BY ALL"
    )
