"""Restartable store of feature tables, keyed by settings and input contents.

A stored pair is reused only when both tables committed completely under the
same key.  The key hashes the feature settings together with a fingerprint of
each input's content: row count and an order-independent
sum of row hashes from one distributed aggregate.  A stopped run leaves a
folder without both committed tables, which is rebuilt as new versions.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import sinks


def content_fingerprint(df: DataFrame) -> str:
    """Row count and wrapping sum of 64-bit row hashes: equal for equal multisets of rows."""
    # Hashes pass over nulls, so the flags tell in which column a value stands.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    # Sum as decimal so the total cannot overflow; the order of rows does not matter.
    totals = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("h"),
        F.sum(F.xxhash64(row_hash, F.lit(7)).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return f"{totals['n']}:{totals['h']}:{totals['h2']}"


#: Raised when the features of equal inputs change.
FEATURE_VERSION = 2


def store_key(settings: dict, inputs: dict[str, DataFrame]) -> str:
    payload = {"version": FEATURE_VERSION, "settings": settings, "inputs": {name: content_fingerprint(df) for name, df in sorted(inputs.items())}}
    return hashlib.sha256(json.dumps(payload, sort_keys=True, default=str).encode()).hexdigest()[:32]


class FeatureTableStore:
    """Feature tables stored under ``root/<key>/training`` and ``root/<key>/live``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, key: str) -> str:
        return f"{self.root}/{key}"

    def has(self, key: str) -> bool:
        return sinks.latest_feature_tables(self.spark, self.folder(key)) is not None

    def read(self, key: str, training_cols: list[str], live_cols: list[str]) -> tuple[DataFrame, DataFrame]:
        train_path, live_path = sinks.latest_feature_tables(self.spark, self.folder(key))
        return (
            self.spark.read.parquet(train_path).select(*training_cols),
            self.spark.read.parquet(live_path).select(*live_cols),
        )

    def write(self, key: str, training: DataFrame, live: DataFrame) -> None:
        sinks.write_feature_tables(training, live, self.folder(key))

    def get_or_build(self, key: str, build, training_cols: list[str], live_cols: list[str], reuse: bool = True):
        """Stored tables for ``key`` when complete (and ``reuse``), else ``build()`` and store both.

        Returns ``(training, live, reused)``.
        """
        if reuse and self.has(key):
            training, live = self.read(key, training_cols, live_cols)
            return training, live, True
        training, live = build()
        self.write(key, training, live)
        training, live = self.read(key, training_cols, live_cols)
        return training, live, False
