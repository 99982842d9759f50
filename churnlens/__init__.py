"""Customer-churn analytics on Spark.

Turns raw order lines and client-relationship labels into per-client, per-period
features, labels steep falls in sales as churn, backtests a class-weighted
gradient-boosted classifier in time order and scores the latest period.

Layout:

- ``sources``: declared schemas, readers, writers, the feature-table store.
- ``functions``: column expressions (date parsing, period keys, exact sums,
  zero-safe relative change) and reusable distributed helpers.
- ``operators``: ``DataFrame -> DataFrame`` steps of the feature build and the
  monitoring reports.
- ``ml``: feature assembly, estimators, the time-ordered backtest.
- ``plans``: whole jobs over a folder of input tables.
- ``streaming``: Structured Streaming ingest and incremental features.
"""

from churnlens.settings import FeatureSettings, ModelSettings

__all__ = ["FeatureSettings", "ModelSettings"]
