"""The whole churn job and its model stage.

``evaluate_and_score``: feature tables in; pooled backtest metrics and live
predictions out.  ``run_churn_job``: raw files in; quarantined lines, stored
feature tables (reused when settings and inputs are unchanged), a predictions
CSV and one appended run-log row out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.ml import backtest as bt
from churnlens.ml.boosting import BoostedTrees
from churnlens.operators import merge, validation
from churnlens.plans.feature_build import FeatureBuild
from churnlens.settings import FeatureSettings, ModelSettings
from churnlens.sources import readers, sinks
from churnlens.sources.store import FeatureTableStore, store_key


def cached_feature_tables(
    order_lines: DataFrame,
    relationships: DataFrame,
    settings: FeatureSettings,
    store_root: str,
    reuse: bool = True,
) -> tuple[DataFrame, DataFrame, bool]:
    """Training and live tables from the store when complete for these settings and
    inputs, else built, stored and read back.  Returns ``(training, live, reused)``."""
    spark = order_lines.sparkSession
    key = store_key(settings.as_dict(), {"order_lines": order_lines, "client_relations": relationships})
    store = FeatureTableStore(spark, store_root)

    def build():
        fb = FeatureBuild(order_lines, relationships, settings)
        return fb.training, fb.live

    return store.get_or_build(key, build, merge.MERGED_COLUMNS, merge.LIVE_COLUMNS, reuse=reuse)


@dataclass
class Evaluation:
    metrics: DataFrame  # one row: model, accuracy, precision, recall
    predictions: DataFrame  # client_id, predicted_churn, predicted_churn_proba
    backtest: DataFrame  # client_id, date, churn, predicted, probability, window


def evaluate_and_score(
    training: DataFrame,
    live: DataFrame,
    model: ModelSettings | None = None,
    estimator=None,
    description: str | None = None,
) -> Evaluation:
    """Backtest with the configured window, pool the metrics, refit and score live rows."""
    model = model or ModelSettings()
    if estimator is None:
        estimator = BoostedTrees(model)
        description = description or model.describe()
    description = description or type(estimator).__name__
    prepared = bt.prepare(training, model.positive_weight)
    periods = bt.period_list(prepared)
    bt.check_window(model.window, len(periods))
    preds, live_models = bt.backtest_and_live_models(prepared, periods, estimator, [model.window], model.parallelism)
    metrics = bt.pooled_metrics(preds).select(F.lit(description).alias("model"), "accuracy", "precision", "recall")
    live_preds = bt.score_with(live_models[model.window], live, model.positive_weight)
    return Evaluation(metrics, live_preds, preds)


@dataclass
class JobPaths:
    order_lines: str
    relationships: str
    run_log: str  # run-log table, appended to
    output_dir: str  # predictions CSV, quarantine and feature store live here
    database: str | None = None  # where the catalog names the newest outputs, if anywhere

    def table(self, name: str) -> str | None:
        return f"{self.database}.{name}" if self.database else None

    @property
    def predictions(self) -> str:
        return f"{self.output_dir}/churn_predictions.csv"

    @property
    def quarantine(self) -> str:
        return f"{self.output_dir}/quarantine"

    @property
    def feature_store(self) -> str:
        return f"{self.output_dir}/feature_store"


def run_churn_job(
    spark: SparkSession,
    paths: JobPaths,
    features: FeatureSettings | None = None,
    model: ModelSettings | None = None,
    reuse_features: bool = True,
    relationships_format: str = "parquet",
) -> DataFrame:
    """Run the whole job and return the live predictions as written to CSV.

    With ``paths.database``, its tables churn_quarantine and churn_predictions stand for the newest run.
    """
    features = features or FeatureSettings()
    model = model or ModelSettings()
    order_lines = readers.read_order_lines(spark, paths.order_lines)
    if relationships_format == "csv":
        relationships = readers.read_relationships_csv(spark, paths.relationships)
    else:
        relationships = readers.read_relationships(spark, paths.relationships)

    # Lines the features cannot use go to their own table with their problem.
    report = validation.validate_order_lines(order_lines)
    sinks.write_table(report, paths.quarantine, table=paths.table("churn_quarantine"))

    training, live, _ = cached_feature_tables(
        order_lines, relationships, features, paths.feature_store, reuse=reuse_features
    )
    result = evaluate_and_score(training, live, model)
    sinks.write_predictions_csv(result.predictions, paths.predictions, paths.table("churn_predictions"))
    # One row per run; earlier rows are never rewritten.
    sinks.append_run_log(result.metrics, paths.run_log)
    return sinks.read_predictions_csv(spark, paths.predictions)
