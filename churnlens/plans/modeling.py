"""Runnable model reports over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables.
The boosted-tree reports build the feature tables, checkpoint the model input
once and fit all their folds in one job.  The baseline reports use
``MeanChangeClassifier``, whose predictions can be checked by value.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import with_global_position
from churnlens.ml import backtest as bt
from churnlens.ml.boosting import BoostedTrees
from churnlens.ml.estimators import MeanChangeClassifier, weighted_gbt
from churnlens.ml.features import assemble_features as assemble
from churnlens.ml.features import model_input
from churnlens.ml.reasons import churn_reasons as explain_scores
from churnlens.operators.merge import FEATURE_COLUMNS
from churnlens.plans import job
from churnlens.plans.datasets import feature_build, point_in_time_build
from churnlens.plans.point_in_time import gains_by_tenth, judged_runs
from churnlens.session import fresh_dir
from churnlens.settings import ModelSettings
from churnlens.sources import sinks
from churnlens.sources.readers import InputTables

CLASS_WEIGHTS = [1.0, 3.2, 4.0, 4.5, 5.0]
SLIDING_WINDOW = 2


class _Prepared:
    """Training and live tables of one folder with the checkpointed model input."""

    def __init__(self, spark: SparkSession, data_dir: str, positive_weight: float = 5.0):
        build = feature_build(spark, data_dir)
        self.training = build.training
        self.live = build.live
        self.prepared = bt.prepare(self.training, positive_weight)
        self.periods = bt.period_list(self.prepared)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of the training and live tables."""
    build = feature_build(spark, data_dir)
    return assemble(build.training, build.live, ModelSettings().positive_weight)


def fit_weighted_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted boosted trees on all training rows; report feature importances."""
    p = _Prepared(spark, data_dir)
    model = weighted_gbt().fit(p.prepared)
    importances = model.featureImportances.toArray().tolist()
    rows = [(name, float(v), model.getNumTrees, i) for i, (name, v) in enumerate(zip(FEATURE_COLUMNS, importances))]
    return spark.createDataFrame(rows, "feature string, importance double, n_trees int, position int")


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and churn probability of every training row from trees fitted on all of them."""
    p = _Prepared(spark, data_dir)
    model = BoostedTrees().fit(p.prepared)
    return model.transform(p.prepared).select(
        "client_id",
        "date",
        F.col("churn").cast("int").alias("churn"),
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def score_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on every training period (window -1) and score each live row."""
    p = _Prepared(spark, data_dir)
    return bt.score_live(p.prepared, p.live, p.periods, BoostedTrees(), -1, ModelSettings().positive_weight)


def value_at_risk_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live clients by churn probability times latest sales, the most worth saving first.

    Negative sales rank below zero and NaN sales last; equal values go by client.
    """
    p = _Prepared(spark, data_dir)
    scored = bt.score_live(p.prepared, p.live, p.periods, BoostedTrees(), -1, ModelSettings().positive_weight)
    valued = scored.join(p.live.select("client_id", "sales_net"), "client_id")
    valued = valued.withColumn("value_at_risk", F.col("predicted_churn_proba") * F.col("sales_net"))
    order = [F.isnan("value_at_risk"), F.desc("value_at_risk"), F.col("client_id")]
    ranked = with_global_position(valued, order)
    return ranked.select("position", "client_id", "sales_net", "predicted_churn", "predicted_churn_proba", "value_at_risk")


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature raises or lowers each live client's churn probability."""
    p = _Prepared(spark, data_dir)
    weight = ModelSettings().positive_weight
    model = bt.live_model(p.prepared, p.periods, BoostedTrees(), -1)
    return explain_scores(model, model_input(p.live, weight), FEATURE_COLUMNS)


def _backtest(spark: SparkSession, data_dir: str, window: int) -> DataFrame:
    p = _Prepared(spark, data_dir)
    preds = bt.backtest_predictions(p.prepared, p.periods, BoostedTrees(), [window])
    return preds


def backtest_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training period after the first predicted by trees fitted on all earlier ones."""
    return _backtest(spark, data_dir, -1).select("client_id", "date", "churn", "predicted")


def backtest_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold fitted on the previous two training periods only."""
    return _backtest(spark, data_dir, SLIDING_WINDOW).select("client_id", "date", "churn", "predicted")


def backtest_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicted period: size, churners, predicted churners and quality."""
    return bt.metrics_by_period(_backtest(spark, data_dir, -1))


def backtest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the expanding boosted-tree backtest in ten probability bins."""
    return bt.calibration(_backtest(spark, data_dir, -1))


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold plan for windows -1, 1 and 2, with the live fit of each usable window."""
    periods = bt.period_list(feature_build(spark, data_dir).training)
    return bt.fold_plan_frame(spark, periods, [-1, 1, 2])


def fold_training_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and churners available to each expanding fold, for fitting and evaluation.

    Per-period counts are aggregated once; running sums over the (few) periods
    give the fit sizes, so no fold is materialised.
    """
    training = feature_build(spark, data_dir).training
    per_period = training.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_eval"), F.count(F.when(F.col("churn") == 1, 1)).alias("n_eval_churn")
    )
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_period.select(
            F.col("date").alias("predict_date"),
            F.coalesce(F.sum("n_eval").over(earlier), F.lit(0)).cast("long").alias("n_fit"),
            F.coalesce(F.sum("n_eval_churn").over(earlier), F.lit(0)).cast("long").alias("n_fit_churn"),
            "n_eval",
            "n_eval_churn",
        )
        .where(F.col("n_fit") > 0)
    )


def period_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rows (first to before last training period) and predict rows (last period)."""
    training = feature_build(spark, data_dir).training
    last = F.col("date") == training.agg(F.max("date")).scalar()
    return training.select("client_id", "date", "churn", F.when(last, "predict").otherwise("fit").alias("slice"))


def union_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding backtest of the mean-change baseline, all folds stacked.

    With fewer than two training periods there are no folds and no rows.
    """
    p = _Prepared(spark, data_dir)
    if len(p.periods) < 2:
        return bt.no_predictions(spark).select("client_id", "date", "churn", "predicted")
    preds = bt.backtest_predictions(p.prepared, p.periods, MeanChangeClassifier(), [-1])
    return preds.select("client_id", "date", "churn", "predicted")


def confusion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.confusion_flags(union_fold_predictions(spark, data_dir))


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.pooled_metrics(union_fold_predictions(spark, data_dir)).select("accuracy")


def backtest_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.pooled_metrics(union_fold_predictions(spark, data_dir)).select("precision")


def backtest_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.pooled_metrics(union_fold_predictions(spark, data_dir)).select("recall")


def evaluate_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled backtest metrics of the weighted trees; live predictions are written beside."""
    build = feature_build(spark, data_dir)
    result = job.evaluate_and_score(build.training, build.live)
    sinks.write_predictions_csv(result.predictions, fresh_dir(spark, "live-predictions"))
    return result.metrics


def custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model stage run with a caller-supplied estimator (here the mean-change baseline)."""
    build = feature_build(spark, data_dir)
    result = job.evaluate_and_score(
        build.training, build.live, estimator=MeanChangeClassifier(), description="MeanChangeClassifier(sales_change)"
    )
    return result.metrics


def class_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled expanding-backtest metrics for churn weights 1, 3.2, 4, 4.5 and 5."""
    p = _Prepared(spark, data_dir)
    found = bt.boosted_backtest(p.prepared, p.periods, ModelSettings(), [-1], CLASS_WEIGHTS)
    return bt.pooled_metrics(found.predictions(p.prepared), by=["positive_weight"])


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled metrics for the expanding window and every usable sliding window."""
    p = _Prepared(spark, data_dir)
    windows = bt.usable_windows(len(p.periods))
    preds = bt.backtest_predictions(p.prepared, p.periods, BoostedTrees(), windows) if windows else bt.no_predictions(spark)
    metrics = bt.pooled_metrics(preds, by=["window"])
    sizes = preds.groupBy("window").agg(F.count(F.lit(1)).alias("n_predicted_rows"))
    return metrics.join(sizes, "window").select("window", "n_predicted_rows", "accuracy", "precision", "recall")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the expanding backtest loses when one feature at a time is scrambled within each period."""
    p = _Prepared(spark, data_dir)
    return bt.feature_importance(bt.boosted_backtest(p.prepared, p.periods, ModelSettings(), [-1]), p.prepared, FEATURE_COLUMNS)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job as it would have run at each past quarter end, judged by what happened next."""
    return judged_runs(point_in_time_build(spark, data_dir).scored())


def value_at_risk_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners and their sales in each tenth of past value-at-risk rankings."""
    return gains_by_tenth(point_in_time_build(spark, data_dir).scored())


def _run_log_copy(spark: SparkSession, data_dir: str) -> str:
    folder = fresh_dir(spark, "run-log")
    sinks.seed_run_log(InputTables(spark, data_dir).run_log(), folder)
    return folder


def churn_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Whole run over the folder's tables; returns the live predictions read back from CSV."""
    tables = InputTables(spark, data_dir)
    paths = job.JobPaths(
        order_lines=tables.path("order_lines"),
        relationships=tables.path("client_relations"),
        run_log=_run_log_copy(spark, data_dir),
        output_dir=fresh_dir(spark, "churn-job"),
        database=database,
    )
    return job.run_churn_job(spark, paths)


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live predictions written as CSV with a header, then read back by their table name."""
    churn_job(spark, data_dir, database="default")
    return spark.table("churn_predictions")


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after appending this run's model and pooled metrics."""
    build = feature_build(spark, data_dir)
    folder = _run_log_copy(spark, data_dir)
    result = job.evaluate_and_score(build.training, build.live)
    sinks.append_run_log(result.metrics, folder)
    return spark.read.parquet(folder)



# Reference SQL (DuckDB) of the reports above that SQL can state, over views
# order_lines and client_relations; the tests compare each report with it.
def _q(final: str) -> str:
    from churnlens.functions.sqlchain import with_stages
    from churnlens.plans.datasets import _stages

    extra = [
        ("periods", "SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS idx "
                    "FROM (SELECT DISTINCT date FROM training)"),
        ("n_periods", "SELECT CAST(count(*) AS INTEGER) AS t FROM periods"),
        ("baseline_mean", "SELECT date, sum(s) OVER w / sum(n) OVER w AS mean_before FROM ("
                          "SELECT date, sum(sales_change) FILTER (WHERE isfinite(sales_change)) AS s, "
                          "count(*) FILTER (WHERE isfinite(sales_change)) AS n FROM training GROUP BY date) "
                          "WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"),
        ("baseline_predictions", "SELECT t.client_id, t.date, t.churn, "
                                 "CASE WHEN t.sales_change < b.mean_before THEN 1 ELSE 0 END AS predicted "
                                 "FROM training t JOIN baseline_mean b ON t.date = b.date "
                                 "WHERE t.date > (SELECT min(date) FROM training)"),
        ("baseline_flags", "SELECT *, CAST(churn = predicted AS INTEGER) AS correct, "
                           "CAST(churn = 1 AND predicted = 1 AS INTEGER) AS true_positive, "
                           "CAST(churn = 0 AND predicted = 1 AS INTEGER) AS false_positive, "
                           "CAST(churn = 1 AND predicted = 0 AS INTEGER) AS false_negative FROM baseline_predictions"),
    ]
    return with_stages(_stages() + extra, final)


def _folds_sql(windows=(1, 2)) -> str:
    parts = [
        "SELECT -1 AS \"window\", p.date AS predict_date, (SELECT date FROM periods WHERE idx = 0) AS fit_first, "
        "q.date AS fit_last, p.idx AS n_fit_periods FROM periods p JOIN periods q ON q.idx = p.idx - 1 "
        "WHERE (SELECT t FROM n_periods) >= 2",
        "SELECT -1, NULL, (SELECT min(date) FROM periods), (SELECT max(date) FROM periods), t FROM n_periods "
        "WHERE t >= 2",
    ]
    for k in windows:
        parts.append(
            f"SELECT {k}, p.date, f.date, q.date, {k} FROM periods p JOIN periods f ON f.idx = p.idx - {k} "
            f"JOIN periods q ON q.idx = p.idx - 1 WHERE {k} < (SELECT t FROM n_periods) - 1"
        )
        parts.append(
            f"SELECT {k}, NULL, f.date, (SELECT max(date) FROM periods), {k} FROM periods f, n_periods "
            f"WHERE f.idx = t - {k} AND {k} < t - 1"
        )
    body = " UNION ALL ".join(parts)
    return (
        "SELECT CAST(\"window\" AS INTEGER) AS \"window\", CAST(predict_date AS DATE) AS predict_date, fit_first, fit_last, "
        f"CAST(n_fit_periods AS INTEGER) AS n_fit_periods FROM ({body})"
    )


def _features_sql() -> str:
    def clean(c: str) -> str:
        x = f"CAST({c} AS DOUBLE)"
        v = (
            f"CASE WHEN isnan({x}) THEN 0.0 WHEN {x} = CAST('inf' AS DOUBLE) THEN 1e30 "
            f"WHEN {x} = CAST('-inf' AS DOUBLE) THEN -1e30 ELSE {x} END"
        )
        return f"coalesce({v}, -1.0)" if c == "quali_relation" else v

    arr = "[" + ", ".join(clean(c) for c in FEATURE_COLUMNS) + "]"
    return (
        f"SELECT client_id, date, 'training' AS split, CAST(churn AS DOUBLE) AS label, "
        f"CASE WHEN churn = 1 THEN 5.0 ELSE 1.0 END AS weight, {arr} AS features FROM training "
        f"UNION ALL SELECT client_id, date, 'live', CAST(NULL AS DOUBLE), 1.0, {arr} FROM live"
    )


REFERENCE_SQL = {
    "backtest_folds": _q(_folds_sql()),
    "fold_training_sizes": _q(
        "SELECT predict_date, n_fit, n_fit_churn, n_eval, n_eval_churn FROM ("
        "SELECT date AS predict_date, CAST(coalesce(sum(n) OVER w, 0) AS BIGINT) AS n_fit, "
        "CAST(coalesce(sum(c) OVER w, 0) AS BIGINT) AS n_fit_churn, n AS n_eval, c AS n_eval_churn FROM ("
        "SELECT date, count(*) AS n, count(*) FILTER (WHERE churn = 1) AS c FROM training GROUP BY date) "
        "WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) WHERE n_fit > 0"
    ),
    "period_slice": _q(
        "SELECT client_id, date, churn, CASE WHEN date = (SELECT max(date) FROM periods) THEN 'predict' "
        "ELSE 'fit' END AS slice FROM training"
    ),
    "union_fold_predictions": _q("SELECT * FROM baseline_predictions"),
    "confusion_flags": _q("SELECT * FROM baseline_flags"),
    "backtest_accuracy": _q("SELECT avg(correct) AS accuracy FROM baseline_flags"),
    "backtest_precision": _q(
        "SELECT CASE WHEN sum(true_positive) + sum(false_positive) > 0 THEN "
        "sum(true_positive) / (sum(true_positive) + sum(false_positive)) END AS precision FROM baseline_flags"
    ),
    "backtest_recall": _q(
        "SELECT CASE WHEN sum(true_positive) + sum(false_negative) > 0 THEN "
        "sum(true_positive) / (sum(true_positive) + sum(false_negative)) END AS recall FROM baseline_flags"
    ),
    "assemble_features": _q(_features_sql()),
}
