"""Time-ordered backtest, pooled metrics and live scoring.

Let p[0..T-1] be the distinct training periods.  With window -1, fold t
(t = 1..T-1) fits on p[0]..p[t-1] and predicts p[t]; with window k, fold t
(t = k..T-1) fits on p[t-k]..p[t-1].  The live model fits on p[0]..p[T-1]
(window -1) or on the last k periods.  Every fold is fitted afresh.

Only the list of periods (one date per period) and fitted trees reach the driver.  The
model input is checkpointed once, then every fold is a slice of it.  The boosted trees of
all folds are fitted in one Spark job (``boosted_backtest``).  Any other ``pyspark.ml``
estimator is fitted fold by fold from a thread pool, as Spark's ``CrossValidator`` does.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.arithmetic import safe_ratio
from churnlens.ml import boosting
from churnlens.ml.estimators import weighted_gbt
from churnlens.ml.features import model_input
from churnlens.session import checkpoint_dir
from churnlens.settings import ModelSettings


@dataclass(frozen=True)
class Fold:
    window: int
    predict_date: dt.date | None  # None for the live fit
    fit_first: dt.date
    fit_last: dt.date
    n_fit_periods: int


def training_periods(training: DataFrame) -> DataFrame:
    """Distinct training dates with their 0-based position (one row per period)."""
    dates = training.select("date").distinct()
    # One row per period: the calendar bounds this table, so a single ordered window is fine.
    return dates.select(
        (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("idx"), "date"
    )


def period_list(training: DataFrame) -> list[dt.date]:
    """Sorted distinct training dates, collected to the driver (one value per period)."""
    return [r["date"] for r in training.select("date").distinct().orderBy("date").collect()]


def check_window(window: int, n_periods: int) -> None:
    """Raise ``ValueError`` for a window the backtest cannot use."""
    if n_periods < 2:
        raise ValueError(f"the backtest needs at least two training periods, got {n_periods}")
    if window == -1:
        return
    if window < 1 or window >= n_periods - 1:
        raise ValueError(f"window must be -1 or in 1..{n_periods - 2}, got {window}")


def usable_windows(n_periods: int) -> list[int]:
    return ([-1] if n_periods >= 2 else []) + list(range(1, max(0, n_periods - 1)))


def plan_folds(periods: list[dt.date], window: int) -> tuple[list[Fold], Fold]:
    """Folds and the live fit of one window over sorted periods."""
    check_window(window, len(periods))
    T_ = len(periods)
    folds = []
    if window == -1:
        for t in range(1, T_):
            folds.append(Fold(window, periods[t], periods[0], periods[t - 1], t))
        live = Fold(window, None, periods[0], periods[-1], T_)
    else:
        for t in range(window, T_):
            folds.append(Fold(window, periods[t], periods[t - window], periods[t - 1], window))
        live = Fold(window, None, periods[T_ - window], periods[-1], window)
    return folds, live


FOLD_SCHEMA = T.StructType(
    [
        T.StructField("window", T.IntegerType()),
        T.StructField("predict_date", T.DateType()),
        T.StructField("fit_first", T.DateType()),
        T.StructField("fit_last", T.DateType()),
        T.StructField("n_fit_periods", T.IntegerType()),
    ]
)


def fold_plan_frame(spark: SparkSession, periods: list[dt.date], windows: list[int]) -> DataFrame:
    """One row per fold and one live row per usable window; unusable windows give no rows."""
    rows = []
    for w in windows:
        try:
            folds, live = plan_folds(periods, w)
        except ValueError:
            continue
        rows += [(f.window, f.predict_date, f.fit_first, f.fit_last, f.n_fit_periods) for f in folds + [live]]
    return spark.createDataFrame(rows, FOLD_SCHEMA)


PREDICTION_COLUMNS = "client_id long, date date, churn int, predicted int, probability double"


def no_predictions(spark: SparkSession) -> DataFrame:
    """The predictions of a backtest without folds."""
    return spark.createDataFrame([], PREDICTION_COLUMNS + ", window int")


def _slice(prepared: DataFrame, fold: Fold) -> DataFrame:
    d = F.col("date")
    return prepared.where((d >= F.lit(fold.fit_first)) & (d <= F.lit(fold.fit_last)))


# Boosted-tree training runs several Spark jobs per tree over a table of at most
# ``n_clients`` rows per period, so a few partitions serve it best.
MODEL_PARTITIONS = 4


def prepare(training: DataFrame, positive_weight: float) -> DataFrame:
    """Model input of the training table, checkpointed so every fold reads one copy.

    Rows always lie in the same partitions and order, whatever order they arrive
    in, so that the same rows and seed give the same model.
    """
    checkpoint_dir(training.sparkSession)
    rows = model_input(training, positive_weight).repartition(MODEL_PARTITIONS, "client_id")
    return rows.sortWithinPartitions("date", "client_id").checkpoint(eager=True)


def _predictions(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select(
        "client_id",
        "date",
        F.col("churn").cast("int").alias("churn"),
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def fit_many(jobs: list[tuple], parallelism: int) -> list:
    """Fit ``(estimator, rows)`` pairs concurrently; returns models in order."""
    def fit(job):
        estimator, rows = job
        return estimator.copy().fit(rows)

    if parallelism <= 1 or len(jobs) <= 1:
        return [fit(j) for j in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return list(pool.map(fit, jobs))


@dataclass(frozen=True)
class BoostedBacktest:
    """Trees of several fits, the folds they predict, and each window's and class weight's live model.

    ``folds`` has the columns ``date`` (predicted), ``fit``, ``window`` and ``positive_weight``.
    """

    models: dict[int, boosting.Trees]
    folds: DataFrame
    live_models: dict[tuple[int, float], Model]

    def predictions(self, rows: DataFrame) -> DataFrame:
        """Model input rows as the fold that predicts their period sees them; other columns of ``rows`` stay."""
        own = rows.join(F.broadcast(self.folds), "date")
        p = boosting.probability(rows, self.models, F.col("fit"), vector_to_array("features"))
        scored = own.withColumn("probability", p).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
        return scored.withColumn("churn", F.col("churn").cast("int"))


def boosted_backtest(
    prepared: DataFrame, periods: list[dt.date], settings: ModelSettings, windows: list[int], weights: list[float] | None = None
) -> BoostedBacktest:
    """Fit the boosted trees of all folds and live fits of ``windows`` and churn ``weights`` in one job.

    Fits on the same periods and weight are made once.
    """
    weights = weights or [settings.positive_weight]
    fits: dict[tuple, int] = {}
    folds, live = [], {}
    for window in windows:
        own, last = plan_folds(periods, window)
        for weight in weights:
            for fold in [*own, last]:
                number = fits.setdefault((fold.fit_first, fold.fit_last, weight), len(fits))
                if fold is last:
                    live[window, weight] = number
                else:
                    folds.append((fold.predict_date, number, window, float(weight)))
    spark = prepared.sparkSession
    # One row per fit and period that it learns from.
    parts = [(date, number, float(w)) for (first, end, w), number in fits.items() for date in periods if first <= date <= end]
    parts = spark.createDataFrame(parts, "date date, fit int, positive_weight double")
    rows = prepared.select("client_id", "date", vector_to_array("features").alias("values"), "label").join(F.broadcast(parts), "date")
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, F.col("positive_weight")).otherwise(1.0))
    models = boosting.fit_each(rows, settings, len(fits))
    plan = spark.createDataFrame(folds, "date date, fit int, window int, positive_weight double")
    return BoostedBacktest(models, plan, {key: boosting.BoostedTreesModel(models[number]) for key, number in live.items()})


def backtest_predictions(
    prepared: DataFrame, periods: list[dt.date], estimator, windows: list[int], parallelism: int | None = None
) -> DataFrame:
    """Union of per-fold predictions for each window (column ``window`` added).

    ``prepared`` is model input (see ``prepare``).  Rows of each predicted period
    come from the one fold that predicts it; nothing is deduplicated.
    """
    preds, _ = backtest_and_live_models(prepared, periods, estimator, windows, parallelism, live=False)
    return preds


def backtest_and_live_models(
    prepared: DataFrame,
    periods: list[dt.date],
    estimator,
    windows: list[int],
    parallelism: int | None = None,
    live: bool = True,
) -> tuple[DataFrame, dict]:
    """Backtest predictions of ``windows`` and, with ``live``, each window's live model.

    All fits (folds and live fits) go to one pool, so the live refit runs beside
    the folds instead of after them.  Folds of different windows may fit on the
    same periods (the expanding fold t and the sliding fold of window t); each
    distinct fit range is trained once.  Returns the predictions and a dict from
    window to its live model (empty without ``live``).
    """
    if isinstance(estimator, boosting.BoostedTrees):
        if prepared.count() <= boosting.MOST_ROWS:
            found = boosted_backtest(prepared, periods, estimator.settings, windows)
            models = {window: model for (window, _), model in found.live_models.items()} if live else {}
            return found.predictions(prepared).select("client_id", "date", "churn", "predicted", "probability", "window"), models
        estimator = weighted_gbt(estimator.settings)
    if parallelism is None:
        parallelism = ModelSettings().parallelism
    fold_jobs, live_folds = [], {}
    for w in windows:
        folds, live_fold = plan_folds(periods, w)
        fold_jobs += folds
        if live:
            live_folds[w] = live_fold
    ranges = sorted({(f.fit_first, f.fit_last) for f in fold_jobs + list(live_folds.values())})
    fitted = fit_many([(estimator, _slice(prepared, Fold(0, None, a, b, 0))) for a, b in ranges], parallelism)
    model_of = dict(zip(ranges, fitted))
    parts = [
        _predictions(model_of[(f.fit_first, f.fit_last)], prepared.where(F.col("date") == F.lit(f.predict_date)))
        .withColumn("window", F.lit(f.window).cast("int"))
        for f in fold_jobs
    ]
    live_models = {w: model_of[(f.fit_first, f.fit_last)] for w, f in live_folds.items()}
    return reduce(DataFrame.unionByName, parts), live_models


def confusion_flags(predictions: DataFrame) -> DataFrame:
    """0/1 flags: correct, true_positive, false_positive, false_negative (churn positive)."""
    c, p = F.col("churn"), F.col("predicted")
    return predictions.withColumns(
        {
            "correct": (c == p).cast("int"),
            "true_positive": ((c == 1) & (p == 1)).cast("int"),
            "false_positive": ((c == 0) & (p == 1)).cast("int"),
            "false_negative": ((c == 1) & (p == 0)).cast("int"),
        }
    )


def _metric_aggs():
    flags_tp, flags_fp, flags_fn = F.sum("true_positive"), F.sum("false_positive"), F.sum("false_negative")
    return [
        F.avg("correct").alias("accuracy"),
        safe_ratio(flags_tp, flags_tp + flags_fp).alias("precision"),
        safe_ratio(flags_tp, flags_tp + flags_fn).alias("recall"),
    ]


def pooled_metrics(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy, precision and recall pooled over all rows (of each ``by`` group)."""
    flags = confusion_flags(predictions)
    if by:
        return flags.groupBy(*by).agg(*_metric_aggs())
    return flags.agg(*_metric_aggs())


def metrics_by_period(predictions: DataFrame) -> DataFrame:
    """Per predicted period: size, churners, predicted churners and the three metrics."""
    flags = confusion_flags(predictions)
    return flags.groupBy(F.col("date").alias("predict_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("n_churn"),
        F.count(F.when(F.col("predicted") == 1, 1)).alias("n_predicted"),
        *_metric_aggs(),
    )


def feature_importance(found: BoostedBacktest, prepared: DataFrame, names: list[str], seed: int = 42) -> DataFrame:
    """Pooled metrics of a backtest, and of the same fits after each feature in turn was put in random order within each period.

    ``names`` are the features in model order; ``feature`` is 'none' for the untouched backtest, and ``n_changed``
    counts the rows whose class differs from it.  A row takes the value of the row that has the same place in another random order;
    a period has at most as many rows as clients are kept.
    """
    rows = prepared.join(F.broadcast(found.folds.select("date").distinct()), "date").select("client_id", "date", "churn", "features")
    each = rows.select("*", F.posexplode(vector_to_array("features")).alias("at", "value"))

    def place(salt: int) -> F.Column:
        shuffled = F.xxhash64(F.lit(seed), F.lit(salt), "at", "client_id")
        return F.row_number().over(Window.partitionBy("date", "at").orderBy(shuffled, "client_id"))

    takers = each.withColumn("place", place(0)).drop("value")
    givers = each.withColumn("place", place(1)).select("date", "at", "place", "value")
    scrambled = takers.join(givers, ["date", "at", "place"])
    values = F.transform(vector_to_array("features"), lambda v, i: F.when(i == F.col("at"), F.col("value")).otherwise(v))
    name = F.get(F.array(*map(F.lit, names)), F.col("at"))
    scrambled = scrambled.select("client_id", "date", "churn", "features", array_to_vector(values).alias("other"), name.alias("feature"))
    untouched = rows.select("*", F.col("features").alias("other"), F.lit("none").alias("feature"))
    first = found.predictions(untouched.unionByName(scrambled)).withColumnRenamed("predicted", "usual").drop("probability", "fit", "window", "positive_weight")
    second = found.predictions(first.drop("features").withColumnRenamed("other", "features"))
    changed = second.groupBy("feature").agg(F.count_if(F.col("predicted") != F.col("usual")).alias("n_changed"))
    return pooled_metrics(second, by=["feature"]).join(changed, "feature").select("feature", "n_changed", "accuracy", "precision", "recall")


def live_model(prepared: DataFrame, periods: list[dt.date], estimator, window: int):
    """The model for live rows, fitted on the periods that the window allows."""
    _, live_fold = plan_folds(periods, window)
    return estimator.copy().fit(_slice(prepared, live_fold))


def score_live(prepared: DataFrame, live: DataFrame, periods: list[dt.date], estimator, window: int,
               positive_weight: float) -> DataFrame:
    """Fit on the window's live range and score every live row."""
    return score_with(live_model(prepared, periods, estimator, window), live, positive_weight)


def score_with(model, live: DataFrame, positive_weight: float) -> DataFrame:
    """Predicted class and churn probability of every live row from a fitted model."""
    scored = model.transform(model_input(live, positive_weight))
    proba = vector_to_array("probability")[1]
    return scored.select(
        "client_id",
        F.col("prediction").cast("int").alias("predicted_churn"),
        proba.alias("predicted_churn_proba"),
    )


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Per probability bin of width 1/bins: rows, mean predicted probability and the
    observed churn rate, to check whether probabilities can be read as rates."""
    p = F.col("probability")
    bin_ = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return (
        predictions.withColumn("bin", bin_)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(p).alias("mean_probability"),
            F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        )
        .select(
            "bin",
            (F.col("bin") / F.lit(bins)).alias("lower"),
            ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
            "n_rows",
            "mean_probability",
            "churn_rate",
        )
    )
