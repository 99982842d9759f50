"""Classifiers for the backtest.

Any ``pyspark.ml`` estimator (or ``Pipeline``) whose model adds ``prediction``
and ``probability`` columns can be passed to the backtest; the default is the
class-weighted boosted-tree classifier.  ``MeanChangeClassifier`` is a simple,
deterministic rule with the same interface, useful as a baseline and for
checking the backtest machinery by value.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasPredictionCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import is_finite
from churnlens.settings import ModelSettings


def weighted_gbt(settings: ModelSettings | None = None) -> GBTClassifier:
    """Boosted trees reading ``features``, ``label`` and per-row ``weight``."""
    s = settings or ModelSettings()
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=s.max_iter,
        stepSize=s.step_size,
        maxDepth=s.max_depth,
        minInstancesPerNode=s.min_instances_per_node,
        maxBins=s.max_bins,
        seed=s.seed,
    )


class _MeanChangeParams(HasPredictionCol):
    inputCol = Param(Params._dummy(), "inputCol", "column compared with its mean", TypeConverters.toString)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "output probability vector", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="sales_change", probabilityCol="probability", predictionCol="prediction")


class MeanChangeClassifier(Estimator, _MeanChangeParams):
    """Predicts churn when ``inputCol`` is below its mean over the fitted rows.

    Only finite values enter the mean; a NaN input predicts 0, and a fit without
    finite values predicts 0 everywhere.  Used as a transparent baseline whose
    backtest can be checked by value.
    """

    @keyword_only
    def __init__(self, inputCol: str = "sales_change"):
        super().__init__()
        self._set(inputCol=inputCol)

    def _fit(self, dataset: DataFrame) -> "MeanChangeModel":
        col = self.getOrDefault(self.inputCol)
        mean = dataset.where(is_finite(col)).agg(F.avg(col)).first()[0]
        model = MeanChangeModel(mean)
        model._set(inputCol=col)
        return model


class MeanChangeModel(Model, _MeanChangeParams):
    def __init__(self, mean: float | None = None):
        super().__init__()
        self.mean = mean

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = F.col(self.getOrDefault(self.inputCol))
        if self.mean is None:
            p = F.lit(0.0)
        else:
            # NaN compares above every number in Spark, so a NaN input predicts 0.
            p = F.when(col < F.lit(float(self.mean)), F.lit(1.0)).otherwise(F.lit(0.0))
        return dataset.withColumn(self.getOrDefault(self.predictionCol), p).withColumn(
            self.getOrDefault(self.probabilityCol), array_to_vector(F.array(F.lit(1.0) - p, p))
        )
