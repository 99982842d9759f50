"""Class-weighted boosted trees, any number of fits in one Spark job.

A backtest fits the same trees on many slices of the training table.  That table has at most
``n_clients`` rows per period, however many order lines there are, so each slice fits into
one task: rows are dealt out by fit, every fit grows its trees on its own, and all of them
run side by side.  The number of Spark jobs does not depend on the number of fits.  For training tables beyond
``MOST_ROWS`` the backtest falls back on the distributed learner in ``estimators``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.settings import ModelSettings

#: Rows of one fit that a task may hold: some 120 bytes each.
MOST_ROWS = 5_000_000
_LEAST_HESSIAN = 1e-3
_SCHEMA = "fit int, base double, feature array<int>, threshold array<double>, value array<double>"


@dataclass(frozen=True)
class Trees:
    """Fitted trees.  Node i of a tree has the children 2i + 1 (up to the threshold) and 2i + 2; feature -1 marks a leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while True:
                split = feature[node]
                inner = split >= 0
                if not inner.any():
                    break
                right = x[rows, split] > threshold[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            margin += value[node]
        return 1 / (1 + np.exp(-margin))


def _cuts(values: np.ndarray, most: int) -> np.ndarray:
    """Thresholds between the values of one feature, at most ``most`` - 1."""
    different = np.unique(values)
    if len(different) > most:
        different = np.unique(np.quantile(values, np.arange(1, most + 1) / most, method="lower"))
    return different[:-1]


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, settings: ModelSettings) -> Trees:
    """Boost trees for the logistic loss, with the best split over binned values at each node.

    Ties go to the first feature and the lowest threshold.  Without rows, or with one class only, there is nothing
    to split and every probability is near that class's share.
    """
    rows, width = x.shape
    cuts = [_cuts(x[:, f], settings.max_bins) for f in range(width)]
    bins = max([len(c) for c in cuts], default=0) + 1
    codes = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], axis=1) if width else np.zeros((rows, 0), int)
    place = codes + np.arange(width) * bins
    positive, total = float((weight * label).sum()), float(weight.sum())
    base = float(np.log((positive + 1e-6) / (total - positive + 1e-6)))
    nodes = 2 ** (settings.max_depth + 1) - 1
    feature = np.full((settings.max_iter, nodes), -1, np.int32)
    threshold, value = np.zeros(feature.shape), np.zeros(feature.shape)
    margin = np.full(rows, base)
    for tree in range(settings.max_iter):
        share = 1 / (1 + np.exp(-margin))
        slope, bend = weight * (share - label), weight * share * (1 - share)
        node, open_rows = np.zeros(rows, np.int64), np.arange(rows)
        for depth in range(settings.max_depth):
            first, here = 2**depth - 1, node[open_rows]
            key = (place[open_rows] + ((here - first) * width * bins)[:, None]).ravel()
            shape = (2**depth, width, bins)
            sums = [np.bincount(key, np.repeat(v[open_rows], width), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (slope, bend, np.ones(rows))]
            (g, h, n), (g_all, h_all, n_all) = sums, (s[:, :, -1:] for s in sums)
            fits = (np.minimum(n, n_all - n) >= settings.min_instances_per_node) & (np.minimum(h, h_all - h) >= _LEAST_HESSIAN)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(fits, g**2 / h + (g_all - g) ** 2 / (h_all - h) - g_all**2 / h_all, 0).reshape(2**depth, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(2**depth), best] > 1e-9
            for i in np.flatnonzero(split):
                f, code = divmod(int(best[i]), bins)
                feature[tree, first + i], threshold[tree, first + i] = f, cuts[f][code]
            open_rows, here = open_rows[split[here - first]], here[split[here - first]]
            if not len(open_rows):
                break
            f = feature[tree, here]
            node[open_rows] = 2 * here + 1 + (x[open_rows, f] > threshold[tree, here])
        g, h = np.bincount(node, slope, nodes), np.bincount(node, bend, nodes)
        value[tree] = np.where(h >= _LEAST_HESSIAN, -settings.step_size * g / np.maximum(h, _LEAST_HESSIAN), 0)
        margin += value[tree, node]
    return Trees(base, feature, threshold, value)


def fit_each(rows: DataFrame, settings: ModelSettings, fits: int = 1) -> dict[int, Trees]:
    """Grow trees for each of the ``fits`` numbers ``fit`` in ``rows`` (fit, client_id, date, values, label, weight).

    Rows of a fit are put in the order of date and client first, so that equal rows give equal trees.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("date", "ascending"), ("client_id", "ascending")])
        x = table["values"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        trees = grow(x, table["label"].to_numpy(), table["weight"].to_numpy(), settings)
        arrays = {"feature": trees.feature, "threshold": trees.threshold, "value": trees.value}
        return pa.table({"fit": table["fit"][:1], "base": [trees.base]} | {k: [v.ravel()] for k, v in arrays.items()})

    rows = rows.select("fit", "client_id", "date", "values", "label", "weight").repartition(max(1, fits), "fit")
    found = rows.groupBy("fit").applyInArrow(run, _SCHEMA)
    shape = (settings.max_iter, -1)
    return {r["fit"]: Trees(r["base"], *(np.array(r[c]).reshape(shape) for c in ("feature", "threshold", "value"))) for r in found.collect()}


def probability(rows: DataFrame, models: dict[int, Trees], fit: Column, values: Column) -> Column:
    """The positive class's probability for feature arrays ``values``, from the trees that ``fit`` names."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(fit, values):
        import pandas as pd

        out, which = np.zeros(len(fit)), fit.to_numpy()
        for k in np.unique(which):
            own = which == k
            out[own] = shared.value[k].probabilities(np.stack(values[own].to_list()))
        return pd.Series(out)

    return score(fit, values)


class BoostedTrees(Estimator):
    """The learner as a ``pyspark.ml`` estimator over ``features``, ``label`` and ``weight``."""

    def __init__(self, settings: ModelSettings | None = None):
        super().__init__()
        self.settings = settings or ModelSettings()

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        rows = dataset.select(F.lit(0).alias("fit"), "client_id", "date", vector_to_array("features").alias("values"), "label", "weight")
        models = fit_each(rows, self.settings)
        if not models:
            raise ValueError("boosted trees need at least one row to fit on")
        return BoostedTreesModel(models[0])


class BoostedTreesModel(Model):
    """Adds ``probability`` (of both classes) and ``prediction``, 1 above one half."""

    def __init__(self, trees: Trees):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = probability(dataset, {0: self.trees}, F.lit(0), vector_to_array("features"))
        scored = dataset.withColumn("_p", p)
        both = array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))
        return scored.withColumn("probability", both).withColumn("prediction", (F.col("_p") > 0.5).cast("double")).drop("_p")
