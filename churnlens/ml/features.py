"""Model input: the 15 features as a vector, the label and the class weight.

MLlib rejects NaN and infinite feature values, so only here are +infinity,
-infinity and NaN replaced (by 1e30, -1e30 and 0) and a null relationship code
by -1.  The stored feature tables keep the original values.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import finite_or
from churnlens.operators.merge import FEATURE_COLUMNS


def feature_array() -> F.Column:
    """The 15 features as ``array<double>`` with non-finite values replaced."""
    cols = []
    for name in FEATURE_COLUMNS:
        value = finite_or(name)
        if name == "quali_relation":
            value = F.coalesce(value, F.lit(-1.0))
        cols.append(value)
    return F.array(*cols)


def with_label_and_weight(df: DataFrame, positive_weight: float) -> DataFrame:
    """Add ``label`` (churn as double, null when absent) and ``weight``."""
    label = F.col("churn").cast("double") if "churn" in df.columns else F.lit(None).cast("double")
    return df.withColumn("label", label).withColumn(
        "weight", F.when(label == 1.0, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    )


def model_input(df: DataFrame, positive_weight: float = 5.0) -> DataFrame:
    """Rows ready for MLlib: original columns plus ``features`` (vector), ``label``, ``weight``."""
    return with_label_and_weight(df, positive_weight).withColumn("features", array_to_vector(feature_array()))


def assemble_features(training: DataFrame, live: DataFrame, positive_weight: float = 5.0) -> DataFrame:
    """Training and live rows as model input with keys, split, label, weight and feature array."""
    def part(df: DataFrame, split: str) -> DataFrame:
        return with_label_and_weight(df, positive_weight).select(
            "client_id", "date", F.lit(split).alias("split"), "label", "weight", feature_array().alias("features")
        )

    return part(training, "training").unionByName(part(live, "live"))
