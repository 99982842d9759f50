"""Why a client is scored as it is: what each feature does to the churn probability."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def churn_reasons(model, rows: DataFrame, names: list[str]) -> DataFrame:
    """Per client and feature, the predicted probability minus the one with the feature's typical value in its place.

    ``rows`` (client_id, features) hold one row per client, ``names`` the features in model order.  Typical is
    the lower median over ``rows``.  A positive ``effect`` raises the risk; ``place`` 1 raises it most.  All clients
    and features are scored in two passes of ``model``, whose probabilities must depend on the features alone.
    """
    rows = rows.select("client_id", "features")
    probability = vector_to_array("probability")[1]
    scored = model.transform(rows).select("client_id", vector_to_array("features").alias("values"), probability.alias("usual"))
    median = F.expr("percentile_disc(0.5) within group (order by value)")
    typical = rows.select(F.posexplode(vector_to_array("features")).alias("at", "value")).groupBy("at").agg(median.alias("typical"))
    each = scored.select("*", F.posexplode("values").alias("at", "value")).join(F.broadcast(typical), "at")  # one row per feature
    replaced = F.transform("values", lambda v, i: F.when(i == F.col("at"), F.col("typical")).otherwise(v))
    other = model.transform(each.withColumn("features", array_to_vector(replaced)).drop("values"))
    effect = other.withColumn("effect", F.col("usual") - probability)
    place = F.row_number().over(Window.partitionBy("client_id").orderBy(F.desc("effect"), "at"))
    return effect.select(
        "client_id",
        F.get(F.array(*map(F.lit, names)), F.col("at")).alias("feature"),
        "value",
        "typical",
        F.col("usual").alias("predicted_churn_proba"),
        "effect",
        place.alias("place"),
    )
