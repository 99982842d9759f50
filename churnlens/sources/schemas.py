"""Declared schemas of the inputs and outputs, and the entry check on inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("date_order", T.StringType()),
        T.StructField("date_invoice", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("sales_net", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns the features need; ingested_at and any extra column are carried along.
REQUIRED_ORDER_LINE_COLUMNS = [
    "client_id",
    "date_order",
    "date_invoice",
    "product_id",
    "branch_id",
    "order_channel",
    "sales_net",
]

RELATIONSHIPS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("quali_relation", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("predicted_churn", T.IntegerType()),
        T.StructField("predicted_churn_proba", T.DoubleType()),
    ]
)

# Accepted stored types per column; integers may be narrower, dates may already be typed.
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_DATE_LIKE = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
_NUMERIC = (T.DoubleType, T.FloatType, T.DecimalType) + _INTEGRAL
ACCEPTED_TYPES = {
    "client_id": _INTEGRAL,
    "date_order": _DATE_LIKE,
    "date_invoice": _DATE_LIKE,
    "product_id": _INTEGRAL,
    "branch_id": _INTEGRAL,
    "order_channel": (T.StringType,),
    "sales_net": _NUMERIC,
    "quali_relation": (T.StringType,),
    "ingested_at": (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A required input column is missing or has a type the job cannot use."""


def check_columns(df: DataFrame, required: list[str], table: str) -> None:
    """Raise ``SchemaMismatch`` naming the first missing or wrongly typed column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in required:
        if name not in fields:
            raise SchemaMismatch(f"{table}: required column '{name}' is missing")
        accepted = ACCEPTED_TYPES.get(name)
        if accepted and not isinstance(fields[name], accepted):
            raise SchemaMismatch(
                f"{table}: column '{name}' has type {fields[name].simpleString()}, "
                f"expected one of {[t.__name__ for t in accepted]}"
            )
