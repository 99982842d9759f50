"""Readers of the job's inputs, with declared schemas and an entry check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import schemas


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from Parquet, as delivered, after checking required columns.

    Dates stay text here; repeated rows and extra columns are kept.  A missing or
    incompatible required column raises ``SchemaMismatch`` naming it.
    """
    df = spark.read.parquet(path)
    schemas.check_columns(df, schemas.REQUIRED_ORDER_LINE_COLUMNS, "order_lines")
    return conform_order_lines(df)


def conform_order_lines(df: DataFrame) -> DataFrame:
    """Cast checked order-line columns to their declared types, extras carried after them."""
    declared = {f.name: f.dataType for f in schemas.ORDER_LINES.fields}
    present = set(df.columns)
    cols = []
    for name, dtype in declared.items():
        if name not in present:
            continue
        field_type = df.schema[name].dataType
        if name in ("date_order", "date_invoice") and field_type.simpleString() != "string":
            # Already typed dates are printed back as year-month-day text.
            cols.append(F.date_format(F.col(name), "yyyy-MM-dd").alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def read_relationships(spark: SparkSession, path: str) -> DataFrame:
    """Client-relationship rows from Parquet: ``client_id``, ``quali_relation``."""
    df = spark.read.parquet(path)
    schemas.check_columns(df, ["client_id", "quali_relation"], "client_relations")
    return df.select(F.col("client_id").cast("long"), F.col("quali_relation").cast("string"))


def read_relationships_csv(spark: SparkSession, path: str) -> DataFrame:
    """Client-relationship rows from CSV with a header line and a declared schema.

    Fields are taken exactly as written: no trimming of blanks, quoted fields may
    hold commas, quotes and line breaks, and an empty field is null.
    """
    return (
        spark.read.schema(schemas.RELATIONSHIPS)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    schemas.check_columns(df, ["model"], "run_log")
    return df.select(
        F.col("model").cast("string"),
        F.col("accuracy").cast("double"),
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
    )


class InputTables:
    """The job's input tables in one folder, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def order_lines(self) -> DataFrame:
        return read_order_lines(self.spark, self.path("order_lines"))

    def relationships(self) -> DataFrame:
        return read_relationships(self.spark, self.path("client_relations"))

    def run_log(self) -> DataFrame:
        return read_run_log(self.spark, self.path("run_log"))
