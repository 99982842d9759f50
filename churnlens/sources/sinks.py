"""Writers: feature tables, predictions CSV and the run log.

Tables that a run replaces are written as new versions (see ``versions``):
Spark's committer publishes ``_SUCCESS`` only after all tasks have committed,
readers take the newest committed version, and nothing is deleted.  With a ``table``
name, the catalog entry of that name moves to the new version too.  The run
log is appended to in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import schemas, versions


def write_table(df: DataFrame, folder: str, partition_by: str | None = None, table: str | None = None) -> str:
    """Write ``df`` as the new contents of the Parquet table at ``folder``."""
    path = versions.write_version(df, folder, "parquet", partition_by)
    if table:
        versions.publish(df.sparkSession, table, path)
    return path


def read_table(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The newest committed contents of a table written by ``write_table``."""
    return spark.read.parquet(versions.require_latest(spark, folder)).select(*columns)


FEATURE_PARTS = ("training", "live")


def write_feature_tables(
    training: DataFrame, live: DataFrame, folder: str, tables: tuple[str, str] | None = None
) -> tuple[str, str]:
    """Store training and live tables as one new version under ``folder``.

    An empty table is stored with its columns.  The pair counts as stored once both have committed; returns the
    two table paths.
    """
    base = versions.new_version_path(folder)
    train_path, live_path = f"{base}/training", f"{base}/live"
    training.write.mode("errorifexists").parquet(train_path)
    live.write.mode("errorifexists").parquet(live_path)
    for name, path in zip(tables or (), (train_path, live_path)):
        versions.publish(training.sparkSession, name, path)
    return train_path, live_path


def latest_feature_tables(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Paths of the newest complete training and live pair under ``folder``."""
    base = versions.latest_version(spark, folder, FEATURE_PARTS)
    return (f"{base}/training", f"{base}/live") if base else None


def write_predictions_csv(predictions: DataFrame, path: str, table: str | None = None) -> str:
    """Predictions as CSV with a header line, as the new contents at ``path``.

    Doubles are printed in their shortest round-trip form, so reading the file
    back gives the same values.  Returns the folder of the written version.
    """
    cols = [f.name for f in schemas.PREDICTIONS.fields]
    written = versions.write_version(predictions.select(*cols), path, "csv", header=True)
    if table:
        versions.publish(predictions.sparkSession, table, written, "csv", schema=schemas.PREDICTIONS, header="true")
    return written


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The newest predictions written at ``path``."""
    return (
        spark.read.schema(schemas.PREDICTIONS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(versions.require_latest(spark, path))
    )


def append_run_log(entry: DataFrame, log_folder: str) -> None:
    """Append run-log rows (model, accuracy, precision, recall) without touching earlier rows."""
    cols = [f.name for f in schemas.RUN_LOG.fields]
    entry.select(*[F.col(c).cast(t.dataType) for c, t in zip(cols, schemas.RUN_LOG.fields)]).write.mode(
        "append"
    ).parquet(log_folder)


def seed_run_log(existing: DataFrame, log_folder: str) -> None:
    """Start a new run-log table at ``log_folder`` (which must not exist) from existing rows."""
    cols = [f.name for f in schemas.RUN_LOG.fields]
    existing.select(*cols).write.mode("errorifexists").parquet(log_folder)
