"""Versioned tables: replace a table's contents without deleting anything.

Each write goes to a new folder ``<table>/v-<epoch ms>-<random>`` that no one
else uses.  Spark's committer adds ``_SUCCESS`` when all tasks have committed,
and readers take the newest version that has it.  A later write therefore
replaces what readers see, a stopped write is never taken as complete, and no
existing file is removed.  Old versions can be cleared by a retention job.

``publish`` gives such a table a name in the session's catalog.  The name always stands for
the newest complete version, so a plain ``spark.table`` reads the last run and nothing else.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def complete_versions(spark: SparkSession, folder: str, parts: tuple[str, ...] = ("",)) -> list[str]:
    """Committed version folders of ``folder``, oldest first.

    With ``parts``, a version counts only when every named sub-table committed.
    """
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            markers = [jpath(status.getPath(), f"{part}/_SUCCESS" if part else "_SUCCESS") for part in parts]
            if all(fs.exists(m) for m in markers):
                out.append(f"{folder.rstrip('/')}/{name}")
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, parts: tuple[str, ...] = ("",)) -> str | None:
    versions = complete_versions(spark, folder, parts)
    return versions[-1] if versions else None


def write_version(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: str | None = None,
                  **options) -> str:
    """Write ``df`` as a new version of the table at ``folder``; returns its path."""
    path = new_version_path(folder)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def publish(
    spark: SparkSession, table: str, path: str, fmt: str = "parquet", schema: StructType | None = None, **options
) -> None:
    """Let the catalog table ``table`` stand for the complete version at ``path``.

    A table of that name moves there in one step; with other columns or another format it is
    declared anew.  Only the catalog entry changes.  A table that owns its files is refused, as replacing
    it would delete them.
    """
    schema = schema or spark.read.format(fmt).options(**options).load(path).schema
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table; name another one for published versions")
        kind = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}["Provider"]
        same = [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in schema]
        if same and kind.lower() == fmt:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path, fmt, schema, **options)


def require_latest(spark: SparkSession, folder: str, parts: tuple[str, ...] = ("",)) -> str:
    path = latest_version(spark, folder, parts)
    if path is None:
        raise FileNotFoundError(f"no complete table version under {folder}")
    return path


def child_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Sub-folders of ``folder`` whose names start with ``prefix``, sorted by name."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [f"{folder.rstrip('/')}/{n}" for n in sorted(names) if n.startswith(prefix)]
