"""Spark session and shared storage helpers.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``, so every executor can reach them
and they survive the loss of any one machine.  A local folder is chosen only
when the session runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Session with UTC time, adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.master(master).appName("churnlens")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` over all of the session's shuffle partitions.

    Adaptive execution would merge these up to a fixed number of compressed bytes, which
    may be many times as much in the hash tables and sorts of a task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for it"
            )
        configured = tempfile.mkdtemp(prefix="churnlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Folder beside the checkpoints that holds the tables jobs write."""
    base = checkpoint_dir(spark)
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/churnlens"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
