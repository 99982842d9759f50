"""Distributed ranking helpers: per-group top-n and global positions.

Both avoid moving a whole group or a whole table into one task:

- ``top_n_per_group`` splits every group into salt buckets, keeps the top n of
  each bucket, then ranks only those survivors per group.  The global top n of a
  group is always among the per-bucket top n, so the result is exact.
- ``with_global_position`` sorts with a range-partitioned exchange, numbers rows
  inside each sorted partition and adds the row counts of all earlier
  partitions, which come from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    salt_col: str,
    buckets: int,
) -> DataFrame:
    """Rows ranked within the first ``n`` of their group by ``order_cols``.

    ``order_cols`` must give a total order inside a group (end with a unique key)
    so that ties are broken deterministically.  ``salt_col`` spreads a group over
    ``buckets`` partial rankings.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    by_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    by_group = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(by_bucket))
        .where(F.col("_rank") <= n)
        .withColumn("_rank", F.row_number().over(by_group))
        .where(F.col("_rank") <= n)
        .drop("_bucket", "_rank")
    )


def with_global_position(df: DataFrame, order_cols: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the total order ``order_cols``.

    The sorted, numbered rows are checkpointed to the session's checkpoint folder
    before the per-partition counts are taken, so both views come from one
    materialisation even if a task is retried.
    """
    checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order_cols).withColumn("_row_id", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = numbered.withColumn("_part", part).withColumn("_local", local)
    # One row per sorted partition: small by construction.
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_row_id", "_part", "_local", "_offset")
    )
