"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import fresh_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps and lost executors never redo its work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_mark(id_col: str, text_col: str) -> Column:
    """What tells rows of one id apart: the CRC-32 of the text, or its 64-bit hash where there is no id to help."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.crc32(text_col))


def same_rows(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on the columns ``on``, in which a null equals a null; they come once, from ``left``."""
    other = {name: f"_other_{name}" for name in on}
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(theirs)) for name, theirs in other.items()])
    return left.join(right.withColumnsRenamed(other), same, how).drop(*other.values())


def matching(texts: DataFrame, keys: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join whole texts with a narrow stored table of distinct keys, in which a null equals a null.

    Up to ``BROADCAST_ROWS`` keys go to the tasks that read the texts, which then stay
    where they are; a longer table is joined by a shuffle.
    """
    small = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return same_rows(texts, F.broadcast(keys) if small else keys, on, how)
