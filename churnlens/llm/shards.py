"""Reproducible shuffle of a corpus into shards, computed per row.

Every row has a number from 0 in the order of its id.  A keyed Feistel network
permutes these numbers; place p of the permuted order lies in shard p mod n at
slot p div n.  So any row's shard and slot follow from its number, the row count
and the seed, shard sizes differ by one row at most, and no row is moved to find
them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 4096


def row_numbers(df: DataFrame, order_cols: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without sorting the table in one task.

    Rows are bucketed by a hash of ``order_cols`` and numbered inside their bucket;
    a table with one row per bucket gives the rows before it.  The numbers depend
    on the values alone.  Rows equal in all of ``order_cols`` may swap numbers.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(NUMBERING_BUCKETS)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    # offsets has NUMBERING_BUCKETS rows at most.
    return (
        keyed.withColumn("_inside", inside)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_before") + F.col("_inside") - 1).cast("long"))
        .drop("_bucket", "_before", "_inside")
    )


def _sides(rows: int) -> tuple[int, int]:
    """Two factors near the root of ``rows`` whose product is ``rows`` or little more."""
    root = math.isqrt(max(rows - 1, 0)) + 1
    left = min(range(root, root + 1000), key=lambda a: (a * -(-rows // a), a))
    return left, max(1, -(-rows // left))


def _quotient(x: Column, by: int) -> Column:
    """Whole quotient; the division is exact for values below 2^53."""
    return ((x - F.pmod(x, F.lit(by))) / by).cast("long")


def permuted(number: Column, rows: int, seed: int, rounds: int = 4) -> Column:
    """Place of row ``number`` (0 to ``rows`` - 1) in a keyed permutation of all rows.

    A Feistel network over two unequal halves permutes a range slightly longer
    than ``rows``.  A result beyond ``rows`` is put through it again until it
    falls inside (cycle walking); as such results never repeat on the way, there
    are no more of these steps than the range has numbers beyond ``rows``.
    """
    left, right = _sides(rows)

    def network(x: Column) -> Column:
        halves = F.struct(_quotient(x, right).alias("a"), F.pmod(x, F.lit(right)).alias("b"))

        def turn(state: Column, k: Column) -> Column:
            a, b = state["a"], state["b"]
            to_left = F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), k, b), F.lit(left)), F.lit(left))
            to_right = F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), k, a), F.lit(right)), F.lit(right))
            even = k % 2 == 0
            return F.struct(F.when(even, to_left).otherwise(a).alias("a"), F.when(even, b).otherwise(to_right).alias("b"))

        keys = F.array(*[F.lit(k) for k in range(rounds)])
        return F.aggregate(keys, halves, turn, lambda s: s["a"] * F.lit(right) + s["b"])

    once = network(number)
    beyond = left * right - rows
    if not beyond:
        return once
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(beyond)), once, lambda x, _: F.when(x < rows, x).otherwise(network(x))
    )
    return F.when(once < rows, once).otherwise(walk)


def shard_rows(df: DataFrame, order_cols: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Every row with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0).

    Rows equal in all of ``order_cols`` are interchangeable; null is a value like
    any other.  Columns already named ``shard`` or ``slot`` are replaced.
    """
    rows = df.count()
    place = permuted(F.col("_number"), max(rows, 1), seed)
    return (
        row_numbers(df, order_cols, "_number")
        .withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", _quotient(F.col("_place"), shards))
        .drop("_number", "_place")
    )
