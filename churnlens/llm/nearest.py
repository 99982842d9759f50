"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards and queries into blocks; one task searches one shard
for one block of queries, so neither side has to fit in one place.  A shard's tree
splits its vectors by their distance to a vantage point.  The triangle inequality
says when the far side of a split cannot hold a nearer vector; a relaxation factor
above 1 skips it somewhat earlier, and factor 1 searches exactly.

Inner products are no distance.  Each vector therefore gets one more component
that makes all vectors of a shard equally long, and queries get 0 there: the
largest inner product is then the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 8192
LEAF_ROWS = 256
SLACK = 1e-9


class VantageTree:
    """Vantage-point tree over the rows of a matrix; row order breaks ties."""

    def __init__(self, points: np.ndarray, seed: int = 1):
        self.points = points
        squares = (points * points).sum(1)
        self.longest = squares.max()
        self.extra = np.sqrt(np.maximum(self.longest - squares, 0))
        self.rng = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = rows[self.rng.integers(len(rows))]
        product = self.points[rows] @ self.points[vantage] + self.extra[rows] * self.extra[vantage]
        distance = np.sqrt(np.maximum(2 * (self.longest - product), 0))
        middle = np.median(distance)
        inside = distance < middle
        if not inside.any():
            return rows
        return vantage, middle, self._split(rows[inside]), self._split(rows[~inside])

    def nearest(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best per query; row -1 where there are fewer."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        reach = (queries * queries).sum(1) + self.longest

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                score = queries[asked] @ self.points[node].T
                better = (score >= best[asked, -1:]).any(1)
                asked, score = asked[better], score[better]
                score = np.hstack([best[asked], score])
                row = np.hstack([rows[asked], np.broadcast_to(node, (len(asked), len(node)))])
                order = np.lexsort((row, -score), axis=1)[:, :k]
                best[asked] = np.take_along_axis(score, order, 1)
                rows[asked] = np.take_along_axis(row, order, 1)
                return
            vantage, middle, inner, outer = node
            distance = np.sqrt(np.maximum(reach[asked] - 2 * (queries[asked] @ self.points[vantage]), 0))
            inside = distance < middle
            visit(inner, asked[inside])
            visit(outer, asked[~inside])
            farthest = np.sqrt(np.maximum(reach[asked] - 2 * best[asked, -1], 0))
            open_ = relax * np.abs(distance - middle) <= farthest + SLACK
            visit(outer, asked[inside & open_])
            visit(inner, asked[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return rows, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    flat = (pa.concat_arrays([c.flatten() for c in lists.chunks]) if isinstance(lists, pa.ChunkedArray) else lists.flatten())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_shard(points: pa.Table, queries: pa.Table, k: int, relax: float) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(points) or not len(queries):
        return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], names=names)
    ids, vectors = points["vec_id"].to_numpy(), _matrix(points["vector"])
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors stand in the tree once; of their ids the k + 1 smallest can be among the k nearest.
    _, first, group = np.unique(np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
    by_id = np.argsort(first)
    place = np.empty(len(by_id), int)
    place[by_id] = np.arange(len(by_id))
    group = place[group]
    members = np.argsort(group, kind="stable")
    begin = np.searchsorted(group[members], np.arange(len(first) + 1))
    unique = vectors[first[by_id]]
    asked, own = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
    rows, _ = VantageTree(unique).nearest(own, k + 1, relax)
    out = []
    for query, vector, near in zip(asked, own, rows):
        near = near[near >= 0]
        exact = (unique[near] * vector).sum(1)
        found = [(members[begin[g] : begin[g + 1]][: k + 1], s) for g, s in zip(near, exact)]
        other = np.concatenate([ids[m] for m, _ in found])
        score = np.concatenate([np.full(len(m), s) for m, s in found])
        keep = other != query
        other, score = other[keep], score[keep]
        best = np.lexsort((other, -score))[:k]
        out.append((np.full(len(best), query), other[best], score[best]))
    return pa.table([np.concatenate(part) for part in zip(*out)], names=names)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision; ties go to the smaller id.  Rows with the query's own id are no
    candidates.  Vectors that are null, empty, all zero, or hold a null or a value
    that is not finite take no part on either side, and only vectors of equal
    length are compared.  Other columns are not used.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return df.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    points, asked = usable(vectors), usable(queries)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    key = ["size", "shard", "block"]
    own = F.xxhash64("vec_id")
    points = points.withColumn("shard", F.pmod(own, F.lit(shards)).cast("int"))
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(own, F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_shard(left, right, k, relax)

    found = points.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    # k rows per query and shard at most.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
