"""Nearest vectors by inner product, with a vantage-point tree for each shard of the table.

Appending one coordinate gives all vectors the same length, so the largest inner product
becomes the smallest distance. A tree splits its shard again and again by the distance to a
vantage point. The triangle inequality bounds how near a branch can come to a query, and the
branch is skipped if that is beyond `factor` times the distance of the worst neighbour found
so far. Factor one is an exact search; smaller factors skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard and queries of a block; one task holds one of each.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
FACTOR = 0.8
_LEAF = 256


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rest = np.sqrt(np.maximum(longest**2 - (self.vectors**2).sum(1), 0))
        self.points = np.column_stack([self.vectors, rest])
        self.longest = longest
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= _LEAF:
            return np.sort(rows)
        vantage = self.points[rng.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        reach = [(distance[side[0]], distance[side[-1]]) for side in (near, far)]
        return vantage, reach, [self._grow(rows[near], rng), self._grow(rows[far], rng)]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of up to `k` rows for each query, nearest first; -inf fills the rest."""
        self.own, self.queries, self.factor = own, queries, factor
        self.best = np.full((len(own), k), -np.inf)
        self.found = np.full((len(own), k), np.iinfo(np.int64).max)
        self.lifted = np.column_stack([queries, np.zeros(len(own))])
        self.squares = (queries**2).sum(1) + self.longest**2
        self._visit(self.root, np.arange(len(own)))
        return self.found, self.best

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, who)
            return
        vantage, reach, children = node
        distance = np.linalg.norm(self.lifted[who] - vantage, axis=1)
        gaps = [np.maximum(np.maximum(low - distance, distance - high), 0) for low, high in reach]
        first = (gaps[1] < gaps[0]) | ((gaps[1] == gaps[0]) & (distance > (reach[0][1] + reach[1][0]) / 2))
        for turn in (False, True):  # the likelier branch of each query, then the other one
            for side in (0, 1):
                mine = np.flatnonzero((first == bool(side)) != turn)
                worst = np.sqrt(np.maximum(self.squares[who[mine]] - 2 * self.best[who[mine], -1], 0))
                self._visit(children[side], who[mine[gaps[side][mine] <= self.factor * worst + 1e-9]])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        # einsum adds each product up in the same order, so equal vectors get equal scores.
        scores = np.einsum("qd,rd->qr", self.queries[who], self.vectors[rows])
        scores[self.own[who][:, None] == self.ids[rows][None, :]] = -np.inf
        better = scores.max(1) >= self.best[who, -1]
        who, scores = who[better], scores[better]
        if not len(who):
            return
        k = self.best.shape[1]
        ids = np.concatenate([self.found[who], np.broadcast_to(self.ids[rows], scores.shape)], axis=1)
        scores = np.concatenate([self.best[who], scores], axis=1)
        by_id = np.argsort(ids, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, by_id, 1), np.take_along_axis(scores, by_id, 1)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        self.best[who], self.found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = FACTOR,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product for each query.

    Gives `query_id`, `rank` from 1, the found row's `key` and `score`; ties go to the smaller
    key, and a query's own key is never found. Vectors that are null, zero, or hold nulls or
    non-finite numbers take no part, and vectors only meet others of their dimension. Every
    row is indexed; queries meet the shards in blocks of bounded size.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(f"`{vector}`").cast("array<double>")
        df = df.select(F.col(f"`{key}`").cast("bigint").alias("id"), v.alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.coalesce(fine, F.lit(False)) & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v"))

    rows, asked = usable(vectors), usable(queries)
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    known = rows.agg(F.count("*").alias("n"), F.max(F.sqrt(squares)).alias("longest")).first()
    shards = max(1, -(-known["n"] // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    longest = (known["longest"] or 0.0) * (1 + 1e-12)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.withColumn("block", part(blocks)).withColumn("shard", each(shards))
    right = rows.withColumn("shard", part(shards)).withColumn("block", each(blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["v"].combine_chunks()
        values = flat.flatten() if not isinstance(flat, pa.ChunkedArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
        return table["id"].to_numpy(), values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        own, q = matrix(asked)
        ids, scores = VantagePointTree(*matrix(held), longest).search(own, q, k, factor)
        real = scores > -np.inf
        return pa.table([np.repeat(own, real.sum(1)), ids[real], scores[real]], names=names)

    groups = ["size", "block", "shard"]
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(key), "score"))
