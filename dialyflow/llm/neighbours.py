"""Approximate nearest neighbours with vantage-point trees, one per shard."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import tables

LEAF_ROWS = 256
ROUNDING = 1e-9
FOUND = "query_id long, vec_id long, score double"


class Node(NamedTuple):
    """Points around a vantage point: the nearer half within ``near``, the others in ``far``."""

    vantage: np.ndarray
    near: tuple[float, float]
    far: tuple[float, float]
    inside: Node | np.ndarray
    outside: Node | np.ndarray


def build(points: np.ndarray, rows: np.ndarray, seed: int = 1) -> Node | np.ndarray:
    """The tree over ``points[rows]``; leaves are arrays of row numbers.

    Halves are cut by rank, so equal distances don't unbalance the tree.
    """
    if len(rows) <= LEAF_ROWS:
        return rows
    vantage = points[rows[seed % len(rows)]]
    distance = np.sqrt(((points[rows] - vantage) ** 2).sum(axis=1))
    order = np.argsort(distance, kind="stable")
    half = len(rows) // 2
    near, far = distance[order[:half]], distance[order[half:]]
    return Node(vantage, (near[0], near[-1]), (far[0], far[-1]),
                build(points, rows[order[:half]], seed * 31 + 7), build(points, rows[order[half:]], seed * 31 + 11))


class Search:
    """The ``k`` largest inner products of many queries, found in one walk of a tree.

    A vector's missing length to the longest one is added as a coordinate that
    queries lack. Then distances order like inner products, and triangle inequalities
    hold. A subtree is skipped for a query if it can't hold anything nearer than
    ``factor`` times the distance of its k-th neighbour so far; factor 1 skips
    nothing that belongs to the result.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int, factor: float):
        squares = (vectors ** 2).sum(axis=1)
        self.longest = squares.max()
        self.vectors, self.ids, self.k, self.factor = vectors, ids, k, factor
        self.points = np.column_stack((vectors, np.sqrt(np.maximum(self.longest - squares, 0))))
        self.tree = build(self.points, np.arange(len(ids)))

    def find(self, queries: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of each query's neighbours, best first; absent ones score -inf."""
        self.queries, self.query_ids = queries, query_ids
        self.lifted = np.column_stack((queries, np.zeros(len(queries))))
        self.base = (queries ** 2).sum(axis=1) + self.longest
        self._clear()
        everything = np.arange(len(queries))
        self._descend(self.tree, everything)
        self.reach = self._radius(everything)
        self._clear()
        self._walk(self.tree, everything)
        return self.best_ids, self.best

    def _clear(self) -> None:
        self.best = np.full((len(self.queries), self.k), -np.inf)
        self.best_ids = np.full((len(self.queries), self.k), np.iinfo(np.int64).max)

    def _radius(self, own: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.base[own] - 2 * self.best[own, -1], 0))

    def _leaf(self, rows: np.ndarray, own: np.ndarray) -> None:
        rough = self.queries[own] @ self.vectors[rows].T
        better = rough >= self.best[own, -1:] - ROUNDING * (1 + np.abs(rough))
        better &= self.query_ids[own, None] != self.ids[rows]
        own, better = own[better.any(axis=1)], better[better.any(axis=1)]
        asking, found = np.nonzero(better)
        # Summed alike wherever a vector stands, so equal vectors score equally.
        exact = (self.queries[own[asking]] * self.vectors[rows[found]]).sum(axis=1)
        scores = np.full(better.shape, -np.inf)
        ids = np.full(better.shape, np.iinfo(np.int64).max)
        scores[asking, found], ids[asking, found] = exact, self.ids[rows[found]]
        scores = np.concatenate((self.best[own], scores), axis=1)
        ids = np.concatenate((self.best_ids[own], ids), axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.best[own] = np.take_along_axis(scores, order, axis=1)
        self.best_ids[own] = np.take_along_axis(ids, order, axis=1)

    def _distance(self, node: Node, own: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.lifted[own] - node.vantage) ** 2).sum(axis=1))

    def _descend(self, node: Node | np.ndarray, own: np.ndarray) -> None:
        """Takes each query to the leaf it falls into, for a first idea of its reach."""
        if not len(own):
            return
        if isinstance(node, np.ndarray):
            self._leaf(node, own)
            return
        inside = self._distance(node, own) <= node.near[1]
        self._descend(node.inside, own[inside])
        self._descend(node.outside, own[~inside])

    def _walk(self, node: Node | np.ndarray, own: np.ndarray) -> None:
        if not len(own):
            return
        if isinstance(node, np.ndarray):
            self._leaf(node, own)
            return
        distance = self._distance(node, own)
        for (low, high), child in ((node.near, node.inside), (node.far, node.outside)):
            nearest = np.maximum(distance - high, low - distance)
            reach = np.minimum(self.reach[own], self._radius(own)) * self.factor
            # The margin keeps rounding from hiding a neighbour at the very edge.
            self._walk(child, own[nearest <= reach + 1e-6])


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.5,
            shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` nearest vectors by inner product.

    Both tables have vec_id and embedding. A query finds no row of its own vec_id, and
    only vectors of its own length. Vectors are dealt to shards of about
    ``shard_rows`` and queries to blocks of about ``block_rows``; each block searches
    each shard's tree, and the best of all shards stay, ties going to smaller vec_id.
    Scores are inner products in double precision.

    Vectors that are NULL or zero, or hold NULL or non-finite components, take no
    part on either side. Of equal vectors only the k + 1 smallest vec_id can be
    found, so only those are searched. A repeated row counts once. With fewer than
    ``k`` candidates, all are returned. Other columns are ignored.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return (rows.where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.first("embedding").alias("embedding"))
                .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                        F.size("embedding").alias("length")))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = tables.written(
        cleaned(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .drop("copy"), "candidates")
    asked = tables.written(cleaned(queries), "queries")
    n_shards, n_blocks = (max(1, -(-rows.count() // size))
                          for rows, size in ((candidates, shard_rows), (asked, block_rows)))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    def search(own: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if own.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, shard = own.sort_values("vec_id"), shard.sort_values("vec_id")
        tree = Search(np.stack(shard["embedding"]), shard["vec_id"].to_numpy(), k, factor)
        ids, scores = tree.find(np.stack(own["embedding"]), own["vec_id"].to_numpy())
        found = pd.DataFrame({"query_id": np.repeat(own["vec_id"].to_numpy(), k), "vec_id": ids.ravel(),
                              "score": scores.ravel()})
        return found[np.isfinite(found["score"])]

    keys = ["length", "shard", "block"]
    found = (dealt(asked, "block", n_blocks, "shard", n_shards).groupBy(*keys)
             .cogroup(dealt(candidates, "shard", n_shards, "block", n_blocks).groupBy(*keys))
             .applyInPandas(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = tables.read(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
