"""Nearest vectors by vantage-point trees.

Vectors are spread over shards that fit in memory, and queries over blocks. For
each pair of them a task builds the shard's tree and searches it for the whole
block at once. Subtrees are left out by the triangle inequality, relaxed by a
factor; factor one gives exact results. Where several vectors are as near as the
last neighbour, the query is searched again with factor one, so that the smallest
ids are found.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library


class Node(NamedTuple):
    """A slice of the tree's vectors; distances from the vantage point of the parent lie between low and high."""

    start: int
    end: int
    low: float
    high: float
    point: np.ndarray | None
    children: tuple


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


def build_tree(vectors: np.ndarray, leaf: int = 512) -> tuple[Node, np.ndarray]:
    """The root, and the order in which the nodes' slices take the vectors."""
    order = np.arange(len(vectors))
    r = np.random.default_rng(len(vectors))

    def node(start: int, end: int, low: float, high: float) -> Node:
        if end - start <= leaf:
            return Node(start, end, low, high, None, ())
        own = order[start:end]
        point = vectors[own[r.integers(len(own))]]
        far = _distances(vectors[own], point)
        middle = len(own) // 2
        by = np.argpartition(far, middle)
        order[start:end], far = own[by], far[by]
        halves = ((0, middle), (middle, len(own)))
        return Node(start, end, low, high, point, tuple(node(start + a, start + b, far[a:b].min(), far[a:b].max()) for a, b in halves))

    return node(0, len(vectors), 0.0, np.inf), order


class Search:
    """The ``k`` nearest vectors of a tree for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        by_id = np.lexsort((vectors[:, 0], ids))
        ids, vectors = ids[by_id], vectors[by_id]
        self.root, order = build_tree(vectors)
        self.ids, self.vectors = ids[order], vectors[order]
        self.squares = (self.vectors**2).sum(1)
        # One neighbour more than asked for shows whether others are as near as the last one.
        self.query_ids, self.queries, self.k = query_ids, queries, k + 1
        self.near = np.full((len(queries), k + 1), np.inf)
        self.found = np.full((len(queries), k + 1), np.iinfo(np.int64).max)
        self.home = np.full(len(queries), -1)
        self._search(np.arange(len(queries)), factor)
        tied = np.flatnonzero((self.near[:, k - 1] == self.near[:, k]) & np.isfinite(self.near[:, k]))
        if factor > 1 and len(tied):
            self._search(tied, 1.0)
        self.near, self.found = self.near[:, :k], self.found[:, :k]

    def _search(self, who: np.ndarray, factor: float) -> None:
        self.near[who], self.found[who], self.factor = np.inf, np.iinfo(np.int64).max, factor
        self._descend(self.root, who)
        self._visit(self.root, who)

    def _descend(self, node: Node, who: np.ndarray) -> None:
        """Search the leaf that each query would lie in, for a first bound."""
        if not len(who):
            return
        if not node.children:
            self.home[who] = node.start
            self._leaf(node, who)
            return
        inner = _distances(self.queries[who], node.point) <= node.children[0].high
        self._descend(node.children[0], who[inner])
        self._descend(node.children[1], who[~inner])

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if not node.children:
            self._leaf(node, who[self.home[who] != node.start])
            return
        for child in node.children:
            far = _distances(self.queries[who], node.point)
            least = np.maximum(np.maximum(far - child.high, child.low - far), 0)
            self._visit(child, who[least * self.factor <= self.near[who, -1] + 1e-9])

    def _leaf(self, node: Node, who: np.ndarray) -> None:
        if not len(who) or node.start == node.end:
            return
        points, q = self.vectors[node.start : node.end], self.queries[who]
        rough = (q**2).sum(1)[:, None] + self.squares[node.start : node.end] - 2 * q @ points.T
        rough[self.query_ids[who][:, None] == self.ids[node.start : node.end]] = np.inf
        limit = self.near[who, -1] ** 2
        if len(points) > self.k:
            limit = np.minimum(limit, np.partition(rough, self.k - 1, 1)[:, self.k - 1])
        slack = 1e-9 * (1 + (q**2).sum(1) + self.squares[node.start : node.end].max())
        row, at = np.nonzero((rough <= (limit + slack)[:, None]) & (rough < np.inf))
        if not len(row):
            return
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.k)])
        far = np.concatenate([_distances(q[row[: len(at)]], points[at]), self.near[who[touched]].ravel()])
        ids = np.concatenate([self.ids[node.start : node.end][at], self.found[who[touched]].ravel()])
        order = np.lexsort((ids, far, row))
        row, far, ids = row[order], far[order], ids[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.near[who[row[best]], rank[best]] = far[best]
        self.found[who[row[best]], rank[best]] = ids[best]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, factor: float = 1.2, shard_rows: int = 32_768, block_rows: int = 65_536) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries`` by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision; equal distances go by the smaller id. A vector
    is no neighbour of a query with its own id. Vectors that are null, zero or
    not finite, and rows without an id, take no part; only vectors of the same
    length are compared. Repeated rows count once.
    """
    ship_library(vectors.sparkSession)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col(vec_id).isNotNull() & usable(vector))
        return rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("d")).distinct()

    points, asked = clean(vectors), clean(queries)
    shards = max(1, math.ceil(points.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / block_rows))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumn("shard", spread(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        s = Search(points["id"].to_numpy(), np.stack(points["v"]), asked["id"].to_numpy(), np.stack(asked["v"]), k, factor)
        out = pd.DataFrame({"query_id": np.repeat(s.query_ids, k), "vec_id": s.found.ravel(), "score": s.near.ravel()})
        return out[np.isfinite(out["score"])]

    keys = ["shard", "block", "d"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
