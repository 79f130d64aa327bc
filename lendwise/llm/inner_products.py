"""The vectors with the largest inner products, found exactly.

By the Cauchy-Schwarz inequality, an inner product is at most the product of the
two lengths. The longest vectors are therefore tried first, and they give every
query a score to beat. A query then needs only vectors that are long enough to
beat it. For those, a rotation puts most of a vector's length into a few leading
components: their partial product plus the product of the remaining lengths
bounds the whole one, and only pairs with a high enough bound are multiplied out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

#: So many of the longest vectors, and at most so many components, are tried first.
LEAD_ROWS, LEAD_CELLS = 4096, 1 << 19
#: Relative error allowed for sums of floating-point numbers.
_SLACK = 1e-9
_LONG = np.iinfo(np.int64)


def rotation(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes (columns) of the vectors, from a singular value decomposition, strongest first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two tables of whole numbers, cut to 64 bits."""
    if np.sqrt((a**2).sum(1).max(initial=0) * (b**2).sum(1).max(initial=0)) < 2**52:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(a) @ whole(b).T, _LONG.min, _LONG.max).astype(np.int64)


class Best:
    """The ``k`` best scores of each query so far; equal scores go by the smaller id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), _LONG.min)
        self.id = np.full((queries, k), _LONG.max)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched, k = np.unique(query), self.id.shape[1]
        query = np.concatenate([query, np.repeat(touched, k)])
        ids, scores = np.concatenate([ids, self.id[touched].ravel()]), np.concatenate([scores, self.score[touched].ravel()])
        order = np.lexsort((ids, ~scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        self.id[query[top], place[top]], self.score[query[top], place[top]] = ids[top], scores[top]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, axes: np.ndarray, k: int) -> Best:
    """The ``k`` best of ``vectors`` per query, leaving out those below the query's floor and those with its id."""
    length = np.sqrt((vectors**2).sum(1))
    order = np.lexsort((ids, -length))
    ids, vectors, length = ids[order], vectors[order], length[order]
    turned = vectors @ axes
    energy = np.cumsum((turned**2).sum(0))
    head = 1 + int(np.searchsorted(energy, 0.8 * energy[-1]))
    rest = np.sqrt((turned[:, head:] ** 2).sum(1))
    own = queries @ axes
    own_length, own_rest = np.sqrt((own**2).sum(1)), np.sqrt((own[:, head:] ** 2).sum(1))
    best, step = Best(len(queries), k), 1024
    for q in range(0, len(queries), 256):
        who = np.arange(q, min(q + 256, len(queries)))
        for v in range(0, len(vectors), step):
            least = np.maximum(best.score[who, -1].astype(float), floors[who])
            most = own_length[who] * length[v]
            who, least = who[near := most * (1 + _SLACK) + 1 > least], least[near]
            if not len(who):
                break
            part = slice(v, v + step)
            bound = own[who, :head] @ turned[part, :head].T + own_rest[who, None] * rest[part]
            open_ = (bound + (_SLACK * most[near])[:, None] + 0.5 >= least[:, None]) & (query_ids[who, None] != ids[part])
            rows, columns = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
            if len(rows):
                score = exact_products(queries[who[rows]], vectors[part][columns])
                at, of = np.nonzero(open_[np.ix_(rows, columns)] & (score >= least[rows, None]))
                best.add(who[rows[at]], ids[part][columns[of]], score[at, of])
    return best


def whole_numbers(vector: str, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def largest_products(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5, scale: float = 256.0, shard_cells: int = 1 << 22, block_cells: int = 1 << 23) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for every row of ``queries``, exactly.

    Components are first turned into whole numbers, ``floor(scale * x)``, so that
    scores have no rounding error. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores go by the smaller id. A vector is no
    partner of a query with its own id. Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part; only vectors of the
    same length are compared. Repeated rows count once. Scores are cut to 64 bits.

    Queries are cut into blocks by the length of the vectors that can still matter
    to them, and a vector is sent only to blocks it is long enough for.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), whole_numbers(vector, scale).alias("v"))
        return rows.where("size(v) > 0").select("id", "v", F.size("v").alias("d"), F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("length"))

    points, asked = clean(vectors), clean(queries).distinct()
    width = points.agg(F.max("d"), F.sum("d")).first()
    if not width[0]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = points.orderBy(F.desc("length"), "id").limit(max(k + 1, min(LEAD_ROWS, LEAD_CELLS // width[0]))).distinct().toPandas()
    lead = {int(d): (g["id"].to_numpy(), np.stack(g["v"])) for d, g in longest.groupby("d")}
    axes = {d: rotation(v / max(1.0, np.abs(v).max())) for d, (_, v) in lead.items()}
    shared = spark.sparkContext.broadcast((lead, axes))

    def first_scores(batches):
        lead, axes = shared.value
        for batch in batches:
            batch["floor"] = -np.inf
            for d, rows in batch.groupby("d"):
                if d in lead:
                    found = search(*lead[d], rows["id"].to_numpy(), np.stack(rows["v"]), np.full(len(rows), -np.inf), axes[d], k)
                    batch.loc[rows.index, "floor"] = np.where(found.id[:, -1] < _LONG.max, found.score[:, -1].astype(float), -np.inf)
            yield batch

    asked = asked.mapInPandas(first_scores, "id long, v array<double>, d int, length double, floor double")
    # A vector shorter than this cannot beat the floor.
    reach = F.when(F.col("floor") > 0, (F.col("floor") - 1) / (F.col("length") * (1 + _SLACK))).otherwise(0.0)
    asked = cut_lineage(asked.withColumn("reach", reach))
    size = asked.agg(F.coalesce(F.sum("d"), F.lit(0))).first()[0]
    cuts = sorted(set(asked.approxQuantile("reach", [i / n for i in range(1, n)], 0.1 / n))) if (n := math.ceil(size / block_cells)) > 1 else []
    edges = F.array(*(F.lit(float(c)) for c in [0.0, *cuts]))
    shards = max(1, math.ceil(width[1] / shard_cells))
    block = F.size(F.filter(edges, lambda c: c <= F.col("reach")))
    # Many queries with one reach would overfill its block, so blocks have pieces.
    pieces = max(1, math.ceil(size / block_cells / (len(cuts) + 1)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = asked.withColumn("block", block).withColumn("piece", spread(pieces)).withColumn("shard", every(shards))
    enough = F.size(F.filter(edges, lambda c: c <= F.col("length")))
    left = points.distinct().withColumn("shard", spread(shards)).withColumn("block", F.explode(F.sequence(F.lit(1), enough))).withColumn("piece", every(pieces))

    def match(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        d = int(points["d"].iloc[0])
        turn = shared.value[1].get(d)
        ids = asked["id"].to_numpy()
        best = search(points["id"].to_numpy(), np.stack(points["v"]), ids, np.stack(asked["v"]), asked["floor"].to_numpy(), np.eye(d) if turn is None else turn, k)
        found = best.id.ravel() < _LONG.max
        return pd.DataFrame({"query_id": np.repeat(ids, k)[found], "vec_id": best.id.ravel()[found], "score": best.score.ravel()[found]})

    keys = ["shard", "block", "piece", "d"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(match, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
