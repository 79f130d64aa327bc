import numpy as np
from pyspark.sql import functions as F

from lendwise.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(vectors, queries, k):
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float32).astype(float)
    out = {}
    for q in queries:
        far = np.sqrt(((x - x[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(far[i])) for i in order]
    return out


def found(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_search_and_recall(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.3 * r.normal(size=16)).tolist()) for i in range(3000)] + [(i, centres[0].tolist()) for i in range(5000, 5700)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [float("inf")] + [1.0] * 15), (9006, [1.0, 2.0]), (None, [1.0] * 16), vectors[0]]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], SCHEMA)
    queries = df.where("vec_id % 100 = 0 OR vec_id > 9000")
    truth = brute_force(vectors, [i for i, _ in vectors if i % 100 == 0], 10)
    exact = found(nearest_neighbours(df, queries, factor=1.0, shard_rows=1500, block_rows=20))
    assert exact.keys() == truth.keys()
    for q in truth:
        assert [i for i, _ in exact[q]] == [i for i, _ in truth[q]] and np.allclose([d for _, d in exact[q]], [d for _, d in truth[q]])
    relaxed = found(nearest_neighbours(df, queries))
    assert relaxed == found(nearest_neighbours(df.orderBy(F.rand(7)).repartition(5), queries))
    assert np.mean([len({i for i, _ in relaxed[q]} & {i for i, _ in truth[q]}) / 10 for q in truth]) >= 0.9


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], SCHEMA)
    assert found(nearest_neighbours(df, df)).keys() == {1, 2}
    assert nearest_neighbours(df.limit(0), df).collect() == []
