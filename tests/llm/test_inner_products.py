import math

import numpy as np
import pytest

from lendwise.llm.inner_products import largest_products

SCHEMA = "vec_id long, embedding array<float>, length string"


def brute_force(vectors, queries, k):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors}
    return {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k] for q in queries}


def found(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("kind", ["equal lengths", "few long", "low rank"])
def test_equals_brute_force(spark, kind):
    r = np.random.default_rng(3)
    x = r.normal(size=(1500, 12)) @ np.diag(0.5 ** np.arange(12) if kind == "low rank" else np.ones(12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if kind == "few long":
        x *= np.exp(2 * r.normal(size=(1500, 1)))
    vectors = [(i, v) for i, v in enumerate(x.tolist())] + [(i, x[0].tolist()) for i in range(2000, 2400)] + [(3000, [0.0] * 12)]
    odd = [(9001, None), (9003, [float("nan")] * 12), (9004, [1.0, None] * 6), (9005, [float("inf")] + [1.0] * 11), (9006, [1.0, 2.0]), (9007, []), (None, [1.0] * 12), vectors[0]]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], SCHEMA)
    truth = brute_force(vectors, [i for i, _ in vectors if i % 50 == 0], 5)
    queries = df.where("vec_id % 50 = 0 OR vec_id > 9000")
    assert found(largest_products(df, queries)) == truth
    assert found(largest_products(df.repartition(3), queries, shard_cells=5000, block_cells=100)) == truth


def test_few_or_no_candidates_and_large_numbers(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [-1.0, 2.0], "")], SCHEMA)
    assert found(largest_products(df, df)) == {1: [(65536, 2)], 2: [(65536, 1)]}
    assert largest_products(df.limit(0), df).collect() == [] == largest_products(df, df.limit(0)).collect()
    big = [(i, [3.0 * 2.0**20, float(i)]) for i in range(1, 9)]
    df = spark.createDataFrame([(i, v, "") for i, v in big], SCHEMA)
    assert found(largest_products(df, df)) == brute_force(big, range(1, 9), 5)
