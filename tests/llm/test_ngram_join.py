import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import edited, prose

from lendwise.llm.ngram_join import keep_first_of_groups, near_duplicate_groups, prefix_signatures
from lendwise.llm.words import mix, shingle_sets


def sets(texts, size):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    return out


def brute_force(ids, texts, size, percent):
    shingles, parent = sets(texts, size), {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            a, b = shingles[i], shingles[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(ids[i]), root(ids[j])))
                parent[y] = x
    return {d: (len(s), root(d)) for d, s in zip(ids, shingles)}


def sample(seed):
    r = random.Random(seed)
    base = [prose(r, r.choice([1, 2, 3, 5, 8, 20, 60, 200, 900])) for _ in range(70)]
    common = prose(r, 45)
    texts = base + [edited(r, t, r.randint(0, 1 + len(t.split()) // 25)) for t in base for _ in range(2)]
    texts += [f"{prose(r, r.randint(0, 12))} {common} {prose(r, r.randint(0, 12))}" for _ in range(80)]
    hot = prose(r, 150)
    texts += [edited(r, hot, r.randint(1, 4)) for _ in range(80)] + [hot] * 30
    texts += [None, "", " \n\t", "One", "ONE", "É é", "é é", "a b c", "x" * 50_000, "same word " * 3000, "same word " * 3001]
    r.shuffle(texts)
    return list(range(3, len(texts) + 3)), texts


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    ids, texts = sample(size)
    docs = spark.createDataFrame([(t, d, d, "x") for d, t in zip(ids, texts)], "text string, doc_id long, node long, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size=size, percent=percent).collect()}
    assert got == brute_force(ids, texts, size, percent)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (7, 7), (7, 7)]


@pytest.mark.parametrize("frequent", [0.0, 0.5, 1.0])
def test_similar_sets_share_a_signature(frequent):
    r = np.random.default_rng(5)
    counts_of = lambda s: np.where(mix(s) % np.uint64(1000) < np.uint64(int(1000 * frequent)), 90 + s % np.uint64(7), s % np.uint64(5)).astype(np.int64)
    for n in [2, 3, 4, 7, 11, 30, 64, 200, 1500]:
        for _ in range(60):
            a = mix(r.integers(1, 1 << 62, n).astype(np.uint64))
            drop = r.integers(0, n // 5 + 1)
            add = r.integers(0, max(0, int((n - drop) / 0.8 - n)) + 1)
            b = np.concatenate([a[drop:], mix(r.integers(1, 1 << 62, add).astype(np.uint64))])
            if (n - drop) * 100 >= 80 * (n + add):
                a, b = np.unique(a), np.unique(b)
                x, y = prefix_signatures(a, counts_of(a), 50, 80), prefix_signatures(b, counts_of(b), 50, 80)
                skip_x, skip_y = dict(zip(x[0].tolist(), x[1])), dict(zip(y[0].tolist(), y[1]))
                common = skip_x.keys() & skip_y.keys()
                assert any(180 * min(len(a) - skip_x[k], len(b) - skip_y[k]) >= 80 * (len(a) + len(b)) for k in common)


def test_shingle_sizes_of_slices():
    texts = ["a b c d e", None, "", "A b C d e f", "  x ", "y"]
    column = pa.array(["cut", *texts, "cut"]).slice(1, len(texts))
    assert [len(s) for _, s in shingle_sets(column, 4)] == [2, 0, 0, 3, 1, 1]


def test_documents_are_shuffled_once_to_drop_near_copies(spark, tmp_path):
    spark.range(20000).selectExpr("id % 19999 AS doc_id", "concat('text ', id % 19999) AS text").write.parquet(f"{tmp_path}/docs")
    spark.range(20000).selectExpr("id % 19999 AS doc_id", "id % 19999 DIV 2 * 2 AS component_id").write.parquet(f"{tmp_path}/groups")
    docs, groups = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("docs", "groups"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        kept = keep_first_of_groups(docs, groups)
        # One for all documents, one for the few rows that repeat an id.
        assert kept._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 2
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 19999, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
