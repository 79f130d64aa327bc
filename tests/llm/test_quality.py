import random

import numpy as np
import pyarrow as pa
from corpus import prose

from lendwise.llm.quality import held_out, score_quality, text_features, train_quality_model


def junk(r, n):
    return r.choice([lambda: " ".join(f"{w.upper()}!!" for w in prose(r, n).split()), lambda: " ".join([prose(r, 1)] * n), lambda: " | ".join(prose(r, n).split())])()


def test_held_out_labels_are_predicted(spark):
    r = random.Random(3)
    rows = [(i, junk(r, r.randint(20, 200)), 0) if r.random() < 0.3 else (i, prose(r, r.randint(20, 200)) + ".", 1) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (-1, "", "x"), (-2, "w " * 200_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(5000, 1), (None, 1), (-1, None)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality_model(docs, labels)).where(held_out("doc_id")).toPandas().set_index("doc_id").score
    truth = {i: q for i, _, q in rows}
    known = [i for i in scored.index if i in truth]
    assert len(known) > 200 and np.mean([(scored[i] >= 0.3) == truth[i] for i in known]) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()]
    assert np.allclose(scores, 0.5)
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels)).collect() == []


def test_features_do_not_depend_on_neighbouring_rows():
    texts = ["One two two.", None, "", "É 12!! x", "tail"]
    together = text_features(pa.array(texts))
    for k, t in enumerate(texts):
        assert np.allclose(together[k], text_features(pa.array([t], pa.string()))[0])
