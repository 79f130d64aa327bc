import math
import os
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus import prose

from lendwise.llm import segmentation
from lendwise.llm.segmentation import decode, encode_samples, load_vocabulary, sample_segmentations
from lendwise.llm.words import text_slices

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")


def all_segmentations(v, text):
    """Every segmentation with its probability, by recursion."""
    pieces = {v.data[v.starts[i] : v.starts[i + 1]].tobytes(): i for i in v.piece.tolist() if i >= 0}

    def split(t):
        if not t:
            yield ()
        for n in range(1, len(t) + 1):
            if t[:n] in pieces:
                for rest in split(t[n:]):
                    yield (pieces[t[:n]], *rest)

    found = {s: math.exp(sum(v.weight[i] for i in s)) for s in split(b" " + text.encode())}
    return {s: p / sum(found.values()) for s, p in found.items()}


def test_samples_follow_the_lattice_without_replacement():
    v = load_vocabulary(open(MODEL, "rb").read())
    n, truth = 30_000, all_segmentations(v, "tokens")
    rows = {}
    for s in sample_segmentations(v, pa.array(["tokens"] * n), np.arange(n).astype(np.uint64), 2):
        rows.setdefault(s.row, []).append((tuple(s.pieces.tolist()), s.log_prob))
    assert all(len({p for p, _ in r}) == 2 for r in rows.values())
    assert all(abs(math.exp(lp) - truth[p]) < 1e-6 for p, lp in rows[0])
    first, both = Counter(r[0][0] for r in rows.values()), Counter((r[0][0], r[1][0]) for r in rows.values())
    for s, p in truth.items():
        assert abs(first[s] / n - p) < 5 * math.sqrt(p / n) + 1e-4
    for (a, b), count in both.most_common(8):
        p = truth[a] * truth[b] / (1 - truth[a])
        assert abs(count / n - p) < 5 * math.sqrt(p / n)


def test_second_samples_of_sentences_follow_the_product():
    v = load_vocabulary(open(MODEL, "rb").read())
    one, two = all_segmentations(v, "an"), all_segmentations(v, "ox")
    truth = {a + b: p * q for a, p in one.items() for b, q in two.items()}
    n, both = 30_000, Counter()
    rows = {}
    for s in sample_segmentations(v, pa.array(["an ox"] * n), np.arange(n).astype(np.uint64), 3):
        rows.setdefault(s.row, []).append(tuple(s.pieces.tolist()))
    both = Counter(tuple(r[:2]) for r in rows.values())
    for (a, b), count in both.most_common(10):
        p = truth[a] * truth[b] / (1 - truth[a])
        assert abs(count / n - p) < 5 * math.sqrt(p / n)
    assert all(len(set(r)) == 3 for r in rows.values())


def test_round_trip_of_odd_texts(spark):
    import random

    texts = [None, "", " ", "  two  spaces ", "\n\t\r", "▁ mark", "é́ 漢字 \U0001f600", "x" * 30_000, prose(random.Random(1), 5000), "same", "same"]
    df = spark.createDataFrame([(i if i < 9 else 9, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, pieces int")
    model = open(MODEL, "rb").read()
    rows = encode_samples(df, model, k=3).collect()
    v = load_vocabulary(model)
    assert all(r.restored and 0 <= r.inclusion <= 1 for r in rows)
    assert all(decode(v, [np.array(r.pieces)]) == [(texts[r.doc_id] or "").encode()] for r in rows if r.doc_id is not None)
    assert {r.doc_id for r in rows} == {*range(10), None}
    assert encode_samples(df.limit(0), model).collect() == []
    assert sorted(map(str, rows)) == sorted(map(str, encode_samples(df.repartition(5), model, k=3).collect()))


def test_one_lattice_is_held_at_a_time(monkeypatch):
    held, alive = [], []

    class Watched(segmentation.Lattice):
        def __init__(self, *rest):
            alive.append(sum(x() is not None for x in held))
            held.append(weakref.ref(self))
            super().__init__(*rest)

    monkeypatch.setattr(segmentation, "Lattice", Watched)
    monkeypatch.setattr(segmentation, "text_slices", lambda column: text_slices(column, 20))
    texts = pa.array(["a first short text", "and a second one", "then a third text"]).cast(pa.binary())
    with open(MODEL, "rb") as f:
        v = load_vocabulary(f.read())
    assert len(list(sample_segmentations(v, texts, np.arange(3, dtype=np.uint64), 2))) == 6
    assert alive == [0, 0, 0]
