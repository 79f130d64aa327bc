import random
import re
from collections import Counter, defaultdict

import numpy as np
from corpus import prose
from pyspark.sql import functions as F

from lendwise.llm.collocations import collocations, next_state


def brute_force(rows, least, covered=80):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        kept = []
        for p, a in phrases.items():
            if 100 * longer[p] < covered * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept), 1)]
    return out


def test_equals_brute_force(spark):
    r = random.Random(4)
    stock = [prose(r, 4) for _ in range(12)]
    rows = []
    for i in range(400):
        parts = [r.choice([*stock, prose(r, 3), "la la la la", "A b, c", "É é\x0bx", "x\tY  z"]) for _ in range(r.randint(0, 40))]
        rows.append((r.choice(["en", "de", "de", "", None]), r.choice([" ", ". ", "\n", " ; "]).join(parts)))
    rows += [("en", None), ("en", ""), ("fr", " .,"), ("en", "long word " * 20_000), ("en", "w" * 100_000), rows[0]]
    docs = spark.createDataFrame([(lang, text, 1, "s") for lang, text in rows], "lang string, text string, n long, state string").repartition(7)
    got = [tuple(x) for x in collocations(docs, least=9).orderBy("lang", "rank").collect()]
    assert got == sorted(brute_force(rows, 9))
    assert collocations(docs.limit(0)).collect() == []


def test_states_are_named_as_in_spark(spark):
    pairs = np.random.default_rng(0).integers(-(2**63), 2**63, (50, 2))
    rows = spark.createDataFrame(pairs.tolist(), "a long, b long").select("a", "b", F.xxhash64("a", "b")).collect()
    a, b, h = np.array(rows).T
    assert (next_state(a.view(np.uint64), b.view(np.uint64)).view(np.int64) == h).all()


def test_scores_stay_exact_beyond_64_bits(spark):
    score = "CAST((CAST({a}L AS DECIMAL(20,0)) * 2000000) DIV (CAST({l}L AS DECIMAL(20,0)) + {r}L) AS LONG)"
    for a, l, r in [(9 * 10**17, 9 * 10**17 + 1, 9 * 10**17 + 1), (10**13 + 1, 3 * 10**13, 10**13 + 7), (30, 30, 30)]:
        assert spark.sql("SELECT " + score.format(a=a, l=l, r=r)).first()[0] == 2_000_000 * a // (l + r)
