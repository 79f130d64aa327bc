import random
import re
from itertools import permutations

from corpus import prose

from lendwise.llm.filter_audit import all_orders, audit_filters, text_failures


def brute_force(docs, labels):
    """Applies the filters one after the other, for every order."""
    facts, smallest = [], {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < i}
        facts.append((source or "", {f for f, x in failed.items() if x}, *labels.get(i, (0, 0))))
    out = []
    for part in {f[0] for f in facts}:
        rows, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                total[name] += len(gone)
                failing = sum(name in f[1] for f in every)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(f[1] == {name} for f in every), sum(f[2] for f in gone), sum(f[3] for f in gone)))
        out += [(*row, total[row[1][row[2] - 1]]) for row in rows]
    return sorted(out)


def test_equals_filters_applied_in_turn(spark):
    r = random.Random(2)
    texts = [None, "", " \n", "A", "a # b", "word " * 250, *(prose(r, r.choice([5, 199, 200, 201, 600])) + r.choice(["", " $", " ABC DEF" * 9, "\x0b"]) for _ in range(60))]
    docs = [(i, r.choice(texts), r.choice(["web", "news", "", None])) for i in range(300)] + [(400, "x " * 500_000, "long")]
    labels = {i: (r.randint(0, 1), r.randint(0, 1)) for i in range(0, 300, 3)}
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, A int").repartition(5)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    got = sorted(tuple(x) for x in audit_filters(text_failures(rows, marks), "ABCDE").collect())
    assert got == brute_force(docs, labels)
    assert audit_filters(text_failures(rows.limit(0), marks), "ABCDE").collect() == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a", "s"), (5, "a", "s"), (None, "a", "s"), (6, "a", "s"), (6, "b", "s")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(r.E for r in text_failures(docs, marks).collect()) == [False, False, False, False, True]


def test_every_order_comes_once():
    order = list("ABCDE")
    seen = {"".join(order)}
    for at in all_orders(5):
        order[at : at + 2] = reversed(order[at : at + 2])
        seen.add("".join(order))
    assert len(seen) == 120 == 1 + len(list(all_orders(5)))
