import random

from corpus import prose

from lendwise.llm.secret_scan import find_candidates, scan_secrets

# All keys and paths here are made up for the test.


def test_forest_separates_keys_from_other_long_words(spark):
    r = random.Random(6)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    path = lambda: f"/srv/{prose(r, 1)}/{prose(r, 1)}/page{r.randint(1, 99)}.html"
    findings = [("set the", f"{key()}", "now", 1) for _ in range(150)] + [("see", path(), "for", 0) for _ in range(150)] + [(None, None, None, 0), ("a", "b", "c", None)]
    docs = [(i, f"{prose(r, 20)} token={key()} {prose(r, 5)}" if i % 2 else f"{prose(r, 9)} {path()} {prose(r, 9)}") for i in range(200)]
    docs += [(500, None), (501, ""), (502, "short 12ab"), (None, f"x {key()}"), (503, "1a" * 50_000)]
    df = spark.createDataFrame([(d, t, 1.0) for d, t in docs], "doc_id long, text string, score double")
    judged = spark.createDataFrame(findings, "before string, value string, after string, label int")
    found = {x.doc_id: x.secret for x in scan_secrets(df, judged).collect()}
    right = [found.get(i, False) == bool(i % 2) for i in range(200)]
    assert sum(right) >= 196 and not {500, 501, 502} & found.keys() and None in found
    assert all(x.secret for x in scan_secrets(df, judged.limit(0)).collect())
    assert scan_secrets(df.limit(0), judged).collect() == []


def test_assigned_and_joined_values_are_candidates(spark):
    a, b = "f95017526fc608ad71587f8e", "Q83vEjRWeJCrze8SNFZ4kA=="
    texts = {
        "set password=Tr0ub4dor&3 now": ["Tr0ub4dor&3"],
        'passphrase: "correct horse battery staple" ok': ["correct horse battery staple"],
        f'{{"id":"{a}","api_key":"{b}","pwd":"xyz"}}': [a, b, "xyz"],
        f"{a},{a[::-1]};k={b}": [a, a[::-1], b],
        f'é token = "{a}"### el': [a],
        "author: Jane, compass: north": [],
        "password:": [],
        "the secret": [],
    }
    found = find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[x.value for x in found if x.doc_id == i] for i in range(len(texts))] == list(texts.values())
    assert [(x.word, x.before, x.after) for x in found if x.doc_id == 4] == [(3, 'token = "', "el")]
