import hashlib
import random
import re

from corpus import prose

from lendwise.llm.jobs import personal_data_spans
from lendwise.llm.personal_data import KINDS, contexts, luhn, mask_personal_data, personal_data, strict_spans

# All identifiers here are made up for the test.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for k, name in enumerate(KINDS):
        for m in re.finditer(FORMATS[name], text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": name == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[name]:
                out.append((k, *m.span()))
    return out


def test_strict_spans_equal_plain_patterns():
    r = random.Random(1)
    texts = ["a@b.c@d.e f@@g.h .@x.y.", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111 9", "+1 (20) 555 0100-+33", "é+12345678901", "1" * 5000, "@", ""]
    texts += ["".join(r.choice("ab@..-+ 0123456789()\n") for _ in range(r.randint(0, 80))) for _ in range(20_000)]
    for t in texts:
        assert strict_spans(t) == plain(t), t


def test_counts_per_kind_of_texts_with_several_identifiers(spark, tmp_path):
    texts = ["a@b.co c@d.co e@f.co 1.2.3.4 5.6.7.8", "1.2.3.4 +1 202 555 0100 +1 202 555 0101", "4111 1111 1111 1111", None, f"{'0' * 5000}.1.2.3"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data_spans(spark, str(tmp_path)).collect():
        spans = plain(texts[row.doc_id] or "") if row.doc_id < 4 else [(1, 0, 5006)]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_context_reveals_other_notations(spark):
    r = random.Random(2)
    rows = [(i, f"{prose(r, 9)} call me at +1 202 555 {r.randint(1000, 9999)} {prose(r, 5)}", "x") for i in range(60)]
    rows += [(100, "You can call me at 202-555-0147 today", "x"), (101, "the parts 202-555-0199 are here", "x"), (102, None, "x"), (103, "", "x"), (103, "", "x"), (None, "a b@c.de f", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert [tuple(s) for s in found[100].spans] == [(3, 19, 31)] and found[100].strict == []
    assert found[101].spans == found[102].spans == found[103].spans == []
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[100] == "You can call me at <phone> today" and texts[None] == "a <email> f" and texts[102] is None and texts[101] == rows[61][1]
    assert personal_data(docs.limit(0)).collect() == []


def test_identifiers_at_the_ends_of_a_text_have_contexts(spark):
    assert contexts("call me at 5", 11, 12) == ["me at *", "at * $"] and contexts("5 is it", 0, 1) == ["^ * is"] and contexts("at 5 now", 3, 4) == ["^ at *", "at * now"] and contexts("5", 0, 1) == []
    r = random.Random(3)
    rows = [(i, f"{prose(r, 9)} call me at +1 202 555 {r.randint(1000, 9999)} {prose(r, 5)}") for i in range(60)] + [(100, "You can call me at 202-555-0147")]
    found = {x.doc_id: x for x in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[100].spans] == [(3, 19, 31)]


def test_discovered_identifiers_lead_to_new_contexts(spark):
    r = random.Random(4)
    rows = [f"{prose(r, 9)} call me at +1 202 555 {1000 + i} today" for i in range(90)]
    rows += [f"{prose(r, 9)} {context} 202-555-0{100 + i} today" for i in range(12) for context in ("call me at", "reach our desk on")]
    rows += ["You can reach our desk on 202-555-0199 today", "the parts 202-555-0188 are here"]
    found = {x.doc_id: x for x in personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[len(rows) - 2].spans] == [(3, 26, 38)] and found[len(rows) - 1].spans == []
