import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from corpus import prose
from pyspark.sql import functions as F

from lendwise.llm import jobs
from lendwise.llm.components import connected_components
from lendwise.llm.licenses import NOTICES, find_notices
from lendwise.llm.sharding import shard_of, shuffle_into_shards, write_shards
from lendwise.llm.url_filter import judge_pages, page_links
from lendwise.sources.storage import shared_dir

NOTICE = "license string, text string"


def test_components_equal_union_find(spark):
    r = random.Random(8)
    edges = [(r.randint(1, 400), r.randint(1, 400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1090)] + [(5000, i) for i in range(5001, 5200)] + [(7, 7), (None, 3), (3, None)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a and b and a != b:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(n, n) == root(n) for n in list(parent)) and set(got) | set(got.values()) == set(parent)
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_shards(spark, tmp_path):
    rows = [(i % 900 if i else None, 10 + i % 7, f"t{i}", 1) for i in range(3000)] + [(5, 10, "same", 1)] * 3 + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "k long, bytes long, t string, slot int")
    placed = shuffle_into_shards(df, "k", "bytes", 4, bucket_bytes=2000)
    got = placed.collect()
    assert sorted(map(str, ((x.k, x.bytes, x.t) for x in got))) == sorted(map(str, (r[:3] for r in rows)))
    for s in range(4):
        assert sorted(x.slot for x in got if x.shard == s) == list(range(sum(x.shard == s for x in got)))
    assert sorted(map(str, got)) == sorted(map(str, placed.collect()))
    first = [x.k for x in sorted((x for x in got if x.shard == 0), key=lambda x: x.slot) if x.k]
    assert first != sorted(first)
    moved = df.where("k IS NOT NULL").select(shard_of("k", 4).alias("a"), shard_of("k", 5).alias("b")).where("a <> b").select("b").distinct().collect()
    assert [x.b for x in moved] == [4]
    write_shards(placed, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)
    assert shuffle_into_shards(df.limit(0), "k", "bytes", 4).collect() == []


def test_shard_files_hold_whole_documents_in_order(spark, tmp_path):
    r = random.Random(3)
    docs = [(i, prose(r, r.randint(0, 40)) or None, "en") for i in range(2000)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("shards-*"))
    places = {x.doc_id: x for x in jobs.shuffled_shards(spark, str(tmp_path)).collect()}
    (folder,) = set(Path(shared_dir(spark).removeprefix("file:")).glob("shards-*")) - before
    stored = {}
    for s in range(40):
        rows = [x for f in sorted(folder.glob(f"shard={s}/*.parquet")) for x in pq.ParquetFile(f).read().to_pylist()]
        assert [x["slot"] for x in rows] == list(range(len(rows)))
        stored |= {x["doc_id"]: (x["text"], x["lang"], s, x["slot"]) for x in rows}
    assert stored == {d: (t, lang, places[d].shard, places[d].slot) for d, t, lang in docs}
    assert all(places[d].text_crc32 == (zlib.crc32(t.encode()) if t else None) for d, t, _ in docs)


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "spam.net", "/"), ("allow", "good.net", "/")], "verdict string, host string, path string")
    canonical = lambda u: f'<html><LINK href="{u}" rel=canonical></html>'
    pages = [
        (1, "http://a.BAD.org/x/1?q#f", None, "org/", "block"),
        (2, "https://bad.org/y", "", "org/", "allow"),
        (3, "http://mirror.io/1", canonical("http://www.spam.net/1"), None, "block"),
        (4, "http://mirror.io/2", canonical("http://mirror.io/3"), None, "allow"),
        (5, "http://mirror.io/3", '<meta http-equiv="refresh" content="0; url=http://spam.net/2">', None, "allow"),
        (6, "http://good.net/a?utm_source=x", canonical("http://mirror.io/3"), "good.net/", "allow"),
        (7, "http://mirror.io/4", canonical("/1"), None, "block"),
        (8, None, canonical("http://spam.net/"), None, "allow"),
        (12, "http://mirror.io/5", canonical("http://MIRROR.io/1?ref=b#top"), None, "block"),
        (9, "no url", "x", None, "allow"),
        (10, "http://notspam.net/", "x" * 300_000, None, "allow"),
        (11, "http://mirror.io/1?ref=a&utm_id=2", None, None, "block"),
        (11, "http://mirror.io/1?ref=a&utm_id=2", None, None, "block"),
    ]
    df = spark.createDataFrame([(p, u, h, "x") for p, u, h, _, _ in pages], "page_id long, url string, html string, verdict string")
    got = {x.page_id: x for x in judge_pages(df, rules, page_links(df)).collect()}
    assert {p: got[p].verdict for p in got} == {p[0]: p[4] for p in pages}
    assert got[1].rule == "bad.org/x/" and got[1].host == "a.bad.org" and got[1].path == "/x/1" and got[9].host == got[8].path == ""
    assert judge_pages(df, rules, page_links(df)).count() == len(pages)
    assert judge_pages(df.limit(0), rules, page_links(df.limit(0))).collect() == []


def test_notices_are_found_anywhere(spark):
    r = random.Random(9)
    docs = [(i, f"{prose(r, r.randint(0, 70))}\n{NOTICES[i % len(NOTICES)][1]} {prose(r, r.randint(0, 70))}") for i in range(120)]
    docs += [(i, prose(r, 200)) for i in range(200, 230)] + [(300, None), (301, ""), (302, "the license " * 30_000), (None, NOTICES[1][1]), (0, docs[0][1])]
    notices = spark.createDataFrame([*NOTICES, ("none", None), ("short", "hi")], NOTICE)
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, license string")
    found = find_notices(df, notices).collect()

    expected = {(i, NOTICES[i % len(NOTICES)][0]) for i in range(120)} | {(None, NOTICES[1][0])}
    assert {(x.doc_id, x.license) for x in found} == expected and len(found) == len(expected)
    assert find_notices(df.limit(0), notices).collect() == [] == find_notices(df, notices.limit(0)).collect()


def test_standard_headers_name_one_licence_and_version(spark):
    gnu = "you can redistribute it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or any later version"
    texts = [
        (gnu.format("", 3), {"GPL-3.0"}),
        (gnu.format("", 2), {"GPL-2.0"}),
        (gnu.format("Lesser ", "2.1"), {"LGPL-2.1"}),
        (gnu.format("Affero ", 3), {"AGPL-3.0"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", {"ISC"}),
        (f"{gnu.format('', 2)}. Other files: {gnu.format('', 3)}. Released under the MIT License.", {"GPL-2.0", "GPL-3.0", "MIT"}),
    ]
    found = find_notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string"), spark.createDataFrame(NOTICES, NOTICE)).collect()
    assert [{x.license for x in found if x.doc_id == i} for i in range(len(texts))] == [names for _, names in texts]


def test_checksum_matches(spark):
    assert spark.range(1).select(F.crc32(F.lit("é").cast("binary"))).first()[0] == zlib.crc32("é".encode())
