"""Personal data in documents: strict formats, and identifiers that their context gives away.

E-mail addresses, IP addresses, card and telephone numbers in strict formats are
found directly. They then serve as seeds: the words around them are patterns,
and a pattern is as trustworthy as what it surrounds. Patterns and loosely
written candidates (a number without country code, ``name [at] host``) score
each other for some rounds, and candidates that trusted patterns surround are
reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = (
    (0, re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:@|\[at\]|\(at\)) ?[\w-]++(?:\.[\w-]++)*+", re.I)),
    (1, re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    (3, re.compile(r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?!\w)")),
)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of everything in a strict format, by kind, then start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((0, start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that look like a kind without having its strict format, apart from what ``strict`` covers."""
    found, taken = [], sorted((s, e) for _, s, e in strict)
    for kind, pattern in _LOOSE:
        if (kind == 0 and not ("@" in text or re.search(r"[\[(]at[\])]", text, re.I))) or (kind == 1 and text.count(":") < 3):
            continue
        for m in pattern.finditer(text):
            if all(e <= m.start() or s >= m.end() for s, e in taken):
                found.append((2 if kind == 3 and len(_digits(m[0])) > 11 else kind, *m.span()))
                taken.append(m.span())
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the two words before it, and the word on either side; ^ and $ stand for the ends of the text."""
    before, after = text[max(0, start - 80) : start].lower().split()[-2:], text[end : end + 40].lower().split()[:1]
    words = len(before)
    if words < 2 and start <= 80:
        before.insert(0, "^")
    if not after and end + 40 >= len(text):
        after = ["$"]
    patterns = [" ".join(before) + " *"] if words and len(before) == 2 else []
    return patterns + ([f"{before[-1]} * {after[0]}"] if before and after and (words or after != ["$"]) else [])


def _scan(docs: DataFrame) -> DataFrame:
    """Strict spans of every document, and all mentions (strict and loose) with their patterns."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([*span, ("value", pa.string()), ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                strict = strict_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in strict])
                both = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
                mentions.append([{"kind": k, "start": s, "end": e, "value": text[s:e].lower(), "seed": seed, "patterns": contexts(text, s, e)} for (k, s, e), seed in both])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))], ["id", "row", "spans", "mentions"])

    fields = "kind: int, start: int, end: int"
    return docs.mapInArrow(scan, f"id long, row long, spans array<struct<{fields}>>, mentions array<struct<{fields}, value: string, seed: boolean, patterns: array<string>>>")


def _discovered(scanned: DataFrame, rounds: int, support: int, trust: float) -> DataFrame:
    """Loose mentions that trusted patterns surround: row and span."""
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = mentions.select("kind", "value", "seed", F.explode(F.array_distinct("patterns")).alias("pattern")).groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("n"))
    # A pattern needs several values of a kind, and some that are not known yet; others can be left out from the start.
    seeded = edges.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("values"), F.count_if(~F.col("seed")).alias("others")).where((F.col("values") >= support) & (F.col("others") > 0))
    edges = cut_lineage(edges.join(seeded.select("pattern").distinct(), "pattern", "left_semi"))
    weights = edges.groupBy("kind", "value").agg(F.max(F.col("seed").cast("double")).alias("weight"))
    total = edges.groupBy("pattern").agg(F.sum("n").alias("all"))
    for _ in range(rounds):
        linked = edges.join(weights, ["kind", "value"])
        scores = linked.groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("weight")).alias("good"), F.count_if(F.col("weight") >= trust).alias("known"))
        # Values that earlier rounds discovered support new patterns as seeds do.
        scores = scores.where(F.col("known") >= support).join(total, "pattern").select("pattern", "kind", (F.col("good") / (F.col("all") + 1)).alias("score"))
        doubt = F.exp(F.sum(F.log1p(-F.least(F.coalesce("score", F.lit(0.0)), F.lit(0.999)))))
        found = edges.join(scores, ["pattern", "kind"], "left").groupBy("kind", "value").agg(F.max("seed").alias("seed"), (1 - doubt).alias("likely"))
        weights = cut_lineage(found.select("kind", "value", F.when(F.col("seed"), 1.0).otherwise(F.col("likely")).alias("weight")))
    trusted = weights.where(F.col("weight") >= trust).select("kind", "value")
    surrounded = mentions.where(~F.col("seed")).join(trusted, ["kind", "value"], "left_semi")
    return surrounded.select("row", F.struct("kind", "start", "end").alias("span"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rounds: int = 3, support: int = 3, trust: float = 0.8) -> DataFrame:
    """Spans of personal data per row of ``docs``.

    Returns ``id_col``, ``row`` (a hash of id and text), ``strict`` and ``spans``:
    arrays of (kind, start, end) in code points, ordered by kind and start, where
    kind is a position in ``KINDS``. ``spans`` adds what was discovered by context
    to ``strict``: values that reach a score of ``trust`` by the patterns around
    them. A pattern counts once it surrounds at least ``support`` different values
    that are strict or were discovered in an earlier round. Null texts have no spans.
    """
    ship_library(docs.sparkSession)
    scanned = cut_lineage(_scan(docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text).alias("row"), text)))
    more = _discovered(scanned, rounds, support, trust).groupBy("row").agg(F.collect_set("span").alias("more"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.filter("spans", lambda s: F.lit(False)))))
    return scanned.join(more, "row", "left").select(F.col("id").alias(id_col), "row", F.col("spans").alias("strict"), spans.alias("spans"))


def row_key(id_col: str, text: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by the name of its kind, as in ``<email>``.

    All columns and rows stay; null texts stay null.
    """
    found = personal_data(docs, id_col, text).where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    columns = docs.columns
    fresh = {"row": "_row_key", "spans": "_row_spans"}
    keyed = docs.withColumn("_row_key", row_key(id_col, text)).join(found.withColumnsRenamed(fresh), "_row_key", "left")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column(text).to_pylist(), batch.column("_row_spans").to_pylist()):
                end, parts = 0, []
                for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= end:
                        parts += [value[end : s["start"]], f"<{KINDS[s['kind']]}>"]
                    end = max(end, s["end"])
                out.append("".join(parts) + value[end:] if parts else value)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if c == text else batch.column(c) for c in columns], columns)

    return keyed.mapInArrow(mask, docs.schema)
