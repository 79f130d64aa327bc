"""Credentials in documents, with a random forest against false alarms.

Candidates are long values that mix letters and digits, and whatever is assigned
to a name like ``password``. The forest learns from findings that people have judged. It sees the length of a candidate, how often
the kind of character changes, how much of it common words cover, whether it
looks like a path, and what the words next to it say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import text_slices, word_spans
from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

MIN_LENGTH = 16
#: Words that announce a credential.
HINTS = re.compile(r"pass(?:word|wd|phrase)?|secret|token|api[_-]?key|\bkey\b|auth|bearer|credential", re.I)
#: The end of a name whose value is a credential, whatever it looks like.
_NAME = re.compile(rb"""(?:(?:pass(?:word|wd|phrase|code)|secret|token|(?:api|access|private)[_-]?key|credential)[\w.-]{0,30}|(?<![a-z])(?:pass|pwd|auth))\\?["'`]?\]?[ \t]*$""", re.I)
_VALUE = re.compile(rb"""[=>]{0,2}[ \t]*(?:\\?"(?P<double>(?:\\[^"]|[^"\\\n])++)\\?"|'(?P<single>(?:\\.|[^'\\\n])++)'|["'`]?(?P<bare>[^\s"'`,;]++))""")
_PART = re.compile(rb"""[^"'`,;]+""")
_ASSIGNED = re.compile(rb"^[(\[{<]*(?:[A-Za-z_][\w.-]{0,40}[=:](?!=*[)\].:!?#&%*$}>]*$))?[(\[]*(.*?)[)\].:!?#&%*$}>]*$", re.S)
_TRAILING = b".:!?#&%*$)]}>"
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _assigned_values(text: bytes, signs: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every value that follows one of ``signs`` (= or :) behind the name of a credential."""
    for sign, row in zip(signs.tolist(), (np.searchsorted(offsets, signs, "right") - 1).tolist()):
        if _NAME.search(text[max(int(offsets[row]), sign - 60) : sign]) and (m := _VALUE.match(text, sign + 1, int(offsets[row + 1]))):
            start, end = m.span(m.lastgroup)
            if m.lastgroup == "bare":
                end = start + len(text[start:end].rstrip(_TRAILING))
            if text[start:end].strip():
                yield start, end


def _long_values(text: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of every long value with letters and digits in a word; quotes, commas and semicolons separate values."""
    for part in _PART.finditer(text, start, end):
        if part.end() - part.start() >= MIN_LENGTH:
            a, b = _ASSIGNED.match(part[0]).span(1)
            if b - a >= MIN_LENGTH and re.search(b"[0-9]", part[0][a:b]) and re.search(b"[A-Za-z]", part[0][a:b]):
                yield part.start() + a, part.start() + b


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate: ``doc_id``, ``word`` (its position among the words), ``before``, ``value`` and ``after``.

    ``before`` holds the two words in front and the name that the value is assigned to.
    """
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), []
            for texts in text_slices(batch.column(1)):
                starts, ends, bounds = word_spans(texts)
                digits, whole = np.concatenate([[0], np.cumsum(_DIGIT[texts.data])]), texts.data.tobytes()
                read = lambda a, b: whole[starts[a] : ends[b - 1]].decode(errors="replace") if b > a else ""
                spans = dict(_assigned_values(whole, np.flatnonzero((texts.data == 61) | (texts.data == 58)), texts.offsets))
                named = np.array(sorted(spans.items()), np.int64).reshape(-1, 2)
                for at in np.flatnonzero((ends - starts >= MIN_LENGTH) & (digits[ends] > digits[starts])):
                    for start, end in _long_values(whole, int(starts[at]), int(ends[at])):
                        near = np.searchsorted(named[:, 0], end) - 1
                        if near < 0 or named[near, 1] <= start:
                            spans[start] = end
                for start, end in sorted(spans.items()):
                    at, last = (int(np.searchsorted(starts, x, "right")) - 1 for x in (start, end - 1))
                    row = int(np.searchsorted(bounds, at, "right")) - 1
                    lead = whole[starts[at] : start]
                    field = max(lead.rfind(c) for c in (b",", b";", b"{")) + 1
                    before = ("" if field else read(max(bounds[row], at - 2), at) + " ") + lead[field:].decode(errors="replace")
                    rows.append((texts.first + row, int(at - bounds[row]), before, whole[start:end].decode(errors="replace"), read(last + 1, min(last + 2, bounds[row + 1]))))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0], pa.int64())), *(pa.array(c, k) for c, k in zip(columns[1:], kinds))], ["id", "word", "before", "value", "after"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), text)
    return rows.mapInArrow(scan, "id long, word long, before string, value string, after string").withColumnRenamed("id", doc_id)


def common_words(candidates: DataFrame, most: int = 2000) -> list[str]:
    """The most frequent words of four letters or more next to candidates: a small dictionary in the corpus's own languages."""
    near = candidates.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("w")).where(F.length("w") >= 4)
    return [r.w for r in near.groupBy("w").count().orderBy(F.desc("count"), "w").limit(most).collect()]


def candidate_features(before: str, value: str, after: str, dictionary: re.Pattern) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    n = len(value)
    covered = sum(len(m[0]) for m in dictionary.finditer(value.lower()))
    return [
        float(min(n, 200)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        *(kinds.count(k) / n for k in "dul"),
        len(set(value)) / min(n, 64),
        covered / n,
        float(value.count("/") + value.count("\\")),
        float(value.count(".")),
        float("@" in value or "://" in value),
        float(bool(HINTS.search(before))),
        float(before.rstrip("\"'([").rstrip().endswith(("=", ":"))),
        float(bool(HINTS.search(after))),
    ]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` (with ``before``, ``value`` and ``after``) and their ``features`` as a vector; null texts are empty."""
    pattern = re.compile("|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))) or r"(?!)")

    @F.pandas_udf("array<double>")
    def features(before: pd.Series, value: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([candidate_features(b or "", v or " ", a or "", pattern) for b, v, a in zip(before, value, after)])

    return findings.withColumn("features", array_to_vector(features("before", "value", "after")))


def train_forest(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest to judged findings: ``before``, ``value``, ``after`` and ``label`` (1 for a real secret)."""
    rows = with_features(findings.where("label IS NOT NULL"), dictionary).select("features", F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidates of ``docs`` with the ``score`` that they are secrets, and ``secret``, whether it is over one half.

    Returns ``doc_id``, ``word``, ``value``, ``score`` and ``secret``. Null and
    empty texts have no candidates. Without judged findings of both kinds, every
    candidate counts as a secret.
    """
    candidates = cut_lineage(find_candidates(docs, doc_id, text))
    if findings.where("label IS NOT NULL").select("label").distinct().count() < 2:
        return candidates.select(doc_id, "word", "value", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    dictionary = common_words(candidates)
    model = train_forest(findings, dictionary)
    scored = model.transform(with_features(candidates, dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(doc_id, "word", "value", "score", (F.col("score") > 0.5).alias("secret"))
