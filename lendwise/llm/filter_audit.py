"""What each of several text filters removes, alone and in every order.

Documents are first counted by part and failure mask, that is, by the set of
filters that they fail. The masks of a part then form a decision diagram with
one level per filter, whose nodes carry document counts. Exchanging neighbouring
levels leads from one order of the filters to the next, through all of them, and
the path on which every filter passes shows what each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

_BLANK = " \t\n\x0b\f\r"
_STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


class Node:
    """Documents that agree on the filters above; ``count`` holds all, good and toxic ones."""

    __slots__ = ("count", "passed", "failed")

    def __init__(self, count: tuple, passed: Node | None = None, failed: Node | None = None):
        self.count, self.passed, self.failed = count, passed, failed


class Diagram:
    """Counted failure masks as a decision diagram; equal parts of it are stored once."""

    def __init__(self, filters: str, masks: dict[int, tuple]):
        self.order = list(filters)
        self.levels: list[dict] = [{} for _ in range(len(filters) + 1)]
        nodes = [self._leaf(masks.get(m, (0, 0, 0))) for m in range(1 << len(filters))]
        for level in reversed(range(len(filters))):
            half = len(nodes) // 2
            nodes = [self._node(level, nodes[m], nodes[m + half]) for m in range(half)]
        self.root = nodes[0]

    def _leaf(self, count: tuple) -> Node:
        return self.levels[-1].setdefault(count, Node(count))

    def _node(self, level: int, passed: Node, failed: Node) -> Node:
        known = self.levels[level]
        key = id(passed), id(failed)
        if key not in known:
            known[key] = Node(tuple(a + b for a, b in zip(passed.count, failed.count)), passed, failed)
        return known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next; the upper nodes keep their documents."""
        upper, self.levels[level], self.levels[level + 1] = self.levels[level], {}, {}
        for node in upper.values():
            p, f = node.passed, node.failed
            node.passed, node.failed = self._node(level + 1, p.passed, f.passed), self._node(level + 1, p.failed, f.failed)
            self.levels[level][id(node.passed), id(node.failed)] = node
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def path(self) -> Iterator[tuple[str, Node]]:
        """Each filter with the node that everything reaches which passed the filters before."""
        node = self.root
        for name in self.order:
            yield name, node
            node = node.passed

    def failing_only(self, name: str) -> int:
        node = self.root
        for other in self.order:
            node = node.failed if other == name else node.passed
        return node.count[0]


def all_orders(n: int) -> Iterator[int]:
    """Exchanges of neighbours (by the place of the first) that lead through all orders of ``n`` things."""
    if n < 2:
        return
    others, at_end = all_orders(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if at_end else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + at_end
        at_end = not at_end


def filter_steps(filters: str, masks: dict[int, tuple]) -> list[tuple]:
    """One row per order and step: order, step, then the counts of ``audit_filters``.

    ``masks`` has (all, good, toxic) documents per failure mask, in which the
    first filter is the lowest bit.
    """
    diagram, rows, total = Diagram(filters, masks), [], dict.fromkeys(filters, 0)
    alone = {f: diagram.failing_only(f) for f in filters}
    failing = {f: sum(c[0] for m, c in masks.items() if m >> i & 1) for i, f in enumerate(filters)}

    def note() -> None:
        for step, (name, node) in enumerate(diagram.path(), 1):
            removed, good, toxic = node.failed.count
            total[name] += removed
            rows.append(("".join(diagram.order), step, node.passed.count[0], removed, failing[name] - removed, alone[name], good, toxic))

    note()
    for level in all_orders(len(filters)):
        diagram.swap(level)
        note()
    return [(*row, total[row[0][row[1] - 1]]) for row in rows]


def audit_filters(failures: DataFrame, filters: str) -> DataFrame:
    """How the filters interact in every part, for every order in which they can be applied.

    ``failures`` has one row per document: ``part``, ``good`` and ``toxic``
    (booleans), and one boolean column per filter, named by its letter, that is
    true if the document fails it. Null counts as false, and a null part as the
    empty string. Returns for each part, ``filter_order`` and ``step`` (from 1):

    * ``kept``, ``removed``: documents left after this step, and removed by it
    * ``redundant``: documents that fail its filter but were removed before
    * ``unique_fails``: documents that fail its filter and no other
    * ``good_lost``, ``toxic_lost``: removed documents that are good, or toxic
    * ``shapley``: what its filter removes, summed over all orders

    An empty table gives no rows. Repeated rows count each. A part is reduced to
    at most one row per failure mask before it reaches Python.
    """
    ship_library(failures.sparkSession)
    mask = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    marked = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("long")
    counted = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"), F.sum(marked("good")).alias("good"), F.sum(marked("toxic")).alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _STEPS.split(", ")]
        for batch in batches:
            for part, masks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                columns = zip(*filter_steps(filters, {m["mask"]: (m["n"], m["good"], m["toxic"]) for m in masks}))
                order, step, *counts = columns
                arrays = [pa.array([part] * len(order)), pa.array(order), pa.array(step, pa.int32()), *(pa.array(c, pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return parts.mapInArrow(steps, _STEPS)


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which documents fail five common text filters, ready for ``audit_filters``.

    * A: fewer than 200 words
    * B: less than half of the words are different
    * C: more than 2 % of the characters are capitals A-Z
    * D: holds one of ``# $ % & * |``
    * E: repeats the text of a document with a smaller id

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic;
    other columns are not looked at. Words are separated by ASCII white space. A
    null text is empty. A document without id repeats none. Where an id has several
    labels, one that says good or toxic is enough.
    """
    text = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("bare", F.btrim("text", F.lit(_BLANK))).withColumn("words", F.split("bare", r"[\x20\x09-\x0D]+"))
    n, different = (F.when(F.col("bare") == "", 0).otherwise(F.size(w)) for w in (F.col("words"), F.array_distinct("words")))
    judged = words.select(
        "doc_id",
        "part",
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        (n < 200).alias("A"),
        (100 * different.cast("long") < 50 * n.cast("long")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 2 * F.length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    judged = cut_lineage(judged)
    # One row per different text, so that a text with very many copies meets no other row than its first.
    firsts = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select("part", "good", "toxic", "A", "B", "C", "D", repeats.alias("E"))
