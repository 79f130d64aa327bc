"""Benchmark leaks in documents, re-parameterised questions included.

Texts are read as templates: numbers, names and units of measure become typed
placeholders. Windows of template words are hash-joined with those of the
benchmark. Along one alignment of a document with a question, every value of
the question must then stand for one value in the document; texts that merely
have the same shape fail that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import LOWER, hash_spans, text_slices, window_hashes, word_spans
from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

#: Units of measure that become a placeholder behind a number.
UNITS = (
    "mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg gram grams ton tons tonne tonnes oz lb lbs pound pounds ml cl l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years mph kmh km/h m/s hz khz mhz w kw v a j kj cal kcal k c f °c °f % percent "
    "cent cents dollar dollars euro euros usd eur gbp $ € £"
).split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()[]{}<>|*#_-~`")] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:")] = True
_BITS = 24


class Template(NamedTuple):
    """Template words of some rows, their original values, and the number of words before each row."""

    words: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return np.unique(hash_spans(data, np.append(0, ends[:-1] + 1), ends))


def templates(column: pa.Array) -> Iterator[tuple[int, Template]]:
    """(first row, template) of consecutive rows of a text column."""
    units = _unit_hashes()
    for texts in text_slices(column):
        starts, ends, bounds = word_spans(texts)
        raw_starts, raw_ends = starts.copy(), ends.copy()
        for _ in range(4):
            starts = starts + ((starts < ends) & _PUNCTUATION[texts.data[np.minimum(starts, len(texts.data) - 1)]])
            ends = ends - ((starts < ends) & _PUNCTUATION[texts.data[ends - 1]])
        kept = np.flatnonzero(starts < ends)
        # A capital at the start of a text, line or sentence does not make a name.
        opens = np.ones(len(starts), bool)
        gap = np.concatenate([[0], np.cumsum(texts.data == 10)])
        opens[1:] = _STOPS[texts.data[raw_ends[:-1] - 1]] | (gap[raw_starts[1:]] > gap[raw_ends[:-1]])
        first_words = bounds[:-1]
        opens[first_words[first_words < len(starts)]] = True
        starts, ends, opens = starts[kept], ends[kept], opens[kept]
        bounds = np.searchsorted(kept, bounds)
        lead = texts.data[starts] if len(starts) else np.zeros(0, np.uint8)
        second = texts.data[np.minimum(starts + 1, len(texts.data) - 1)] if len(starts) else lead
        capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        values = hash_spans(LOWER[texts.data], starts, ends)
        number = (lead >= 48) & (lead <= 57)
        unit = np.isin(values, units)
        unit[1:] &= number[:-1]
        unit[:1] = False
        words = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital & ~opens, NAME, values)))
        # Names of several words are one name.
        goes_on = np.zeros(len(words), bool)
        goes_on[1:] = (words[1:] == NAME) & (words[:-1] == NAME) & (raw_starts[kept] == starts)[1:] & (raw_ends[kept] == ends)[:-1]
        goes_on[bounds[:-1][bounds[:-1] < len(words)]] = False
        heads = np.flatnonzero(~goes_on)
        yield texts.first, Template(words[heads], np.add.reduceat(values, heads) if len(heads) else values, np.searchsorted(heads, bounds))


def _windows(rows: DataFrame, size: int, seen: np.ndarray | None) -> DataFrame:
    """Template windows of rows of (id, text); with ``seen``, only those whose hash slot is marked there."""
    table = rows.sparkSession.sparkContext.broadcast(seen)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, t in templates(batch.column(1)):
                hashes, cuts = window_hashes(t.words, t.bounds, size)
                row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                at = np.arange(len(hashes)) - cuts[row]
                if table.value is not None:
                    hit = table.value[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)]
                    hashes, row, at = hashes[hit], row[hit], at[hit]
                spans = [slice(t.bounds[r] + a, min(t.bounds[r] + a + size, t.bounds[r + 1])) for r, a in zip(row, at)]
                slots = [t.words[s] <= UNIT for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array([ids[first + r] for r in row], pa.int64()),
                        pa.array(at, pa.int64()),
                        pa.array(np.diff(t.bounds)[row], pa.int64()),
                        pa.array([int((~k).sum()) for k in slots], pa.int32()),
                        pa.array([t.values[s][k].view(np.int64) for s, k in zip(spans, slots)], pa.list_(pa.int64())),
                    ],
                    ["hash", "id", "at", "length", "literals", "slots"],
                )

    return rows.mapInArrow(windows, "hash long, id long, at long, length long, literals int, slots array<bigint>")


def _word_runs(rows: DataFrame, sizes: list[int], seen: np.ndarray | None) -> DataFrame:
    """Runs of original words of rows of (id, text), for each of ``sizes``; with ``seen``, only those whose hash slot is marked there."""
    table = rows.sparkSession.sparkContext.broadcast(seen)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, t in templates(batch.column(1)):
                lengths = np.diff(t.bounds)
                for size in sizes:
                    hashes, cuts = window_hashes(t.values, t.bounds, size)
                    row = np.repeat(np.arange(len(lengths)), np.diff(cuts))
                    at = np.arange(len(hashes)) - cuts[row]
                    hit = lengths[row] >= size
                    if table.value is not None:
                        hit &= table.value[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)]
                    row = row[hit]
                    columns = [pa.array(hashes[hit].view(np.int64)), batch.column(0).take(pa.array(first + row)), pa.array(at[hit], pa.int64()), pa.array(lengths[row], pa.int64()), pa.array(np.full(len(row), size), pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["hash", "id", "at", "length", "size"])

    return rows.mapInArrow(runs, "hash long, id long, at long, length long, size int")


def _marked(items: DataFrame) -> np.ndarray:
    """A table of hash slots with those of ``items`` marked."""
    seen = np.zeros(1 << _BITS, bool)
    seen[items.select(F.shiftrightunsigned("hash", 64 - _BITS).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return seen


def short_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", shortest: int = 4) -> DataFrame:
    """Rows of ``benchmark`` with fewer than ``shortest`` words (a name counts as one), which ``find_leaks`` does not search."""
    ship_library(benchmark.sparkSession)
    rows = benchmark.select(F.col(item_id).cast("long").alias("id"), text)
    long_enough = _word_runs(rows, [shortest], None).select(F.col("id").alias(item_id)).distinct()
    return benchmark.join(long_enough, item_id, "left_anti")


def _exact_copies(docs: DataFrame, benchmark: DataFrame, searched: DataFrame, size: int, shortest: int) -> DataFrame | None:
    """Word-for-word copies of the items that are not in ``searched``: doc and item; None if there are no such items."""
    runs = _word_runs(benchmark, list(range(shortest, size + 1)), None).where(F.col("size") == F.least("length", F.lit(size)))
    items = cut_lineage(runs.join(searched, "id", "left_anti").distinct())
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    if not sizes:
        return None
    i, d = items.alias("i"), _word_runs(docs, sizes, _marked(items)).alias("d")
    aligned = d.join(i, (F.col("d.hash") == F.col("i.hash")) & (F.col("d.size") == F.col("i.size")))
    places = aligned.groupBy(F.col("d.id").alias("doc"), F.col("i.id").alias("item"), (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.length").alias("length"), F.col("i.size").alias("size")).agg(F.count_distinct("i.at").alias("runs"))
    return places.where(F.col("runs") == F.col("length") - F.col("size") + 1).select("doc", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", size: int = 8, literals: int = 5, coverage: float = 0.5, shortest: int = 4) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units.

    Returns ``doc_id``, ``item_id``, ``coverage`` (the share of the item's words
    found in one alignment, at least ``coverage``) and ``reworded`` (whether some
    value differs). A window of ``size`` template words counts if at least
    ``literals`` of them are ordinary words. Items without such a window, and
    those of fewer than ``size`` words, are found where a document has all their
    words in order, with the same values. Items of fewer than ``shortest`` words are
    ordinary phrases and leak nothing; ``short_items`` lists them. Items and documents without an id or without
    words leak nothing. Repeated rows give one result row.
    """
    ship_library(docs.sparkSession)
    docs, benchmark = (rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL") for rows, key in ((docs, doc_id), (benchmark, item_id)))
    items = _windows(benchmark, size, None)
    items = items.where((F.col("length") >= shortest) & (F.col("literals") >= F.least(F.lit(literals), F.col("length"))))
    found = _windows(docs, size, _marked(items))
    i, d = items.alias("i"), found.alias("d")
    aligned = d.join(i, (F.col("d.hash") == F.col("i.hash")) & (F.size("d.slots") == F.size("i.slots"))).select(
        F.col("d.id").alias("doc"), F.col("i.id").alias("item"), (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.at").alias("at"), F.col("i.length").alias("length"),
        F.zip_with("i.slots", "d.slots", lambda a, g: F.struct(a.alias("asked"), g.alias("given"))).alias("values"),
    )
    # One alignment has at most as many windows as the item has words.
    alignment = aligned.groupBy("doc", "item", "shift", "length").agg(F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, F.least(a + size, F.col("length")) - 1)))))
    consistent = F.size(F.array_distinct(F.transform("values", lambda v: v["asked"]))) == F.size("values")
    judged = alignment.where(consistent).select("doc", "item", (covered / F.col("length")).alias("coverage"), F.exists("values", lambda v: v["asked"] != v["given"]).alias("reworded"))
    copies = _exact_copies(docs, benchmark, items.where(F.col("length") >= size).select("id").distinct(), size, shortest)
    if copies is not None:
        judged = judged.unionByName(copies.select("doc", "item", F.lit(1.0).alias("coverage"), F.lit(False).alias("reworded")))
    best = judged.where(F.col("coverage") >= coverage).groupBy("doc", "item").agg(F.max("coverage").alias("coverage"), F.min("reworded").alias("reworded"))
    return best.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "coverage", "reworded")
