"""Word sequences that belong together, from exact counts of all phrases.

Counts are kept in a weighted acyclic automaton. Its states are the phrases read
so far, an arc reads one more word, and its weight is how often the longer phrase
occurs. Every task builds the automaton of its own texts from their sorted
phrases, where a phrase adds arcs only behind what it shares with the one before.
A state is named by a hash of its words, so equal states of different tasks have
equal names: the union of all automata is a sum of weights by arc, spread over
ranges of state hashes. The counts of a phrase's parts come from reading the
parts from the root.

Phrases of three and four words are counted in a second pass, and only where each
pair of neighbouring words is frequent, since other phrases cannot be.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ranking import top_k_within
from lendwise.llm.words import LOWER, hash_spans, mix, text_slices, word_spans
from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage

ROOT = 0
#: Size of the table of frequent pairs, whatever the amount of text. If it is too full, it only excludes less.
FILTER_BITS = 26
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_SPACE = _BREAK.copy()
_SPACE[[0x20, 0x09]] = True
_ARCS = "state long, word long, n long, lang string, text string"


def next_state(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The state behind an arc: Spark's ``xxhash64(state, word)``, on unsigned numbers."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, r: (x << np.uint64(r)) | (x >> np.uint64(64 - r))
    out = np.uint64(42)
    for value in (state, word):
        x = (out + p5 + np.uint64(8)) ^ (turn(value * p2, 31) * p1)
        x = turn(x, 27) * p1 + p4
        x = (x ^ (x >> np.uint64(33))) * p2
        x = (x ^ (x >> np.uint64(29))) * p3
        out = x ^ (x >> np.uint64(32))
    return out


def build_arcs(words: np.ndarray, pieces: np.ndarray, depth: int, frequent: np.ndarray | None = None) -> Iterator[tuple]:
    """The automaton of all phrases of up to ``depth`` words within a piece, level by level.

    Yields the state, word and weight of the arcs of each level, and the place of
    one occurrence. With ``frequent``, a table of bits, only pairs found there go on.
    """
    labels, label = np.unique(words, return_inverse=True)
    state, node, at = np.zeros(1, np.uint64), np.zeros(len(words), np.int64), np.arange(len(words))
    joined = pieces[1:] == pieces[:-1]
    for level in range(depth):
        if level == 2 and frequent is not None:
            # Pairs are states here; each one is looked up once.
            known = (frequent[(state >> np.uint64(6)) & np.uint64(len(frequent) - 1)] >> (state & np.uint64(63))) & np.uint64(1) > 0
            joined[at] = known[node]
            at, node = at[known[node]], node[known[node]]
        if level:
            go_on = at + level < len(words)
            at, node = at[go_on], node[go_on]
            go_on = joined[at + level - 1]
            at, node = at[go_on], node[go_on]
        arcs, first, node, n = np.unique(node * len(labels) + label[at + level], return_index=True, return_inverse=True, return_counts=True)
        source, word = state[arcs // max(1, len(labels))], labels[arcs % max(1, len(labels))]
        yield source, word, n, at[first]
        state = next_state(source, word)


def shard_arcs(docs: DataFrame, levels: range, frequent: np.ndarray | None = None) -> DataFrame:
    """The arcs of every task's automaton on some levels (from 0); those of the first level carry their word."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, lang = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
            seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in langs], np.uint64)
            for texts in text_slices(batch.column(0)):
                data = LOWER[texts.data]
                starts, ends, bounds = word_spans(texts, _SPACE)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                own = lang[texts.first + row]
                words = mix(hash_spans(data, starts, ends) ^ seeds[own])
                pieces = np.cumsum(_BREAK[data])[starts] + row if len(starts) else row
                for level, (state, word, n, at) in enumerate(build_arcs(words, pieces, levels.stop, shared.value)):
                    if level in levels:
                        names = texts_of = pa.nulls(len(n), pa.string())
                        if level == 0:
                            names = pa.array(langs[own[at]], pa.string())
                            texts_of = pa.array([data[a:b].tobytes() for a, b in zip(starts[at], ends[at])], pa.binary()).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array(state.view(np.int64)), pa.array(word.view(np.int64)), pa.array(n, pa.int64()), names, texts_of], ["state", "word", "n", "lang", "text"])

    return docs.select("text", F.coalesce("lang", F.lit("und"))).mapInArrow(arcs, _ARCS)


def union_arcs(arcs: DataFrame) -> DataFrame:
    """The union of automata: equal arcs become one, with the sum of their weights."""
    return arcs.groupBy("state", "word", "lang", "text").agg(F.sum("n").alias("n"))


def _frequent_pairs(arcs: DataFrame) -> np.ndarray:
    """A table of bits, of fixed size, in which the states behind ``arcs`` are set."""
    state = F.xxhash64("state", "word")
    slot = F.shiftrightunsigned(state, 6).bitwiseAND((1 << (FILTER_BITS - 6)) - 1)
    bit = F.expr("shiftleft(1L, CAST(xxhash64(state, word) & 63 AS INT))")
    rows = arcs.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def read_words(words: Column) -> Column:
    """The state that a list of words leads to from the root."""
    return F.aggregate(words, F.lit(ROOT).cast("long"), lambda state, word: F.xxhash64(state, word))


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times, and the number of words per language.

    Phrases have ``lang``, ``phrase``, ``words`` (hashes), ``state`` and ``n``.
    Words are separated by spaces and tabs, A-Z count as a-z, and no phrase goes
    beyond a line end or one of ``. , ; : ! ?``. A null text is empty and a null
    language is ``und``.
    """
    ship_library(docs.sparkSession)
    short = cut_lineage(union_arcs(shard_arcs(docs, range(0, 2))).where((F.col("n") >= least) | F.col("text").isNotNull()))
    totals = short.where("text IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    known = short.where(F.col("n") >= least)
    single, arcs = known.where("text IS NOT NULL"), known.where("text IS NULL")
    if longest > 2:
        arcs = arcs.unionByName(union_arcs(shard_arcs(docs, range(2, longest), _frequent_pairs(arcs))).where(F.col("n") >= least))
        arcs = cut_lineage(arcs)
    names = single.select("word", F.col("text").alias("name"))
    arcs = arcs.select("state", "word", "n").join(names, "word")
    level = single.select("lang", F.col("text").alias("phrase"), F.array("word").alias("words"), F.xxhash64("state", "word").alias("state"), "n")
    phrases = level
    for _ in range(1, longest):
        level = level.drop("n").join(arcs, "state").select("lang", F.concat_ws(" ", "phrase", "name").alias("phrase"), F.concat("words", F.array("word")).alias("words"), F.xxhash64("state", "word").alias("state"), "n")
        phrases = phrases.union(level)
    return cut_lineage(phrases), totals


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of each language whose parts seldom occur without each other.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores ``2,000,000 a / (l + r)``, rounded down; its weakest cut
    counts, the earliest if several are equal. Phrases that stand within a longer
    one in at least ``covered`` % of their occurrences are left out. Returns the
    ``top`` phrases per language as ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``. Equal scores go by
    ``a``, then by the bytes of the phrase. Other columns of ``docs`` than text and
    lang are not looked at, and repeated rows count each.
    """
    phrases, totals = count_phrases(docs, least, longest)
    several = phrases.where(F.size("words") > 1)
    size = F.size("words")
    # A longer phrase contains one with just one more word, which is at least as frequent.
    inner = several.where(size > 2).select(F.explode(F.array(read_words(F.slice("words", 1, size - 1)), read_words(F.slice("words", 2, size - 1)))).alias("state"), "n")
    inner = inner.groupBy("state").agg(F.max("n").alias("longer"))
    free = several.join(inner, "state", "left").where(F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * covered)
    cut = free.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.withColumn("left", read_words(F.slice("words", F.lit(1), F.col("k")))).withColumn("right", read_words(F.slice("words", F.col("k") + 1, size - F.col("k"))))
    part = lambda side, name: phrases.select(F.col("state").alias(side), F.col("n").alias(name))
    cut = cut.join(part("left", "l"), "left").join(part("right", "r"), "right")
    score = F.expr("CAST((CAST(n AS DECIMAL(20,0)) * 2000000) DIV (CAST(l AS DECIMAL(20,0)) + r) AS LONG)")
    weakest = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = top_k_within(weakest.select("lang", "phrase", "a", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
