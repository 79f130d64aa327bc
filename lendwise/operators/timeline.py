"""Copies of each title along a line of borrow and return calls.

An approved borrow request takes copies of several titles or none at all, so a
call can fail on one title because of what happened on another. Every title is
therefore played through on its own, from call to call, with what the other
titles said about each call the last time. Once no title changes its mind, the
result is that of applying the calls one by one: the first call depends on no
other, so its answer is right after one pass, and each pass settles at least the
next call. In practice nearly all are settled at once.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage, release

COPY, LOAN, BORROW, RETURN = range(4)
_EFFECTS = "call_id long, line_no int, action string, isbn string, book_id long, transaction_id long, opening_call long"


class Title:
    """Free copies and open loans of one title."""

    def __init__(self) -> None:
        self.free: list[int] = []
        self.available: set[int] = set()
        self.loans: dict[int, deque] = defaultdict(deque)
        self.granted: set[int] = set()

    def put_back(self, book: int) -> None:
        if book not in self.available:
            self.available.add(book)
            heappush(self.free, book)

    def borrow(self, call: int, request: int, user: int, lines: list[int], others_agree: bool, returns: bool) -> Iterator[tuple]:
        if request in self.granted:
            return
        if len(self.free) < len(lines):
            yield lines[0], "short", None, None, None
        elif others_agree:
            self.granted.add(request)
            for line in lines:
                book = heappop(self.free)
                self.available.discard(book)
                if returns:
                    self.loans[user].append((None, call, book))
                yield line, "opened", book, None, None

    def give_back(self, user: int, lines: list[int]) -> Iterator[tuple]:
        for line in lines:
            if self.loans[user]:
                transaction, opening, book = self.loans[user].popleft()
                self.put_back(book)
                yield line, "closed", book, transaction, opening


def _play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Titles one after the other; only the current one is kept in memory, and its calls are not."""
    isbn, title = None, Title()
    for batch in batches:
        out = []
        for name, kind, at, user, book, request, lines, agree, returns in zip(*(c.to_pylist() for c in batch.columns)):
            if name != isbn:
                isbn, title = name, Title()
            if kind == COPY:
                title.put_back(book)
            elif kind == LOAN:
                title.loans[user].append((at, None, book))
            else:
                effects = title.borrow(at, request, user, lines, agree, returns) if kind == BORROW else title.give_back(user, lines)
                out += [(at, line, action, isbn, b, t, opening) for line, action, b, t, opening in effects]
        columns = list(zip(*out)) or [()] * 7
        types = pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _EFFECTS.split(", ")])


def play_calls(borrows: DataFrame, returns: DataFrame, copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Effects of borrow and return calls on copies, as if applied one by one in ``call_id`` order.

    ``borrows`` and ``returns`` have call_id, request_id, user_id and isbns;
    several calls may try the same borrow request, and the first that finds a copy
    for every line gets them. ``copies`` has book_id and isbn of the available
    copies, ``loans`` transaction_id, user_id, book_id and isbn of those under way.
    Lines take the lowest free ``book_id`` and close the member's oldest loan, which
    frees its copy. A null line finds no copy.

    Returns ``call_id``, ``line_no`` (from 1), ``action``, ``isbn``, ``book_id``,
    ``transaction_id`` (of stored loans) and ``opening_call`` (of loans opened
    here). The action is ``opened``, ``closed``, or ``short`` where a call failed.
    """
    ship_library(borrows.sparkSession)

    def by_title(calls: DataFrame, kind: int) -> DataFrame:
        lines = calls.select("call_id", "request_id", "user_id", F.posexplode("isbns").alias("pos", "isbn"))
        places = F.transform(F.array_sort(F.collect_list("pos")), lambda p: (p + 1).cast("int"))
        return lines.groupBy("isbn", F.lit(kind).alias("kind"), F.col("call_id").alias("at"), "user_id", "request_id").agg(places.alias("lines"))

    taking = by_title(borrows.where("NOT exists(isbns, x -> x IS NULL)"), BORROW)
    giving = by_title(returns, RETURN).where("isbn IS NOT NULL")
    returning = giving.select("isbn", "user_id").distinct().withColumn("returns", F.lit(True))
    calls = cut_lineage(taking.unionByName(giving).join(returning, ["isbn", "user_id"], "left"))
    named = calls.select("isbn").distinct()
    start = copies.join(named, "isbn", "left_semi").select("isbn", F.lit(COPY).alias("kind"), F.col("book_id").alias("at"), "book_id")
    held = loans.join(returning, ["isbn", "user_id"], "left_semi").select("isbn", F.lit(LOAN).alias("kind"), F.col("transaction_id").alias("at"), "user_id", "book_id")
    start = cut_lineage(start.unionByName(held, allowMissingColumns=True))
    effects = refused = before = None
    while True:
        told = calls
        if refused is not None:
            told = calls.join(refused, F.col("at") == F.col("call"), "left")
        agree = F.lit(True) if refused is None else F.col("titles").isNull() | ((F.col("titles") == 1) & (F.col("title") == F.col("isbn")))
        rows = start.unionByName(told.withColumn("agree", agree).drop("call", "titles", "title"), allowMissingColumns=True)
        rows = rows.select("isbn", "kind", "at", "user_id", "book_id", "request_id", "lines", "agree", "returns")
        # Borrow and return calls come in one line, behind the state that they start from.
        order = F.when(F.col("kind") == RETURN, BORROW).otherwise(F.col("kind"))
        played = cut_lineage(rows.repartition("isbn").sortWithinPartitions("isbn", order, "at").mapInArrow(_play, _EFFECTS))
        release(effects, refused)
        effects = played
        short = effects.where("action = 'short'")
        now = short.agg(F.count(F.lit(1)), F.sum(F.xxhash64("call_id", "isbn").cast("decimal(38,0)"))).first()
        if now == before or not (now[0] or before):
            break
        before = now
        refused = cut_lineage(short.groupBy(F.col("call_id").alias("call")).agg(F.count(F.lit(1)).alias("titles"), F.max("isbn").alias("title")))
    release(calls, start)
    return effects
