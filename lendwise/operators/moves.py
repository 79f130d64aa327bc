"""Calls that move things between places with limited room, such as copies between shelves.

Whether a place has room for a call depends on earlier calls, also on those that
take something away to another place. Every place is therefore played through on
its own, from call to call, with what leaves it as the last round has it. Once no
verdict changes, the result is that of applying the calls one by one: each round
settles at least the next call, and in practice a few rounds settle all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library
from lendwise.sources.storage import cut_lineage, release


def _play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places one after the other; returns the calls that find no room, and whether the place is known."""
    current, free = None, None
    for batch in batches:
        calls, known = [], []
        for place, call, step, room in zip(*(c.to_pylist() for c in batch.columns)):
            if place != current:
                current, free = place, room
            if step < 0 and (free is None or free <= 0):
                calls.append(call)
                known.append(free is not None)
            elif free is not None:
                free += step
        yield pa.RecordBatch.from_arrays([pa.array(calls, pa.int64()), pa.array(known, pa.bool_())], ["call_id", "known"])


def settle_moves(moves: DataFrame, rooms: DataFrame, enters: Column) -> DataFrame:
    """Verdicts on moves in ``call_id`` order: ``moves`` with ``ok`` and, for refused ones, ``known``.

    ``moves`` has call_id, thing, start (where the thing is at first) and target;
    ``rooms`` has place and room, the free room at first. A call is refused if it
    ``enters`` its target, by a condition on ``target`` and ``cur`` (where the thing
    is by then), and that place is full, or not ``known`` as it has no row in ``rooms``.
    """
    ship_library(moves.sparkSession)
    rooms = cut_lineage(rooms.select("place", F.col("room").cast("long").alias("room")))
    state = cut_lineage(moves.select("call_id", "thing", "start", "target", F.lit(True).alias("ok"), F.lit(None).cast("boolean").alias("known"), F.lit(True).alias("changed")))
    earlier = Window.partitionBy("thing").orderBy("call_id").rangeBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("ok"), F.struct(F.col("target").alias("v"))), ignorenulls=True).over(earlier)
    while not state.where("changed").isEmpty():
        told = state.withColumn("last", last).withColumn("cur", F.when(F.col("last").isNull(), F.col("start")).otherwise(F.col("last.v")))
        entering = told.where(F.col("target").isNotNull() & enters).select(F.col("target").alias("place"), "call_id", F.lit(-1).alias("step"))
        leaving = told.where("ok AND cur IS NOT NULL AND NOT target <=> cur").select(F.col("cur").alias("place"), "call_id", F.lit(1).alias("step"))
        steps = entering.unionByName(leaving).groupBy("place", "call_id").agg(F.sum("step").alias("step")).join(rooms, "place", "left")
        refused = steps.repartition("place").sortWithinPartitions("place", "call_id").mapInArrow(_play, "call_id long, known boolean")
        now = state.drop("known").join(refused, "call_id", "left").withColumn("changed", F.col("ok") != F.col("known").isNull())
        now = cut_lineage(now.select("call_id", "thing", "start", "target", F.col("known").isNull().alias("ok"), "known", "changed"))
        release(state)
        state = now
    release(rooms)
    return state.drop("changed")
