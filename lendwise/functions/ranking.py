"""Ranks over a whole table or within large groups, without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task, and a
window partitioned by a key puts a hot key into one task. Both helpers here
sort with range partitioning instead, so the work is split by value ranges even
inside one key, and then turn per-partition positions into global ones from a
table holding one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import cut_lineage

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position of every row in ``order``, which must be a total order.

    The range-partitioned sort is checkpointed so that the per-partition counts
    and the rows they are added to come from the same materialised partitions.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count, not the data.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_mid", "_part", "_offset")
    )


def next_ids(df: DataFrame, stored: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of ``df`` in ``order``, a total order, behind the largest ``key`` of ``stored``."""
    last = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last")).withColumn("_one", F.lit(1))
    ranked = global_rank(df, [F.col(c).asc() for c in order], "_n").withColumn("_one", F.lit(1))
    return ranked.join(F.broadcast(last), "_one").withColumn(key, F.col("_last") + F.col("_n")).drop("_last", "_n", "_one")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position within each ``keys`` group, ordered by ``order``.

    Equivalent to ``row_number().over(partitionBy(keys).orderBy(order))`` but a
    group with a third of all rows is still spread over many sort tasks: rows
    get a global position in (keys, order), and each group's first position is
    subtracted. ``order`` plus ``keys`` must be a total order.
    """
    ranked = global_rank(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), "_g")
    starts = ranked.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min("_g").alias("_g0")
    )
    joined = ranked.join(starts, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return joined.select(
        *[c for c in ranked.columns if c != "_g"],
        (F.col("_g") - F.col("_g0") + 1).alias(name),
    )


def top_k_within(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group and number them 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which keeps only the
    top k of each group on the map side before the shuffle, so a hot key sends
    at most k rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def ordered_within(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` sorted by ``keys`` and ``order`` and stored, ready for :func:`running`."""
    stored = cut_lineage(df.orderBy(*keys, *order).withColumn("_mid", F.monotonically_increasing_id()))
    return stored.withColumn("_part", F.shiftright("_mid", _LOW_BITS))


def running(rows: DataFrame, keys: list[str], name: str, value: Column, largest: bool = False, before: bool = False) -> DataFrame:
    """Add the running sum, or the ``largest`` value so far, of each ``keys`` group; NULLs are skipped.

    ``rows`` come from :func:`ordered_within` with the same keys. ``before``
    leaves out the row itself. Each range partition of a group is summed on its
    own and continues from the totals of the partitions before it, so a group
    with a third of all rows is still spread over many tasks. Without any value
    so far the result is NULL.
    """
    fold = F.max if largest else F.sum
    valued = rows.withColumn("_value", value)
    here = Window.partitionBy("_part", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = valued.groupBy("_part", *keys).agg(fold("_value").alias("_total")).withColumn("_carried", fold("_total").over(earlier))
    # Only the first group of a partition can have begun earlier: at most one row per partition of the sort.
    carried = totals.where("_carried IS NOT NULL").select(
        F.col("_part").alias("_p"), "_carried", *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    )
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    local, base = F.col("_local"), F.col("_carried")
    whole = F.greatest(local, base) if largest else F.coalesce(local + base, local, base)
    joined = valued.withColumn("_local", fold("_value").over(here)).join(F.broadcast(carried), same, "left")
    return joined.select(*rows.columns, whole.alias(name))
