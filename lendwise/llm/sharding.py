"""Shuffle a corpus into shards in two passes.

The first pass scatters rows by a seeded hash into buckets that fit in memory;
the second shuffles each bucket and gives its rows their places. Which shard a
row goes to depends on its key and the number of shards alone, and one more
shard only takes rows into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash of key and shard number (rendezvous hashing)."""
    scores = [F.struct(F.xxhash64(F.col(key), F.lit(seed), F.lit(s)).alias("h"), F.lit(s).alias("s")) for s in range(shards)]
    return (F.greatest(*scores) if shards > 1 else scores[0])["s"]


def shuffle_into_shards(rows: DataFrame, key: str, size: str, shards: int, bucket_bytes: int = 64 << 20, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place in a random order of the shard, without gaps from 0.

    ``size`` names a column with the bytes of a row; buckets hold about
    ``bucket_bytes``. Rows with the same key share a shard. Rows without a key
    are spread by their other columns. Columns named ``shard`` or ``slot`` are
    replaced. The order is the same in every run over the same rows.
    """
    rows = rows.drop("shard", "slot")
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = math.ceil(max(total, 1) / shards / bucket_bytes)
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(shards)).cast("int")).otherwise(shard_of(key, shards, seed))
    scattered = rows.select(spread.alias("shard"), F.pmod(F.xxhash64(*rows.columns, F.lit(seed + 1)), F.lit(buckets)).alias("bucket"), F.struct(*rows.columns).alias("row"))
    # Rows move once: partitions follow the order of shards and buckets, which is also that of the slots.
    dealt = scattered.repartitionByRange("shard", "bucket")
    filled = dealt.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # shuffle() is a Fisher-Yates shuffle; sorted input makes it repeatable.
    shuffled = filled.select("shard", "bucket", F.shuffle("rows", seed).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = scattered.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = shuffled.join(F.broadcast(offsets), ["shard", "bucket"]).select("shard", "offset", F.posexplode("rows").alias("at", "row"))
    return placed.select("row.*", "shard", (F.col("offset") + F.col("at")).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``shuffle_into_shards`` as one folder per shard; its files, by name, hold them in the order of their slots."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
