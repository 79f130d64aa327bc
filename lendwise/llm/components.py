"""Connected components of a graph held as a table of edges.

Only DataFrame operations: each round links every node to the smallest node
among its neighbours (first for larger neighbours, then for smaller ones), which
turns each component into a star around its smallest node in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.storage import cut_lineage, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``, any order) with their component.

    Returns ``node`` and ``component``, the smallest node that can be reached,
    for every node that has an edge to another one. Edges with a null end and
    loops are ignored; repeated edges count once.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, old = cut_lineage(smaller.union(least.select("u", F.col("m").alias("v"))).distinct()), links
        release(old)
