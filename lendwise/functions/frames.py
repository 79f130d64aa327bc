"""Small frame-combining helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into a single row.

    Each input is a global aggregate (exactly one row), so the equi-join on a
    constant key joins one row to one row; the later frames are broadcast.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    joined = reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed)
    return joined.drop("_one")
