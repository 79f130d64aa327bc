"""The skew-safe ranking helpers agree with plain window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.functions.ranking import global_rank, ordered_within, rank_within, running, top_k_within
from lendwise.sources.tables import append_rows


def sample(spark, n=500, seed=3):
    rnd = random.Random(seed)
    # Made-up rows with a hot key, NULL keys and repeated order values.
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice([None, 5, 7, 7, 9])) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, g bigint, t bigint").repartition(7)


def test_global_rank_equals_row_number(spark):
    df = sample(spark)
    order = [F.col("t").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_rank(df, order).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_rank_within_equals_partitioned_row_number(spark):
    df = sample(spark)
    order = [F.col("t").asc_nulls_last(), F.col("id").desc()]
    got = {r.id: r.rank for r in rank_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_top_k_within_keeps_k_per_group(spark):
    df = sample(spark)
    got = top_k_within(df, ["g"], [F.col("id").asc()], 3).collect()
    per = {}
    for r in got:
        per.setdefault(r.g, []).append(r.id)
    assert all(len(v) == 3 for v in per.values())


def test_running_totals_equal_window_functions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = sample(spark)
        rows = ordered_within(df, ["g"], ["id"])
        # The group with half of all rows lies in several partitions.
        assert rows.where("g = 1").select("_part").distinct().count() > 2
        rows = running(rows, ["g"], "total", F.col("t"))
        rows = running(rows, ["g"], "total_before", F.col("t"), before=True)
        rows = running(rows, ["g"], "last_nine", F.when(F.col("t") == 9, F.struct("id", "t")), largest=True)
        got = {r.id: (r.total, r.total_before, r.last_nine and r.last_nine.id) for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    w = Window.partitionBy("g").orderBy("id")
    nine = F.max(F.when(F.col("t") == 9, F.col("id"))).over(w)
    before = F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, -1))
    assert got == {r.id: (r.a, r.b, r.c) for r in df.select("id", F.sum("t").over(w).alias("a"), before.alias("b"), nine.alias("c")).collect()}


def test_append_rows_numbers_after_the_maximum(spark):
    # Made-up categories for the test.
    table = spark.createDataFrame([(4, "A", None), (9, "B", "x")], "category_id bigint, name string, description string")
    rows = spark.createDataFrame([("Z",), ("C",)], "name string")
    out = {r.name: r.category_id for r in append_rows(table, rows, "categories", "category_id", ["name"]).collect()}
    assert out == {"A": 4, "B": 9, "C": 10, "Z": 11}
