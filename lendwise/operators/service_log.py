"""Cleaning of the service log before its calls are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ranking import ordered_within, running

#: Calls that agree in all of these do the same thing.
ALIKE = ["kind", "user_id", "book_id", "request_id", "body"]


def split_retries(calls: DataFrame, seconds: int = 30) -> tuple[DataFrame, DataFrame]:
    """Separate client retries from the calls that they repeat. Returns (originals, retries).

    A call is a retry when an alike call came at most ``seconds`` before it,
    be that an original or itself a retry. Both results have all columns of
    ``calls``; retries also have ``original_call_id``, the last original before
    them. NULLs are alike, and bodies are compared as text.
    """
    rows = ordered_within(calls, ALIKE, ["received_at", "call_id"])
    rows = running(rows, ALIKE, "_previous", F.col("received_at"), largest=True, before=True)
    is_retry = F.col("received_at") <= F.col("_previous") + F.make_dt_interval(secs=F.lit(seconds))
    rows = rows.withColumn("_retry", F.coalesce(is_retry, F.lit(False)))
    originals = rows.where("NOT _retry").select(calls.columns)
    last = running(rows, ALIKE, "_last", F.when(~F.col("_retry"), F.struct("received_at", "call_id")), largest=True)
    return originals, last.where("_retry").select(*calls.columns, F.col("_last.call_id").alias("original_call_id"))


def count_retries(originals: DataFrame, retries: DataFrame) -> DataFrame:
    """Every original call with the number of its retries."""
    counts = retries.groupBy(F.col("original_call_id").alias("call_id")).agg(F.count(F.lit(1)).alias("retries"))
    return originals.select("call_id", "received_at", "kind").join(counts, "call_id", "left").fillna(0, ["retries"])
