"""The service call log as change batches.

``service_calls`` holds every write call the service received, in arrival
order (``call_id``). Each job picks the calls of its kinds and parses their
bodies; ``call_id`` is the processing order, never ``received_at``, which runs
backwards for late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.json_body import body_map


def calls_of(calls: DataFrame, *kinds: str) -> DataFrame:
    """Calls of the given kinds with the body parsed into ``m`` (a string map)."""
    return calls.where(F.col("kind").isin(*kinds)).withColumn("m", body_map(F.col("body")))
