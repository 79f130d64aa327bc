"""Values that a lenient reader would take for something else. All rows are made up for the test."""

import json
from datetime import datetime
from lendwise.operators.timeline import play_calls

CALL = "call_id long, received_at timestamp_ntz, kind string, user_id long, book_id long, request_id long, body string"
NOW = datetime(2025, 6, 1)


def calls(spark, *rows):
    return spark.createDataFrame([(i, NOW, kind, None, None, None, json.dumps(body)) for i, (kind, body) in enumerate(rows, 1)], CALL)


def test_long_chain_of_dependent_calls_is_decided(spark):
    n = 25
    borrows = spark.createDataFrame([(i, i, 1, [f"b{i}", f"b{i + 1}"]) for i in range(n)], "call_id long, request_id long, user_id long, isbns array<string>")
    copies = spark.createDataFrame([(i, f"b{i}") for i in range(n + 1)], "book_id long, isbn string")
    loans = spark.createDataFrame([], "transaction_id long, user_id long, book_id long, isbn string")
    opened = {r.call_id for r in play_calls(borrows, borrows.limit(0), copies, loans).collect() if r.action == "opened"}
    got = {i: i in opened for i in range(n)}
    assert got == {i: i % 2 == 0 for i in range(n)}
