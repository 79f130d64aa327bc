import os
import tempfile
from datetime import datetime, timedelta

from lendwise.operators.service_log import count_retries, split_retries
from lendwise.plans import publish
from lendwise.plans.lending import card_stock_reconciliation, service_log_cleaning
from lendwise.sources.tables import read_table


def test_retries_belong_to_the_last_original(spark):
    # Calls made up for the test: (call_id, second, kind, body).
    made_up = [
        (1, 0, "comment", "a"), (2, 20, "comment", "a"), (3, 50, "comment", "a"), (4, 81, "comment", "a"),
        (5, 5, "comment", "b"), (6, 6, "favorite_toggle", "a"), (7, 81, "comment", "a"), (8, 0, "comment", "A"),
    ]
    start = datetime(2025, 6, 1)
    rows = [(i, start + timedelta(seconds=s), kind, None, 7, None, body) for i, s, kind, body in made_up]
    calls = spark.createDataFrame(rows, "call_id long, received_at timestamp_ntz, kind string, user_id long, book_id long, request_id long, body string")
    originals, retries = split_retries(calls)
    assert {r.call_id: r.original_call_id for r in retries.collect()} == {2: 1, 3: 1, 7: 4}
    assert {r.call_id: r.retries for r in count_retries(originals, retries).collect()} == {1: 2, 4: 1, 5: 0, 6: 0, 8: 0}


def test_cleaned_log_is_clean(spark, sf001):
    # Every third call is sent again five seconds later; the repeats are made up for the test.
    calls = read_table(spark, sf001, "service_calls")
    again = calls.where("call_id % 3 = 0").selectExpr("call_id + 1000000 AS call_id", *[
        "received_at + INTERVAL 5 SECONDS AS received_at" if c == "received_at" else c for c in calls.columns if c != "call_id"
    ])
    root, out = tempfile.mkdtemp(prefix="log-"), os.path.join(tempfile.mkdtemp(prefix="log-"), "out")
    calls.unionByName(again).write.parquet(f"{root}/service_calls.parquet")
    counts = publish.service_log_cleaning(spark, root, out)
    assert counts["retries"] >= again.count() > 0
    assert counts["service_calls"] + counts["retries"] == calls.count() + again.count()
    assert all(r.retries == 0 for r in service_log_cleaning(spark, out).collect())
    assert spark.read.parquet(f"{out}/service_calls.parquet").columns == calls.columns


def test_corrected_card_stock_lists_only_unclear_cards(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="cards-"), "out")
    publish.card_stock_reconciliation(spark, odd, out)
    os.symlink(f"{odd}/users.parquet", f"{out}/users.parquet")
    assert read_table(spark, out, "nfc_inventory").count() == read_table(spark, odd, "nfc_inventory").count()
    assert all(r.status == r.correct_status and r.holders != 1 for r in card_stock_reconciliation(spark, out).collect())
