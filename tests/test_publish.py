import os
import tempfile

from lendwise.plans import publish


def fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-"), "out")


def test_loan_history_load_writes_three_outputs(spark, odd):
    out = fresh("loans")
    counts = publish.loan_history_load(spark, odd, out)
    assert set(counts) == {"loans", "loan_rejects", "dropped_repeats"}
    loaded = spark.read.parquet(f"{out}/loans.parquet")
    assert loaded.count() == loaded.select("transaction_id").distinct().count()
    assert os.path.exists(f"{out}/_PUBLISHED")


def test_constraint_split_keeps_every_row_once(spark, odd):
    out = fresh("rules")
    counts = publish.constraint_validation(spark, odd, out)
    books = spark.read.parquet(f"{odd}/books.parquet").count()
    rejected = spark.read.parquet(f"{out}/books_rejects.parquet").select("book_id").distinct().count()
    assert counts["books"] + rejected == books


def test_recommendation_upsert_keeps_old_rows(spark, sf001):
    stored = fresh("stored")
    # Made-up rows for the test.
    spark.createDataFrame([(999999, [1, 2])], "book_id bigint, recommended_ids array<bigint>").write.parquet(stored)
    out = fresh("recs")
    publish.recommendation_refresh(spark, sf001, stored, out)
    merged = {r.book_id: r.recommended_ids for r in spark.read.parquet(f"{out}/book_recommendations.parquet").collect()}
    assert merged[999999] == [1, 2] and len(merged) > 1


def test_change_batch_publishes(spark, sf001):
    out = fresh("changes")
    counts = publish.change_batch(spark, sf001, out)
    assert counts["books"] == spark.read.parquet(f"{sf001}/books.parquet").count()


def test_eligibility_removes_only_superseded_requests(spark, sf001):
    out = fresh("elig")
    counts = publish.registration_eligibility(spark, sf001, out)
    removed = spark.read.parquet(f"{out}/eligibility.parquet").where("removed_request_id IS NOT NULL").count()
    assert counts["registrations"] == spark.read.parquet(f"{sf001}/registrations.parquet").count() - removed


def test_circulation_decisions_are_stored(spark, odd):
    from lendwise.plans import changes

    out = fresh("circulation")
    publish.circulation_batch(spark, odd, out)
    read = lambda name, folder=out: {r[0]: r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}
    effects = changes.circulation_batch(spark, odd).orderBy("call_id", "line_no").collect()
    loans, before, books = read("loans"), read("loans", odd), read("books")
    opened = [e for e in effects if e.action == "opened"]
    assert opened and len(loans) == len(before) + len(opened)
    assert [loans[max(before) + n].book_id for n in range(1, len(opened) + 1)] == [e.book_id for e in opened]
    for e in effects:
        if e.transaction_id is not None:
            assert (loans[e.transaction_id].status, loans[e.transaction_id].return_date) == ("completed", e.event_time)
    assert all(books[b].status == {"opened": "borrowed", "closed": "available"}[a] for b, a in {e.book_id: e.action for e in effects}.items() if b in books)
    notices = read("notifications")
    assert len(notices) == len(read("notifications", odd)) + len(effects)
    approved = {r.request_id for r in read("borrow_requests").values() if r.status == "approved"}
    lent = {r.request_id for r in spark.read.parquet(f"{odd}/service_calls.parquet").where("kind = 'borrow_decision'").collect() if r.call_id in {e.call_id for e in opened}}
    assert lent <= approved
    assert {r.reason for r in spark.read.parquet(f"{out}/rejects.parquet").collect()} <= {"invalid_status", "unknown_request", "already_decided", "no_available_copy"}


def test_accepted_requests_are_stored_and_announced(spark, sf001):
    out = fresh("intake")
    counts = publish.request_intake(spark, sf001, out)
    added = sum(counts[n] - spark.read.parquet(f"{sf001}/{n}.parquet").count() for n in ("borrow_requests", "return_requests", "registrations"))
    asked = spark.read.parquet(f"{sf001}/service_calls.parquet").where("kind IN ('borrow_request', 'return_request', 'registration')").count()
    assert 0 < added == counts["admin_events"] and added + counts["rejects"] == asked
    events = spark.read.parquet(f"{out}/admin_events.parquet").where("kind = 'borrow'")
    stored = spark.read.parquet(f"{out}/borrow_requests.parquet")
    assert events.join(stored.where("status = 'pending'"), ["request_id", "user_id"]).count() == events.count() > 0
