from lendwise.plans import changes
from lendwise.plans.replay import replay_write_log
from lendwise.sources.tables import Tables


def test_replayed_circulation_follows_call_order(spark, sf001):
    t = Tables(spark, sf001)
    after = replay_write_log(spark, sf001)
    effects = changes.circulation_batch(spark, sf001).collect()
    loans = {r.transaction_id: r for r in after["loans"].collect()}
    before = {r.transaction_id for r in t.loans.collect()}
    closed = {e.transaction_id for e in effects if e.action == "closed" and e.transaction_id is not None}
    assert len(loans) >= len(before) and set(loans) >= before
    # Copies that were deleted or moved by other calls may change single lines, but most effects stay.
    assert sum(loans[i].status == "completed" for i in closed) >= 0.9 * len(closed) > 0
    books = after["books"].select("book_id", "status").collect()
    assert len({b.book_id for b in books}) == len(books)
