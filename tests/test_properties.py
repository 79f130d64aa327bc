"""Property tests: batches of borrow calls and favorite toggles equal processing the calls one by one."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendwise.operators.timeline import play_calls

ISBNS = ["A", "B", "C"]

requests = st.lists(st.lists(st.sampled_from(ISBNS), min_size=1, max_size=4), min_size=1, max_size=12)
stocks = st.fixed_dictionaries({i: st.integers(min_value=0, max_value=4) for i in ISBNS})


def sequential(reqs, stock):
    left = dict(stock)
    ok = {}
    for call_id, lines in enumerate(reqs, 1):
        need = {i: lines.count(i) for i in set(lines)}
        if all(left[i] >= n for i, n in need.items()):
            for i, n in need.items():
                left[i] -= n
            ok[call_id] = True
        else:
            ok[call_id] = False
    return ok


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=requests, stock=stocks, parts=st.integers(min_value=1, max_value=5))
def test_borrow_calls_match_sequential_allocation(spark, reqs, stock, parts):
    calls = [(call_id, call_id, 1, lines) for call_id, lines in enumerate(reqs, 1)]
    borrows = spark.createDataFrame(calls, "call_id bigint, request_id bigint, user_id bigint, isbns array<string>").repartition(parts)
    titles = [isbn for isbn, copies in stock.items() for _ in range(copies)]
    copies = spark.createDataFrame(list(enumerate(titles)), "book_id bigint, isbn string")
    loans = spark.createDataFrame([], "transaction_id bigint, user_id bigint, book_id bigint, isbn string")
    opened = [r for r in play_calls(borrows, borrows.limit(0), copies, loans).collect() if r.action == "opened"]
    assert len({r.book_id for r in opened}) == len(opened) == sum(len(reqs[c - 1]) for c in {r.call_id for r in opened})
    got = {call_id: call_id in {r.call_id for r in opened} for call_id in range(1, len(reqs) + 1)}
    want = sequential(reqs, stock)
    assert got == want
    used = {i: sum(lines.count(i) for c, lines in enumerate(reqs, 1) if got[c]) for i in ISBNS}
    assert all(used[i] <= stock[i] for i in ISBNS)


pairs = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3)), min_size=1, max_size=15)
initial = st.sets(st.tuples(st.integers(1, 3), st.integers(1, 3)), max_size=5)
