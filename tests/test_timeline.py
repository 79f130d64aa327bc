"""Random borrow and return calls against a model that applies them one by one."""

import random

import pytest

from lendwise.operators.timeline import play_calls


def model(calls, copies, loans):
    free, open_loans, granted, out = dict(copies), [list(x) for x in loans], set(), []
    isbn_of = dict(copies) | {book: isbn for _, _, book, isbn in loans}
    for call, kind, request, user, isbns in calls:
        if kind == "borrow" and request not in granted:
            taken = []
            for isbn in isbns:
                fits = sorted(b for b, i in free.items() if i == isbn and isbn and b not in taken)
                taken.append(fits[0] if fits else None)
            if None not in taken:
                granted.add(request)
                for line, book in enumerate(taken, 1):
                    del free[book]
                    open_loans.append([None, user, book, isbn_of[book]])
                    out.append((call, line, "opened", book, None))
        if kind == "return":
            for line, isbn in enumerate(isbns, 1):
                mine = [x for x in open_loans if x[1] == user and x[3] == isbn]
                if mine:
                    open_loans.remove(mine[0])
                    free[mine[0][2]] = isbn
                    out.append((call, line, "closed", mine[0][2], mine[0][0]))
    return sorted(out, key=lambda x: x[:2])


@pytest.mark.parametrize("seed", range(4))
def test_scarce_copies_equal_the_sequential_model(spark, seed):
    r = random.Random(seed)
    titles = ["a", "b", "c", "d", "e"]
    copies = [(i, r.choice(titles)) for i in range(1, 12)]
    # Made-up state: some copies are lent out twice, some available ones are lent out too.
    loans = [(t, r.randint(1, 5), *r.choice([*copies, (50, "a"), (51, "b")])) for t in range(100, 112)]
    users = {q: r.randint(1, 5) for q in range(60)}
    lists = {q: [r.choice([*titles, *titles, None]) if r.random() < 0.1 else r.choice(titles) for _ in range(r.randint(1, 4))] for q in range(60)}
    calls, requests = [], 60
    for call in range(1, 160):
        if r.random() < 0.5:
            q = r.randrange(requests)
            calls.append((call, "borrow", q, users[q], lists[q]))
        else:
            calls.append((call, "return", 1000 + call, r.randint(1, 5), [r.choice([*titles, None]) for _ in range(r.randint(0, 3))]))
    rows = lambda kind: spark.createDataFrame([(c, q, u, i) for c, k, q, u, i in calls if k == kind], "call_id long, request_id long, user_id long, isbns array<string>")
    got = play_calls(
        rows("borrow"),
        rows("return"),
        spark.createDataFrame(copies, "book_id long, isbn string"),
        spark.createDataFrame(loans, "transaction_id long, user_id long, book_id long, isbn string"),
    )
    effects = sorted(((x.call_id, x.line_no, x.action, x.book_id, x.transaction_id) for x in got.collect() if x.action != "short"), key=lambda x: x[:2])
    assert effects == model(calls, copies, loans)
