"""Change batches against plain sequential Python models of the same rules.

Each model walks the calls one by one in call_id order, exactly as a live
service would, over the small tables with nulls, repeated rows and keys.
"""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from lendwise.plans import changes


def load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def calls(root, *kinds):
    rows = [r for r in load(root, "service_calls") if r["kind"] in kinds]
    for r in rows:
        r["m"] = json.loads(r["body"])
    return sorted(rows, key=lambda r: r["call_id"])


def as_int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return None
        return int(f) if math.isfinite(f) else None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_borrow_decisions_match_sequential_model(spark, root):
    books = {b["book_id"]: dict(b) for b in load(root, "books")}
    reqs = {r["request_id"]: dict(r) for r in load(root, "borrow_requests")}
    decided = set()
    want = []
    for c in calls(root, "borrow_decision"):
        status = c["m"].get("status")
        req = reqs.get(c["request_id"])
        if status not in ("approved", "rejected") or req is None or c["request_id"] in decided:
            continue
        decided.add(c["request_id"])
        if status == "rejected" or req["status"] == "approved":
            continue
        taken = []
        for isbn in req["isbns"]:
            free = sorted(
                b for b, v in books.items() if v["isbn"] == isbn and v["status"] == "available" and b not in taken
            )
            if not free:
                taken = None
                break
            taken.append(free[0])
        if taken is None:
            continue
        for line_no, (isbn, b) in enumerate(zip(req["isbns"], taken), 1):
            books[b]["status"] = "borrowed"
            want.append((c["request_id"], line_no, c["call_id"], isbn, b, req["user_id"]))
    got = changes.borrow_decision_processing(spark, root).collect()
    got = sorted((r.request_id, r.line_no, r.call_id, r.isbn, r.book_id, r.user_id) for r in got)
    assert got == sorted(want)


def test_return_settlement_matches_sequential_model(spark, root):
    books = {b["book_id"]: b for b in load(root, "books")}
    loans = {}
    for row in load(root, "loans"):
        loans[row["transaction_id"]] = dict(row)
    reqs = {r["request_id"]: dict(r) for r in load(root, "return_requests")}
    want = []
    for c in calls(root, "return_decision"):
        status = c["m"].get("status")
        req = reqs.get(c["request_id"])
        if status not in ("approved", "rejected") or req is None:
            continue
        fire = status == "approved" and req["status"] != "approved"
        req["status"] = status
        if not fire:
            continue
        for isbn in req["isbns"]:
            open_loans = sorted(
                t for t, l in loans.items()
                if l["status"] == "ongoing" and l["user_id"] == req["user_id"]
                and l["book_id"] in books and books[l["book_id"]]["isbn"] == isbn
            )
            if not open_loans:
                continue
            t = open_loans[0]
            loan = loans[t]
            loan["status"] = "completed"
            price = books[loan["book_id"]]["market_price"] or 0.0
            fee = round(price * 0.1, 2) if c["received_at"] > loan["due_date"] else 0.0
            want.append((t, c["call_id"], c["request_id"], loan["book_id"], round(fee, 2)))
    got = changes.return_settlement(spark, root).collect()
    got = sorted((r.transaction_id, r.call_id, r.request_id, r.book_id, float(r.total_fee)) for r in got)
    assert got == sorted(want)


def test_registration_intake_matches_sequential_model(spark, root):
    codes = {r["user_code"] for r in load(root, "registrations")}
    ocs = {r["payos_order_code"] for r in load(root, "registrations") if r["payos_order_code"] is not None}
    want = {}
    required = ["user_code", "full_name", "gender", "birth_year", "phone_number", "address", "email"]
    for c in calls(root, "registration"):
        m = c["m"]
        oc = as_int(m.get("payos_order_code"))
        oc = None if oc == 0 else oc
        if any(m.get(k) is None for k in required):
            reason = "missing_field"
        elif m["user_code"] in codes:
            reason = "duplicate_code"
        elif oc is not None and oc in ocs:
            reason = "duplicate_order_code"
        else:
            reason = None
            codes.add(m["user_code"])
            if oc is not None:
                ocs.add(oc)
        want[c["call_id"]] = (reason is None, reason)
    got = {r.call_id: (r.accepted, r.reason) for r in changes.registration_intake(spark, root).collect()}
    assert got == want


def test_registration_decisions_match_sequential_model(spark, root):
    reqs = {r["request_id"]: dict(r) for r in load(root, "registrations")}
    codes = {u["user_code"] for u in load(root, "users")}
    tags = {u["nfc_tag_id"] for u in load(root, "users") if u["nfc_tag_id"]}
    want = {}
    for c in calls(root, "registration_decision"):
        req = reqs.get(c["request_id"])
        action = c["m"].get("action")
        if req is None:
            want[c["call_id"]] = (False, None)
            continue
        if action not in ("approve", "reject") or req["request_status"] != "pending":
            want[c["call_id"]] = (False, req["request_status"])
            continue
        if action == "reject":
            req["request_status"] = "rejected"
            want[c["call_id"]] = (True, "rejected")
            continue
        serial = req["nfc_serial"]
        if req["user_code"] in codes or (serial and serial in tags):
            want[c["call_id"]] = (False, "pending")
            continue
        codes.add(req["user_code"])
        if serial:
            tags.add(serial)
        req["request_status"] = "approved"
        want[c["call_id"]] = (True, "approved")
    got = {r.call_id: (r.accepted, r.request_status) for r in changes.registration_decisions(spark, root).collect()}
    assert got == want


def test_favorite_toggles_match_sequential_model(spark, root):
    present = {(f["user_id"], f["book_id"]) for f in load(root, "favorites")}
    users = {u["user_id"] for u in load(root, "users")}
    books = {b["book_id"] for b in load(root, "books")}
    want = {}
    for c in calls(root, "favorite_toggle"):
        pair = (c["user_id"], c["book_id"])
        if c["user_id"] not in users or c["book_id"] not in books:
            continue
        if pair in present:
            present.discard(pair)
            want[c["call_id"]] = "removed"
        else:
            present.add(pair)
            want[c["call_id"]] = "added"
    got = {r.call_id: r.action for r in changes.favorite_toggles(spark, root).collect()}
    assert got == want


def test_book_additions_match_sequential_model(spark, root):
    locs = {l["location_id"]: l for l in load(root, "locations")}
    cats = {c["category_id"] for c in load(root, "categories")}
    count = {}
    for b in load(root, "books"):
        if b["location_id"] is not None:
            count[b["location_id"]] = count.get(b["location_id"], 0) + 1
    want = {}
    for c in calls(root, "book_create"):
        m = c["m"]
        loc = as_int(m.get("location_id"))
        cat = as_int(m.get("category_id"))
        if m.get("isbn") is None or m.get("title") is None:
            reason = "missing_field"
        elif loc and loc not in locs:
            reason = "unknown_location"
        elif loc and count.get(loc, 0) >= (locs[loc]["max_capacity"] if locs[loc]["max_capacity"] is not None else 50):
            reason = "shelf_full"
        elif cat and cat not in cats:
            reason = "unknown_category"
        else:
            reason = None
            if loc:
                count[loc] = count.get(loc, 0) + 1
        want[c["call_id"]] = reason
    got = {r.call_id: r.reason for r in changes.book_additions(spark, root).collect()}
    assert got == want


def test_member_patches_match_sequential_model(spark, root):
    users = {u["user_id"]: dict(u) for u in load(root, "users")}
    fields = ["full_name", "gender", "birth_year", "phone_number", "address", "email", "status", "user_type"]
    for c in calls(root, "user_patch"):
        u = users.get(c["user_id"])
        if u is None:
            continue
        m = c["m"]
        if "status" in m and m["status"] == "pending_nfc" and u["status"] != "pending_nfc":
            u["nfc_tag_id"] = None
        for f in fields:
            if f in m:
                u[f] = as_int(m[f]) if f == "birth_year" else m[f]
    got = {r.user_id: tuple(r) for r in changes.member_patches(spark, root).collect()}
    cols = ["user_id", "full_name", "phone_number", "address", "email", "status", "user_type", "nfc_tag_id"]
    assert got == {k: tuple(v[c] for c in cols) for k, v in users.items()}


def test_contact_updates_match_sequential_model(spark, root):
    users = {u["user_id"]: dict(u) for u in load(root, "users")}
    want = {}
    for c in calls(root, "contact_update"):
        u = users.get(c["user_id"])
        m = c["m"]
        if u is None:
            want[c["call_id"]] = (False, "unknown_member", None, None)
            continue
        if any(m.get(k) is None for k in ("email", "phone_number", "nfc_serial")):
            reason = "missing_field"
        elif not u["nfc_tag_id"]:
            reason = "no_card"
        elif m["nfc_serial"] != u["nfc_tag_id"]:
            reason = "mismatch"
        else:
            reason = None
            u["email"], u["phone_number"] = m["email"], m["phone_number"]
        want[c["call_id"]] = (reason is None, reason, u["email"], u["phone_number"])
    got = {r.call_id: (r.accepted, r.reason, r.email, r.phone_number) for r in changes.contact_updates(spark, root).collect()}
    assert got == want


def test_title_shelving_and_deletions_match_sequential_model(spark, root):
    books = {b["book_id"]: dict(b) for b in load(root, "books")}
    locs = {l["location_id"] for l in load(root, "locations")}
    moved = {}
    for c in calls(root, "shelve_by_title"):
        title, loc = c["m"].get("title"), as_int(c["m"].get("location_id"))
        if not title or not loc or loc not in locs:
            continue
        waiting = [b for b, v in books.items() if v["location_id"] is None and v["title"] == title]
        for b in waiting:
            books[b]["location_id"] = loc
            moved[b] = (c["call_id"], loc)
    got = {r.book_id: (r.call_id, r.location_id) for r in changes.title_shelving(spark, root).collect()}
    assert got == moved

    lent = {l["book_id"] for l in load(root, "loans")}
    alive = {b["book_id"] for b in load(root, "books")}
    want = {}
    for c in calls(root, "book_delete"):
        b = c["book_id"]
        if b not in alive:
            want[c["call_id"]] = (False, "unknown_book")
        elif b in lent:
            want[c["call_id"]] = (False, "has_loans")
        else:
            alive.discard(b)
            want[c["call_id"]] = (True, None)
    got = {r.call_id: (r.deleted, r.reason) for r in changes.book_deletions(spark, root).collect()}
    assert got == want


def test_book_patches_match_sequential_model(spark, root):
    books = {b["book_id"]: dict(b) for b in load(root, "books")}
    caps = {}
    for l in load(root, "locations"):
        cap = l["max_capacity"] if l["max_capacity"] is not None else 50
        caps[l["location_id"]] = min(cap, caps.get(l["location_id"], cap))
    fields = ["isbn", "title", "status", "location_id", "market_price", "description"]
    for c in calls(root, "book_patch"):
        b = books.get(c["book_id"])
        if b is None:
            continue
        m = c["m"]
        if "location_id" in m:
            target = as_int(m["location_id"])
            if target is not None and target != b["location_id"]:
                if target == 0 or target not in caps:
                    continue
                used = sum(1 for v in books.values() if v["location_id"] == target)
                if used >= caps[target]:
                    continue
        for f in fields:
            if f in m:
                v = m[f]
                if f == "location_id":
                    v = as_int(v)
                elif f == "market_price" and v is not None:
                    v = float(v)
                b[f] = v
    got = {r.book_id: tuple(r) for r in changes.book_patches(spark, root).collect()}
    want = {k: (k,) + tuple(v[f] for f in fields) for k, v in books.items()}
    assert got == want


def test_card_assignment_matches_sequential_model(spark, root):
    users = {u["user_id"]: dict(u) for u in load(root, "users")}
    want = {}
    for c in calls(root, "card_assign"):
        u = users.get(c["user_id"])
        serial = c["m"].get("nfc_serial")
        if u is None:
            want[c["call_id"]] = (False, "unknown_member")
        elif serial is None:
            want[c["call_id"]] = (False, "missing_field")
        elif any(v["nfc_tag_id"] == serial for v in users.values()):
            want[c["call_id"]] = (False, "serial_taken")
        else:
            u["nfc_tag_id"], u["status"] = serial, "active"
            want[c["call_id"]] = (True, None)
    got = {r.call_id: (r.accepted, r.reason) for r in changes.card_assignment(spark, root).collect()}
    assert got == want


def test_circulation_batch_matches_sequential_model(spark, root):
    books = {b["book_id"]: dict(b) for b in load(root, "books")}
    loans = {}
    for row in load(root, "loans"):
        loans[row["transaction_id"]] = dict(row)
    stored = max(loans)
    next_tid = stored + 1
    breqs = {r["request_id"]: dict(r) for r in load(root, "borrow_requests")}
    rreqs = {r["request_id"]: dict(r) for r in load(root, "return_requests")}
    decided = set()
    want = []
    for c in calls(root, "borrow_decision", "return_decision"):
        status = c["m"].get("status")
        if c["kind"] == "borrow_decision":
            req = breqs.get(c["request_id"])
            if status not in ("approved", "rejected") or req is None or c["request_id"] in decided:
                continue
            if status == "rejected" or req["status"] == "approved":
                decided.add(c["request_id"])
                continue
            taken = []
            for isbn in req["isbns"]:
                free = sorted(b for b, v in books.items() if isbn is not None and v["isbn"] == isbn and v["status"] == "available" and b not in taken)
                if not free:
                    taken = None
                    break
                taken.append(free[0])
            if taken is None:
                continue
            decided.add(c["request_id"])
            for line_no, b in enumerate(taken, 1):
                books[b]["status"] = "borrowed"
                loans[next_tid] = {"user_id": req["user_id"], "book_id": b, "status": "ongoing",
                                   "due_date": c["received_at"] + __import__("datetime").timedelta(days=14)}
                want.append((c["call_id"], line_no, "opened", b, None))
                next_tid += 1
        else:
            req = rreqs.get(c["request_id"])
            if status not in ("approved", "rejected") or req is None:
                continue
            fire = status == "approved" and req["status"] != "approved"
            req["status"] = status
            if not fire:
                continue
            for line_no, isbn in enumerate(req["isbns"], 1):
                open_loans = sorted(
                    t for t, l in loans.items()
                    if l["status"] == "ongoing" and l["user_id"] == req["user_id"]
                    and isbn is not None and l["book_id"] in books and books[l["book_id"]]["isbn"] == isbn
                )
                if not open_loans:
                    continue
                t = open_loans[0]
                loans[t]["status"] = "completed"
                books[loans[t]["book_id"]]["status"] = "available"
                want.append((c["call_id"], line_no, "closed", loans[t]["book_id"], t if t <= stored else None))
    got = changes.circulation_batch(spark, root).collect()
    got = sorted(((r.call_id, r.line_no, r.action, r.book_id, r.transaction_id) for r in got), key=lambda x: x[:2])
    assert got == sorted(want, key=lambda x: x[:2])


SQL_CHECKED = [
    "unshelved_purge", "card_locks", "payment_reconciliation", "notification_read_marks", "borrow_request_intake",
    "return_request_intake", "due_countdown_notices", "due_reminder_outbox", "location_additions",
    "location_deletions", "book_deletions",
]
