import pytest
from lendwise.plans.oracles import reference_sql

SQL = reference_sql()
JOBS = [
    "category_listing", "book_details", "book_search", "book_search_page", "shelf_contents", "title_groups",
    "shelf_inventory", "isbn_representatives", "user_favorites", "zone_normalisation", "member_listing",
    "registration_listing", "member_notifications", "pending_feed", "borrow_request_details",
    "return_request_details", "ongoing_borrow_flags", "user_activity", "card_status_check",
    "card_pickup_reminders", "registration_eligibility", "card_scan_resolution", "favorite_flags",
    "comment_posting", "book_comments", "loan_history_load", "constraint_validation",
]


def test_search_folds_case_but_not_accents(spark):
    from lendwise.operators.catalog import book_search

    # Made-up rows for the test.
    books = spark.createDataFrame(
        [(1, "SÁCH HAY", None, None, None, 3), (2, "sach", None, None, "a\\b", 4), (3, None, "Lịch Sử", None, None, 3)],
        "book_id bigint, title string, author string, isbn string, description string, category_id bigint",
    )

    def ids(q, cat=0):
        return sorted(r.book_id for r in book_search(books, q, cat).collect())

    assert ids("sách") == [1]
    assert ids("sach") == [2]
    assert ids("s_ch") == [1, 2]
    assert ids("LỊCH sử") == [3]
    assert ids("a\\b") == [2]
    assert ids("") == [1, 2, 3]
    assert ids(None) == [1, 2, 3]
    assert ids("s%", 3) == [1, 3]
