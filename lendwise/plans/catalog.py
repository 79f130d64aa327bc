"""Catalog, request and member read jobs over a stored data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import catalog, members, requests, validation
from lendwise.sources.tables import Tables


def category_listing(spark: SparkSession, root: str) -> DataFrame:
    """The category table as stored."""
    return catalog.category_listing(Tables(spark, root).categories)


def book_details(spark: SparkSession, root: str) -> DataFrame:
    """Every copy with nested category and location."""
    t = Tables(spark, root)
    return catalog.book_details(t.books, t.categories, t.locations)


def book_search(spark: SparkSession, root: str, q: str | None = "lịch sử", category_id: int | None = 0) -> DataFrame:
    """Copies whose text fields contain ``q``."""
    return catalog.book_search(Tables(spark, root).books, q, category_id)


def book_search_page(
    spark: SparkSession, root: str, q: str | None = "lịch sử", category_id: int | None = 0, page: int = 1, page_size: int = 20
) -> DataFrame:
    """One page of a search with the total match count."""
    t = Tables(spark, root)
    return catalog.book_search_page(t.books, t.categories, t.locations, q, category_id, page, page_size)


def shelf_contents(spark: SparkSession, root: str, shelf_id: str = "Ke 1") -> DataFrame:
    """Levels of a named shelf with their copies."""
    t = Tables(spark, root)
    return catalog.shelf_contents(t.locations, t.books, shelf_id)


def title_groups(spark: SparkSession, root: str, q: str | None = None, category_id: int | None = None) -> DataFrame:
    """Copies grouped into titles with counts and shelf breakdown."""
    t = Tables(spark, root)
    return catalog.title_groups(t.books, t.locations, q, category_id)


def shelf_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every shelf level with per-ISBN counts."""
    t = Tables(spark, root)
    return catalog.shelf_inventory(t.locations, t.books)


def isbn_representatives(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-book_id copy of each ISBN."""
    return catalog.isbn_representatives(Tables(spark, root).books)


def user_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Favorite copies per member."""
    t = Tables(spark, root)
    return catalog.user_favorites(t.favorites, t.books)


def zone_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Locations with bare zone letters C, D, E spelled out."""
    return catalog.zone_normalisation(Tables(spark, root).locations)


def member_listing(spark: SparkSession, root: str) -> DataFrame:
    """Members newest first."""
    return catalog.member_listing(Tables(spark, root).users)


def registration_listing(spark: SparkSession, root: str) -> DataFrame:
    """Registration requests newest first."""
    return catalog.registration_listing(Tables(spark, root).registrations)


def member_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications per member newest first."""
    return catalog.member_notifications(Tables(spark, root).notifications)


def pending_feed(spark: SparkSession, root: str) -> DataFrame:
    """Pending borrow, return and registration requests, newest first."""
    t = Tables(spark, root)
    return requests.pending_feed(t.borrow_requests, t.return_requests, t.registrations)


def borrow_request_details(spark: SparkSession, root: str) -> DataFrame:
    """Borrow requests with member names and titled lines."""
    t = Tables(spark, root)
    return requests.borrow_request_details(t.borrow_requests, t.users, t.books)


def return_request_details(spark: SparkSession, root: str) -> DataFrame:
    """Return requests with member names and titled lines."""
    t = Tables(spark, root)
    return requests.return_request_details(t.return_requests, t.users, t.books)


def ongoing_borrow_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each (member, ISBN) of a return request is on an ongoing loan."""
    t = Tables(spark, root)
    return requests.ongoing_borrow_flags(t.return_requests, t.loans, t.books)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-member loans and favorites."""
    t = Tables(spark, root)
    return members.user_activity(t.users, t.loans, t.books, t.favorites)


def card_status_check(spark: SparkSession, root: str) -> DataFrame:
    """Card state per registrant code."""
    t = Tables(spark, root)
    return members.card_status_check(t.registrations, t.users)


def card_pickup_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows for members waiting for their card."""
    return members.card_pickup_reminders(Tables(spark, root).users)


def registration_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether each sign-up code in the call log may register."""
    t = Tables(spark, root)
    return members.registration_eligibility(t.service_calls, t.users, t.registrations)


def card_scan_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Card scans resolved to members."""
    t = Tables(spark, root)
    return members.card_scan_resolution(members.card_scans(t.service_calls), t.users)


def favorite_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each toggled (member, copy) pair was a favorite before the toggles."""
    t = Tables(spark, root)
    return members.favorite_flags(t.service_calls, t.favorites)


def comment_posting(spark: SparkSession, root: str) -> DataFrame:
    """Accepted comment calls as stored comments."""
    t = Tables(spark, root)
    return members.comment_posting(t.service_calls, t.users, t.books)[0]


def book_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments per copy newest first with author names."""
    t = Tables(spark, root)
    comments, _ = members.comment_posting(t.service_calls, t.users, t.books)
    return members.book_comments(comments, t.users)


def loan_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The loan extract without repeats and rule-breaking rows."""
    return members.loan_history_load(Tables(spark, root).loans)[0]


def constraint_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every declared-rule violation of the stored tables."""
    t = Tables(spark, root)
    names = [
        "categories", "locations", "books", "users", "loans", "borrow_requests", "return_requests",
        "registrations", "favorites", "notifications",
    ]
    return validation.violations({n: getattr(t, n) for n in names})
