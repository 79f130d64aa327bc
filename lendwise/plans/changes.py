"""Change-batch jobs: replay the service-call log against the stored snapshot.

Each job returns its per-call or per-row result; the full results (new
snapshots, rejects, outbox rows) are available from the operator functions
and written by :mod:`lendwise.plans.publish`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.timeutil import DEFAULT_AS_OF
from lendwise.operators import changes, circulation, membership
from lendwise.sources.tables import Tables


def location_additions(spark: SparkSession, root: str) -> DataFrame:
    """New shelf levels from location_create calls."""
    t = Tables(spark, root)
    return changes.location_additions(t.service_calls, t.locations).select(
        "call_id", "zone_name", "shelf_id", "level_number", "max_capacity"
    )


def book_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of book_delete calls."""
    t = Tables(spark, root)
    return changes.book_deletions(t.service_calls, t.books, t.loans, t.favorites)


def unshelved_purge(spark: SparkSession, root: str) -> DataFrame:
    """Unshelved copies deleted unless lent."""
    t = Tables(spark, root)
    return changes.unshelved_purge(t.books, t.loans)


def location_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of location_delete calls."""
    t = Tables(spark, root)
    return changes.location_deletions(t.service_calls, t.locations, t.books)


def location_patches(spark: SparkSession, root: str) -> DataFrame:
    """Locations after location_patch calls."""
    t = Tables(spark, root)
    return changes.location_patches(t.service_calls, t.locations)[0]


def title_shelving(spark: SparkSession, root: str) -> DataFrame:
    """Copies moved by shelve_by_title calls."""
    t = Tables(spark, root)
    return changes.title_shelving(t.service_calls, t.books, t.locations)[0]


def book_additions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of book_create calls."""
    t = Tables(spark, root)
    return changes.book_additions(t.service_calls, t.books, t.locations, t.categories)


def favorite_toggles(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted favorite toggle labelled added or removed."""
    t = Tables(spark, root)
    return membership.favorite_toggles(t.service_calls, t.favorites, t.users, t.books)[0]


def member_patches(spark: SparkSession, root: str) -> DataFrame:
    """Members after user_patch calls."""
    t = Tables(spark, root)
    users = membership.member_patches(t.service_calls, t.users)[0]
    return users.select("user_id", "full_name", "phone_number", "address", "email", "status", "user_type", "nfc_tag_id")


def contact_updates(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of contact_update calls."""
    t = Tables(spark, root)
    return membership.contact_updates(t.service_calls, t.users)[0]


def member_retirement(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of user_delete calls."""
    t = Tables(spark, root)
    return membership.member_retirement(t.service_calls, t.users, t.loans, t.borrow_requests, t.return_requests)[0]


def card_locks(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of card_lock calls."""
    t = Tables(spark, root)
    return membership.card_locks(t.service_calls, t.users)[0]


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Registration payment statuses after the payment webhooks."""
    t = Tables(spark, root)
    return membership.payment_reconciliation(t.service_calls, t.registrations).select("request_id", "payment_status")


def notification_read_marks(spark: SparkSession, root: str) -> DataFrame:
    """Notification read flags after the read calls."""
    t = Tables(spark, root)
    return membership.notification_read_marks(t.service_calls, t.notifications, t.users)[0].select(
        "notification_id", "user_id", "is_read"
    )


def registration_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of registration calls."""
    t = Tables(spark, root)
    return membership.registration_intake(t.service_calls, t.registrations)[0]


def registration_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of registration_decision calls."""
    t = Tables(spark, root)
    return membership.registration_decisions(t.service_calls, t.registrations, t.users)[0]


def borrow_request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of borrow_request calls."""
    t = Tables(spark, root)
    return circulation.borrow_request_intake(t.service_calls, t.users, t.books)


def return_request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of return_request calls."""
    t = Tables(spark, root)
    return circulation.return_request_intake(t.service_calls, t.users, t.loans, t.books)


def borrow_decision_processing(spark: SparkSession, root: str) -> DataFrame:
    """Loans opened by borrow decisions."""
    t = Tables(spark, root)
    return circulation.borrow_decision_processing(t.service_calls, t.borrow_requests, t.books)[0]


def return_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Loans closed by return decisions."""
    t = Tables(spark, root)
    return circulation.return_settlement(t.service_calls, t.return_requests, t.loans, t.books)[0].drop("user_id")


def due_countdown_notices(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Notices for loans due in three days or one day."""
    t = Tables(spark, root)
    return circulation.due_countdown_notices(t.loans, t.users, t.books, t.notifications, as_of)


def due_reminder_outbox(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reminder mail rows for loans due soon or overdue."""
    t = Tables(spark, root)
    return circulation.due_reminder_outbox(t.loans, t.users, t.books, as_of)


def derived_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Unread notifications for the batch's approvals, loans, returns and favorites."""
    t = Tables(spark, root)
    _, members = membership.registration_decisions(t.service_calls, t.registrations, t.users)
    opened, _ = circulation.borrow_decision_processing(t.service_calls, t.borrow_requests, t.books)
    closed, _ = circulation.return_settlement(t.service_calls, t.return_requests, t.loans, t.books)
    actions, _, _ = membership.favorite_toggles(t.service_calls, t.favorites, t.users, t.books)
    calls = t.service_calls.select("call_id", "received_at")
    welcomes = members.select("request_id", "user_id", F.col("created_at").alias("received_at"))
    liked = actions.where(F.col("action") == "added").join(calls, "call_id")
    out = circulation.derived_notifications(welcomes, opened, closed, liked, t.books)
    return out.select("type", "ref_id", "line_no", "user_id", "book_id", "due_day", "is_read", "created_at")


def book_patches(spark: SparkSession, root: str) -> DataFrame:
    """Copies after book_patch calls."""
    t = Tables(spark, root)
    books, _ = changes.book_patches(t.service_calls, t.books, t.locations)
    return books.select("book_id", "isbn", "title", "status", "location_id", "market_price", "description")


def card_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of card_assign calls."""
    t = Tables(spark, root)
    return membership.card_assignment(t.service_calls, t.users)[0]


def card_reissue(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the calls that give members a card from the card stock."""
    t = Tables(spark, root)
    calls = t.card_reissues.select(F.col("reissue_id").alias("seq"), "user_id", "tag_id")
    return membership.card_reissue(t.users, t.nfc_inventory, calls)[0].withColumnRenamed("seq", "reissue_id")


def circulation_batch(spark: SparkSession, root: str) -> DataFrame:
    """Line effects of borrow and return decisions applied together in call order."""
    t = Tables(spark, root)
    effects, _, _ = circulation.circulation_batch(t.service_calls, t.borrow_requests, t.return_requests, t.loans, t.books)
    return effects.select("call_id", "line_no", "action", "book_id", "transaction_id", "event_time", "total_fee")
