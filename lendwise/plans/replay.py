"""Replay the service-call log against a stored snapshot and publish the next snapshot.

Each family of calls is applied by its change-batch job, in an order where
every family sees the tables the earlier families produced:

1. shelf levels: location_create, location_patch, location_delete (copies unshelved);
2. copies: book_create, book_patch, shelve_by_title, book_delete (favorites and comments cascade);
3. sign-ups and members: registration, payment_webhook, registration_decision,
   user_patch, contact_update, card_assign, card_lock, user_delete;
4. circulation: borrow_request and return_request, then borrow_decision and return_decision
   together in call order, so that returned copies can be lent again;
5. favorites and comments: favorite_toggle, comment;
6. notifications: derived notices, then notification_read / notifications_read_all.

Within a family calls follow call_id order exactly. Across families the
order above stands in for arrival order (a call of an earlier family that
arrived after a call of a later family is still applied first); see the
notes of each job for its own ordering rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.ranking import next_ids
from lendwise.operators import changes, circulation, members, membership
from lendwise.sources.storage import scratch_path
from lendwise.sources.tables import SCHEMAS, Tables


def replay_write_log(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The next snapshot of every table after all write calls of the log."""
    t = Tables(spark, root)
    calls = t.service_calls
    # 1. shelf levels
    added_locs = changes.location_additions(calls, t.locations).drop("call_id")
    locations = t.locations.unionByName(added_locs)
    locations, _ = changes.location_patches(calls, locations)
    loc_del = changes.location_deletions(calls, locations, t.books)
    gone_locs = loc_del.where(F.col("deleted")).select("location_id").distinct()
    locations = locations.join(gone_locs, "location_id", "left_anti")
    books = t.books.join(gone_locs.withColumn("_gone", F.lit(True)), "location_id", "left").withColumn(
        "location_id", F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("location_id"))
    ).drop("_gone")
    # 2. copies
    created = changes.book_additions(calls, books, locations, t.categories)
    books = changes.append_additions(calls, created, books)
    books, _ = changes.book_patches(calls, books, locations)
    moved, _ = changes.title_shelving(calls, books, locations)
    books = changes.shelve_moved(books, moved)
    deleted = changes.book_deletions(calls, books, t.loans, t.favorites).where(F.col("deleted")).select("book_id")
    books, favorites = changes.remove_copies(deleted, books, t.favorites)
    # 3. sign-ups and members
    _, accepted_regs = membership.registration_intake(calls, t.registrations)
    new_regs = next_ids(accepted_regs, t.registrations, "request_id", ["call_id"]).select(*t.registrations.columns)
    registrations = membership.payment_reconciliation(calls, t.registrations.unionByName(new_regs))
    decisions, new_members = membership.registration_decisions(calls, registrations, t.users)
    decided = decisions.where(F.col("accepted")).groupBy("request_id").agg(F.max_by("request_status", "call_id").alias("_st"))
    registrations = registrations.join(decided, "request_id", "left").withColumn(
        "request_status", F.coalesce("_st", "request_status")
    ).drop("_st")
    users = t.users.unionByName(new_members.select(*t.users.columns))
    users, _ = membership.member_patches(calls, users)
    _, users = membership.contact_updates(calls, users)
    _, users = membership.card_assignment(calls, users)
    _, users = membership.card_locks(calls, users)
    retired, users = membership.member_retirement(calls, users, t.loans, t.borrow_requests, t.return_requests)
    gone_users = retired.where(F.col("outcome") == "deleted").select("user_id")
    favorites = favorites.join(gone_users, "user_id", "left_anti")
    # 4. circulation
    borrow_in = circulation.borrow_request_intake(calls, users, books).join(
        calls.select("call_id", "received_at"), "call_id"
    )
    new_borrows = next_ids(circulation.pending_requests(borrow_in), t.borrow_requests, "request_id", ["request_id"])
    borrow_requests = t.borrow_requests.unionByName(new_borrows.select(*t.borrow_requests.columns))
    return_in = circulation.return_request_intake(calls, users, t.loans, books).join(
        calls.select("call_id", "received_at", F.from_json(F.get_json_object("body", "$.isbns"), "array<string>").alias("isbns")), "call_id"
    )
    new_returns = next_ids(circulation.pending_requests(return_in), t.return_requests, "request_id", ["request_id"])
    return_requests = t.return_requests.unionByName(new_returns.select(*t.return_requests.columns))
    settled = circulation.circulation_batch(calls, borrow_requests, return_requests, t.loans, books)
    after = circulation.apply_circulation(*settled, t.loans, books, borrow_requests, return_requests)
    loans, books, opened, closed = (after[name] for name in ("loans", "books", "opened", "closed"))
    borrow_requests, return_requests = after["borrow_requests"], after["return_requests"]
    # 5. favorites and comments
    actions, favorites, _ = membership.favorite_toggles(calls, favorites, users, books)
    comments, _ = members.comment_posting(calls, users, books)
    comments = comments.withColumnRenamed("call_id", "comment_id").select(
        "comment_id", "book_id", "user_id", "content", "rating", "created_at"
    )
    # 6. notifications
    welcomes = new_members.select("request_id", "user_id", F.col("created_at").alias("received_at"))
    liked = actions.where(F.col("action") == "added").join(calls.select("call_id", "received_at"), "call_id")
    notices = circulation.derived_notifications(welcomes, opened, closed, liked, books)
    notices = next_ids(notices, t.notifications, "notification_id", ["created_at", "type", "ref_id", "line_no"]).select(
        *t.notifications.columns
    )
    notifications, _ = membership.notification_read_marks(calls, t.notifications.unionByName(notices), users)
    notifications = notifications.join(gone_users, "user_id", "left_anti")
    return {
        "categories": t.categories,
        "locations": locations,
        "books": books,
        "users": users,
        "loans": loans,
        "borrow_requests": borrow_requests,
        "return_requests": return_requests,
        "registrations": registrations,
        "favorites": favorites,
        "notifications": notifications,
        "comments": comments,
    }


def publish_snapshot(tables: dict[str, DataFrame], out: str) -> str:
    """Write every table of a snapshot under ``out`` (``<out>/<name>.parquet``); returns ``out``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return out


def write_log_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole log, publish the next snapshot, and report its row count per table."""
    out = publish_snapshot(replay_write_log(spark, root), scratch_path(spark, "snapshot"))
    counts = [
        spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in ("categories", "locations", "books", "users", "loans", "borrow_requests", "return_requests",
                     "registrations", "favorites", "notifications", "comments")
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.withColumn("snapshot", F.lit(out))
