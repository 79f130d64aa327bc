"""Jobs that write their results: snapshots, rejects, outbox rows and report rows.

Every writer puts its outputs in new folders under ``out`` and writes a small
``_PUBLISHED`` marker last, so readers that look for the marker never see a
half-written snapshot. Inputs are never overwritten.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.ranking import next_ids
from lendwise.functions.timeutil import DEFAULT_AS_OF
from lendwise.operators import changes, circulation, lending, members, membership, recommend, reports, service_log, validation
from lendwise.operators.imports import append_imports
from lendwise.sources.storage import cut_lineage, upsert_by_key
from lendwise.sources.tables import SCHEMAS, Tables, field_names, read_if_stored, upgrade_books_snapshot


def publish(spark: SparkSession, outputs: dict[str, DataFrame], out: str) -> dict[str, int]:
    """Write each output as ``<out>/<name>.parquet``, then the marker with row counts."""
    counts = {}
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        counts[name] = spark.read.parquet(f"{out}/{name}.parquet").count()
    marker = spark.createDataFrame([(json.dumps(counts),)], "counts string")
    marker.coalesce(1).write.mode("errorifexists").text(f"{out}/_PUBLISHED")
    return counts


def loan_history_load(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the de-duplicated loans, the rejected rows with reasons and the number of dropped repeats."""
    loans, rejects, repeats = members.loan_history_load(Tables(spark, root).loans)
    return publish(spark, {"loans": loans, "loan_rejects": rejects, "dropped_repeats": repeats}, out)


def constraint_validation(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Split every table into valid rows and a rejects table with rule and column."""
    t = Tables(spark, root)
    names = list(validation.KEYS) + ["favorites"]
    tables = {n: getattr(t, n) for n in names}
    found = validation.violations(tables)
    outputs = {"violations": found}
    for n, df in tables.items():
        valid, rejects = validation.split_valid(df, n, found)
        outputs[n] = valid
        outputs[f"{n}_rejects"] = rejects
    return publish(spark, outputs, out)


def dashboard_snapshot(spark: SparkSession, root: str, out: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Append one dashboard row for ``as_of`` to the dashboard history (partitioned by as_of)."""
    t = Tables(spark, root)
    row = reports.dashboard_report(t.users, t.books, t.loans, t.locations, as_of).withColumn("as_of", F.lit(as_of))
    row.write.mode("append").partitionBy("as_of").parquet(f"{out}/dashboard")


def card_pickup_outbox(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the card pick-up reminder mails as outbox rows."""
    rows = members.card_pickup_reminders(Tables(spark, root).users).withColumn("kind", F.lit("card_pickup_reminder"))
    return publish(spark, {"outbox": rows}, out)


def recommendation_refresh(spark: SparkSession, root: str, stored: str | None, out: str) -> dict[str, int]:
    """Recompute recommendations and upsert them into the stored lists by book_id.

    ``stored`` is the folder of the current stored lists (None when there are
    none yet); the merged table is written to ``out`` and published only
    when complete.
    """
    current = (
        spark.read.schema(SCHEMAS["book_recommendations"]).parquet(stored)
        if stored
        else spark.createDataFrame([], SCHEMAS["book_recommendations"])
    )
    return publish(spark, {"book_recommendations": refreshed_lists(Tables(spark, root).books, current)}, out)


def refreshed_lists(books: DataFrame, current: DataFrame) -> DataFrame:
    """The stored recommendation lists, with those of ``books`` computed anew."""
    fresh = recommend.recommendation_lists(recommend.similar_titles(books), books)
    return upsert_by_key(current, fresh, ["book_id"])


def publish_catalog(spark: SparkSession, root: str, outputs: dict[str, DataFrame], out: str) -> dict[str, int]:
    """Publish ``outputs``, whose ``books`` gained titles, together with recommendations that cover them."""
    books = cut_lineage(outputs["books"])
    lists = refreshed_lists(books, read_if_stored(spark, root, "book_recommendations"))
    return publish(spark, outputs | {"books": books, "book_recommendations": lists}, out)


def catalog_import(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Append all uploaded copies: write books, categories, locations, rejects, counts per upload and new recommendations."""
    t = Tables(spark, root)
    return publish_catalog(spark, root, vars(append_imports(t.catalog_rows, t.categories, t.locations, t.books)), out)


def book_additions(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Add the copies of accepted book_create calls: write books, rejects and new recommendations."""
    t = Tables(spark, root)
    outcome = cut_lineage(changes.book_additions(t.service_calls, t.books, t.locations, t.categories))
    books = changes.append_additions(t.service_calls, outcome, t.books)
    return publish_catalog(spark, root, {"books": books, "rejects": outcome.where("NOT accepted").select("call_id", "reason")}, out)


def title_shelving(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Shelve waiting copies by title: write books and the refused calls."""
    t = Tables(spark, root)
    moved, rejects = changes.title_shelving(t.service_calls, t.books, t.locations)
    return publish(spark, {"books": changes.shelve_moved(t.books, moved), "rejects": rejects}, out)


def _remaining(spark: SparkSession, root: str, outcome: DataFrame) -> dict[str, DataFrame]:
    """The tables that name copies, without the copies that ``outcome`` marks as deleted."""
    gone = outcome.where("deleted").select("book_id")
    names = ("books", "favorites", "comments", "book_recommendations")
    return {name: read_if_stored(spark, root, name).join(gone, "book_id", "left_anti").select(*field_names(name)) for name in names}


def book_deletions(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Delete the copies that book_delete calls name: write books, favorites, comments, recommendations and the outcome per call."""
    t = Tables(spark, root)
    outcome = cut_lineage(changes.book_deletions(t.service_calls, t.books, t.loans, t.favorites))
    return publish(spark, _remaining(spark, root, outcome) | {"deletions": outcome}, out)


def unshelved_purge(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Delete copies without a shelf: write the same tables as :func:`book_deletions`, and the deleted copies, whose count is reported."""
    t = Tables(spark, root)
    outcome = cut_lineage(changes.unshelved_purge(t.books, t.loans))
    purged = {"deleted": outcome.where("deleted").select("book_id"), "kept": outcome.where("NOT deleted").select("book_id", "reason")}
    return publish(spark, _remaining(spark, root, outcome) | purged, out)


def schema_upgrade(spark: SparkSession, snapshot: str, out: str) -> dict[str, int]:
    """Write the books snapshot of an older release in the current layout; the old one stays."""
    return publish(spark, {"books": upgrade_books_snapshot(spark.read.parquet(snapshot))}, out)


def copy_status_reconciliation(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write books with statuses that agree with the ongoing loans, and the copies that needed a look."""
    t = Tables(spark, root)
    found = cut_lineage(lending.copy_status_conflicts(t.books, t.distinct_loans))
    corrected = t.books.join(found.select("book_id", "correct_status"), "book_id", "left")
    books = corrected.withColumn("status", F.coalesce("correct_status", "status")).select(*field_names("books"))
    return publish(spark, {"books": books, "conflicts": found}, out)


def card_stock_reconciliation(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the card stock with statuses that agree with who holds the cards, and the cards that needed a look."""
    t = Tables(spark, root)
    found = cut_lineage(lending.card_stock_conflicts(t.nfc_inventory, t.users))
    corrected = t.nfc_inventory.join(found.select("tag_id", "correct_status"), "tag_id", "left")
    cards = corrected.withColumn("status", F.coalesce("correct_status", "status")).select(*field_names("nfc_inventory"))
    return publish(spark, {"nfc_inventory": cards, "conflicts": found}, out)


def service_log_cleaning(spark: SparkSession, root: str, out: str, seconds: int = 30) -> dict[str, int]:
    """Write the service log without client retries, and the retries with the call that each repeats."""
    originals, retries = service_log.split_retries(Tables(spark, root).service_calls, seconds)
    return publish(spark, {"service_calls": originals, "retries": retries}, out)


def change_batch(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Apply the per-family change batches that produce snapshots and rejects, and write them all."""
    t = Tables(spark, root)
    calls = t.service_calls
    locations, location_rejects = changes.location_patches(calls, t.locations)
    books, book_rejects = changes.book_patches(calls, t.books, t.locations)
    users, user_rejects = membership.member_patches(calls, t.users)
    notifications, read_rejects = membership.notification_read_marks(calls, t.notifications, t.users)
    _, favorites, favorite_rejects = membership.favorite_toggles(calls, t.favorites, t.users, t.books)
    comments, comment_rejects = members.comment_posting(calls, t.users, t.books)
    mails = membership.member_outbox(calls, t.registrations, t.users)
    return publish(
        spark,
        {
            "locations": locations,
            "location_rejects": location_rejects,
            "books": books,
            "book_rejects": book_rejects,
            "users": users,
            "user_rejects": user_rejects,
            "notifications": notifications,
            "notification_rejects": read_rejects,
            "favorites": favorites,
            "favorite_rejects": favorite_rejects,
            "comments": comments,
            "comment_rejects": comment_rejects,
            "outbox": mails,
        },
        out,
    )


def zone_normalisation(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the locations snapshot with bare zone letters spelled out."""
    from lendwise.operators import catalog

    return publish(spark, {"locations": catalog.zone_normalisation(Tables(spark, root).locations)}, out)


def registration_eligibility(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the eligibility outcomes and the registrations snapshot without the removed rejected requests."""
    t = Tables(spark, root)
    outcome = members.registration_eligibility(t.service_calls, t.users, t.registrations)
    removed = outcome.where(F.col("removed_request_id").isNotNull()).select(F.col("removed_request_id").alias("request_id"))
    return publish(
        spark, {"eligibility": outcome, "registrations": t.registrations.join(removed, "request_id", "left_anti")}, out
    )


def due_notices(spark: SparkSession, root: str, out: str, as_of: str = DEFAULT_AS_OF) -> dict[str, int]:
    """Append this run's countdown notices to notifications (unread) and write the reminder outbox."""
    t = Tables(spark, root)
    notices = circulation.due_countdown_notices(t.loans, t.users, t.books, t.notifications, as_of)
    days = F.when(F.col("type") == "due_countdown_3d", F.lit(3)).otherwise(F.lit(1))
    rows = notices.select(
        "transaction_id",
        "user_id",
        F.lit("Due date reminder").alias("title"),
        F.format_string("'%s' is due in %d day(s), on %s.", F.col("book_title"), days, F.date_format("due_day", "dd/MM/yyyy")).alias("content"),
        "type",
        F.lit(False).alias("is_read"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )
    rows = next_ids(rows, t.notifications, "notification_id", ["transaction_id", "type"]).select(t.notifications.columns)
    reminders = circulation.due_reminder_outbox(t.loans, t.users, t.books, as_of)
    return publish(spark, {"notifications": t.notifications.unionByName(rows), "reminder_outbox": reminders}, out)


def circulation_batch(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Apply borrow and return decisions and write loans, books, both request tables, rejects and notifications."""
    t = Tables(spark, root)
    settled = circulation.circulation_batch(t.service_calls, t.borrow_requests, t.return_requests, t.loans, t.books)
    after = circulation.apply_circulation(*settled, t.loans, t.books, t.borrow_requests, t.return_requests)
    notices = circulation.loan_notices(after.pop("opened"), after.pop("closed"), t.books)
    notices = next_ids(notices, t.notifications, "notification_id", ["created_at", "type", "ref_id", "line_no"])
    return publish(spark, after | {"notifications": t.notifications.unionByName(notices.select(t.notifications.columns))}, out)


def request_intake(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Accept borrow, return and sign-up calls: write the request tables with the accepted ones, rejects, and events for the admin feed."""
    t = Tables(spark, root)
    calls = t.service_calls
    asked = calls.select("call_id", "received_at", F.from_json(F.get_json_object("body", "$.isbns"), "array<string>").alias("isbns"))
    outputs, events, rejects = {}, [], []
    for kind, intake, table in (
        ("borrow", circulation.borrow_request_intake(calls, t.users, t.books), t.borrow_requests),
        ("return", circulation.return_request_intake(calls, t.users, t.loans, t.books), t.return_requests),
    ):
        rows = circulation.pending_requests(intake.drop("isbns").join(asked, "call_id")).withColumnRenamed("request_id", "call_id")
        rows = cut_lineage(next_ids(rows, table, "request_id", ["call_id"]))
        outputs[f"{kind}_requests"] = table.unionByName(rows.select(table.columns))
        events.append(rows.select(F.lit(kind).alias("kind"), "request_id", "user_id", "created_at"))
        rejects.append(intake.where("NOT accepted").select("call_id", F.lit(kind).alias("kind"), "reason"))
    outcome, accepted = membership.registration_intake(calls, t.registrations)
    forms = cut_lineage(next_ids(accepted, t.registrations, "request_id", ["call_id"]))
    outputs["registrations"] = t.registrations.unionByName(forms.select(t.registrations.columns))
    events.append(forms.select(F.lit("registration").alias("kind"), "request_id", F.lit(None).cast("long").alias("user_id"), "created_at"))
    rejects.append(outcome.where("NOT accepted").select("call_id", F.lit("registration").alias("kind"), "reason"))
    outputs["admin_events"] = reduce(DataFrame.unionByName, events)
    outputs["rejects"] = reduce(DataFrame.unionByName, rejects)
    return publish(spark, outputs, out)
