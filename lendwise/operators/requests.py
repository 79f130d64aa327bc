"""Borrow, return and registration requests: the admin feed and request details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ranking import global_rank
from lendwise.sources.tables import isbn_lookup

UNKNOWN_MEMBER_NAME = "Khách"  # shown for a request whose member row is missing
BORROW_TITLE_MISSING = "Không rõ"  # borrow line naming an ISBN no copy has
RETURN_TITLE_MISSING = "Sách không xác định"  # return line naming an ISBN no copy has


def request_events(borrows: DataFrame, returns: DataFrame, registrations: DataFrame) -> DataFrame:
    """One typed admin event per request row, whatever its status.

    Columns: id ('borrow_N', 'return_N', 'reg_N'), type, user_id (NULL for
    registrations), full_name (registrations only), event_time (created_at),
    message and the row's status. Works on batch and streaming frames alike.
    """
    b = borrows.select(
        F.concat(F.lit("borrow_"), F.col("request_id").cast("string")).alias("id"),
        F.lit("NEW_BORROW_REQUEST").alias("type"),
        F.col("user_id"),
        F.lit(None).cast("string").alias("full_name"),
        F.col("created_at").alias("event_time"),
        F.format_string("Member %s asked to borrow %s title(s)", F.col("user_id"), F.size("isbns")).alias("message"),
        F.col("status"),
    )
    r = returns.select(
        F.concat(F.lit("return_"), F.col("request_id").cast("string")).alias("id"),
        F.lit("NEW_RETURN_REQUEST").alias("type"),
        F.col("user_id"),
        F.lit(None).cast("string").alias("full_name"),
        F.col("created_at").alias("event_time"),
        F.format_string("Member %s asked to return %s title(s)", F.col("user_id"), F.size("isbns")).alias("message"),
        F.col("status"),
    )
    g = registrations.select(
        F.concat(F.lit("reg_"), F.col("request_id").cast("string")).alias("id"),
        F.lit("NEW_REGISTRATION_REQUEST").alias("type"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.col("full_name"),
        F.col("created_at").alias("event_time"),
        F.concat(F.lit("New registration from "), F.coalesce(F.col("full_name"), F.lit(""))).alias("message"),
        F.col("request_status").alias("status"),
    )
    return b.unionByName(r).unionByName(g)


def pending_feed(borrows: DataFrame, returns: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pending requests of all three kinds, newest first (NULL time last, ties by id)."""
    pending = request_events(borrows, returns, registrations).where(F.col("status") == "pending")
    feed = pending.select("id", "type", "message", F.lit(False).alias("is_read"), "event_time")
    ranked = global_rank(feed, [F.col("event_time").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("rank", "id", "type", "message", "is_read", "event_time")


def request_details(requests: DataFrame, users: DataFrame, books: DataFrame, missing_title: str) -> DataFrame:
    """One row per (request, line) in list order, newest request first.

    A request with an empty list keeps one row with NULL line fields. Lines
    are titled from the lowest book_id copy of exactly that ISBN.
    """
    ranked = global_rank(
        requests.select("request_id", "user_id", "status", "created_at", "isbns"),
        [F.col("created_at").desc_nulls_first(), F.col("request_id").asc()],
    )
    lines = ranked.select(
        "rank", "request_id", "user_id", "status", "created_at", F.posexplode_outer("isbns").alias("pos", "isbn")
    )
    titles = isbn_lookup(books).select("isbn", F.col("title").alias("_title"))
    names = users.select("user_id", F.col("full_name").alias("_name"))
    return (
        lines.join(names, "user_id", "left")
        .join(titles, "isbn", "left")
        .select(
            "rank",
            "request_id",
            "user_id",
            F.coalesce("_name", F.lit(UNKNOWN_MEMBER_NAME)).alias("member_name"),
            "status",
            "created_at",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "isbn",
            F.when(F.col("pos").isNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce("_title", F.lit(missing_title)))
            .alias("title"),
        )
    )


def borrow_request_details(requests: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Borrow requests with member names and titled lines."""
    return request_details(requests, users, books, BORROW_TITLE_MISSING)


def return_request_details(requests: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Return requests with member names and titled lines."""
    return request_details(requests, users, books, RETURN_TITLE_MISSING)


def ongoing_isbns(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct (user_id, isbn) pairs with an ongoing loan on a copy of that exact ISBN."""
    ongoing = loans.where(F.col("status") == "ongoing").select("user_id", "book_id").distinct()
    return ongoing.join(books.where(F.col("isbn").isNotNull()).select("book_id", "isbn"), "book_id").select(
        "user_id", "isbn"
    ).distinct()


def ongoing_borrow_flags(return_requests: DataFrame, loans: DataFrame, books: DataFrame) -> DataFrame:
    """For every (member, ISBN) named in a return request: is that ISBN on an ongoing loan?"""
    pairs = return_requests.select("user_id", F.explode("isbns").alias("isbn")).distinct()
    held = ongoing_isbns(loans, books).withColumn("_held", F.lit(True))
    return pairs.join(held, ["user_id", "isbn"], "left").select(
        "user_id", "isbn", F.coalesce("_held", F.lit(False)).alias("has_ongoing")
    )
