"""Admin dashboard reports: headline counts, shelf space, borrowing series, featured copies.

Every report is a handful of partial-then-final aggregations; none pulls rows
to the driver. One-row results are put side by side by joining one-row frames
on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.frames import side_by_side
from lendwise.functions.timeutil import DEFAULT_AS_OF, days_before, month_start
from lendwise.sources.tables import distinct_loans

DEFAULT_CAPACITY = 50  # a shelf level without a stated capacity holds 50 copies


def dashboard_kpis(users: DataFrame, books: DataFrame, loans: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members, active members, copies, borrowed copies and this month's fee income.

    Income sums ``total_fee`` of loans returned at or after the start of
    ``as_of``'s month, with no upper bound; no such loan gives 0.
    """
    # One pass over the three tables: tag rows by source and aggregate once.
    month = month_start(as_of)
    returned = distinct_loans(loans.where(F.col("return_date") >= month).select("transaction_id", "total_fee"))
    tagged = (
        users.select(F.lit("u").alias("src"), "status", F.lit(None).cast("decimal(12,2)").alias("fee"))
        .unionByName(books.select(F.lit("b").alias("src"), "status", F.lit(None).cast("decimal(12,2)").alias("fee")))
        .unionByName(returned.select(F.lit("l").alias("src"), F.lit(None).cast("string").alias("status"), F.col("total_fee").alias("fee")))
    )
    src = F.col("src")
    return tagged.agg(
        F.count_if(src == "u").alias("total_users"),
        F.count_if((src == "u") & (F.col("status") == "active")).alias("active_users"),
        F.count_if(src == "b").alias("total_books"),
        F.count_if((src == "b") & (F.col("status") == "borrowed")).alias("borrowed_books"),
        F.coalesce(F.sum(F.when(src == "l", F.col("fee"))), F.lit(0)).cast("decimal(22,2)").alias("monthly_income"),
    )


def shelf_usage(locations: DataFrame, books: DataFrame, default_capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Per locations row: capacity (NULL as the default) and the number of copies on it."""
    used = books.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count(F.lit(1)).alias("used"))
    return locations.join(used, "location_id", "left").select(
        "location_id",
        "zone_name",
        "shelf_id",
        "level_number",
        "max_capacity",
        F.coalesce(F.col("max_capacity"), F.lit(default_capacity)).alias("capacity"),
        F.coalesce(F.col("used"), F.lit(0)).alias("used"),
    )


def storage_summary(locations: DataFrame, books: DataFrame) -> DataFrame:
    """Total capacity, copies shelved and their difference (negative when over-full)."""
    usage = shelf_usage(locations, books)
    return usage.agg(
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("total_capacity"),
        F.coalesce(F.sum("used"), F.lit(0)).cast("long").alias("total_used"),
    ).withColumn("total_empty", F.col("total_capacity") - F.col("total_used"))


def emptiest_shelves(locations: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shelf levels with the most free slots (free slots > 0)."""
    usage = shelf_usage(locations, books).withColumn("empty_slots", (F.col("capacity") - F.col("used")).cast("long"))
    order = [F.col("empty_slots").desc(), F.col("location_id").asc()]
    top = usage.where(F.col("empty_slots") > 0).orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "location_id",
        "zone_name",
        "shelf_id",
        "level_number",
        "empty_slots",
        F.col("capacity").cast("int").alias("capacity"),
    )


def daily_borrows(loans: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Loans started per calendar day since ``as_of`` − ``days`` × 24 h; empty days are absent."""
    recent = loans.where(F.col("borrow_date") >= days_before(as_of, days)).select("transaction_id", "borrow_date")
    return (
        distinct_loans(recent)
        .groupBy(F.to_date("borrow_date").alias("borrow_day"))
        .agg(F.count(F.lit(1)).alias("borrows"))
        .orderBy("borrow_day")
    )


def featured_books(loans: DataFrame, books: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` most borrowed copies of the last week.

    Counts are per copy. When no loan started in the window at all, all-time
    counts are used instead. Copies without a books row are dropped after the
    top k is taken, without refilling, and keep their position as rank.
    """
    start = days_before(as_of, days)
    counts = (
        distinct_loans(loans.select("transaction_id", "book_id", "borrow_date"))
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("all_time"),
            F.count_if(F.col("borrow_date") >= start).alias("recent"),
        )
    )
    recent_top = (
        counts.where(F.col("recent") > 0)
        .orderBy(F.col("recent").desc(), F.col("book_id").asc())
        .limit(k)
        .select("book_id", F.col("recent").alias("borrow_count"), F.lit(True).alias("is_recent"))
    )
    all_top = (
        counts.orderBy(F.col("all_time").desc(), F.col("book_id").asc())
        .limit(k)
        .select("book_id", F.col("all_time").alias("borrow_count"), F.lit(False).alias("is_recent"))
    )
    # Both candidate lists together hold at most 2k rows, so these windows are tiny.
    both = recent_top.unionByName(all_top)
    chosen = both.withColumn("_mode", F.max("is_recent").over(Window.partitionBy())).where(
        F.col("is_recent") == F.col("_mode")
    )
    order = [F.col("borrow_count").desc(), F.col("book_id").asc()]
    ranked = chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    # At most k rows: safe to broadcast against the whole books table.
    return (
        books.select("book_id", "title")
        .join(F.broadcast(ranked), "book_id")
        .select("rank", "book_id", F.col("borrow_count").cast("long").alias("borrow_count"), "title")
    )


def dashboard_report(
    users: DataFrame, books: DataFrame, loans: DataFrame, locations: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The whole dashboard as one row: counts, storage, emptiest shelves, weekly series."""
    kpis = dashboard_kpis(users, books, loans, as_of)
    storage = storage_summary(locations, books)
    shelves = emptiest_shelves(locations, books, k).agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct("rank", "zone_name", "shelf_id", "level_number", "empty_slots", "capacity")
                )
            ),
            lambda s: F.struct(
                s["zone_name"].alias("zone_name"),
                s["shelf_id"].alias("shelf_id"),
                s["level_number"].alias("level_number"),
                s["empty_slots"].alias("empty_slots"),
                s["capacity"].alias("capacity"),
            ),
        ).alias("empty_shelves")
    )
    weekly = daily_borrows(loans, as_of).agg(
        F.sort_array(F.collect_list(F.struct("borrow_day", "borrows"))).alias("weekly_borrows")
    )
    return side_by_side(kpis, storage, shelves, weekly).select(
        "total_users",
        "active_users",
        "monthly_income",
        "total_books",
        "borrowed_books",
        "total_capacity",
        "total_used",
        "total_empty",
        "empty_shelves",
        "weekly_borrows",
    )
