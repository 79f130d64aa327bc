"""Reports on how copies are lent: what is overdue, how lending develops, which titles are short, and which copies and cards have a wrong status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ranking import ordered_within, running
from lendwise.functions.text import strip

LATE_FEE_RATE = 0.1  # share of the copy's price, however long the delay


def overdue_loans(loans: DataFrame, users: DataFrame, books: DataFrame, as_of: str) -> DataFrame:
    """Per member with overdue loans: contact data, their number, the projected fees and the loans themselves."""
    now = F.lit(as_of).cast("timestamp_ntz")
    late = loans.where((F.col("status") == "ongoing") & (F.col("due_date") < now)).select("transaction_id", "user_id", "book_id", "due_date")
    fee = F.round(F.coalesce("market_price", F.lit(0.0)) * LATE_FEE_RATE, 2).cast("decimal(12,2)")
    rows = late.join(books.select("book_id", F.col("title").alias("book_title"), fee.alias("projected_fee")), "book_id")
    loan = F.struct("due_date", "transaction_id", "book_title", F.datediff(now, "due_date").alias("days_overdue"), "projected_fee")
    members = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("overdue_count"), F.sum("projected_fee").alias("total_fee"), F.sort_array(F.collect_list(loan)).alias("loans"))
    ordered = F.transform("loans", lambda x: F.struct(x["transaction_id"].alias("transaction_id"), x["book_title"].alias("book_title"), x["due_date"].alias("due_date"), x["days_overdue"].alias("days_overdue"), x["projected_fee"].alias("projected_fee")))
    return members.join(users.select("user_id", "full_name", "phone_number", "email"), "user_id").select(
        "user_id", "full_name", "phone_number", "email", "overdue_count", "total_fee", ordered.alias("loans")
    )


def monthly_circulation(loans: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Loans, borrowers, returns, late returns and fee income per month: over all loans, and by category."""
    lent = loans.join(books.select("book_id", "category_id"), "book_id", "left")
    started = lent.where("borrow_date IS NOT NULL").select("category_id", F.col("borrow_date").alias("at"), "user_id", F.lit(1).alias("loan"))
    ended = lent.where("return_date IS NOT NULL").select("category_id", F.col("return_date").alias("at"), (F.col("return_date") > F.col("due_date")).alias("late"), "total_fee", F.lit(1).alias("return"))
    events = started.unionByName(ended, allowMissingColumns=True).withColumn("month", F.trunc("at", "month"))
    measures = [
        F.count("loan").alias("loans"),
        F.count_distinct("user_id").alias("borrowers"),
        F.count("return").alias("returns"),
        F.count_if("late").alias("late_returns"),
        F.coalesce(F.sum("total_fee"), F.lit(0)).cast("decimal(22,2)").alias("fee_income"),
    ]
    by_category = events.groupBy("month", "category_id").agg(*measures).withColumn("scope", F.lit("category"))
    overall = events.groupBy("month").agg(*measures).withColumns({"scope": F.lit("all"), "category_id": F.lit(None).cast("bigint")})
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return by_category.unionByName(overall).join(names, "category_id", "left").select("month", "scope", "category_id", "category_name", "loans", "borrowers", "returns", "late_returns", "fee_income")


def title_demand(books: DataFrame, loans: DataFrame, borrow_requests: DataFrame, as_of: str) -> DataFrame:
    """Per ISBN: copies owned and available, request lines waiting, and the most loans under way at one moment."""
    copies = books.where("isbn IS NOT NULL")
    owned = copies.groupBy("isbn").agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col("status") == "available").alias("available_copies"))
    waiting = borrow_requests.where(F.col("status") == "pending").select(F.explode("isbns").alias("isbn")).where("isbn IS NOT NULL").groupBy("isbn").agg(F.count(F.lit(1)).alias("waiting_lines"))
    end = F.when(F.col("status") == "ongoing", F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("return_date"))
    spans = loans.select("book_id", "borrow_date", end.alias("end")).where("borrow_date < end").join(copies.select("book_id", "isbn"), "book_id")
    # One row per title and moment, so that a loan ending as another begins cancels out.
    steps = spans.select("isbn", F.explode(F.array(F.struct(F.col("borrow_date").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    moments = steps.groupBy("isbn", "e.at").agg(F.sum("e.step").alias("step"))
    under_way = running(ordered_within(moments, ["isbn"], ["at"]), ["isbn"], "n", F.col("step"))
    peak = under_way.groupBy("isbn").agg(F.max("n").alias("peak_loans"), F.min_by("at", F.struct(-F.col("n"), F.col("at"))).alias("peak_at"))
    none = F.lit(0).cast("bigint")
    joined = owned.join(waiting, "isbn", "full").join(peak, "isbn", "left")
    return joined.select("isbn", *[F.coalesce(c, none).alias(c) for c in ("copies", "available_copies", "waiting_lines", "peak_loans")], "peak_at")


def copy_status_conflicts(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Copies whose status contradicts their ongoing loans, or that are lent out more than once, with the status they should have.

    A lent copy is 'borrowed'. Any other keeps its status in its plain
    spelling, except that 'borrowed' becomes 'available'; unknown words and
    NULL are left as they are. ``loans`` holds each loan once.
    """
    ongoing = loans.where(F.col("status") == "ongoing").groupBy("book_id").agg(F.count(F.lit(1)).alias("ongoing_loans"))
    word = F.lower(strip(F.col("status")))
    correct = (
        F.when(F.col("ongoing_loans") > 0, "borrowed")
        .when(word == "borrowed", "available")
        .when(word.isin("available", "reserved", "maintenance"), word)
        .otherwise(F.col("status"))
    )
    judged = books.select("book_id", "isbn", "status").join(ongoing, "book_id", "left").withColumn("ongoing_loans", F.coalesce("ongoing_loans", F.lit(0).cast("long")))
    return judged.withColumn("correct_status", correct).where(~F.col("correct_status").eqNullSafe(F.col("status")) | (F.col("ongoing_loans") > 1))


def card_stock_conflicts(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Cards whose stored status contradicts who holds them, with the status they should have.

    A card that any member holds is 'assigned'. Any other keeps its status, in
    its plain spelling where that is 'available' or 'assigned'. Cards with
    several holders, and assigned cards with none, are listed for a look even
    when their status stays.
    """
    held = users.where("nfc_tag_id IS NOT NULL").groupBy(F.col("nfc_tag_id").alias("nfc_serial")).agg(F.count(F.lit(1)).alias("holders"))
    word = F.lower(strip(F.col("status")))
    correct = F.when(F.col("holders") > 0, "assigned").when(word.isin("available", "assigned"), word).otherwise(F.col("status"))
    judged = cards.select("tag_id", "nfc_serial", "status").join(held, "nfc_serial", "left").fillna(0, ["holders"]).withColumn("correct_status", correct)
    unheld = (F.col("holders") == 0) & (F.col("correct_status") == "assigned")
    listed = ~F.col("correct_status").eqNullSafe(F.col("status")) | (F.col("holders") > 1) | F.coalesce(unheld, F.lit(False))
    return judged.where(listed).select("tag_id", "nfc_serial", "status", "holders", "correct_status")
