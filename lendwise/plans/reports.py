"""Dashboard jobs over a stored data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.functions.timeutil import DEFAULT_AS_OF
from lendwise.operators import reports
from lendwise.sources.tables import Tables


def featured_books(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The week's most borrowed copies (all-time when the week is empty)."""
    t = Tables(spark, root)
    return reports.featured_books(t.loans, t.books, as_of, k)


def dashboard_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Headline member, copy and income counts."""
    t = Tables(spark, root)
    return reports.dashboard_kpis(t.users, t.books, t.loans, as_of)


def storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total shelf capacity, copies shelved and free space."""
    t = Tables(spark, root)
    return reports.storage_summary(t.locations, t.books)


def emptiest_shelves(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Shelf levels with the most free slots."""
    t = Tables(spark, root)
    return reports.emptiest_shelves(t.locations, t.books, k)


def daily_borrows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loans started per day over the last week."""
    t = Tables(spark, root)
    return reports.daily_borrows(t.loans, as_of)


def dashboard_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole dashboard in one row."""
    t = Tables(spark, root)
    return reports.dashboard_report(t.users, t.books, t.loans, t.locations, as_of)
