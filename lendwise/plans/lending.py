"""Lending reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.functions.timeutil import DEFAULT_AS_OF
from lendwise.operators import lending, service_log
from lendwise.sources.tables import Tables


def overdue_loans_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members with overdue loans, for the reminder desk."""
    t = Tables(spark, root)
    return lending.overdue_loans(t.distinct_loans, t.users, t.books, as_of)


def monthly_circulation(spark: SparkSession, root: str) -> DataFrame:
    """Lending per month, overall and by category."""
    t = Tables(spark, root)
    return lending.monthly_circulation(t.distinct_loans, t.books, t.categories)


def title_demand(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Copies, waiting requests and peak loans per title, to decide what to buy."""
    t = Tables(spark, root)
    return lending.title_demand(t.books, t.distinct_loans, t.borrow_requests, as_of)


def copy_status_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Copies whose status contradicts their loans, with the right one."""
    t = Tables(spark, root)
    return lending.copy_status_conflicts(t.books, t.distinct_loans)


def card_stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose status contradicts who holds them, with the right one."""
    t = Tables(spark, root)
    return lending.card_stock_conflicts(t.nfc_inventory, t.users)


def service_log_cleaning(spark: SparkSession, root: str, seconds: int = 30) -> DataFrame:
    """The calls that are no retries, each with the number of its retries."""
    return service_log.count_retries(*service_log.split_retries(Tables(spark, root).service_calls, seconds))
