"""Physical-plan checks: no Cartesian products, no row-at-a-time Python, pruned and filtered scans."""

import pytest

from lendwise.plans import catalog, changes, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.featured_books, reports.dashboard_report, catalog.user_activity, catalog.title_groups,
        catalog.book_details, catalog.shelf_inventory,
        changes.favorite_toggles, changes.return_settlement, changes.due_countdown_notices,
    ],
)
def test_no_cartesian_product_or_row_udf(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_daily_borrows_pushes_the_date_filter_and_prunes_columns(spark, sf001):
    plan = plan_of(reports.daily_borrows(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(borrow_date), GreaterThanOrEqual(borrow_date" in scan
    assert "ReadSchema: struct<transaction_id:bigint,borrow_date:timestamp_ntz>" in scan


def test_search_reads_only_the_searched_columns(spark, sf001):
    plan = plan_of(catalog.book_search(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "market_price" not in scan.split("ReadSchema:")[1]
