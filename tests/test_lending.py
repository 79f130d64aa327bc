import os
from datetime import datetime
from decimal import Decimal

import pytest
from oracle import assert_same

from lendwise.operators.lending import overdue_loans
from lendwise.plans import lending
from lendwise.plans.oracles import reference_sql


@pytest.mark.parametrize("name", ["monthly_circulation", "title_demand", "copy_status_reconciliation", "card_stock_reconciliation", "service_log_cleaning"])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reports_match_sql(spark, name, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(getattr(lending, name)(spark, root), root, reference_sql()[name])


def test_overdue_loans(spark):
    # Members and loans are made up for the test.
    day = lambda m, d: datetime(2025, m, d, 8)
    loans = spark.createDataFrame([(3, 1, 10, day(6, 30), "ongoing"), (2, 1, 11, day(5, 30), "ongoing"), (4, 1, 10, day(7, 1), "ongoing"), (5, 1, 10, day(5, 1), "completed"), (6, 1, 99, day(5, 1), "ongoing")], "transaction_id long, user_id long, book_id long, due_date timestamp_ntz, status string")
    users = spark.createDataFrame([(1, "A", None, None)], "user_id long, full_name string, phone_number string, email string")
    books = spark.createDataFrame([(10, "T", 1005.5), (11, None, None)], "book_id long, title string, market_price double")
    (row,) = overdue_loans(loans, users, books, "2025-06-30 12:00:00").collect()
    assert (row.overdue_count, row.total_fee) == (2, Decimal("100.55"))
    assert [(x.transaction_id, x.days_overdue) for x in row.loans] == [(2, 31), (3, 0)]
