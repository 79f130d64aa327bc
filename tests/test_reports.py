import pytest

from lendwise.plans import reports
from lendwise.plans.oracles import reference_sql

from oracle import assert_same

SQL = reference_sql()
JOBS = ["featured_books", "dashboard_kpis", "storage_summary", "emptiest_shelves", "daily_borrows"]


@pytest.mark.parametrize("name", JOBS)
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", JOBS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, SQL[name])


def test_dashboard_report_equals_its_parts(spark, sf001):
    row = reports.dashboard_report(spark, sf001).collect()[0]
    kpis = reports.dashboard_kpis(spark, sf001).collect()[0]
    storage = reports.storage_summary(spark, sf001).collect()[0]
    for k, v in {**kpis.asDict(), **storage.asDict()}.items():
        assert row[k] == v
    shelves = reports.emptiest_shelves(spark, sf001).orderBy("rank").collect()
    assert [tuple(s) for s in row["empty_shelves"]] == [
        (s.zone_name, s.shelf_id, s.level_number, s.empty_slots, s.capacity) for s in shelves
    ]
    days = reports.daily_borrows(spark, sf001).collect()
    assert [tuple(d) for d in row["weekly_borrows"]] == [tuple(d) for d in days]
