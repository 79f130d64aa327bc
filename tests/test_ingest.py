import re

import pytest
from lendwise.plans import ingest as plans
from lendwise.plans.oracles import reference_sql
from lendwise.sources.tables import SCHEMAS

from oracle import assert_same

SQL = reference_sql()
SQL_JOBS = [
    "catalog_row_cleaning", "location_code_parsing", "category_resolution", "location_resolution",
    "shelf_capacity_admission",
]


def test_legacy_import_matches_sql(spark, data_sf01):
    assert_same(plans.legacy_catalog_import(spark, data_sf01), data_sf01, SQL["legacy_catalog_import"])


@pytest.fixture(scope="module")
def data_sf01():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def rows(spark, data):
    cols = [c.split()[0] for c in SCHEMAS["catalog_rows"].split(", ")]
    full = [tuple(d.get(c) for c in cols) for d in data]
    return spark.createDataFrame(full, SCHEMAS["catalog_rows"])


def _valid(isbn):
    digits = re.sub("-", "", isbn)
    assert re.fullmatch(r"978-\d-\d{4}-\d{4}-\d", isbn)
    s = sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(digits[:12]))
    return (10 - s % 10) % 10 == int(digits[12])


def test_isbn_assignment_laws(spark, sf001):
    out = plans.isbn_assignment(spark, sf001)
    got = out.collect()
    isbns = [r.isbn for r in got]
    assert all(_valid(i) for i in isbns)
    assert len(set(isbns)) == len(isbns)
    existing = {r.isbn for r in spark.read.parquet(f"{sf001}/books.parquet").select("isbn").collect()}
    assert not existing & set(isbns)
    assert sorted(isbns) == sorted(r.isbn for r in plans.isbn_assignment(spark, sf001).collect())


def test_catalog_file_decoding():
    from lendwise.sources.catalog_files import parse_catalog_file

    # Made-up upload files for the test.
    cp = "title;price\r\nBook €;12\r\n".encode("cp1252")
    out = parse_catalog_file("a.csv", cp)
    assert out["title"].tolist() == ["Book €"] and out["price"].tolist() == ["12"]
    bom = "﻿ Title |Genre\r\nSách hay| Văn học \r\n".encode("utf-8")
    out = parse_catalog_file("b.csv", bom)
    assert out["title"].tolist() == ["Sách hay"] and out["genre"].tolist() == [" Văn học "]
    assert out["isbn"].isna().all()
    out = parse_catalog_file("c.csv", "name,price\r\nx,1\r\n".encode())
    assert out["reject_reason"].tolist() == ["no_title_column"]
