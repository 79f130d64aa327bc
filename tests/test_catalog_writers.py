"""Jobs that change the catalog write whole snapshots, which are read back here."""

import os
import tempfile

import pytest
from lendwise.plans import changes, ingest, publish
from lendwise.sources.tables import Tables


def fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-"), "out")


def read(spark, folder, name):
    return {r[0]: r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}


@pytest.fixture
def library(spark, sf01):
    """The stored tables, with loans of every other copy alone, and made-up comments and recommendation lists for every copy."""
    root = tempfile.mkdtemp(prefix="library-")
    for name in ("books", "favorites", "service_calls", "locations", "categories"):
        os.symlink(f"{sf01}/{name}.parquet", f"{root}/{name}.parquet")
    books = Tables(spark, sf01).books
    Tables(spark, sf01).loans.where("book_id % 2 = 0").write.parquet(f"{root}/loans.parquet")
    books.selectExpr("book_id AS comment_id", "book_id", "1L AS user_id", "'made up' AS content", "5 AS rating", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS created_at").write.parquet(f"{root}/comments.parquet")
    books.selectExpr("book_id", "array(1L) AS recommended_ids").write.parquet(f"{root}/book_recommendations.parquet")
    return root


def test_imports_are_appended(spark, sf001):
    out = fresh("import")
    counts = publish.catalog_import(spark, sf001, out)
    before, books = read(spark, sf001, "books"), read(spark, out, "books")
    new = {b: r for b, r in books.items() if b not in before}
    assert all(books[b] == before[b] for b in before)
    assert sorted(new) == list(range(max(before) + 1, max(before) + 1 + len(new)))
    assert len(new) == sum(r.admitted for r in spark.read.parquet(f"{out}/admitted.parquet").collect())
    imported = [r for job in (ingest.catalog_csv_import, ingest.quantity_workbook_import, ingest.legacy_catalog_import) for r in job(spark, sf001).collect()]
    assert sorted((r.title, r.market_price) for r in new.values()) == sorted((r.title, r.market_price) for r in imported)
    categories, locations = read(spark, out, "categories"), read(spark, out, "locations")
    place = lambda r: (r.title, categories[r.category_id].name.strip(), r.location_id and locations[r.location_id].zone_name)
    catalog = sorted(((r.title, r.genre, r.zone) for r in ingest.catalog_csv_import(spark, sf001).collect()), key=str)
    placed = [place(r) for r in new.values() if r.category_id is not None]
    assert not [x for x in catalog if x not in placed]
    assert {r.rental_rate_percent for r in new.values()} == {1.0} and all(r.deposit_required for r in new.values())
    assert counts["book_recommendations"] > 0 and set(read(spark, out, "book_recommendations")) & set(new)


def test_additions_are_stored(spark, library):
    out = fresh("additions")
    publish.book_additions(spark, library, out)
    before, books = read(spark, library, "books"), read(spark, out, "books")
    outcome = changes.book_additions(spark, library).orderBy("call_id").collect()
    accepted = [r for r in outcome if r.accepted]
    added = [books[b] for b in sorted(books.keys() - before.keys())]
    assert accepted and [(r.isbn, r.title, r.location_id) for r in added] == [(r.isbn, r.title, r.location_id) for r in accepted]
    assert read(spark, out, "rejects").keys() == {r.call_id for r in outcome if not r.accepted}


def test_shelved_titles_are_stored(spark, library):
    out = fresh("shelving")
    publish.title_shelving(spark, library, out)
    before, books = read(spark, library, "books"), read(spark, out, "books")
    moved = {r.book_id: r.location_id for r in changes.title_shelving(spark, library).collect()}
    assert moved
    assert {b: r.location_id for b, r in books.items()} == {b: moved.get(b, r.location_id) for b, r in before.items()}


@pytest.mark.parametrize("job", ["book_deletions", "unshelved_purge"])
def test_deleted_copies_leave_every_table(spark, library, job):
    out = fresh(job)
    counts = getattr(publish, job)(spark, library, out)
    gone = {r.book_id for r in getattr(changes, job)(spark, library).collect() if r.deleted}
    assert gone and (job == "book_deletions" or counts["deleted"] == len(gone))
    for name in ("books", "favorites", "comments", "book_recommendations"):
        rows = lambda folder: sorted(map(str, (r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect() if r.book_id not in gone)))
        assert rows(library) == rows(out) and counts[name] == len(rows(out))


def test_corrected_statuses_leave_only_double_loans(spark, odd):
    out = fresh("status")
    publish.copy_status_reconciliation(spark, odd, out)
    os.symlink(f"{odd}/loans.parquet", f"{out}/loans.parquet")
    from lendwise.plans.lending import copy_status_reconciliation

    assert copy_status_reconciliation(spark, odd).count() > 0
    assert all(r.ongoing_loans > 1 and r.status == r.correct_status for r in copy_status_reconciliation(spark, out).collect())
