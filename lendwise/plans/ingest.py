"""Catalog ingest jobs over a stored data folder (uploaded rows in ``catalog_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import ingest
from lendwise.sources.tables import Tables


def catalog_row_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned catalog-profile rows."""
    return ingest.catalog_row_cleaning(Tables(spark, root).catalog_rows)


def location_code_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Parsed location codes of catalog-profile rows."""
    return ingest.location_code_parsing(Tables(spark, root).catalog_rows)


def category_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Genres of cleaned rows resolved to categories."""
    t = Tables(spark, root)
    return ingest.category_resolution(ingest.catalog_row_cleaning(t.catalog_rows), t.categories)


def location_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Shelved location codes resolved to locations."""
    t = Tables(spark, root)
    return ingest.location_resolution(ingest.location_code_parsing(t.catalog_rows), t.locations)


def _shelved_cleaned(t: Tables) -> DataFrame:
    cleaned = ingest.catalog_row_cleaning(t.catalog_rows)
    outcome, zone, shelf, level = ingest.parse_location_code(F.col("location_code"))
    return cleaned.select(
        "upload_id", "row_no", outcome.alias("outcome"), zone.alias("zone"), shelf.alias("shelf"), level.alias("level")
    ).where(F.col("outcome") == "shelved")


def shelf_capacity_admission(spark: SparkSession, root: str) -> DataFrame:
    """Which shelved rows fit under the 50-copy cap."""
    t = Tables(spark, root)
    shelved = _shelved_cleaned(t)
    resolved = ingest.location_resolution(shelved, t.locations)
    return ingest.shelf_capacity_admission(shelved.drop("outcome"), resolved, t.books).select(
        "upload_id", "row_no", "zone", "shelf", "level", "admitted", "seat"
    )


def isbn_assignment(spark: SparkSession, root: str) -> DataFrame:
    """New ISBNs for catalog rows without one and for every quantity copy."""
    t = Tables(spark, root)
    catalog = ingest.catalog_row_cleaning(t.catalog_rows).where(F.col("isbn").isNull()).select(
        "upload_id", "row_no", F.lit(1).alias("copy_no")
    )
    quantity, _ = ingest.quantity_copies(t.catalog_rows)
    copies = catalog.unionByName(quantity.select("upload_id", "row_no", "copy_no"))
    return ingest.isbn_assignment(copies, ingest.used_isbns(t.catalog_rows, t.books))


def catalog_csv_import(spark: SparkSession, root: str) -> DataFrame:
    """Admitted copies of the whole catalog import."""
    t = Tables(spark, root)
    return ingest.import_catalog(t.catalog_rows, t.categories, t.locations, t.books).copies


def quantity_workbook_import(spark: SparkSession, root: str) -> DataFrame:
    """Copies expanded from quantity workbooks."""
    t = Tables(spark, root)
    return ingest.quantity_workbook_import(t.catalog_rows, t.books)[0]


def legacy_catalog_import(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the older lookup-only import."""
    t = Tables(spark, root)
    return ingest.legacy_catalog_import(t.catalog_rows, t.categories, t.locations)[0]
