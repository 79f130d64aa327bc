"""Typed scans of the library tables.

Every table is read with an explicit schema so that a snapshot written by an
older job, or a folder of many part files, is read the same way and Catalyst
can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of each stored table, in storage order.
SCHEMAS: dict[str, str] = {
    "categories": "category_id BIGINT, name STRING, description STRING",
    "locations": (
        "location_id BIGINT, zone_name STRING, aisle_number INT, shelf_id STRING, "
        "level_number INT, max_capacity INT, description STRING"
    ),
    "books": (
        "book_id BIGINT, isbn STRING, title STRING, author STRING, category_id BIGINT, "
        "location_id BIGINT, import_id BIGINT, market_price DOUBLE, rental_rate_percent DOUBLE, "
        "fine_rate_percent DOUBLE, deposit_required BOOLEAN, status STRING, image_url STRING, "
        "description STRING, pages INT, position_in_row INT"
    ),
    "users": (
        "user_id BIGINT, user_code STRING, full_name STRING, gender STRING, birth_year INT, "
        "phone_number STRING, address STRING, email STRING, nfc_tag_id STRING, user_type STRING, "
        "status STRING, created_at TIMESTAMP_NTZ"
    ),
    "loans": (
        "transaction_id BIGINT, user_id BIGINT, book_id BIGINT, borrow_date TIMESTAMP_NTZ, "
        "due_date TIMESTAMP_NTZ, return_date TIMESTAMP_NTZ, deposit_amount DECIMAL(12,2), "
        "total_fee DECIMAL(12,2), refund_amount DECIMAL(12,2), status STRING"
    ),
    "borrow_requests": (
        "request_id BIGINT, user_id BIGINT, isbns ARRAY<STRING>, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "return_requests": (
        "request_id BIGINT, user_id BIGINT, isbns ARRAY<STRING>, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "registrations": (
        "request_id BIGINT, user_code STRING, full_name STRING, gender STRING, birth_year INT, "
        "phone_number STRING, address STRING, email STRING, invoice_image_url STRING, "
        "nfc_serial STRING, request_status STRING, payment_status STRING, payos_order_code BIGINT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "catalog_rows": (
        "upload_id STRING, row_no INT, profile STRING, title STRING, isbn STRING, author STRING, "
        "genre STRING, location_code STRING, description STRING, pages STRING, price STRING, "
        "image_url STRING, quantity STRING, market_price STRING"
    ),
    "favorites": "user_id BIGINT, book_id BIGINT, created_at TIMESTAMP_NTZ",
    "notifications": (
        "notification_id BIGINT, user_id BIGINT, title STRING, content STRING, type STRING, "
        "is_read BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "service_calls": (
        "call_id BIGINT, received_at TIMESTAMP_NTZ, kind STRING, user_id BIGINT, book_id BIGINT, "
        "request_id BIGINT, body STRING"
    ),
    "comments": (
        "comment_id BIGINT, book_id BIGINT, user_id BIGINT, content STRING, rating INT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "nfc_inventory": "tag_id BIGINT, nfc_serial STRING, label STRING, status STRING, created_at TIMESTAMP_NTZ",
    "card_reissues": "reissue_id BIGINT, received_at TIMESTAMP_NTZ, user_id BIGINT, tag_id BIGINT",
    "book_recommendations": "book_id BIGINT, recommended_ids ARRAY<BIGINT>",
}


def field_names(name: str) -> list[str]:
    """The columns of a stored table, in storage order."""
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(SCHEMAS[name]).fieldNames()


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one library table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_if_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one library table, or give an empty one where the folder does not hold it yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return read_table(spark, root, name)
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy bundle of the tables under one data folder.

    ``Tables(spark, root).books`` scans ``books`` on first use; nothing is read
    until an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def distinct_loans(self) -> DataFrame:
        """Loans with repeated extract rows removed (see :func:`distinct_loans`)."""
        return distinct_loans(self.loans)


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per transaction_id.

    The loan extract repeats some rows verbatim; every count over loans must
    count a transaction once. The shuffle is on transaction_id, which is close
    to uniformly spread, so no key can dominate a task.
    """
    return loans.dropDuplicates(["transaction_id"])


def isbn_lookup(books: DataFrame) -> DataFrame:
    """One row per non-NULL isbn: the title of its lowest book_id copy.

    Requests name ISBNs while loans name copies; joining a request line to
    ``books`` on isbn would fan out over every copy, so lines are joined to this
    one-row-per-ISBN view instead. ``min_by`` aggregates partially on the map
    side, so a title with a huge number of copies does not skew the shuffle.
    """
    return (
        books.where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.min_by("title", "book_id").alias("title"), F.min("book_id").alias("book_id"))
    )


def upgrade_books_snapshot(books: DataFrame) -> DataFrame:
    """Bring a books snapshot written by an older release to the current schema.

    Missing text and layout columns (description, pages, position_in_row) are
    added as NULL. An old numeric deposit_required column cannot be converted
    and is re-created with its default, TRUE; a boolean column is kept.
    Upgrading a current snapshot changes nothing.
    """
    from pyspark.sql.types import _parse_datatype_string

    target = _parse_datatype_string(SCHEMAS["books"])
    present = dict(books.dtypes)
    cols = []
    for field in target.fields:
        name = field.name
        if name == "deposit_required" and name in present and present[name] != "boolean":
            cols.append(F.lit(True).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return books.select(*cols)


def with_default_columns_for(df: DataFrame, name: str, defaults: dict | None = None) -> DataFrame:
    """Project ``df`` onto table ``name``'s schema; absent columns take ``defaults`` or NULL.

    Columns of ``df`` that the table lacks are kept after the table columns.
    """
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SCHEMAS[name])
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns and field.name in defaults:
            cols.append(F.coalesce(F.col(field.name), F.lit(defaults[field.name])).cast(field.dataType).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def append_rows(table: DataFrame, rows: DataFrame, name: str, key: str, order: list[str], defaults: dict | None = None) -> DataFrame:
    """``table`` plus ``rows`` projected onto its schema, with new keys after the current maximum.

    New keys follow ``order`` (a total order over ``rows``); absent columns
    take ``defaults`` or NULL. Keys are dense: max + 1, max + 2, …
    """
    from lendwise.functions.ranking import global_rank

    base = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    ranked = global_rank(rows.drop(key) if key in rows.columns else rows, [F.col(c).asc() for c in order], "_n")
    keyed = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one").withColumn(key, F.col("_base") + F.col("_n"))
    shaped = with_default_columns_for(keyed, name, defaults).select(*table.columns)
    return table.unionByName(shaped)
