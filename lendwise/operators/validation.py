"""Declared table rules, checked in bulk.

The stored tables declare not-null columns, maximum text lengths (in Unicode
characters), unique keys and references to parent tables. ``violations``
lists every row that breaks one as (table_name, row_key, rule, column_name);
``split_valid`` separates a table into rows that pass and a rejects table.
Uniqueness is a count per value (aggregated map-side) joined back with a
semi join; references are anti joins to the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First column of each table: its key, shown as row_key in violations.
KEYS = {
    "categories": "category_id",
    "locations": "location_id",
    "books": "book_id",
    "users": "user_id",
    "loans": "transaction_id",
    "borrow_requests": "request_id",
    "return_requests": "request_id",
    "registrations": "request_id",
    "notifications": "notification_id",
}

NOT_NULL = {
    "categories": ["name"],
    "users": ["user_code", "full_name"],
    "registrations": ["user_code", "full_name"],
    "loans": ["user_id", "book_id", "due_date"],
    "notifications": ["title", "content", "type"],
}

# Maximum lengths of text columns, in characters.
MAX_LENGTH = {
    "categories": {"name": 100},
    "locations": {"zone_name": 50, "shelf_id": 20},
    "books": {"isbn": 50, "title": 1000, "author": 1000, "status": 20, "image_url": 2000},
    "users": {
        "user_code": 20, "full_name": 255, "gender": 10, "phone_number": 15, "email": 100,
        "nfc_tag_id": 50, "user_type": 20, "status": 20,
    },
    "registrations": {
        "user_code": 20, "full_name": 255, "gender": 10, "phone_number": 15, "email": 100,
        "invoice_image_url": 500, "nfc_serial": 100,
    },
    "notifications": {"title": 255, "type": 50},
}

UNIQUE = {
    "users": ["user_code", "nfc_tag_id"],
    "registrations": ["user_code", "payos_order_code"],
}

# (table, column) -> (parent table, parent key)
REFERENCES = {
    ("books", "category_id"): ("categories", "category_id"),
    ("books", "location_id"): ("locations", "location_id"),
    ("loans", "user_id"): ("users", "user_id"),
    ("loans", "book_id"): ("books", "book_id"),
    ("borrow_requests", "user_id"): ("users", "user_id"),
    ("return_requests", "user_id"): ("users", "user_id"),
    ("favorites", "user_id"): ("users", "user_id"),
    ("favorites", "book_id"): ("books", "book_id"),
    ("notifications", "user_id"): ("users", "user_id"),
}


def row_key(table: str) -> Column:
    """The text shown for a row: its key, or 'user_id:book_id' for favorites."""
    if table == "favorites":
        return F.concat_ws(":", F.col("user_id").cast("string"), F.col("book_id").cast("string"))
    return F.col(KEYS[table]).cast("string")


def _rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name")
    )


def _duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose non-NULL value of ``cols`` occurs more than once."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*cols)
    return present.join(repeated, cols, "left_semi")


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, row_key, rule, column_name) breaking a declared rule."""
    parts = []
    # Row-level rules: one pass per table, every broken rule as an element of an exploded array.
    for t in sorted(set(NOT_NULL) | set(MAX_LENGTH)):
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
            for c in NOT_NULL.get(t, [])
        ] + [
            F.when(F.char_length(c) > n, F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name")))
            for c, n in MAX_LENGTH.get(t, {}).items()
        ]
        broken = tables[t].select(
            row_key(t).alias("row_key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v")
        )
        parts.append(broken.select(F.lit(t).alias("table_name"), "row_key", "v.rule", "v.column_name"))
    for t, key in KEYS.items():
        parts.append(_rows(_duplicates(tables[t], [key]), t, "unique", key))
    for t, cols in UNIQUE.items():
        for c in cols:
            parts.append(_rows(_duplicates(tables[t], [c]), t, "unique", c))
    parts.append(_rows(_duplicates(tables["favorites"], ["user_id", "book_id"]), "favorites", "unique", "user_id:book_id"))
    for (t, c), (parent, pk) in REFERENCES.items():
        keys = tables[parent].select(F.col(pk).alias(c)).where(F.col(c).isNotNull()).distinct()
        orphans = tables[t].where(F.col(c).isNotNull()).join(keys, c, "left_anti")
        parts.append(_rows(orphans, t, "foreign_key", c))
    return reduce(DataFrame.unionByName, parts).distinct()


def split_valid(table: DataFrame, name: str, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without violations, rejects with rule and column) of one table."""
    bad = found.where(F.col("table_name") == name).select("row_key", "rule", "column_name")
    keyed = table.withColumn("_row_key", row_key(name))
    valid = keyed.join(bad.select(F.col("row_key").alias("_row_key")).distinct(), "_row_key", "left_anti").drop("_row_key")
    rejects = keyed.join(bad.withColumnRenamed("row_key", "_row_key"), "_row_key").drop("_row_key")
    return valid, rejects
