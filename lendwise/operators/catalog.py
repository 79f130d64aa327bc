"""Catalog reads: search, hydration, shelves, title groups and listings.

A ``books`` row is one physical copy; a title is every copy sharing an
``isbn`` string exactly as stored. Joins to the small ``categories`` table are
broadcast (it is fixed-size); joins to ``locations`` and ``users`` are left to
the optimizer, which broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.ranking import global_rank, rank_within
from lendwise.functions.text import search_match, shelf_label

def category_listing(categories: DataFrame) -> DataFrame:
    """The category table exactly as stored (no trimming or merging of look-alike names)."""
    return categories.select("category_id", "name", "description")


def book_details(
    books: DataFrame, categories: DataFrame, locations: DataFrame, ids: DataFrame | None = None
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Every copy with its category and location as nested structs (NULL when absent).

    With ``ids`` (a frame with a ``book_id`` column) only those copies are
    returned, together with a rejects frame of the ids that name no copy.
    """
    cats = categories.select(
        "category_id", F.struct("category_id", "name", "description").alias("category")
    )
    locs = locations.select(
        "location_id",
        F.struct("location_id", "zone_name", "shelf_id", "level_number", "max_capacity").alias("location"),
    )
    source = books if ids is None else books.join(ids.select("book_id").distinct(), "book_id", "left_semi")
    out = (
        source.select("book_id", "isbn", "title", "author", "status", "market_price", "category_id", "location_id")
        .join(cats, "category_id", "left")
        .join(locs, "location_id", "left")
        .select("book_id", "isbn", "title", "author", "status", "market_price", "category", "location")
    )
    if ids is None:
        return out
    rejects = ids.select("book_id").distinct().join(books, "book_id", "left_anti").withColumn(
        "reason", F.lit("unknown_book")
    )
    return out, rejects


def search_books(books: DataFrame, q: str | None = None, category_id: int | None = None) -> DataFrame:
    """Copies whose title, author, isbn or description contains ``q``.

    Matching is case-insensitive (Unicode lower case; accents stay distinct),
    ``%`` and ``_`` are wildcards and a backslash is literal. Empty ``q`` and a
    ``category_id`` of None or 0 mean no filter.
    """
    cond = search_match(F.col("title"), F.col("author"), F.col("isbn"), F.col("description"), q)
    if category_id:
        cond = cond & (F.col("category_id") == F.lit(int(category_id)))
    return books.where(cond)


def book_search(books: DataFrame, q: str | None = "lịch sử", category_id: int | None = 0) -> DataFrame:
    """The search result as (book_id, isbn, title, author, category_id)."""
    return search_books(books, q, category_id).select("book_id", "isbn", "title", "author", "category_id")


def book_search_page(
    books: DataFrame,
    categories: DataFrame,
    locations: DataFrame,
    q: str | None = "lịch sử",
    category_id: int | None = 0,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """One page of a search, newest copy ids first, with the total match count.

    The page is a top-N with offset (a bounded sort on each partition), so the
    only full pass over the matches is the count.
    """
    matches = search_books(books, q, category_id)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    first = (page - 1) * page_size
    order = F.col("book_id").desc()
    page_rows = matches.select("book_id", "title", "category_id", "location_id").orderBy(order).offset(first).limit(page_size)
    # The window and the joins below see at most page_size rows.
    page_rows = page_rows.withColumn("rank", (F.row_number().over(Window.orderBy(order)) + first).cast("long"))
    page_locs = locations.join(F.broadcast(page_rows.select("location_id")), "location_id", "left_semi")
    with_total = page_rows.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return (
        with_total.join(categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left")
        .join(page_locs.select("location_id", "zone_name", "shelf_id", "level_number"), "location_id", "left")
        .select("rank", "total", "book_id", "title", "category_name", "zone_name", "shelf_id", "level_number")
    )


def shelf_contents(locations: DataFrame, books: DataFrame, shelf_id: str = "Ke 1") -> DataFrame:
    """Each level of the named shelf (in every zone) with its copies; empty levels kept."""
    levels = locations.where(F.col("shelf_id") == F.lit(shelf_id)).select("location_id", "zone_name", "level_number")
    copies = books.where(F.col("location_id").isNotNull()).select("location_id", "book_id", "title", "image_url", "isbn")
    return levels.join(copies, "location_id", "left").select(
        "location_id", "zone_name", "level_number", "book_id", "title", "image_url", "isbn"
    )


def title_groups(
    books: DataFrame, locations: DataFrame, q: str | None = None, category_id: int | None = None
) -> DataFrame:
    """Searched copies grouped by ISBN, with counts and a per-shelf breakdown.

    available_count is every copy that is not exactly 'borrowed'. Copies whose
    location_id names no location count in no shelf label.
    """
    m = search_books(books, q, category_id)
    per_isbn = m.groupBy("isbn").agg(
        F.min_by(F.struct("title", "author", "image_url"), "book_id").alias("first"),
        F.count(F.lit(1)).alias("total_copies"),
        F.count_if(F.col("status") == "borrowed").alias("borrowed_count"),
        F.count_if(F.col("location_id").isNull()).alias("copies_waiting"),
    )
    labels = locations.select(
        "location_id", shelf_label(F.col("zone_name"), F.col("shelf_id"), F.col("level_number")).alias("location")
    )
    per_label = (
        m.where(F.col("location_id").isNotNull())
        .select("isbn", "location_id")
        .join(labels, "location_id")
        .groupBy("isbn", "location")
        .agg(F.count(F.lit(1)).alias("count"))
        .groupBy(F.col("isbn").alias("_isbn"))
        .agg(F.sort_array(F.collect_list(F.struct("location", "count"))).alias("location_summary"))
    )
    empty = F.array().cast("array<struct<location:string,count:bigint>>")
    return per_isbn.join(per_label, per_isbn["isbn"].eqNullSafe(per_label["_isbn"]), "left").select(
        "isbn",
        F.col("first.title").alias("title"),
        F.col("first.author").alias("author"),
        F.col("first.image_url").alias("image_url"),
        "total_copies",
        (F.col("total_copies") - F.col("borrowed_count")).alias("available_count"),
        "borrowed_count",
        "copies_waiting",
        F.coalesce("location_summary", empty).alias("location_summary"),
    )


def shelf_inventory(locations: DataFrame, books: DataFrame) -> DataFrame:
    """Every shelf level with its copy count and per-ISBN strictly-available and borrowed counts."""
    per = (
        books.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "isbn")
        .agg(
            F.max("title").alias("title"),
            F.max("image_url").alias("image_url"),
            F.count(F.lit(1)).alias("total_copies"),
            F.count_if(F.col("status") == "available").alias("available_count"),
            F.count_if(F.col("status") == "borrowed").alias("borrowed_count"),
        )
    )
    nested = per.groupBy("location_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("isbn", "title", "image_url", "total_copies", "available_count", "borrowed_count")
            )
        ).alias("unique_books"),
        F.sum("total_copies").alias("book_count"),
    )
    empty = F.array().cast(
        "array<struct<isbn:string,title:string,image_url:string,total_copies:bigint,"
        "available_count:bigint,borrowed_count:bigint>>"
    )
    joined = locations.join(nested, "location_id", "left").select(
        "location_id",
        "zone_name",
        "shelf_id",
        "level_number",
        "max_capacity",
        F.coalesce("book_count", F.lit(0)).cast("long").alias("book_count"),
        F.coalesce("unique_books", empty).alias("unique_books"),
    )
    order = [
        F.col("zone_name").asc_nulls_last(),
        F.col("shelf_id").asc_nulls_last(),
        F.col("level_number").asc_nulls_last(),
        F.col("location_id").asc(),
    ]
    return global_rank(joined, order).select(
        "rank", "location_id", "zone_name", "shelf_id", "level_number", "max_capacity", "book_count", "unique_books"
    )


def isbn_representatives(books: DataFrame) -> DataFrame:
    """The lowest-book_id copy of every ISBN (NULL isbns form one group)."""
    return (
        books.groupBy("isbn")
        .agg(F.min_by(F.struct("book_id", "title", "author", "description"), "book_id").alias("r"))
        .select("isbn", "r.book_id", "r.title", "r.author", "r.description")
    )


def user_favorites(favorites: DataFrame, books: DataFrame) -> DataFrame:
    """Favorite copies per member with isbn and title; pairs naming a missing copy are left out."""
    return favorites.select("user_id", "book_id").join(
        books.select("book_id", "isbn", "title"), "book_id"
    ).select("user_id", "book_id", "isbn", "title")


def zone_normalisation(locations: DataFrame) -> DataFrame:
    """Bare zone letters C, D and E become 'Khu C', 'Khu D', 'Khu E'; all else unchanged."""
    z = F.col("zone_name")
    return locations.withColumn(
        "zone_name", F.when(z.isin("C", "D", "E"), F.concat(F.lit("Khu "), z)).otherwise(z)
    ).select("location_id", "zone_name", "aisle_number", "shelf_id", "level_number", "max_capacity", "description")


def newest_first(df: DataFrame, time_col: str, id_col: str, partition: list[str] | None = None) -> DataFrame:
    """Rank rows by ``time_col`` descending with NULL first, ties to the lower id.

    With ``partition`` the rank restarts in every group; both forms split a
    large group over many sort tasks.
    """
    order = [F.col(time_col).desc_nulls_first(), F.col(id_col).asc()]
    if partition:
        return rank_within(df, partition, order)
    return global_rank(df, order)


def member_listing(users: DataFrame) -> DataFrame:
    """All members newest first."""
    cols = ["user_id", "user_code", "full_name", "status", "created_at"]
    return newest_first(users.select(*cols), "created_at", "user_id").select("rank", *cols)


def registration_listing(registrations: DataFrame) -> DataFrame:
    """All registration requests, any status, newest first."""
    cols = ["request_id", "user_code", "full_name", "request_status", "payment_status", "created_at"]
    return newest_first(registrations.select(*cols), "created_at", "request_id").select("rank", *cols)


def member_notifications(notifications: DataFrame) -> DataFrame:
    """Each member's notifications newest first, ranked within the member."""
    cols = ["notification_id", "user_id", "title", "type", "is_read", "created_at"]
    ranked = newest_first(notifications.select(*cols), "created_at", "notification_id", ["user_id"])
    return ranked.select("notification_id", "user_id", "rank", "title", "type", "is_read", "created_at")
