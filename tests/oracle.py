"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "categories", "locations", "books", "users", "loans", "borrow_requests", "return_requests",
    "registrations", "catalog_rows", "favorites", "notifications", "service_calls",
    "nfc_inventory",
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def rows_of_sql(root, sql, columns):
    con = duck(root)
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((norm(r) for r in rel.fetchall()), key=repr)


def assert_same(df, root, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
