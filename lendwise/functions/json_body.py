"""Reading the JSON bodies of service calls.

A body is parsed once into ``map<string,string>``: a key that is absent is
not in the map, an explicit ``null`` is a key with a NULL value, nested
objects and arrays stay JSON text. That is enough to tell "leave unchanged"
from "clear" in patch calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_MAP = "map<string,string>"


def body_map(body: Column) -> Column:
    """The body as a string map (NULL when the text is not a JSON object)."""
    return F.from_json(body, BODY_MAP)


def has_key(m: Column, key: str) -> Column:
    """True when the key is present, even with a null value."""
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def text(m: Column, key: str) -> Column:
    """A field as text; NULL when absent or null."""
    return m[key]


def whole_number(text: Column) -> Column:
    """Text read as a whole number: 12 and 12.0, but not 12.7."""
    value = text.try_cast("double")
    return F.coalesce(text.try_cast("bigint"), F.when(value == F.floor(value), value.try_cast("bigint")))


def long_field(m: Column, key: str) -> Column:
    """A field read as a whole number (NULL when absent, null or unreadable)."""
    return whole_number(m[key])


def double_field(m: Column, key: str) -> Column:
    """A field read as a double (NULL when absent, null or unreadable)."""
    return m[key].try_cast("double")


def bool_field(m: Column, key: str) -> Column:
    """A JSON boolean field (NULL when absent, null or not a boolean)."""
    return m[key].try_cast("boolean")


def string_array(m: Column, key: str) -> Column:
    """A JSON array of strings, e.g. the ISBN list of a request."""
    return F.from_json(m[key], "array<string>")
