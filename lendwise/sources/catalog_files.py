"""Reading uploaded catalog files: delimited text in any common encoding, and workbooks.

Files are read with the ``binaryFile`` source, so each file is one task's
input and a folder of many uploads is parsed in parallel. Inside the task a
file is decoded by trying UTF-8 (with or without byte-order mark),
Windows-1252, Latin-1 and UTF-8 in that order and keeping the first decoding
whose stripped, lower-cased header row names a ``title`` column; the
delimiter is the one of ``,`` ``;`` tab ``|`` that splits the header best.
Workbooks (``.xlsx``) are read from their first sheet with ``zipfile`` and
``xml.etree``. Every cell stays text: typing is the import's job.
"""

from __future__ import annotations

import csv
import io
import os
import posixpath
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.sources.shipping import ship_library

CATALOG_COLUMNS = [
    "title", "isbn", "author", "genre", "location_code", "description", "pages", "price", "image_url",
    "quantity", "market_price",
]
ENCODINGS = ["utf-8-sig", "cp1252", "latin-1", "utf-8"]  # tried in this order
DELIMITERS = [",", ";", "\t", "|"]
_ROW_SCHEMA = ", ".join(
    ["upload_id string", "row_no int"] + [f"{c} string" for c in CATALOG_COLUMNS] + ["reject_reason string"]
)
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _header_key(cell: str) -> str:
    return cell.strip().lower()


def _pick_delimiter(first_line: str) -> str:
    counts = {d: len(next(csv.reader([first_line], delimiter=d))) for d in DELIMITERS}
    return max(DELIMITERS, key=lambda d: (counts[d], -DELIMITERS.index(d)))


def decode_delimited(data: bytes) -> tuple[list[str], list[list[str]]] | None:
    """(header, rows) of a delimited text file, or None when no decoding has a title column."""
    for enc in ENCODINGS:
        try:
            text = data.decode(enc)
        except UnicodeDecodeError:
            continue
        lines = text.splitlines()
        if not lines:
            continue
        delim = _pick_delimiter(lines[0])
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim))
        if not rows:
            continue
        header = [_header_key(h) for h in rows[0]]
        if "title" in header:
            return header, rows[1:]
    return None


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _cell_text(cell: ET.Element, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return ""
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def read_first_sheet(data: bytes) -> list[list[str]]:
    """Rows of the first sheet of an .xlsx workbook, every cell as text."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        target = "worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(_REL)
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target")
        path = posixpath.normpath(target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target))
        sheet = ET.fromstring(z.read(path))
        out = []
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str] = {}
            for pos, cell in enumerate(row.findall("m:c", _NS)):
                ref = cell.get("r")
                cells[_col_index(ref) if ref else pos] = _cell_text(cell, shared)
            width = max(cells) + 1 if cells else 0
            out.append([cells.get(i, "") for i in range(width)])
        return out


def parse_catalog_file(name: str, data: bytes) -> pd.DataFrame:
    """One uploaded file as catalog rows (all text), or a single reject row."""
    if name.lower().endswith(".xlsx"):
        try:
            grid = read_first_sheet(data)
        except (zipfile.BadZipFile, KeyError, ET.ParseError):
            grid = []
        header = [_header_key(h) for h in grid[0]] if grid else []
        parsed = (header, grid[1:]) if "title" in header else None
    else:
        parsed = decode_delimited(data)
    if parsed is None:
        return pd.DataFrame([{"upload_id": name, "row_no": None, **{c: None for c in CATALOG_COLUMNS}, "reject_reason": "no_title_column"}])
    header, rows = parsed
    where = {c: header.index(c) for c in CATALOG_COLUMNS if c in header}
    records = []
    for i, row in enumerate(rows, 1):
        rec = {"upload_id": name, "row_no": i, "reject_reason": None}
        for c in CATALOG_COLUMNS:
            rec[c] = (row[where[c]] if where[c] < len(row) else "") if c in where else None
        records.append(rec)
    return pd.DataFrame(records, columns=["upload_id", "row_no"] + CATALOG_COLUMNS + ["reject_reason"])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = parse_catalog_file(os.path.basename(path), bytes(content))
            out["row_no"] = out["row_no"].astype("Int32")
            yield out


def read_catalog_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every file of an upload folder as catalog rows. Returns (rows, rejected files)."""
    ship_library(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    parsed = files.mapInPandas(_parse_batches, _ROW_SCHEMA)
    rows = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("upload_id", F.col("reject_reason").alias("reason"))
    return rows, rejects
