"""Decoding landed promotion workbooks (.xlsx) into sheet rows on the executors.

Workbooks are read with Spark's ``binaryFile`` source and decoded by ``mapInPandas`` with
the standard library's ``zipfile`` and ``xml.etree``: sheet order, shared and inline
strings, sparse cells and numbers kept as their stored text, so ISBNs stored as numbers
keep every digit and serial dates stay serials for the date parser. A workbook is one
file and therefore one task; many workbooks decode in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Header text of the promotion sheets and the column each one fills.
PROMO_HEADERS = {
    "Campaign Type": "campaign_type",
    "Country": "country",
    "Promo Date": "promo_date",
    "End Date": "end_date",
    "Primary ISBN": "primary_isbn",
    "Promo Price": "promo_price",
    "Retailer": "retailer",
    "Title List": "title_list",
    "Notes": "notes",
}
POSITION_FIELDS = "workbook string, tab string, sheet_idx int, row_idx int"


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group():
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return _text(node) if node is not None else ""
    v = cell.find(f"{MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text or ""


def decode_workbook(name: str, data: bytes, keep_tab: Callable[[str], bool] | None = None) -> Iterator[tuple]:
    """Yield ``(tab, sheet_idx, row_idx, {header: text})`` for every data row of a workbook.

    ``sheet_idx`` is the 0-based sheet position; row 1 is the header and ``row_idx`` is the
    sheet row number. Missing cells are absent from the dict; empty text cells give ''.
    """
    book = zipfile.ZipFile(io.BytesIO(data))
    names = set(book.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG}Relationship")}
    sheets = ET.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}sheets")
    for idx, sheet in enumerate(sheets.iter(f"{MAIN}sheet")):
        tab = sheet.get("name")
        if keep_tab is not None and not keep_tab(tab):
            continue
        target = targets[sheet.get(f"{REL}id")]
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        header: dict[int, str] = {}
        for _, row in ET.iterparse(book.open(part)):
            if row.tag != f"{MAIN}row":
                continue
            r = int(row.get("r"))
            values = {}
            for cell in row.iter(f"{MAIN}c"):
                value = _cell_value(cell, shared)
                if value is not None:
                    values[_column_index(cell.get("r"))] = value
            if r == 1:
                header = values
            else:
                yield tab, idx, r, {header[c]: v for c, v in values.items() if c in header}
            row.clear()


def read_workbooks(
    spark: SparkSession,
    folder: str,
    headers: dict[str, str] | None = None,
    pattern: str = "*.xlsx",
    keep_tab: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Sheet rows of every workbook under ``folder``, one row per data row.

    ``workbook`` is the file's path relative to ``folder``. ``headers`` maps header text
    to output columns (the promotion sheet headers by default); other columns are
    ignored. ``keep_tab`` skips sheets while decoding, before any row is produced.
    """
    headers = PROMO_HEADERS if headers is None else headers
    columns = list(headers.values())
    schema = POSITION_FIELDS + "".join(f", {c} string" for c in columns)
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rel = path.split(root.split(":", 1)[-1].rstrip("/") + "/", 1)[-1]
                for tab, idx, r, cells in decode_workbook(rel, bytes(content), keep_tab):
                    out.append([rel, tab, idx, r] + [cells.get(h) for h in headers])
            yield pd.DataFrame(out, columns=["workbook", "tab", "sheet_idx", "row_idx", *columns]).astype(
                {"sheet_idx": "int32", "row_idx": "int32"}
            )

    return files.mapInPandas(decode, schema).select(
        "workbook", "tab", F.col("sheet_idx"), F.col("row_idx"), *columns
    )
