"""Decoding of ``.xlsx`` workbook editions into entry rows.

Spark has no workbook source, so files are read with the ``binaryFile``
source and each workbook is decoded on an executor in ``mapInPandas`` using
``zipfile`` and ``xml.etree`` (streaming the sheet XML): the first sheet, its
shared and inline strings, and cell positions from their ``r`` references (so
skipped cells stay in place).  Sheet rows are emitted one per row in bounded
chunks; header binding is Spark SQL, shared with delimited deliveries.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.sources.inbox import ParsedInbox, bind_records

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
SHEET_ROW = "file_name string, row int, cells array<string>"
CHUNK_ROWS = 4096


# Functions of this module run in Python workers (mapInPandas); ship them by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = re.match(r"[A-Z]+", ref.upper()).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string cell: its plain or formatted parts, without phonetic hints."""
    parts = [part for child in node if child.tag in (f"{NS}t", f"{NS}r")
             for part in ([child] if child.tag == f"{NS}t" else child.findall(f"{NS}t"))]
    return "".join(part.text or "" for part in parts)


def number_text(text: str) -> str:
    """A number's shortest decimal text, without an exponent; whole numbers have no ``.0``."""
    return format(Decimal(repr(float(text))), "f").removesuffix(".0")


def _first_sheet(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{NS}sheets/{NS}sheet")
    rel_id = sheet.get(f"{REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(zf: zipfile.ZipFile) -> Iterator[str]:
    """The workbook's shared strings in order, without holding their whole XML tree."""
    root = None
    with zf.open("xl/sharedStrings.xml") as part:
        for event, elem in ET.iterparse(part, ("start", "end")):
            if root is None:
                root = elem
            elif event == "end" and elem.tag == f"{NS}si":
                yield _text(elem)
                root.clear()


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells) of the first sheet's rows; absent cells are None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = list(_shared_strings(zf)) if "xl/sharedStrings.xml" in zf.namelist() else []
    seen = 0
    with zf.open(_first_sheet(zf)) as sheet:
        for _, elem in ET.iterparse(sheet):
            if elem.tag != f"{NS}row":
                continue
            seen += 1
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(elem.iter(f"{NS}c")):
                ref = c.get("r")
                idx = column_index(ref) if ref else pos
                kind = c.get("t")
                v = c.find(f"{NS}v")
                if kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    value = "".join(_text(s) for s in c.findall(f"{NS}is"))
                elif kind == "b":
                    value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                elif kind in (None, "n"):
                    value = None if v is None or not v.text else number_text(v.text)
                else:
                    value = None if v is None else (v.text or "")
                cells[idx] = value
            width = max(cells) + 1 if cells else 0
            yield int(elem.get("r") or seen), [cells.get(i) for i in range(width)]
            elem.clear()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Workbook files to (file_name, row, cells) rows, emitted in bounded chunks."""
    names: list[str] = []
    nums: list[int] = []
    cells: list[list[str | None]] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = str(path).rsplit("/", 1)[-1]
            for n, row in iter_sheet_rows(bytes(content)):
                names.append(name)
                nums.append(n)
                cells.append(row)
                if len(names) >= CHUNK_ROWS:
                    yield pd.DataFrame({"file_name": names, "row": nums, "cells": cells})
                    names, nums, cells = [], [], []
    if names:
        yield pd.DataFrame({"file_name": names, "row": nums, "cells": cells})


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, row, cells) of the first sheet of every ``.xlsx`` under ``path``, one row per sheet row."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
           .option("recursiveFileLookup", "true").load(path))
    return raw.select("path", "content").mapInPandas(_decode_batches, SHEET_ROW)


def workbook_entries(workbooks: DataFrame, edition_files: DataFrame) -> DataFrame:
    """Entry rows of decoded workbooks, tagged with their catalogued file by file name.

    Row 1 is the header; record numbers are sheet row numbers minus the header row.
    """
    files = F.broadcast(edition_files.select("file_id", "list_name", "file_name"))
    headers = workbooks.where(F.col("row") == 1).select("file_name", F.col("cells").alias("header"))
    deliveries = files.join(headers, "file_name").select("file_id", "list_name", "file_name", "header")
    records = (workbooks.where(F.col("row") > 1).join(F.broadcast(files.select("file_id", "file_name")), "file_name")
               .select("file_id", (F.col("row") - 1).cast("int").alias("record_no"), "cells"))
    parsed = ParsedInbox(deliveries=deliveries, records=records)
    return bind_records(parsed, keys=("file_id", "list_name", "file_name"), id_col="file_id")
