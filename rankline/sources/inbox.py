"""Parsing of delivered CSV/TSV texts into entry rows bound to roles.

A delivery is one row holding a whole file's text.  Splitting the text into
records must respect quoted fields (separators, doubled quotes and line breaks
inside quotes), which no built-in column function does, so that one step runs
in ``mapInPandas`` (Arrow batches) with the standard ``csv`` module, emitting
one row per line.  Everything else (header binding, record counts, role
columns) is Spark SQL.  Each delivery is parsed by the task that holds it;
deliveries spread over tasks like any other rows.
"""

from __future__ import annotations

import sys

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.functions.text import edition_key
from rankline.sources.roles import ROLES, header_roles, role_position

RECORD_ROWS = "delivery_id long, row_no int, cells array<string>"
CHUNK_ROWS = 4096
LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")


# Functions of this module run in Python workers (mapInPandas); ship them by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ParsedInbox:
    """Parsed deliveries.

    deliveries: delivery_id, list_name, file_name, delivered_at, checksum (of the
                text), header (first row, array<string>), n_records (rows after
                the header)
    records:    delivery_id, record_no (1-based among non-empty lines after the
                header), cells (array<string>)
    """

    deliveries: DataFrame
    records: DataFrame


def split_records(text: str | None, separator: str) -> list[list[str]]:
    """Header and records of a delimited text; blank lines are skipped."""
    return list(iter_records(text, separator))


def iter_records(text: str | None, separator: str) -> Iterator[list[str]]:
    """Rows of a delimited text, header first; a leading byte-order mark is dropped."""
    if text is None:
        return
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(2 ** 31 - 1)  # a field may be as long as its text
    lines = (line[0] for line in LINE.finditer(text))  # a StringIO would take four bytes for each character
    reader = csv.reader(lines, delimiter=separator, quotechar='"', doublequote=True)
    for row in reader:
        if row:
            yield row


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deliveries to (delivery_id, row_no, cells) rows, emitted in bounded chunks."""
    ids: list[int] = []
    nos: list[int] = []
    cells: list[list[str]] = []
    for pdf in batches:
        for delivery_id, name, text in zip(pdf["delivery_id"], pdf["file_name"], pdf["content"]):
            separator = "\t" if str(name).lower().endswith(".tsv") else ","
            for row_no, row in enumerate(iter_records(text, separator)):
                ids.append(int(delivery_id))
                nos.append(row_no)
                cells.append(row)
                if len(ids) >= CHUNK_ROWS:
                    yield pd.DataFrame({"delivery_id": ids, "row_no": nos, "cells": cells})
                    ids, nos, cells = [], [], []
    if ids:
        yield pd.DataFrame({"delivery_id": ids, "row_no": nos, "cells": cells})


def parsed_deliveries(inbox: DataFrame) -> ParsedInbox:
    """Parse every delivery's ``content`` (tab for ``.tsv`` names, comma otherwise).

    The parser streams each text through ``csv`` in ``mapInPandas`` and emits
    one row per line, in chunks, so no file becomes a single huge value.  The
    rows are checkpointed once, since the header table, the record counts and
    the records all read them.
    """
    from rankline.session import checkpoint_dir
    checkpoint_dir(inbox.sparkSession)
    rows = (inbox.select("delivery_id", "file_name", "content")
            .mapInPandas(_split_batches, RECORD_ROWS).checkpoint())
    headers = rows.where(F.col("row_no") == 0).select("delivery_id", F.col("cells").alias("header"))
    sizes = rows.where(F.col("row_no") > 0).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_records"))
    deliveries = (inbox.select("delivery_id", "list_name", "file_name", "delivered_at", F.sha2("content", 256).alias("checksum"))
                  .join(headers, "delivery_id", "left").join(sizes, "delivery_id", "left")
                  .select("delivery_id", "list_name", "file_name", "delivered_at", "checksum",
                          F.coalesce("header", F.array().cast("array<string>")).alias("header"),
                          F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")))
    records = rows.where(F.col("row_no") > 0).select("delivery_id", F.col("row_no").alias("record_no"), "cells")
    return ParsedInbox(deliveries=deliveries, records=records)


def bind_records(parsed: ParsedInbox, keys: tuple[str, ...] = ("delivery_id", "list_name", "file_name"),
                 overrides: dict[str, str] | None = None, id_col: str = "delivery_id") -> DataFrame:
    """One row per record: ``keys``, edition, record_no and one column per role.

    A role takes the cell under the leftmost header bound to it; unbound roles
    are null; a record shorter than the header gives null for missing fields.
    Role positions are computed once per file and joined to its records on
    ``id_col`` (the file table is small, so it is broadcast).
    """
    files = parsed.deliveries.select(*dict.fromkeys([id_col, *keys]), header_roles("header", overrides).alias("_roles"))
    positions = files.select(*dict.fromkeys([id_col, *keys]),
                             *[role_position(F.col("_roles"), r).cast("int").alias(f"_p_{r}") for r in ROLES])
    joined = parsed.records.join(F.broadcast(positions), id_col)
    cells = [F.when(F.col(f"_p_{r}") > 0, F.try_element_at("cells", F.col(f"_p_{r}"))).alias(r) for r in ROLES]
    return joined.select(*keys, edition_key("file_name").alias("edition"), F.col("record_no").cast("int"), *cells)
