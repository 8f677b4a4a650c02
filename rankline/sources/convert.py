"""Converting a raw folder of mixed CSV, TSV and workbook editions into one table of entries.

Files come as rows (raw_id, file_name, modified_at, content).  Each is opened by
one task, as its format requires, and leaves it as one row per record.  A file
that cannot be read leaves only a row that says why.
"""

from __future__ import annotations

import csv
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import ParseError

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions.text import file_stem
from rankline.session import checkpoint_dir, folder_path
from rankline.sources.filetable import update_files
from rankline.sources.inbox import ParsedInbox, bind_records, iter_records
from rankline.sources.roles import ROLES
from rankline.sources.tables import read_table
from rankline.sources.workbooks import iter_sheet_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 4096
ENTRY = "file_name string, source_list string, edition int, record_no int, " + ", ".join(f"{r} string" for r in ROLES)
UNREADABLE = (zipfile.BadZipFile, zlib.error, ParseError, EOFError, KeyError, IndexError, ValueError, AttributeError,
              NotImplementedError, RuntimeError)


@dataclass(frozen=True)
class Converted:
    """entries: one row per record; rejected: raw_id, file_name, problem."""

    entries: DataFrame
    rejected: DataFrame


def sheet_records(content: bytes) -> Iterator[list[str]]:
    """Header and records of a workbook; cells left out are empty, and rows without any text are skipped."""
    width = None
    for _, cells in iter_sheet_rows(content):
        if width is None:
            width = len(cells)
        elif not any(cells):
            continue
        yield [c or "" for c in cells] + [""] * (width - len(cells))


def file_records(name: str, content: bytes) -> Iterator[list[str]]:
    """Header and records of an edition file, by the suffix of its name."""
    suffix = name.lower().rsplit(".", 1)[-1]
    if suffix == "xlsx":
        return sheet_records(content)
    return iter_records(content.decode("utf-8"), "\t" if suffix == "tsv" else ",")


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files to (raw_id, row_no, cells, problem) rows, emitted in bounded chunks."""
    columns = ["raw_id", "row_no", "cells", "problem"]
    for batch in batches:
        for raw_id, name, content in zip(batch["raw_id"], batch["file_name"], batch["content"]):
            rows: list[tuple] = []
            try:
                for row_no, cells in enumerate(file_records(name, bytes(content))):
                    rows.append((raw_id, row_no, cells, None))
                    if len(rows) == CHUNK_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            except UnicodeDecodeError:
                rows = [(raw_id, -1, None, "text is not UTF-8")]
            except csv.Error as error:
                rows = [(raw_id, -1, None, f"text cannot be parsed: {error}")]
            except UNREADABLE:
                rows = [(raw_id, -1, None, "workbook cannot be opened")]
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def _entries(files: DataFrame) -> DataFrame:
    """Entry rows of every readable file, and one row with a problem for every other one."""
    rows = (files.select("raw_id", "file_name", "content")
            .mapInPandas(_parse, "raw_id long, row_no int, cells array<string>, problem string").checkpoint())
    problems = rows.where("problem is not null").select("raw_id", "problem")
    names = files.select("raw_id", "file_name")
    headers = rows.where("row_no = 0").select("raw_id", F.col("cells").alias("header"))
    records = rows.where("row_no > 0").select("raw_id", F.col("row_no").alias("record_no"), "cells")
    # A file that breaks off half way has rows, but is rejected as a whole.
    whole = names.join(headers, "raw_id").join(problems, "raw_id", "left_anti")
    entries = bind_records(ParsedInbox(deliveries=whole, records=records), ("raw_id", "file_name"), id_col="raw_id")
    return entries.unionByName(names.join(problems, "raw_id"), allowMissingColumns=True)


def convert_editions(raw_files: DataFrame, out_dir: str, force: bool = False) -> Converted:
    """Convert new and changed files, and return the entries of all files of the folder.

    Only ``.csv``, ``.tsv`` and ``.xlsx`` files count, those that start with a dot
    aside; a folder without any is an error.  Files that differ only in their
    suffix are rejected, since either may be the right one.  A file is converted
    again when its modification time changes, or always with ``force``.  The
    rejected files are also written to ``<out_dir>/rejected``.
    """
    checkpoint_dir(raw_files.sparkSession)
    editions = raw_files.where(F.lower("file_name").rlike(r"\.(csv|tsv|xlsx)$") & ~F.col("file_name").startswith("."))
    same_stem = F.count(F.lit(1)).over(Window.partitionBy(file_stem("file_name")))
    listed = editions.select("raw_id", "file_name", "modified_at").withColumn("shared", same_stem > 1).checkpoint()
    if listed.isEmpty():
        raise FileNotFoundError("the folder holds no .csv, .tsv or .xlsx edition file")

    def build(todo: DataFrame) -> DataFrame:
        files = editions.join(todo.withColumnRenamed("file_id", "raw_id"), "raw_id", "left_semi")
        stem = file_stem("file_name")
        found = F.regexp_substr(stem, F.lit("20[0-9]{2}"))
        return _entries(files).select(F.col("raw_id").alias("file_id"), "file_name",
                                      F.coalesce(found, stem).alias("source_list"), "edition", "record_no", *ROLES,
                                      "problem")

    wanted = listed.where("not shared").select(F.col("raw_id").alias("file_id"), F.col("modified_at").alias("version"))
    table = (update_files(f"{out_dir}/entries", wanted, build, f"file_id bigint, {ENTRY}, problem string", force)
             .withColumnRenamed("file_id", "raw_id"))
    rejected = (table.where("problem is not null").select("raw_id", "file_name", "problem")
                .unionByName(listed.where("shared").select("raw_id", "file_name", F.lit("another file has the same name "
                                                                                        "but for its suffix").alias("problem"))))
    rejected.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return Converted(entries=table.where("problem is null").select("raw_id", "file_name", "source_list", "edition",
                                                                   "record_no", *ROLES), rejected=rejected)


def convert_editions_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of the folder's raw files; outputs are kept, so a later run converts only what changed."""
    return convert_editions(read_table(spark, base_dir, "raw_files"), folder_path(spark, "converted", base_dir)).entries
