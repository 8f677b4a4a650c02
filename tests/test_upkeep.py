"""Kept tables: conversion of raw folders, refresh, incremental runs and the review of re-deliveries.

All files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pytest

from helpers import FILES_SCHEMA, ROWS_SCHEMA, edition, record, rows_of, shuffles_of
from rankline.plans.incremental import cohort_entries, incremental_run
from rankline.sources.convert import convert_editions
from rankline.sources.inbox import parsed_deliveries
from rankline.sources.redelivery import redelivery_changes
from rankline.sources.refresh import current_rows, merge_candidates, merged_list_data, refresh_editions, refresh_loaded, without_replays

RAW = "raw_id bigint, file_name string, modified_at timestamp, content binary"
INBOX = "delivery_id bigint, list_name string, file_name string, delivered_at timestamp, content string"
DAY = [dt.datetime(2026, 1, d) for d in range(1, 10)]


def workbook(sheet: str) -> bytes:
    """A workbook with one sheet and the shared string ``Name``."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="r1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>Name</t></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


SHEET = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Rank</t></is></c><c r="B1" t="s"><v>0</v></c>'
         '<c r="C1" t="inlineStr"><is><t>Rmax</t></is></c></row><row r="2"><c r="A2"/></row>'
         '<row r="3"><c r="A3"><v>1.0</v></c><c r="C3"><v>1.25E2</v></c></row>')


def test_convert_mixed_folder(spark):
    out = tempfile.mkdtemp(prefix="rankline-convert-")
    files = [(1, "a_202006.CSV", DAY[0], "Rank,Name\n1,Fir\n2,Oak\n".encode()),
             (2, "_b_202011.xlsx", DAY[0], workbook(SHEET)),
             (3, "c_2021.tsv", DAY[0], b"Rank\tName\n1\t\xff\n"),
             (4, "d_202106.xlsx", DAY[0], workbook(SHEET)[:300]),
             (5, "e_202111.csv", DAY[0], b"Rank\n1\n"), (6, "e_202111.tsv", DAY[0], b"Rank\n1\n"),
             (7, ".a_202006.csv", DAY[0], b"Rank\n1\n"), (8, "notes.txt", DAY[0], b"x")]
    columns = ("raw_id", "source_list", "edition", "record_no", "rank", "name", "rmax")
    first = convert_editions(spark.createDataFrame(files, RAW), out)
    kept = (2, "2020", 202011, 1, "1", "", "125")
    assert rows_of(first.entries, *columns) == [(1, "2020", 202006, 1, "1", "Fir", None),
                                                (1, "2020", 202006, 2, "2", "Oak", None), kept]
    assert [r[0] for r in rows_of(first.rejected)] == [3, 4, 5, 6]

    # Content alone doesn't make a file new; a later modification time does, also if no record is left.
    files[0] = (1, "a_202006.CSV", DAY[1], b"Rank,Name\n")
    files[1] = (2, "_b_202011.xlsx", DAY[0], b"not opened again")
    second = spark.createDataFrame(files, RAW)
    assert rows_of(convert_editions(second, out).entries, *columns) == [kept]
    assert rows_of(convert_editions(second, out, force=True).entries, *columns) == []


def test_convert_needs_an_edition_file(spark):
    with pytest.raises(FileNotFoundError):
        convert_editions(spark.createDataFrame([(1, "notes.txt", DAY[0], b"x")], RAW), tempfile.mkdtemp(prefix="rankline-"))


@pytest.fixture(scope="module")
def tables(spark):
    """Three editions of one list; the middle one is delivered again, and a fourth is new."""
    header = ["System ID", "Processor Generation", "Country"]
    files = [(i, "l", f"l_{e}.csv", "csv", header, DAY[0], 0, "") for i, e in enumerate((202006, 202011, 202106), 1)]
    rows = [record(f, n, system_id=k, processor_generation=g, country="N/A") for f, n, k, g in [
        (1, 1, "1", "AMD"), (1, 2, "2", "AMD"), (2, 1, "1", "AMD"), (2, 2, "3", "Intel"), (3, 1, "1", "AMD")]]
    inbox = [(1, "l", "l_202011.tsv", DAY[1], "System ID\tProcessor Generation\tCountry\n1.0\tIntel\t\n4\tAMD\tPeru\n"),
             (2, "l", "l_202111.csv", DAY[1], "System ID,Processor Generation\n4,AMD\n")]
    return (spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA),
            spark.createDataFrame(inbox, INBOX))


def test_refresh_replaces_only_changed_files(spark, tables):
    out = tempfile.mkdtemp(prefix="rankline-refresh-")
    files, rows, inbox = tables
    assert refresh_loaded(files, rows, inbox.limit(0), out).count() == 5
    # Rows of files that are loaded already aren't read again.
    got = rows_of(refresh_loaded(files, rows.limit(0), inbox, out))
    assert got == rows_of(refresh_editions(files, rows, inbox)) and len(got) == 6
    assert rows_of(refresh_loaded(files, rows, inbox, out, force=True)) == got


def test_incremental_run_equals_a_rebuild(spark, tables):
    out = tempfile.mkdtemp(prefix="rankline-cohorts-")
    files, rows, inbox = tables
    columns = ("source", "file_ref", "change", "amd_server_count", "added", "dropped")
    assert rows_of(incremental_run(files, rows, inbox.limit(0), out), *columns) == [
        ("catalog", 1, "kept", 2, None, None), ("catalog", 2, "kept", 1, 0, 1), ("catalog", 3, "kept", 1, 0, 0)]
    want = [("catalog", 1, "kept", 2, None, None), ("catalog", 3, "kept", 1, 1, 1), ("inbox", 1, "replaced", 1, 1, 2),
            ("inbox", 2, "new", 1, 1, 1)]
    assert rows_of(incremental_run(files, rows.limit(0), inbox, out), *columns) == want
    assert rows_of(incremental_run(files, rows, inbox, out, force=True), *columns) == want
    assert rows_of(spark.read.parquet(f"{out}/manifest"), *columns) == want


def test_redelivery_changes(tables):
    got = rows_of(redelivery_changes(*tables))
    assert got == [(1, 2, "1", "processor_generation", "changed", "AMD", "Intel"),
                   (1, 2, "1", "system_id", "changed", "1", "1.0"), (1, 2, "3", "", "removed", None, None),
                   (1, 2, "4", "", "added", None, None)]


def test_each_delivery_of_a_file_has_its_own_changes(spark, tables):
    files, rows, _ = tables
    inbox = [(1, "l", "l_202011.csv", DAY[1], "System ID,Processor Generation,Country\n1,Intel,\n3,Intel,\n"),
             (2, "l", "l_202011.csv", DAY[2], "System ID,Processor Generation,Country\n1,AMD,Peru\n")]
    got = rows_of(redelivery_changes(files, rows, spark.createDataFrame(inbox, INBOX)))
    assert got == [(1, 2, "1", "processor_generation", "changed", "AMD", "Intel"),
                   (2, 2, "1", "country", "changed", "N/A", "Peru"), (2, 2, "3", "", "removed", None, None)]


def test_changed_contents_replace_a_file_delivered_at_the_same_time(spark, tables):
    from pyspark.sql import functions as F
    files, rows, inbox = tables
    out = tempfile.mkdtemp(prefix="rankline-contents-")
    refresh_loaded(files, rows, inbox, f"{out}/loaded")
    incremental_run(files, rows, inbox, f"{out}/cohorts")
    fixed = files.withColumn("checksum", F.when(F.col("file_id") == 3, F.lit("new")).otherwise(F.col("checksum")))
    rows = rows.withColumn("processor_generation", F.lit("AMD"))  # of file 3 only this is read again
    inbox = inbox.withColumn("content", F.when(F.col("delivery_id") == 2, F.lit("System ID,Processor Generation\n5,AMD\n6,AMD\n"))
                             .otherwise(F.col("content")))
    loaded = rows_of(refresh_loaded(fixed, rows, inbox, f"{out}/loaded"))
    assert loaded == rows_of(refresh_editions(fixed, rows, inbox))
    assert rows_of(incremental_run(fixed, rows, inbox, f"{out}/cohorts"), "file_ref", "source", "amd_server_count", "added") == [
        (1, "catalog", 2, None), (1, "inbox", 1, 1), (2, "inbox", 2, 2), (3, "catalog", 1, 1)]


def _merge_inputs(spark):
    files = spark.createDataFrame([edition(1, "a", "a_202006.csv", ["Rank", "Name"])], FILES_SCHEMA)
    rows = spark.createDataFrame([record(1, n, rank=str(n), name="Fir") for n in (1, 1, 2, 60_000)], ROWS_SCHEMA)
    parsed = parsed_deliveries(spark.createDataFrame([(1, "a", "a_202011.csv", DAY[0], "Rank,Name\n1,Oak\n")], INBOX))
    return merge_candidates(files, parsed).where("current").checkpoint(), rows, parsed


def test_merging_shuffles_records_once(spark):
    merged = current_rows(*_merge_inputs(spark))
    assert rows_of(merged, "source", "record_no", "name") == [("catalog", 1, "Fir"), ("catalog", 2, "Fir"),
                                                              ("catalog", 60_000, "Fir"), ("inbox", 1, "Oak")]
    assert shuffles_of(merged, "interconnect") == 1


def test_cohorts_are_found_without_shuffling_all_records(spark):
    assert shuffles_of(cohort_entries(current_rows(*_merge_inputs(spark), replays=True)), "interconnect") == 0


def test_only_repeated_records_are_shuffled_to_remove_replays(spark):
    files = spark.createDataFrame([edition(1, "a", "a_202006.csv", ["Rank", "Name"])], FILES_SCHEMA)
    rows = spark.createDataFrame([record(1, n, name="Fir") for n in (1, 2, None)], ROWS_SCHEMA)
    inbox = spark.createDataFrame([(1, "a", "a_202011.csv", DAY[0], "Rank,Name\n1,Oak\n")], INBOX)
    merged = merged_list_data(files, rows, inbox).rows
    assert shuffles_of(merged, "interconnect") == 0 and merged.count() == 4


def test_replays_count_once_and_differing_records_stay(spark):
    cells = [(1, "Fir"), (1, "Fir"), (1, "Oak"), (2, "Fir"), (None, "Fir"), (None, "Fir"), (3, None), (3, None)]
    rows = spark.createDataFrame([record(1, n, name=name) for n, name in cells], ROWS_SCHEMA)
    assert rows_of(without_replays(rows)) == rows_of(rows.distinct()) and without_replays(rows).count() == 5
