"""Loading of files that are large, oddly named or share an edition."""

from __future__ import annotations

import pytest

from helpers import FILES_SCHEMA, edition, shuffles_of
from rankline.sources import folder, ingest, workbooks
from rankline.sources.roles import ROLES


def _scan(spark, path, **files):
    for name, text in files.items():
        (path / f"{name}.csv").write_text(text)
    return folder.scan_editions(spark, str(path))


def test_long_fields_are_read(spark, tmp_path):
    rows = _scan(spark, tmp_path, perf_202106="Rank,Name\n1," + "x" * 200_000 + "\n", perf_202111="Rank,Name\n2,b\n")
    assert sorted((r.edition, len(r.name)) for r in rows.collect()) == [(202106, 200_000), (202111, 1)]


def test_files_that_spark_skips_are_reported(spark, tmp_path):
    with pytest.raises(ValueError, match="_perf_202106.csv"):
        _scan(spark, tmp_path, _perf_202106="Rank\n1\n", perf_202111="Rank\n2\n")


def test_lists_are_scanned_together(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x_202106.csv").write_text(f"Rank,Name\n1,{name}1\n")
    rows = folder.scan_editions(spark, {str(tmp_path / name): name for name in ("a", "b")})
    assert sorted((r.list_name, r.file_name, r.name) for r in rows.collect()) == \
        [("a", "x_202106.csv", "a1"), ("b", "x_202106.csv", "b1")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Union") == 0


def test_workbook_records_are_not_gathered_by_file(spark):
    sheet = spark.createDataFrame([("a_202106.xlsx", 1, ["Rank"]), ("a_202106.xlsx", 2, ["7"])], workbooks.SHEET_ROW)
    files = spark.createDataFrame([edition(1, "a", "a_202106.xlsx", ["Rank"])], FILES_SCHEMA)
    entries = workbooks.workbook_entries(sheet, files)
    assert [(r.record_no, r.rank) for r in entries.collect()] == [(1, "7")]
    assert shuffles_of(entries, "cells") == 0


def test_two_files_of_an_edition_stay(spark, tmp_path):
    def entries(name, rank):
        cells = [rank if r == "rank" else None for r in ROLES]
        schema = ", ".join(["delivery_id long, list_name string, file_name string, edition int, record_no int",
                            *[f"{r} string" for r in ROLES]])
        return spark.createDataFrame([(1, "l", name, 202606, 1, *cells)], schema)

    out = str(tmp_path / "entries")
    for name, rank in (("l_a_202606.csv", "1"), ("l_b_202606.csv", "2"), ("l_b_202606.csv", "3")):
        ingest.write_entries(entries(name, rank), out)
    assert sorted((r.file_name, r.rank) for r in spark.read.parquet(out).collect()) == \
        [("l_a_202606.csv", "1"), ("l_b_202606.csv", "3")]
