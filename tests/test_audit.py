"""Entries with wrong cells, and lists as they looked in the past; all entries are made up for the tests."""

from __future__ import annotations

import datetime as dt

from helpers import FILES_SCHEMA, ROWS_SCHEMA, edition, list_data, record, rows_of
from rankline.operators.audit import entry_audit
from rankline.plans.asof import catalog_as_of, file_versions, known_periods
from rankline.plans.incremental import incremental_run
from rankline.sources.inbox import parsed_deliveries
from rankline.sources.refresh import merge_candidates
from rankline.sources.tables import read_table

HEADER = ["Rank", "Previous Rank", "System ID", "Year", "Accelerator", "Accelerator Cores", "Total Cores", "Rmax", "Rpeak"]
INBOX = "delivery_id bigint, list_name string, file_name string, delivered_at timestamp, content string"
DAY = [dt.datetime(2022, 1, 1 + i) for i in range(9)]


def test_entries_that_contradict_themselves(spark):
    files = [edition(1, "l", "l_202011.csv", HEADER), edition(2, "m", "m_2.csv", [h for h in HEADER if h != "Accelerator"])]
    rows = [record(1, 1, system_id="1", rmax=" 12 ", rpeak="11.5", year="2020"), record(1, 2, system_id="2", rmax="12", rpeak="n/a"),
            record(1, 3, system_id="3", accelerator_cores="5", total_cores="4", accelerator="None"),
            record(1, 4, system_id="4", accelerator_cores="5", total_cores="5", accelerator="Radeon", year="2021"),
            record(1, 5, system_id="5", accelerator_cores="0", rmax="1e999", rpeak="2"),
            record(2, 1, system_id="1", accelerator_cores="5", year="2030")]
    got = rows_of(entry_audit(list_data(spark, files, [*rows, rows[0], rows[2]])), "file_id", "record_no", "problem", "value")
    assert got == [(1, 1, "rmax_above_rpeak", " 12 "), (1, 3, "accelerator_cores_above_total", "5"),
                   (1, 3, "cores_without_accelerator", "5"), (1, 4, "built_after_edition", "2021")]


def test_entries_that_contradict_the_edition_before(spark):
    files = [edition(i, "l", f"l_{e}.csv", HEADER) for i, e in enumerate((202006, 202011, 202106, 202206), 1)]
    files.append(edition(5, "l", "l_202211.csv", [h for h in HEADER if h != "System ID"]))
    rows = [record(1, 1, system_id="1", rank="1", year="2019"), record(1, 2, system_id="2", rank="2", year="2019"),
            record(1, 3, system_id="", rank="3", year="2001"),
            record(2, 1, system_id="1.0", rank="1", previous_rank="2", year="2018"), record(2, 2, system_id="1", year="1"),
            record(2, 3, system_id="2", rank="5", previous_rank="2.0", year="x"), record(2, 4, system_id="", year="2002"),
            record(3, 1, system_id="1", rank="4", previous_rank="9", year="2018"),
            record(3, 2, system_id="3", rank="2", previous_rank="1", year="2018"),
            record(4, 1, system_id="1", previous_rank="9", year="2017"), record(4, 2, system_id="2", year="2000"),
            record(5, 1, system_id="1", year="2016")]
    got = rows_of(entry_audit(list_data(spark, files, rows)), "file_id", "record_no", "problem", "value")
    assert got == [(2, 1, "build_year_changed", "2018"), (2, 1, "previous_rank_wrong", "2"),
                   (3, 1, "previous_rank_wrong", "9"), (4, 1, "build_year_changed", "2017")]


def test_growth_as_it_was_known(spark):
    header = ["System ID", "Processor Generation"]
    files = [(1, "l", "l_202006.csv", "csv", header, DAY[0], 0, "0"), (2, "l", "l_202106.csv", "csv", header, DAY[1], 0, "0")]
    rows = [record(f, n, system_id=str(n), processor_generation="AMD") for f, size in ((1, 2), (2, 3)) for n in range(size)]
    text = "System ID,Processor Generation\n" + "".join(f"{i},AMD\n" for i in range(6))
    inbox = [(7, "l", "l_202011.csv", DAY[3], text), (8, "l", "l_202006.tsv", DAY[5], text.replace(",", "\t")[:-6]),
             (9, "l", "l_202106.csv", DAY[1], text)]  # at the same time as the catalogued one, which counts
    got = catalog_as_of(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA),
                        spark.createDataFrame(inbox, INBOX))
    columns = ("source", "file_ref", "known_from", "known_to", "amd_server_count", "previous_file_ref", "previous_count", "growth_pct")
    assert rows_of(got, *columns) == sorted([
        ("catalog", 1, DAY[0], DAY[5], 2, None, None, None), ("catalog", 2, DAY[1], DAY[3], 3, 1, 2, 50.0),
        ("catalog", 2, DAY[3], None, 3, 7, 6, -50.0), ("inbox", 7, DAY[3], DAY[5], 6, 1, 2, 200.0),
        ("inbox", 7, DAY[5], None, 6, 8, 5, 20.0), ("inbox", 8, DAY[5], None, 5, None, None, None)], key=repr)


def test_the_present_state_equals_a_run_on_the_merged_files(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, t) for t in ("edition_files", "list_rows", "inbox_files")]
    now = catalog_as_of(*tables).where("known_to is null")
    manifest = incremental_run(*tables, str(tmp_path))
    same = ("source", "file_ref", "amd_server_count")
    assert rows_of(now, *same) == rows_of(manifest, *same)


def test_periods_equal_a_replay_of_all_moments(spark, odd_dir):
    files, inbox = read_table(spark, odd_dir, "edition_files"), read_table(spark, odd_dir, "inbox_files")
    versions = file_versions(merge_candidates(files, parsed_deliveries(inbox))).cache()
    periods = [r.asDict() for r in known_periods(versions).collect()]
    rows = [r.asDict() for r in versions.collect()]
    for moment in {r["valid_from"] for r in rows}:
        current = [r for r in rows if r["valid_from"] <= moment and (r["valid_to"] is None or moment < r["valid_to"])]
        for r in current:
            place = lambda x: (x["edition"], x["file_name"])
            before = max((x for x in current if x["list_name"] == r["list_name"] and place(x) < place(r)), key=place, default=None)
            held = [p for p in periods if (p["source"], p["file_ref"]) == (r["source"], r["file_ref"])
                    and p["known_from"] <= moment and (p["known_to"] is None or moment < p["known_to"])]
            assert len(held) == 1
            assert (held[0]["previous"] and tuple(held[0]["previous"])) == (before and (before["source"], before["file_ref"]))
