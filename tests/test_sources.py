"""Delivered texts, validation, the refresh merge and stored download pages."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile
from urllib.parse import urljoin

import pytest

from helpers import edition, record, rows_of, tables
from rankline.sources import ingest, pages, refresh, validate
from rankline.sources.inbox import iter_records, split_records
from rankline.sources.workbooks import NS, _shared_strings

INBOX_SCHEMA = "delivery_id bigint, list_name string, file_name string, delivered_at timestamp, content string"
T0 = dt.datetime(2026, 12, 1)


def test_split_records_handles_quotes_bom_and_line_ends():
    text = '\ufeffRank,Name,Computer\r\n1,"A, B","line\nbreak ""quoted"""\r\n\r\n2,,x\n'
    assert split_records(text, ",") == [["Rank", "Name", "Computer"], ["1", "A, B", 'line\nbreak "quoted"'],
                                         ["2", "", "x"]]
    assert split_records("Rank\tName\n1\tx\ty\n", "\t") == [["Rank", "Name"], ["1", "x", "y"]]


def test_ingest_binds_drifting_headers(spark):
    content = ("Prev. Rank,System Name,Rank,SiteID,Accelerator/Co-Processor Cores,Accelerator / Co-Processor,"
               "Nmax,Installation Year,Name\n3,Alpha,1,7,100,AMD Instinct MI250X,9,2024,ignored\n"
               '4,"Be,ta",2,8,,,,2023.0,other\n')
    tsv = "Rank\tYear\n1\t2022\n"
    inbox = spark.createDataFrame([(1, "l", "l_202506.csv", T0, content), (2, "l", "L_202606.TSV", T0, tsv)],
                                  INBOX_SCHEMA)
    got = {(r.delivery_id, r.record_no): r for r in ingest.ingest_inbox(inbox).collect()}
    a = got[(1, 1)]
    assert (a.rank, a.previous_rank, a.name, a.site_id, a.accelerator_cores, a.accelerator, a.year) == \
        ("1", "3", "Alpha", "7", "100", "AMD Instinct MI250X", "2024")
    b = got[(1, 2)]
    assert (b.name, b.accelerator, b.accelerator_cores, b.year, b.system_id) == ("Be,ta", "", "", "2023.0", None)
    assert (got[(2, 1)].rank, got[(2, 1)].year, got[(2, 1)].edition) == ("1", "2022", 202606)


def _catalog(spark):
    header = ["Rank", "Name", "Processor Generation"]
    files = [edition(10, "l", "l_202506.csv", header), edition(11, "l", "l_202511.csv", ["Rank", "Name"])]
    rows = [record(10, 1, rank="1", name="old"), record(11, 1, rank="1", name="keep")]
    return tables(spark, files, rows)


def test_validation_problems(spark):
    ef, lr = _catalog(spark)
    good = "Rank,Name,Processor Generation\n1,x,AMD\n"
    inbox = spark.createDataFrame([
        (1, None, "notes.tsv", T0, "Rank\tName\n"),
        (2, "l", "l_202606.csv", T0, good), (3, "l", "l_202606.tsv", T0, good.replace(",", "\t")),
        (4, "l", "l_202612.csv", T0, "Rank,Name\n1,x\n")], INBOX_SCHEMA)
    got = rows_of(validate.validate_editions(ef, lr, inbox), "source", "file_ref", "problem", "severity")
    assert got == [
        ("catalog", 11, "missing_generation", "warn"),
        ("inbox", 1, "missing_generation", "warn"), ("inbox", 1, "no_edition_date", "reject"),
        ("inbox", 1, "no_list_name", "reject"), ("inbox", 1, "no_records", "reject"),
        ("inbox", 2, "duplicate_edition", "warn"), ("inbox", 2, "stem_collision", "reject"),
        ("inbox", 3, "duplicate_edition", "warn"), ("inbox", 3, "stem_collision", "reject"),
        ("inbox", 4, "missing_generation", "warn")]


def test_refresh_replaces_whole_editions_and_skips_stale(spark):
    ef, lr = _catalog(spark)
    newer = dt.datetime(2027, 1, 1)
    inbox = spark.createDataFrame([
        (1, "l", "l_202506.tsv", newer, "Rank\tName\tProcessor Generation\n1\tnew\tAMD\n2\tnew2\tAMD\n"),
        (2, "l", "l_202511.csv", dt.datetime(2020, 1, 1), "Rank,Name\n1,stale\n"),
        (3, "l", "l_202606.csv", newer, "Rank,Name\n1,added\n")], INBOX_SCHEMA)
    merged = refresh.refresh_editions(ef, lr, inbox)
    assert rows_of(merged, "source", "file_ref", "record_no", "name") == [
        ("catalog", 11, 1, "keep"), ("inbox", 1, 1, "new"), ("inbox", 1, 2, "new2"), ("inbox", 3, 1, "added")]
    again = refresh.refresh_editions(ef, lr, inbox)
    assert rows_of(again) == rows_of(merged)


def test_refresh_tie_goes_to_the_catalog(spark):
    ef, lr = _catalog(spark)
    tie = spark.createDataFrame([(1, "l", "l_202506.tsv", dt.datetime(2026, 1, 1), "Rank\tName\n1\ttie\n")],
                                INBOX_SCHEMA)
    assert ("inbox", 1) not in {(r.source, r.file_ref) for r in refresh.refresh_editions(ef, lr, tie).collect()}


@pytest.mark.parametrize("raw", ["/a/download/x.xlsx", "download/x.XLSX", "https://f.example/b/download/y.xlsx",
                                 "../download/z.xlsx", "./download/w.xlsx", "//cdn.example/download/v.xlsx",
                                 "download/x.xlsx?v=2#top"])
def test_page_links_resolve_like_rfc3986(spark, raw):
    url = "https://lists.example/perf/2026/11/"
    df = spark.createDataFrame([(1, url, f'<a href="/">h</a> <a href="{raw}">w</a>')],
                               "page_id bigint, url string, html string")
    row = pages.page_links(df, r'href="([^"]*download/[^"]+\.xlsx[^"]*)"').first()
    assert (row.raw_link, row.link, row.found) == (raw, urljoin(url, raw), True)


def test_page_links_default(spark):
    df = spark.createDataFrame([(1, "https://x.example/p/", "<p>no link</p>")], "page_id bigint, url string, html string")
    row = pages.page_links(df, default_link="https://x.example/default.xlsx").first()
    assert (row.raw_link, row.link, row.found) == (None, "https://x.example/default.xlsx", False)


def test_page_links_on_generated_pages(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/link_pages.parquet")
    for r in pages.page_links(df).collect():
        assert r.link == (urljoin(r.url, r.raw_link) if r.found else None)


def test_header_override_binds_a_named_column(spark):
    from rankline.sources.inbox import bind_records, parsed_deliveries
    content = "Position,Rank,Name\n7,99,x\n"
    inbox = spark.createDataFrame([(1, "l", "l_202506.csv", T0, content)], INBOX_SCHEMA)
    default = bind_records(parsed_deliveries(inbox)).first()
    assert default["rank"] == "99"
    chosen = bind_records(parsed_deliveries(inbox), overrides={"rank": "Position"}).first()
    assert (chosen["rank"], chosen["name"]) == ("7", "x")


def _peak(run) -> int:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_splitting_a_text_makes_no_copy_of_it():
    text = 'a,"b\nc",d\r\ne,f\rg\n' * 50_000
    assert _peak(lambda: sum(1 for _ in iter_records(text, ","))) < len(text) / 2


def test_shared_strings_are_read_one_by_one():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS[1:-1]}">' + "<si><t>text</t></si>" * 50_000 + "</sst>")
    with zipfile.ZipFile(buf) as zf:
        assert _peak(lambda: sum(text == "text" for text in _shared_strings(zf))) < 2_000_000
