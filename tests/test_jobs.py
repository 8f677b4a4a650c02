"""Composite jobs write complete tables, also when a result is empty."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import edition, list_data, record
from rankline.plans import jobs
from rankline.sources.ingest import ingest_inbox, ingest_inbox_at
from rankline.sources.tables import load_list_data, read_table


def test_run_all_writes_every_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="rankline-run-")
    manifest = {r.table: r.rows for r in jobs.run_all(
        spark, read_table(spark, small_dir, "edition_files"), read_table(spark, small_dir, "list_rows"),
        read_table(spark, small_dir, "inbox_files"), out).collect()}
    assert manifest["quarantine"] >= 1
    for name in ("merge_log", "loaded/rows", "cohort", "cohort_manifest", "window_years", "latest_cohort",
                 "build_year_counts", "edition_transitions", "report/p9_model_breakdown"):
        assert name in manifest
    assert manifest["cohort_manifest"] == manifest["loaded/files"]
    cohort = spark.read.parquet(f"{out}/cohort")
    assert cohort.columns[:8] == ["rank", "name", "site", "country", "year", "processor", "processor_generation",
                                  "rmax"]


def test_cohort_total_and_summary_order(spark, small_dir):
    data = load_list_data(spark, small_dir)
    writer = jobs.TableWriter(spark, tempfile.mkdtemp(prefix="rankline-cohort-"))
    total = jobs.write_cohort_tables(data, writer)
    assert total == jobs.cohort_table(data).count()
    assert spark.read.parquet(f"{writer.out_dir}/cohort_total").first()[0] == total


def test_empty_latest_cohort_keeps_schema(spark):
    header = ["System ID", "Processor Generation", "Year"]
    files = [edition(1, "l", "a_202006.csv", header), edition(2, "l", "a_202011.csv", header)]
    rows = [record(1, 1, system_id="1", processor_generation="AMD", year="2024"),
            record(2, 1, system_id="1", processor_generation="Intel", year="2024")]
    data = list_data(spark, files, rows)
    writer = jobs.TableWriter(spark, tempfile.mkdtemp(prefix="rankline-empty-"))
    jobs.write_build_year_tables(data, writer)
    snap = spark.read.parquet(f"{writer.out_dir}/latest_cohort")
    assert snap.count() == 0 and "server_key" in snap.columns and "build_year" in snap.columns
    by_years = spark.read.parquet(f"{writer.out_dir}/latest_cohort_by_years")
    assert by_years.count() == 0 and "years" in by_years.columns
    assert spark.read.parquet(f"{writer.out_dir}/edition_transitions").where(F.col("dropped") == 1).count() == 1


def test_jobs_return_the_rows_they_wrote(spark, small_dir):
    data = load_list_data(spark, small_dir)
    pairs = [(jobs.cohort_table_at, jobs.cohort_table(data)), (jobs.build_year_tables_at, jobs.build_year_tables(data)),
             (ingest_inbox_at, ingest_inbox(read_table(spark, small_dir, "inbox_files")))]
    for job, want in pairs:
        got = job(spark, small_dir)
        assert got.dtypes == want.dtypes
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
