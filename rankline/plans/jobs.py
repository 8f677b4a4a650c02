"""Composite jobs: cohort tables, build-year tables, report datasets, and the full run.

Each job writes Parquet tables under an output folder and returns a manifest
DataFrame (table name, path, row count).  In the full run the merged entry rows
are written once, as the loaded table, so every later dataset reads a pruned
Parquet scan instead of re-parsing and re-merging the deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.operators import breakdown, counts, topk, transitions, trends
from rankline.operators.base import built_within, cohort, files_with_window, recent_build_years, window_bounds
from rankline.functions.text import build_year as build_year_expr
from rankline.session import scratch_path
from rankline.sources.inbox import ParsedInbox, parsed_deliveries
from rankline.sources.refresh import merge_log, merged_list_data
from rankline.sources.validate import quarantine
from rankline.sources.roles import ROLES
from rankline.sources.tables import ListData, load_list_data, read_table

R = rules.DEFAULT_REFERENCE_YEAR
S = rules.DEFAULT_SPAN

# Columns shown first in written cohort tables; all other columns follow.
SUMMARY_FIRST = ("rank", "name", "site", "country", "year", "processor", "processor_generation", "rmax",
                 "file_name", "list_name")
COHORT_COLUMNS = ("file_id", "list_name", "file_name", "edition", "record_no", "server_key", *ROLES)


def summary_columns(df: DataFrame) -> DataFrame:
    """Reorder so the summary columns come first, keeping every other column after them."""
    first = [c for c in SUMMARY_FIRST if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def cohort_table(data: ListData) -> DataFrame:
    """Every cohort record with its cells unchanged, server key and file metadata."""
    rows = cohort(data, list(ROLES))
    meta = data.files.select("file_id", "list_name", "file_name", "edition")
    return rows.join(meta, "file_id").select(*COHORT_COLUMNS)


def latest_window_cohort(data: ListData, reference_year: int = R, span: int = S,
                         window: DataFrame | None = None) -> DataFrame:
    """The latest file's cohort records whose build year lies in its list's window (see ``files_with_window``)."""
    lo, hi = window_bounds(reference_year, span)
    rows = cohort(data.latest(), list(ROLES)).withColumn("build_year", build_year_expr("year"))
    latest = data.files.where("is_latest").select("file_id", "list_name", "file_name", "edition")
    window = files_with_window(data, reference_year, span, window)
    return (rows.where(built_within(lo, hi)).join(latest, "file_id").join(window, "file_id")
            .where(F.array_contains("window_years", F.col("build_year")))
            .select("file_id", "list_name", "file_name", "edition", "record_no", "server_key", "build_year",
                    *ROLES))


def build_year_tables(data: ListData, reference_year: int = R, span: int = S) -> DataFrame:
    """Rows of the latest window cohort snapshot (see ``write_build_year_tables``)."""
    return latest_window_cohort(data, reference_year, span)


class TableWriter:
    """Writes named tables under one folder and records a manifest."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.entries: list[tuple[str, str]] = []

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        path = f"{self.out_dir}/{name}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.entries.append((name, path))
        return path

    def write_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> None:
        """Write independent tables as concurrent Spark jobs.

        Each dataset is a small plan over the same prepared inputs; submitting
        a few at a time overlaps their per-job scheduling and keeps the
        executors busy.  Entries are recorded in the given order.
        """
        from concurrent.futures import ThreadPoolExecutor
        names = list(tables)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            paths = list(pool.map(lambda n: self._write_path(n, tables[n]), names))
        self.entries.extend(zip(names, paths))

    def _write_path(self, name: str, df: DataFrame) -> str:
        path = f"{self.out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return path

    def manifest(self) -> DataFrame:
        """(table, path, rows) of every written table, counted from the written files."""
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=4) as pool:
            sizes = list(pool.map(lambda e: self.spark.read.parquet(e[1]).count(), self.entries))
        rows = [(name, path, n) for (name, path), n in zip(self.entries, sizes)]
        return self.spark.createDataFrame(rows, "table string, path string, rows long")


def written_cohort(data: ListData, writer: TableWriter) -> ListData:
    """Write the cohort rows, one folder per edition with the summary columns first, unless ``data`` reads them already.

    Returns ``data`` reading them, so that everything else a run derives from the
    cohort starts from these rows.
    """
    if data.cohort_firsts is not None:
        return data
    rows = summary_columns(cohort_table(data))
    path = writer.write("cohort", rows.hint("rebalance", "list_name", "edition"), ("list_name", "edition"))
    return replace(data, cohort_firsts=writer.spark.read.schema(rows.schema).parquet(path))


def write_cohort_tables(data: ListData, writer: TableWriter) -> int:
    """Cohort rows per edition and the manifest, which counts them; returns the total cohort size."""
    path = writer.write("cohort_manifest", counts.cohort_manifest(written_cohort(data, writer)))
    total = int(writer.spark.read.parquet(path).agg(F.sum("amd_server_count")).first()[0] or 0)
    writer.write("cohort_total", writer.spark.createDataFrame([(total,)], "amd_server_count long"))
    return total


def write_build_year_tables(data: ListData, writer: TableWriter, reference_year: int = R, span: int = S) -> None:
    """Window years, the latest window cohort (twice, once under its years), counts and transitions.

    All of them are derived from the written cohort rows, and the snapshot from the
    written window years.
    """
    data, spark = written_cohort(data, writer), writer.spark
    window = spark.read.parquet(writer.write("window_years", recent_build_years(data, reference_year, span)))
    writer.write_all({"latest_cohort": summary_columns(latest_window_cohort(data, reference_year, span, window)),
                      "build_year_counts": counts.build_year_counts(data, reference_year, span),
                      "edition_transitions": transitions.edition_transitions(data, reference_year, span)})
    years = window.groupBy("list_name").agg(
        F.array_join(F.sort_array(F.collect_list("build_year"), asc=False), "_").alias("years"))
    snapshot = spark.read.parquet(f"{writer.out_dir}/latest_cohort")
    # A partitioned write of no rows leaves no file to carry the schema, so an
    # empty snapshot is written unpartitioned (with its years column).
    writer.write("latest_cohort_by_years", snapshot.join(years, "list_name"), () if snapshot.isEmpty() else ("years",))


def report_datasets(data: ListData, reference_year: int = R, span: int = S) -> dict[str, DataFrame]:
    """The data behind each report page, keyed ``p<page>_<dataset>``.

    Given tallied data (see ``counts.tallied``), only the two tables that show single
    systems of the latest editions read entry rows.
    """
    r, s = reference_year, span
    by_year = counts.build_year_counts(data, r, s)
    gpu_by_year = counts.gpu_build_year_counts(data, r, s)
    return {
        "p1_cohort_growth": trends.cohort_growth(data),
        "p1_latest_build_years": counts.latest_build_year_counts(data, r, s, by_year),
        "p1_build_year_trend": trends.dense_trend(by_year, "build_year"),
        "p2_gpu_growth": trends.gpu_growth(data),
        "p2_latest_gpu_build_years": counts.latest_build_year_counts(data, r, s, gpu_by_year),
        "p2_gpu_build_year_trend": trends.dense_trend(gpu_by_year, "build_year"),
        "p3_top_countries": counts.top_countries(data, r, s),
        "p3_country_trend": trends.dense_trend(counts.country_counts(data, r, s), "country",
                                               counts.top_countries(data, r, s)),
        "p4_ranked_interconnects": topk.ranked_interconnects(data),
        "p4_interconnect_trend": trends.interconnect_trend(data),
        "p4_top_year_interconnects": topk.top_year_interconnects(data, r, s),
        "p4_year_interconnect_trend": trends.dense_trend(
            counts.year_interconnect_counts(data, r, s).drop("build_year", "interconnect_family"), "combo_label",
            topk.top_year_interconnects(data, r, s)),
        "p5_accelerator_share_cohort": trends.accelerator_share_cohort(data),
        "p6_top_systems": topk.top_systems(data),
        "p7_cpu_vendor_share": trends.cpu_vendor_share(data),
        "p7_gpu_vendor_share": trends.gpu_vendor_share(data),
        "p7_top_manufacturers": counts.top_manufacturers(data),
        "p7_manufacturer_trend": trends.manufacturer_trend(data),
        "p8_accelerator_share_all": trends.accelerator_share_all(data),
        "p9_model_breakdown": breakdown.model_breakdown(data),
    }


def write_report_tables(data: ListData, writer: TableWriter, reference_year: int = R, span: int = S) -> None:
    datasets = report_datasets(data, reference_year, span)
    writer.write_all({f"report/{name}": df for name, df in datasets.items()})


def materialize(data: ListData, writer: TableWriter) -> ListData:
    """Write computed entry rows and files once and read them back as the jobs' input.

    Used for merged inputs, whose rows come from a union of parsed deliveries
    and catalogued rows: every later dataset then scans the written table.
    """
    rows_path = writer.write("loaded/rows", data.rows)
    files_path = writer.write("loaded/files", data.files)
    spark = writer.spark
    return ListData(files=spark.read.parquet(files_path), rows=spark.read.parquet(rows_path))


def report_tables(spark: SparkSession, data: ListData, out_dir: str, reference_year: int = R,
                  span: int = S) -> DataFrame:
    """Write every report dataset under ``out_dir``; returns the manifest."""
    writer = TableWriter(spark, out_dir)
    write_report_tables(counts.tallied(data, f"{writer.out_dir}/tallies"), writer, reference_year, span)
    return writer.manifest()


def run_all(spark: SparkSession, edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
            out_dir: str, reference_year: int = R, span: int = S) -> DataFrame:
    """Validate and merge the inbox, then write cohort, build-year and report tables, with one reference year.

    Rejected deliveries are listed in the ``quarantine`` table and never loaded.
    """
    writer = TableWriter(spark, out_dir)
    # Deliveries often lie in few partitions; dealt by id, they are parsed by more tasks.
    parsed_now = parsed_deliveries(inbox.repartition("delivery_id"))
    parsed = ParsedInbox(deliveries=spark.read.parquet(writer.write("parsed_inbox/deliveries", parsed_now.deliveries)),
                         records=spark.read.parquet(writer.write("parsed_inbox/records", parsed_now.records)))
    writer.write("quarantine", quarantine(edition_files, list_rows, inbox, parsed))
    writer.write("merge_log", merge_log(edition_files, inbox, parsed))
    merged = materialize(merged_list_data(edition_files, list_rows, inbox, parsed), writer)
    merged = counts.tallied(written_cohort(merged, writer), f"{writer.out_dir}/tallies")
    write_cohort_tables(merged, writer)
    write_build_year_tables(merged, writer, reference_year, span)
    write_report_tables(merged, writer, reference_year, span)
    return writer.manifest()


def _run(spark: SparkSession, job: str, fn: Callable[[str], DataFrame]) -> DataFrame:
    return fn(scratch_path(spark, job))


def cohort_table_at(spark, base_dir: str) -> DataFrame:
    """Write the cohort per edition, its manifest and its total; return the written cohort rows."""
    data = load_list_data(spark, base_dir)
    writer = TableWriter(spark, scratch_path(spark, "cohort_table"))
    write_cohort_tables(data, writer)
    return spark.read.schema(cohort_table(data).schema).parquet(f"{writer.out_dir}/cohort").select(*COHORT_COLUMNS)


def build_year_tables_at(spark, base_dir: str) -> DataFrame:
    """Write the window years, snapshot, counts and transitions; return the written snapshot rows."""
    data = load_list_data(spark, base_dir)
    writer = TableWriter(spark, scratch_path(spark, "build_year_tables"))
    write_build_year_tables(data, writer)
    return spark.read.parquet(f"{writer.out_dir}/latest_cohort").select(*build_year_tables(data).columns)


def report_tables_at(spark, base_dir: str) -> DataFrame:
    return _run(spark, "report_tables", lambda out: report_tables(spark, load_list_data(spark, base_dir), out))


def run_all_at(spark, base_dir: str) -> DataFrame:
    return _run(spark, "run_all", lambda out: run_all(
        spark, read_table(spark, base_dir, "edition_files"), read_table(spark, base_dir, "list_rows"),
        read_table(spark, base_dir, "inbox_files"), out))
