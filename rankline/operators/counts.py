"""Per-edition counts: manifests, build years, countries, interconnects, vendors.

Every count is an exact number of distinct systems (server keys).  Step order is
part of each definition: the cohort filters before deduplication, the
all-systems counts deduplicate first and label the first record.  Dense outputs
list every category for every file with zeros; sparse ones only non-zero rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.functions import classify, rules
from rankline.functions.text import build_year as build_year_expr
from rankline.functions.text import is_missing, trim_u
from rankline.operators.base import (FILE_META, all_firsts, attach_files, built_within, cohort, dense, files_with_window,
                                     first_records, has, keyed, recent_build_years, window_bounds)
from rankline.operators.labels import accelerator_vendor_col, cpu_text, gpu_records
from rankline.sources.tables import ListData, load_list_data

R = rules.DEFAULT_REFERENCE_YEAR
S = rules.DEFAULT_SPAN


# The labels that count tables group systems by: the cells each one reads, and its value, null in files without the role.
LABELS = {
    "build_year": (("year",), lambda: build_year_expr("year")),
    "country": (("country",), lambda: country_label()),
    "interconnect_family": (("interconnect_family",), lambda: F.when(
        has("interconnect_family"), classify.interconnect_group("interconnect_family"))),
    "accelerator_vendor": (("accelerator",), lambda: F.when(has("accelerator"), accelerator_vendor_col())),
    "cpu_vendor": (("processor_technology", "processor_generation", "processor"),
                   lambda: classify.cpu_vendor(cpu_text())),
    "manufacturer_group": (("manufacturer",), lambda: classify.manufacturer_group("manufacturer")),
}
COHORT_LABELS = ("build_year", "country", "interconnect_family", "accelerator_vendor")
SYSTEM_LABELS = ("accelerator_vendor", "cpu_vendor", "manufacturer_group")


def _labelled(kept: DataFrame, labels: Sequence[str], data: ListData) -> DataFrame:
    rows = kept.join(data.files.select("file_id", "roles"), "file_id") if labels else kept
    return rows.select("file_id", *[LABELS[name][1]().alias(name) for name in labels], F.lit(1).alias("systems"))


def _cells(labels: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(cell for name in labels for cell in LABELS[name][0]))


def cohort_systems(data: ListData, *labels: str) -> DataFrame:
    """(file_id, <labels>, systems): the cohort's systems with their labels, tallied already if ``data`` has a tally."""
    if data.cohort_tally is not None:
        return data.cohort_tally.select("file_id", *labels, "systems")
    return _labelled(cohort(data, _cells(labels)), labels, data)


def all_systems(data: ListData, *labels: str) -> DataFrame:
    """As ``cohort_systems``, for every file's deduplicated systems."""
    if data.system_tally is not None:
        return data.system_tally.select("file_id", *labels, "systems")
    return _labelled(all_firsts(data, _cells(labels)), labels, data)


def tallied(data: ListData, folder: str) -> ListData:
    """Write what a run's count tables, trends and top-k tables have in common, and return ``data`` reading it.

    The rows are deduplicated once for the cohort and once for all systems.  Each
    pass labels its systems in every way at once and keeps only their numbers, some
    thousand rows per file at most.
    """
    spark = data.rows.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def tally(systems: DataFrame, labels: Sequence[str]) -> DataFrame:
        return systems.groupBy("file_id", *labels).agg(F.sum("systems").alias("systems"))

    data = replace(data, files=written(data.files, "files"))
    with ThreadPoolExecutor(max_workers=3) as pool:
        tables = [pool.submit(written, df, name) for name, df in {
            "cohort_tally": tally(cohort_systems(data, *COHORT_LABELS), COHORT_LABELS),
            "system_tally": tally(all_systems(data, *SYSTEM_LABELS), SYSTEM_LABELS),
            "gpu_records": gpu_records(data)}.items()]
    cohort_tally, system_tally, accelerated = [table.result() for table in tables]
    return replace(data, cohort_tally=cohort_tally, system_tally=system_tally, gpu_records=accelerated)


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("file_id", *keys).agg(F.sum("systems").cast("long").alias("server_count"))


def _sparse(data: ListData, counts: DataFrame, *keys: str) -> DataFrame:
    return attach_files(counts, data).select(*FILE_META, *keys, "server_count")


def dedupe_servers(data: ListData) -> DataFrame:
    """The first record of each system within every edition file."""
    kept = (data.firsts.select("file_id", "server_key", "record_no") if data.firsts is not None else
            keyed(data).groupBy("file_id", "server_key").agg(F.min("record_no").alias("record_no")))
    return attach_files(kept, data, ("file_id", "list_name", "edition")).select(
        "file_id", "list_name", "edition", "server_key", "record_no")


def kept_records(data: ListData, cols: Sequence[str]) -> DataFrame:
    """Cells ``cols`` of each system's first record per file, with file roles."""
    first = all_firsts(data, list(cols))
    return first.join(data.files.select("file_id", "list_name", "roles", "is_latest"), "file_id")


def cohort_manifest(data: ListData) -> DataFrame:
    """Cohort size of every file, 0 for an empty cohort."""
    sizes = _count(cohort_systems(data)).withColumnRenamed("server_count", "amd_server_count")
    return (data.files.select(*FILE_META).join(sizes, "file_id", "left")
            .withColumn("amd_server_count", F.coalesce("amd_server_count", F.lit(0)).cast("long")))


def gpu_manifest(data: ListData) -> DataFrame:
    """Distinct systems with an AMD accelerator in every file, zeros included."""
    keys = gpu_records(data).select("file_id", "server_key").distinct()
    sizes = keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("amd_gpu_count"))
    return (data.files.select(*FILE_META).join(sizes, "file_id", "left")
            .withColumn("amd_gpu_count", F.coalesce("amd_gpu_count", F.lit(0)).cast("long")))


def build_year_counts(data: ListData, reference_year: int = R, span: int = S) -> DataFrame:
    """Cohort systems per file and window build year, sparse."""
    return _sparse(data, window_counts(data, "build_year", reference_year=reference_year, span=span), "build_year")


def gpu_build_year_counts(data: ListData, reference_year: int = R, span: int = S) -> DataFrame:
    """AMD-accelerator systems per file and build year in the processor cohort's window.

    Records are filtered to the window first, then each key keeps its first
    remaining record, whose build year it is counted under.
    """
    lo, hi = window_bounds(reference_year, span)
    rows = (gpu_records(data)
            .withColumn("build_year", build_year_expr("year"))
            .where(built_within(lo, hi))
            .join(files_with_window(data, reference_year, span), "file_id")
            .where(F.array_contains("window_years", F.col("build_year"))))
    first = first_records(rows, ["build_year"]).withColumn("systems", F.lit(1))
    return _sparse(data, _count(first, "build_year"), "build_year")


def latest_build_year_counts(data: ListData, reference_year: int = R, span: int = S,
                             counts: DataFrame | None = None) -> DataFrame:
    """Per list, the build-year counts of the newest edition that has any."""
    from pyspark.sql import Window
    counts = build_year_counts(data, reference_year, span) if counts is None else counts
    top = F.max("edition").over(Window.partitionBy("list_name"))
    return counts.withColumn("_top", top).where(F.col("edition") == F.col("_top")).drop("_top")


def country_label():
    return F.when(is_missing("country"), F.lit(rules.UNKNOWN)).otherwise(F.col("country"))


def window_counts(data: ListData, *labels: str, reference_year: int = R, span: int = S) -> DataFrame:
    """(file_id, <labels>, server_count): cohort systems of the window's build years, counted by their labels."""
    lo, hi = window_bounds(reference_year, span)
    rows = cohort_systems(data, *dict.fromkeys(["build_year", *labels]))
    return _count(rows.where(F.col("build_year").between(lo, hi)), *labels)


def top_countries(data: ListData, reference_year: int = R, span: int = S, n: int = 10) -> DataFrame:
    """Per list, the n countries with most window cohort systems in its latest file."""
    from rankline.operators.topk import ranked
    latest = data.latest()
    counts = _sparse(latest, window_counts(latest, "country", reference_year=reference_year, span=span), "country")
    return ranked(counts, "country", n).select("list_name", "position", "country", "server_count")


def country_counts(data: ListData, reference_year: int = R, span: int = S, n: int = 10) -> DataFrame:
    """Window cohort systems per file and top country of its list, sparse."""
    counts = _sparse(data, window_counts(data, "country", reference_year=reference_year, span=span), "country")
    top = top_countries(data, reference_year, span, n).select("list_name", "country")
    return counts.join(top, ["list_name", "country"], "left_semi").select(*FILE_META, "country", "server_count")


def interconnect_counts(data: ListData) -> DataFrame:
    """Cohort systems of any build year per file and interconnect group, sparse."""
    rows = cohort_systems(data, "interconnect_family").where("interconnect_family is not null")
    return _sparse(data, _count(rows, "interconnect_family"), "interconnect_family")


def year_interconnect_counts(data: ListData, reference_year: int = R, span: int = S) -> DataFrame:
    """Window cohort systems per file, build year and interconnect group, sparse."""
    counts = window_counts(data, "build_year", "interconnect_family", reference_year=reference_year, span=span)
    label = F.concat(F.col("build_year").cast("string"), F.lit(" | "), F.col("interconnect_family"))
    return _sparse(data, counts.where("interconnect_family is not null").withColumn("combo_label", label),
                   "build_year", "interconnect_family", "combo_label")


def _vendor_counts(data: ListData, rows: DataFrame, column: str, categories: Sequence[str]) -> DataFrame:
    counts = _count(rows, column)
    return dense(data.files, column, categories, counts)


def accelerator_vendor_counts(data: ListData) -> DataFrame:
    """Cohort systems per file by accelerator vendor, all five vendors, zeros included."""
    return _vendor_counts(data, cohort_systems(data, "accelerator_vendor"), "accelerator_vendor", rules.ACCELERATOR_VENDORS)


def accelerator_vendor_counts_all(data: ListData) -> DataFrame:
    """All deduplicated systems per file by accelerator vendor, zeros included."""
    return _vendor_counts(data, all_systems(data, "accelerator_vendor"), "accelerator_vendor", rules.ACCELERATOR_VENDORS)


def cpu_vendor_counts(data: ListData) -> DataFrame:
    """All deduplicated systems per file by processor vendor, zeros included."""
    return _vendor_counts(data, all_systems(data, "cpu_vendor"), "cpu_vendor", rules.CPU_VENDORS)


def gpu_vendor_counts(data: ListData) -> DataFrame:
    """Deduplicated accelerated systems per file by GPU-market vendor, zeros included."""
    rows = all_systems(data, "accelerator_vendor").withColumn("gpu_vendor", classify.gpu_vendor("accelerator_vendor"))
    return _vendor_counts(data, rows, "gpu_vendor", rules.GPU_VENDORS)


def top_manufacturers(data: ListData, n: int = 10) -> DataFrame:
    """Per list, the n largest manufacturer groups among its latest file's systems."""
    from rankline.operators.topk import ranked
    latest = data.latest()
    counts = _sparse(latest, _count(all_systems(latest, "manufacturer_group"), "manufacturer_group"), "manufacturer_group")
    return ranked(counts, "manufacturer_group", n).select("list_name", "position", "manufacturer_group",
                                                         "server_count")


def manufacturer_counts(data: ListData, n: int = 10) -> DataFrame:
    """Deduplicated systems per file for each top manufacturer group of its list, zeros included."""
    counts = _count(all_systems(data, "manufacturer_group"), "manufacturer_group")
    top = top_manufacturers(data, n).select("list_name", "manufacturer_group")
    grid = data.files.select(*FILE_META).join(top, "list_name")
    return (grid.join(counts, ["file_id", "manufacturer_group"], "left")
            .withColumn("server_count", F.coalesce("server_count", F.lit(0)).cast("long"))
            .select(*FILE_META, "manufacturer_group", "server_count"))


def category_counts(data: ListData, categories: Sequence[str] = rules.DEFAULT_SEGMENTS,
                    label: Column | None = None, cells: Sequence[str] = ("segment",),
                    role: str | None = "segment") -> DataFrame:
    """Deduplicated systems per file for each listed category, every category listed, zeros included.

    ``label`` classifies a system's first record (built from the entry cells
    ``cells``); by default it is the segment trimmed of Unicode white space.
    Records whose label is null or not listed count nowhere; files without
    ``role`` count nothing.
    """
    if label is None:
        label = F.when(~is_missing("segment"), trim_u("segment"))
    rows = kept_records(data, list(cells))
    if role is not None:
        rows = rows.where(has(role))
    return _vendor_counts(data, rows.select("file_id", label.alias("category"), F.lit(1).alias("systems")), "category", list(categories))


def dedupe_servers_at(spark, base_dir: str) -> DataFrame:
    return dedupe_servers(load_list_data(spark, base_dir))


def cohort_manifest_at(spark, base_dir: str) -> DataFrame:
    return cohort_manifest(load_list_data(spark, base_dir))


def gpu_manifest_at(spark, base_dir: str) -> DataFrame:
    return gpu_manifest(load_list_data(spark, base_dir))


def build_year_counts_at(spark, base_dir: str) -> DataFrame:
    return build_year_counts(load_list_data(spark, base_dir))


def gpu_build_year_counts_at(spark, base_dir: str) -> DataFrame:
    return gpu_build_year_counts(load_list_data(spark, base_dir))


def latest_build_year_counts_at(spark, base_dir: str) -> DataFrame:
    return latest_build_year_counts(load_list_data(spark, base_dir))


def country_counts_at(spark, base_dir: str) -> DataFrame:
    return country_counts(load_list_data(spark, base_dir))


def top_countries_at(spark, base_dir: str) -> DataFrame:
    return top_countries(load_list_data(spark, base_dir))


def interconnect_counts_at(spark, base_dir: str) -> DataFrame:
    return interconnect_counts(load_list_data(spark, base_dir))


def year_interconnect_counts_at(spark, base_dir: str) -> DataFrame:
    return year_interconnect_counts(load_list_data(spark, base_dir))


def accelerator_vendor_counts_at(spark, base_dir: str) -> DataFrame:
    return accelerator_vendor_counts(load_list_data(spark, base_dir))


def accelerator_vendor_counts_all_at(spark, base_dir: str) -> DataFrame:
    return accelerator_vendor_counts_all(load_list_data(spark, base_dir))


def cpu_vendor_counts_at(spark, base_dir: str) -> DataFrame:
    return cpu_vendor_counts(load_list_data(spark, base_dir))


def gpu_vendor_counts_at(spark, base_dir: str) -> DataFrame:
    return gpu_vendor_counts(load_list_data(spark, base_dir))


def top_manufacturers_at(spark, base_dir: str) -> DataFrame:
    return top_manufacturers(load_list_data(spark, base_dir))


def manufacturer_counts_at(spark, base_dir: str) -> DataFrame:
    return manufacturer_counts(load_list_data(spark, base_dir))


def category_counts_at(spark, base_dir: str) -> DataFrame:
    return category_counts(load_list_data(spark, base_dir))


def recent_build_years_at(spark, base_dir: str) -> DataFrame:
    return recent_build_years(load_list_data(spark, base_dir))
