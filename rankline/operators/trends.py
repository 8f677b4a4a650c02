"""Growth, shares and dense trends over consecutive editions.

All inputs here are already aggregated per file (a few rows per file and
category), so windows over (list, series) ordered by edition position are cheap:
their partitions hold one row per edition file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import growth_label, share_label
from rankline.operators import counts as C
from rankline.operators import topk
from rankline.operators.base import FILE_META
from rankline.sources.tables import ListData, load_list_data


def with_growth(df: DataFrame, data: ListData, value: str, series: tuple[str, ...] = ()) -> DataFrame:
    """Add previous_count, growth and growth_pct: ``value`` against the previous file of its list."""
    seq = data.files.select("file_id", "edition_seq")
    w = Window.partitionBy("list_name", *series).orderBy("edition_seq")
    out = df.join(seq, "file_id").withColumn("previous_count", F.lag(value).over(w).cast("long"))
    label, pct = growth_label(F.col(value), F.col("previous_count"))
    return out.withColumn("growth", label).withColumn("growth_pct", pct).drop("edition_seq")


def cohort_growth(data: ListData) -> DataFrame:
    """Cohort size per file with its change on the previous file of the list."""
    return with_growth(C.cohort_manifest(data), data, "amd_server_count").select(
        *FILE_META, "amd_server_count", "previous_count", "growth", "growth_pct")


def gpu_growth(data: ListData) -> DataFrame:
    """AMD-accelerator system count per file with its change on the previous file."""
    return with_growth(C.gpu_manifest(data), data, "amd_gpu_count").select(
        *FILE_META, "amd_gpu_count", "previous_count", "growth", "growth_pct")


def manufacturer_trend(data: ListData, n: int = 10) -> DataFrame:
    """Top manufacturer group counts per file with their change on the previous file."""
    return with_growth(C.manufacturer_counts(data, n), data, "server_count", ("manufacturer_group",)).select(
        *FILE_META, "manufacturer_group", "server_count", "growth", "growth_pct")


def cohort_country_share(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                         span: int = rules.DEFAULT_SPAN, n: int = 10) -> DataFrame:
    """Each top country's share of every file's window cohort, and its change in percentage points.

    The top countries are those of the list's latest file.  Rows are counted once
    by file and country; totals and shares come from these counts.
    """
    counts = C.window_counts(data, "country", reference_year=reference_year, span=span)
    totals = counts.groupBy("file_id").agg(F.sum("server_count").alias("total"))
    top = C.top_countries(data, reference_year, span, n).select("list_name", "country")
    before = Window.partitionBy("list_name", "country").orderBy("edition_seq")
    share = F.when(F.col("total") > 0, F.col("server_count") / F.col("total") * 100).otherwise(F.lit(0.0))
    return (data.files.select(*FILE_META, "edition_seq").join(top, "list_name").join(totals, "file_id", "left")
            .join(counts, ["file_id", "country"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("server_count", "total")})
            .withColumn("share_pct", share)
            .withColumn("change_points", F.col("share_pct") - F.lag("share_pct").over(before))
            .select("file_id", "list_name", "file_name", "edition", "country", "server_count", "total", "share_pct",
                    "change_points"))


def with_share(df: DataFrame, category: str, categories: tuple[str, ...]) -> DataFrame:
    """Keep ``categories``; add total over them, share and share_pct."""
    kept = df.where(F.col(category).isin(*categories))
    total = F.sum("server_count").over(Window.partitionBy("file_id")).cast("long")
    out = kept.withColumn("total", total)
    label, pct = share_label(F.col("server_count"), F.col("total"))
    return out.withColumn("share", label).withColumn("share_pct", pct)


def _stacked(df: DataFrame, data: ListData, categories: tuple[str, ...]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("vendor"))
    w = Window.partitionBy("file_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    shared = with_share(df.withColumnRenamed("accelerator_vendor", "vendor"), "vendor", categories)
    stacked = shared.withColumn("offset", F.coalesce(F.sum("server_count").over(w), F.lit(0)).cast("long"))
    return with_growth(stacked, data, "server_count", ("vendor",)).select(
        *FILE_META, "vendor", "server_count", "total", "share", "share_pct", "offset", "growth", "growth_pct")


def accelerator_share_cohort(data: ListData) -> DataFrame:
    """Each accelerator vendor's share of the cohort's accelerated systems, offset and growth."""
    return _stacked(C.accelerator_vendor_counts(data), data, rules.ACCELERATED_VENDORS)


def accelerator_share_all(data: ListData) -> DataFrame:
    """Each accelerator vendor's share of all accelerated systems, offset and growth."""
    return _stacked(C.accelerator_vendor_counts_all(data), data, rules.ACCELERATED_VENDORS)


def gpu_vendor_share(data: ListData) -> DataFrame:
    """Each GPU-market vendor's share of the accelerated systems per file."""
    return with_share(C.gpu_vendor_counts(data), "gpu_vendor", rules.GPU_VENDORS).select(
        *FILE_META, "gpu_vendor", "server_count", "total", "share", "share_pct")


def cpu_vendor_share(data: ListData) -> DataFrame:
    """Each processor vendor's share of the deduplicated systems per file."""
    return with_share(C.cpu_vendor_counts(data), "cpu_vendor", rules.CPU_VENDORS).select(
        *FILE_META, "cpu_vendor", "server_count", "total", "share", "share_pct")


def dense_trend(counts: DataFrame, label: str, series: DataFrame | None = None) -> DataFrame:
    """Align series to the files present in ``counts``, filling gaps with 0.

    Editions of a list are its files with at least one row; series are the
    ``series`` labels of the list (default: all labels in ``counts``) that have
    at least one row.  The grid is per list: editions joined to series on
    list_name, then the counts left-joined.
    """
    present = counts.select("list_name", label).distinct()
    chosen = present if series is None else series.select("list_name", label).join(
        present, ["list_name", label], "left_semi")
    editions = counts.select(*FILE_META).distinct()
    grid = editions.join(chosen, "list_name")
    return (grid.join(counts.select("file_id", label, "server_count"), ["file_id", label], "left")
            .withColumn("server_count", F.coalesce("server_count", F.lit(0)).cast("long"))
            .select(*FILE_META, label, "server_count"))


def country_trend(data: ListData) -> DataFrame:
    """Top countries' cohort counts over every edition present in the country counts."""
    return dense_trend(C.country_counts(data), "country", C.top_countries(data))


def interconnect_trend(data: ListData) -> DataFrame:
    """Latest cohort's interconnect families over every edition present in the counts."""
    return dense_trend(C.interconnect_counts(data), "interconnect_family", topk.ranked_interconnects(data))


def year_interconnect_trend(data: ListData) -> DataFrame:
    """Top build-year and interconnect pairs over every edition present in the counts."""
    return dense_trend(C.year_interconnect_counts(data).drop("build_year", "interconnect_family"),
                       "combo_label", topk.top_year_interconnects(data))


def dense_build_year_trend(data: ListData) -> DataFrame:
    """Cohort build-year counts over every edition present, each window year a series."""
    return dense_trend(C.build_year_counts(data), "build_year")


def cohort_growth_at(spark, base_dir: str) -> DataFrame:
    return cohort_growth(load_list_data(spark, base_dir))


def gpu_growth_at(spark, base_dir: str) -> DataFrame:
    return gpu_growth(load_list_data(spark, base_dir))


def manufacturer_trend_at(spark, base_dir: str) -> DataFrame:
    return manufacturer_trend(load_list_data(spark, base_dir))


def accelerator_share_cohort_at(spark, base_dir: str) -> DataFrame:
    return accelerator_share_cohort(load_list_data(spark, base_dir))


def accelerator_share_all_at(spark, base_dir: str) -> DataFrame:
    return accelerator_share_all(load_list_data(spark, base_dir))


def gpu_vendor_share_at(spark, base_dir: str) -> DataFrame:
    return gpu_vendor_share(load_list_data(spark, base_dir))


def cpu_vendor_share_at(spark, base_dir: str) -> DataFrame:
    return cpu_vendor_share(load_list_data(spark, base_dir))


def country_trend_at(spark, base_dir: str) -> DataFrame:
    return country_trend(load_list_data(spark, base_dir))


def interconnect_trend_at(spark, base_dir: str) -> DataFrame:
    return interconnect_trend(load_list_data(spark, base_dir))


def year_interconnect_trend_at(spark, base_dir: str) -> DataFrame:
    return year_interconnect_trend(load_list_data(spark, base_dir))


def dense_build_year_trend_at(spark, base_dir: str) -> DataFrame:
    return dense_build_year_trend(load_list_data(spark, base_dir))


def cohort_country_share_at(spark, base_dir: str) -> DataFrame:
    return cohort_country_share(load_list_data(spark, base_dir))
