"""Churn between consecutive editions: which systems joined and left, by build year.

Both directions of the set difference come from one pass.  Every member
``(file, build_year, server_key)`` is tagged twice: as *current* in the pair
that ends at its file and as *previous* in the pair that starts there.  After a
``max`` of the two flags per (pair, year, key), sums give the set sizes, the
keys only in the current set (added) and only in the previous set (dropped).
This equals a full outer join of neighbouring sets without a join, and the
grouping key includes the server key, so no single task holds a whole edition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import build_year
from rankline.operators.base import built_within, cohort_years, recent_build_years, window_bounds
from rankline.operators.labels import gpu_records
from rankline.sources.tables import ListData, load_list_data

COUNT_COLUMNS = ("previous_count", "current_count", "added", "dropped", "net_change")


def _flags_per_key(data: ListData, members: DataFrame) -> DataFrame:
    """(pair, build_year, server_key, in_prev, in_cur) for every member of a consecutive pair."""
    nbr = data.files.select("file_id", "prev_file_id", "next_file_id")
    as_current = F.when(F.col("prev_file_id").isNotNull(),
                        F.struct(F.col("file_id").alias("pair"), F.lit(0).alias("in_prev"), F.lit(1).alias("in_cur")))
    as_previous = F.when(F.col("next_file_id").isNotNull(),
                         F.struct(F.col("next_file_id").alias("pair"), F.lit(1).alias("in_prev"), F.lit(0).alias("in_cur")))
    tagged = (members.join(nbr, "file_id")
              .select("build_year", "server_key", F.explode(F.array(as_current, as_previous)).alias("t"))
              .where(F.col("t").isNotNull())
              .select(F.col("t.pair").alias("current_file_id"), "build_year", "server_key", "t.in_prev", "t.in_cur"))
    return (tagged.groupBy("current_file_id", "build_year", "server_key")
            .agg(F.max("in_prev").alias("in_prev"), F.max("in_cur").alias("in_cur")))


def _counts(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("current_file_id", "build_year")
            .agg(F.sum("in_prev").cast("long").alias("previous_count"),
                 F.sum("in_cur").cast("long").alias("current_count"),
                 F.sum(F.col("in_cur") * (1 - F.col("in_prev"))).cast("long").alias("added"),
                 F.sum(F.col("in_prev") * (1 - F.col("in_cur"))).cast("long").alias("dropped"))
            .withColumn("net_change", F.col("current_count") - F.col("previous_count")))


def _describe_pairs(data: ListData, counts: DataFrame) -> DataFrame:
    cur = data.files.select(F.col("file_id").alias("current_file_id"), "list_name",
                            F.col("prev_file_id").alias("previous_file_id"),
                            F.col("prev_file_name").alias("previous_file_name"),
                            F.col("file_name").alias("current_file_name"),
                            F.col("edition").alias("current_edition"))
    return (cur.join(counts, "current_file_id")
            .select("list_name", "previous_file_id", "current_file_id", "previous_file_name",
                    "current_file_name", "current_edition", F.col("build_year").cast("int"), *COUNT_COLUMNS))


def cohort_members(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                   span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """(file_id, build_year, server_key) of cohort records in the recent window."""
    lo, hi = window_bounds(reference_year, span)
    return cohort_years(data, lo, hi).select("file_id", "build_year", "server_key")


def edition_transitions(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                        span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """Per consecutive pair of editions and window year: set sizes, added, dropped, net change."""
    flags = _flags_per_key(data, cohort_members(data, reference_year, span))
    return _describe_pairs(data, _counts(flags))


def gpu_members(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """Distinct (file_id, build_year, server_key) of AMD-accelerator records in the candidate years."""
    lo, hi = window_bounds(reference_year, span)
    return (gpu_records(data)
            .select("file_id", build_year("year").alias("build_year"), "server_key")
            .where(built_within(lo, hi))
            .distinct())


def gpu_transitions(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                    span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """As edition_transitions over AMD-accelerator systems, within the processor cohort's window."""
    flags = _flags_per_key(data, gpu_members(data, reference_year, span))
    window = recent_build_years(data, reference_year, span).select("list_name", "build_year")
    described = _describe_pairs(data, _counts(flags))
    return described.join(window, ["list_name", "build_year"], "left_semi").select(*described.columns)


def transition_members(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                       span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """Each window-year cohort system of a consecutive pair as added, dropped or kept."""
    flags = _flags_per_key(data, cohort_members(data, reference_year, span))
    status = (F.when((F.col("in_cur") == 1) & (F.col("in_prev") == 0), F.lit("added"))
              .when((F.col("in_cur") == 0) & (F.col("in_prev") == 1), F.lit("dropped"))
              .otherwise(F.lit("kept")))
    pairs = data.files.select(F.col("file_id").alias("current_file_id"), "list_name",
                              F.col("prev_file_id").alias("previous_file_id"))
    return (pairs.join(flags, "current_file_id")
            .select("list_name", "previous_file_id", "current_file_id", F.col("build_year").cast("int"),
                    "server_key", status.alias("status")))


def transition_totals(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                      span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """edition_transitions summed over build years, one row per consecutive pair."""
    keys = ["list_name", "previous_file_id", "current_file_id", "previous_file_name",
            "current_file_name", "current_edition"]
    return (edition_transitions(data, reference_year, span).groupBy(*keys)
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))


def edition_transitions_at(spark, base_dir: str) -> DataFrame:
    return edition_transitions(load_list_data(spark, base_dir))


def gpu_transitions_at(spark, base_dir: str) -> DataFrame:
    return gpu_transitions(load_list_data(spark, base_dir))


def transition_members_at(spark, base_dir: str) -> DataFrame:
    return transition_members(load_list_data(spark, base_dir))


def transition_totals_at(spark, base_dir: str) -> DataFrame:
    return transition_totals(load_list_data(spark, base_dir))
