"""Shared building blocks: keyed entries, first-record dedupe, cohort and window.

Skew notes.  A site or a blank id can hold a large share of all rows, so the
key ``(file_id, server_key)`` can be hot.  First-record dedupe is therefore an
aggregation (``min`` over ``(record_no, cells)``), which Spark combines on the
map side before the shuffle, never a window that would sort a whole hot group in
one task.  Per-file results are aggregated before they meet any small table, so
joins on low-cardinality keys (list, build year) only ever see aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.functions import rules
from rankline.functions.text import build_year, pattern, server_key
from rankline.sources.tables import ListData

FILE_META = ("file_id", "list_name", "file_name", "edition")


def has(role: str) -> Column:
    """The row's file has ``role`` (``roles`` must be in scope)."""
    return F.array_contains(F.col("roles"), role)


def with_server_key(df: DataFrame) -> DataFrame:
    """Add ``server_key``, chosen per file from the roles it has."""
    return df.withColumn("server_key", server_key(has("system_id"), has("site_id"), has("name")))


def keyed(data: ListData) -> DataFrame:
    """All entry rows (replays included) with file metadata and server key."""
    return with_server_key(data.entries())


def first_records(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("file_id", "server_key")) -> DataFrame:
    """Keep, per ``keys``, the cells ``cols`` of the record with the lowest ``record_no``.

    Exact replays collapse too, since they carry equal cells.  The ``min`` over a
    struct is a partial aggregate, so hot keys are reduced on the map side.
    """
    extra = [c for c in cols if c not in keys and c != "record_no"]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct("record_no", *extra)).alias("_first"))
            .select(*keys, "_first.*"))


def cohort_condition() -> Column:
    """The cohort rule: the processor generation names the whole word AMD."""
    return F.coalesce(F.col("processor_generation").rlike(pattern(rules.AMD_WORD)), F.lit(False))


def cohort(data: ListData, cols: Sequence[str] = ()) -> DataFrame:
    """Cohort records: rows passing the cohort rule, then the first record per server key.

    Returns file_id, server_key, record_no and ``cols`` (entry or file columns).
    """
    if data.cohort_firsts is not None:
        return data.cohort_firsts.select("file_id", "server_key", "record_no", *cols)
    rows = keyed(data).where(cohort_condition())
    return first_records(rows, list(cols))


def all_firsts(data: ListData, cols: Sequence[str]) -> DataFrame:
    """First record per (file, server key) over all rows, with cells ``cols``."""
    if data.firsts is not None:
        return data.firsts.select("file_id", "server_key", "record_no", *cols)
    return first_records(keyed(data), list(cols))


def cohort_years(data: ListData, lo: int, hi: int) -> DataFrame:
    """Cohort records whose build year lies in ``[lo, hi]``: file_id, server_key, build_year.

    Within the candidate years, a year of a cohort record is by definition a
    year found in its list's cohort, so the window needs no join here.
    """
    return (cohort(data, ["year"])
            .withColumn("build_year", build_year("year"))
            .where(built_within(lo, hi))
            .select("file_id", "server_key", "record_no", "build_year"))


def built_within(lo: int, hi: int) -> Column:
    """``build_year`` lies in ``[lo, hi]``; as a list, since two comparisons would each read the year's text again."""
    return F.col("build_year").isin(*range(lo, hi + 1))


def window_bounds(reference_year: int, span: int) -> tuple[int, int]:
    if span < 1:
        raise ValueError("span must be at least 1")
    return reference_year - span + 1, reference_year


def recent_build_years(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                       span: int = rules.DEFAULT_SPAN) -> DataFrame:
    """Per list, the candidate years found in its cohort, newest first; all candidates if none is.

    Columns: list_name, build_year, seq, found.
    """
    lo, hi = window_bounds(reference_year, span)
    years = (cohort_years(data, lo, hi) if data.cohort_tally is None else
             data.cohort_tally.where(F.col("build_year").between(lo, hi)))
    found = (years.join(data.files.select("file_id", "list_name"), "file_id")
             .select("list_name", "build_year").distinct().withColumn("found", F.lit(True)))
    lists = data.files.select("list_name").distinct()
    candidates = lists.select("list_name", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("build_year"))
    per_list = F.max("found").over(_by_list())
    return (candidates.join(found, ["list_name", "build_year"], "left")
            .withColumn("found", F.coalesce("found", F.lit(False)))
            .withColumn("_any", per_list)
            .where(F.col("found") | ~F.col("_any"))
            .withColumn("seq", F.row_number().over(_by_list().orderBy(F.desc("build_year"))).cast("int"))
            .select("list_name", F.col("build_year").cast("int"), "seq", "found"))


def files_with_window(data: ListData, reference_year: int = rules.DEFAULT_REFERENCE_YEAR,
                      span: int = rules.DEFAULT_SPAN, window: DataFrame | None = None) -> DataFrame:
    """file_id with ``window_years``, the array of its list's window years.

    Carrying the window on the (small) file table lets row-level filters test
    ``array_contains`` after the usual join on file_id, instead of joining rows
    on the few distinct (list, year) keys, which would skew.  ``window`` may hold the
    result of ``recent_build_years``.
    """
    years = ((recent_build_years(data, reference_year, span) if window is None else window)
             .groupBy("list_name").agg(F.collect_list("build_year").alias("window_years")))
    return data.files.select("file_id", "list_name").join(years, "list_name").select("file_id", "window_years")


def _by_list():
    from pyspark.sql import Window
    return Window.partitionBy("list_name")


def attach_files(df: DataFrame, data: ListData, cols: Sequence[str] = FILE_META) -> DataFrame:
    """Join aggregated per-file rows with file metadata."""
    return data.files.select(*cols).join(df, "file_id")


def dense(files: DataFrame, category: str, categories: Sequence[str], counts: DataFrame,
          value: str = "server_count") -> DataFrame:
    """Every file times every listed category, with counts or 0.

    The category list is exploded per file (a generator, not a join), then the
    aggregated counts are joined on (file_id, category).
    """
    grid = files.select(*FILE_META, F.explode(F.array(*[F.lit(c) for c in categories])).alias(category))
    return (grid.join(counts, ["file_id", category], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))
            .select(*FILE_META, category, value))
