"""Checks on catalogued files and inbox deliveries before they are loaded.

Problems with severity ``reject`` quarantine a delivery: it is never loaded.
All checks are per-file aggregates and window counts over the (small) file
tables; records are only counted, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions.text import edition_key, file_stem
from rankline.session import scratch_path
from rankline.sources.inbox import ParsedInbox, parsed_deliveries
from rankline.sources.roles import bound_roles
from rankline.sources.tables import read_table

REJECT = ("no_records", "no_list_name", "no_edition_date", "stem_collision")
PROBLEMS = ("no_records", "no_list_name", "no_edition_date", "stem_collision", "missing_generation",
            "duplicate_edition")


def _problems(files: DataFrame, checks: dict[str, Column]) -> DataFrame:
    flags = files.select("source", "file_ref", "file_name",
                         *[F.coalesce(cond, F.lit(False)).alias(f"_{name}") for name, cond in checks.items()])
    flagged = flags.select("source", "file_ref", "file_name",
                           F.explode(F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in checks]))
                           .alias("problem"))
    severity = F.when(F.col("problem").isin(*REJECT), F.lit("reject")).otherwise(F.lit("warn"))
    return flagged.where(F.col("problem").isNotNull()).withColumn("severity", severity)


def _common(df: DataFrame) -> dict[str, Column]:
    same_edition = Window.partitionBy("list_name", "edition")
    return {
        "no_records": F.col("n_records") == 0,
        "no_list_name": F.col("list_name").isNull(),
        "no_edition_date": ~F.col("file_name").rlike("20[0-9]{2}"),
        "missing_generation": ~F.array_contains("roles", "processor_generation"),
        "duplicate_edition": F.col("list_name").isNotNull() & (F.count(F.lit(1)).over(same_edition) > 1),
    }


def catalog_problems(edition_files: DataFrame, list_rows: DataFrame) -> DataFrame:
    """Problems of catalogued files (a catalog file has no stem collisions)."""
    # Only emptiness matters: the distinct file ids of list_rows combine map-side
    # down to one row per file, whatever the number of records.
    n = list_rows.select("file_id").distinct().withColumn("n_records", F.lit(1))
    files = (edition_files.join(n, "file_id", "left")
             .select(F.lit("catalog").alias("source"), F.col("file_id").alias("file_ref"), "list_name", "file_name",
                     edition_key("file_name").alias("edition"), bound_roles("header").alias("roles"),
                     F.coalesce("n_records", F.lit(0)).alias("n_records")))
    return _problems(files, _common(files))


def inbox_problems(parsed: ParsedInbox) -> DataFrame:
    """Problems of parsed inbox deliveries."""
    stem = Window.partitionBy("_stem")
    files = parsed.deliveries.select(F.lit("inbox").alias("source"), F.col("delivery_id").alias("file_ref"),
                                     "list_name", "file_name", edition_key("file_name").alias("edition"),
                                     bound_roles("header").alias("roles"), "n_records",
                                     file_stem("file_name").alias("_stem"))
    checks = _common(files)
    checks["stem_collision"] = F.size(F.collect_set("file_name").over(stem)) > 1
    return _problems(files, checks)


def validate_editions(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
                      parsed: ParsedInbox | None = None) -> DataFrame:
    """Every problem of every catalogued file and inbox delivery; files without problems give no rows."""
    parsed = parsed_deliveries(inbox) if parsed is None else parsed
    return (catalog_problems(edition_files, list_rows)
            .unionByName(inbox_problems(parsed))
            .select("source", "file_ref", "file_name", "problem", "severity"))


def accepted_deliveries(parsed: ParsedInbox) -> ParsedInbox:
    """Parsed deliveries without a rejecting problem (their records drop out when bound)."""
    rejected = (inbox_problems(parsed).where(F.col("severity") == "reject")
                .select(F.col("file_ref").alias("delivery_id")).distinct())
    return ParsedInbox(deliveries=parsed.deliveries.join(rejected, "delivery_id", "left_anti"),
                       records=parsed.records)


def quarantine(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
               parsed: ParsedInbox | None = None) -> DataFrame:
    """The rejected deliveries and catalogued files, one row each with their rejecting problems."""
    return rejected_files(validate_editions(edition_files, list_rows, inbox, parsed))


def rejected_files(problems: DataFrame) -> DataFrame:
    """One row per file with a rejecting problem among ``problems`` (see ``validate_editions``)."""
    return problems.where(F.col("severity") == "reject").groupBy("source", "file_ref", "file_name").agg(
        F.array_sort(F.collect_set("problem")).alias("problems"))


def validate_editions_at(spark, base_dir: str) -> DataFrame:
    """Write all problems of the folder's files, and from them the quarantine list; return the problems."""
    path = scratch_path(spark, "validation")
    tables = [read_table(spark, base_dir, t) for t in ("edition_files", "list_rows", "inbox_files")]
    validate_editions(*tables).write.parquet(f"{path}/problems")
    problems = spark.read.parquet(f"{path}/problems")
    rejected_files(problems).write.parquet(f"{path}/quarantine")
    return problems
