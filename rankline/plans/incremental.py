"""Keeping cohort tables, manifest and churn current as deliveries arrive.

Cohort rows are kept per file, and churn per pair of consecutive files.  A run
derives cohorts only for files that became current or changed since the last run, and churn
only for pairs with such a file or a new neighbour.  The result is that of a full
rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions.text import edition_key, file_stem
from rankline.operators.base import cohort_condition, first_records, with_server_key
from rankline.session import folder_path, path_exists
from rankline.sources.filetable import update_files
from rankline.sources.inbox import parsed_deliveries
from rankline.sources.refresh import current_rows, file_id, merge_candidates
from rankline.sources.roles import ROLES
from rankline.sources.tables import read_table

COHORT = "file_id bigint, server_key string, record_no int, " + ", ".join(f"{r} string" for r in ROLES)
CHURN = "file_id bigint, pair string, amd_server_count bigint, added bigint, dropped bigint"


def cohort_entries(rows: DataFrame) -> DataFrame:
    """Merged rows of the cohort with their server key; a file has the roles for which any of its cells is not null."""
    rows = rows.withColumn("file_id", file_id())
    held = [F.when(F.count(r) > 0, F.lit(r)) for r in ("system_id", "site_id", "name")]
    roles = rows.groupBy("file_id").agg(F.array_compact(F.array(*held)).alias("roles"))
    return with_server_key(rows.where(cohort_condition()).join(F.broadcast(roles), "file_id"))


def _churn(pairs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort size, and systems only in one of the two files, for each (file_id, previous_id, pair)."""
    sides = pairs.select("pair", F.explode(F.array(
        F.struct(F.col("file_id").alias("file_id"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.col("previous_id").alias("file_id"), F.lit(0).alias("now"), F.lit(1).alias("before")))).alias("s")
    ).select("pair", "s.*")
    keys = (cohort.select("file_id", "server_key").join(sides, "file_id").groupBy("pair", "server_key")
            .agg(F.max("now").alias("now"), F.max("before").alias("before")))
    sums = keys.groupBy("pair").agg(F.sum("now").alias("size"), F.sum(F.col("now") * (1 - F.col("before"))).alias("added"),
                                    F.sum(F.col("before") * (1 - F.col("now"))).alias("dropped"))
    follows = F.col("previous_id").isNotNull()
    return pairs.join(sums, "pair", "left").select(
        "file_id", "pair", F.coalesce("size", F.lit(0)).cast("long").alias("amd_server_count"),
        F.when(follows, F.coalesce("added", F.lit(0))).cast("long").alias("added"),
        F.when(follows, F.coalesce("dropped", F.lit(0))).cast("long").alias("dropped"))


def incremental_run(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame, out_dir: str,
                    force: bool = False) -> DataFrame:
    """Bring the tables under ``out_dir`` up to date; returns the manifest, one row per current file.

    Written are ``cohort`` (rows per file), ``churn`` and ``manifest``.  Nothing is
    derived again for files and pairs that an earlier run has done, unless
    ``force`` is set.  After a stop, run it again.
    """
    spark = edition_files.sparkSession
    parsed = parsed_deliveries(inbox)
    order = Window.partitionBy("list_name").orderBy("edition", "file_name", "file_id")
    current = (merge_candidates(edition_files, parsed).where("current")
               .withColumn("file_id", file_id()).withColumn("edition", edition_key("file_name"))
               .withColumn("version", F.concat_ws("@", "file_id", "version")).withColumn("previous_id", F.lag("file_id").over(order))
               .withColumn("pair", F.concat_ws(" after ", "version", F.lag("version").over(order))).checkpoint())

    def build(todo: DataFrame) -> DataFrame:
        rows = current_rows(current.join(todo, "file_id", "left_semi"), list_rows, parsed, replays=True)
        return first_records(cohort_entries(rows), ROLES)  # of a record and its replays, one is first

    cohort = update_files(f"{out_dir}/cohort", current, build, COHORT, force)

    path = f"{out_dir}/churn"
    pairs = current.select("file_id", "previous_id", "pair")
    fresh = force or not path_exists(spark, f"{path}/_SUCCESS")
    if not fresh:
        pairs = pairs.join(spark.read.schema(CHURN).parquet(path), "pair", "left_anti").checkpoint()
    if fresh or not pairs.isEmpty():
        _churn(pairs, cohort).coalesce(1).write.mode("overwrite" if fresh else "append").parquet(path)

    catalogued = edition_files.select("list_name", file_stem("file_name").alias("stem")).distinct()
    known = catalogued.withColumn("known", F.lit(True))
    manifest = (current.withColumn("stem", file_stem("file_name")).join(known, ["list_name", "stem"], "left")
                .join(spark.read.schema(CHURN).parquet(path).drop("file_id"), "pair")
                .select("source", "file_ref", "list_name", "file_name", "edition",
                        F.when(F.col("source") == "catalog", "kept").when(F.col("known"), "replaced").otherwise("new")
                        .alias("change"), "amd_server_count", "added", "dropped"))
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return manifest


def incremental_run_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables of the folder's catalogued files, then brought up to date with its inbox; they are kept between runs."""
    files, rows, inbox = [read_table(spark, base_dir, t) for t in ("edition_files", "list_rows", "inbox_files")]
    out_dir = folder_path(spark, "cohorts", base_dir)
    if not path_exists(spark, f"{out_dir}/manifest/_SUCCESS"):
        incremental_run(files, rows, inbox.limit(0), out_dir)
    return incremental_run(files, rows, inbox, out_dir)
