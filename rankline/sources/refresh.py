"""Merging inbox deliveries into the loaded editions.

Candidates are grouped by (list, file stem).  The current file of a group is
the latest delivery; on equal times the catalogued file wins.  Only current
files contribute records, so a re-delivered edition replaces the old one as a
whole and a stale delivery changes nothing.  The merge is a pure function of
its inputs, so running it twice gives the same rows.  ``refresh_loaded`` keeps
them in a table and writes only files that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions.text import edition_key, file_stem
from rankline.session import checkpoint_dir, folder_path
from rankline.sources.filetable import update_files
from rankline.sources.inbox import ParsedInbox, bind_records, parsed_deliveries
from rankline.sources.roles import ROLES, bound_roles
from rankline.sources.tables import ListData, order_files, read_table
from rankline.sources.validate import accepted_deliveries

MERGED_COLUMNS = ("source", "file_ref", "list_name", "file_name", "edition", "record_no", *ROLES)
MERGED_SCHEMA = ("source string, file_ref bigint, list_name string, file_name string, edition int, record_no int, "
                 + ", ".join(f"{r} string" for r in ROLES))
# Longer files are spread over several tasks, by so many record numbers each.
SLICE_RECORDS = 50_000
# Up to so many repeated records are told to every task (about 60 MB).
REPEATED_RECORDS = 1_000_000


def merge_candidates(edition_files: DataFrame, parsed: ParsedInbox) -> DataFrame:
    """One row per candidate file with a ``current`` flag: source, file_ref, list, name, time, version, roles.

    The version differs when a file was delivered at another time or has other contents.
    """
    version = F.concat_ws("@", F.col("delivered_at").cast("string"), "checksum").alias("version")
    catalog = edition_files.select(F.lit("catalog").alias("source"), F.col("file_id").alias("file_ref"),
                                   "list_name", "file_name", "delivered_at", version, bound_roles("header").alias("roles"))
    inbox = accepted_deliveries(parsed).deliveries.select(F.lit("inbox").alias("source"), F.col("delivery_id").alias("file_ref"),
                                               "list_name", "file_name", "delivered_at", version,
                                               bound_roles("header").alias("roles"))
    both = catalog.unionByName(inbox)
    w = Window.partitionBy("list_name", file_stem("file_name")).orderBy(
        F.desc("delivered_at"), F.when(F.col("source") == "catalog", 0).otherwise(1), F.asc("file_ref"))
    return both.withColumn("current", F.row_number().over(w) == 1)


def file_id() -> Column:
    """One id for files of both sources: ``file_id``, or ``-1 - delivery_id`` for a file from a delivery."""
    return F.when(F.col("source") == "catalog", F.col("file_ref")).otherwise(-1 - F.col("file_ref"))


def current_rows(current: DataFrame, list_rows: DataFrame, parsed: ParsedInbox, replays: bool = False) -> DataFrame:
    """Every record of the given current files (see ``merge_candidates``), tagged with its source.

    Replays count once, unless ``replays`` keeps them, which spares shuffling all
    records.  The records of a file lie in few partitions if replays are removed.
    """
    files = current.select("source", "file_ref", "list_name", "file_name", edition_key("file_name").alias("edition"))
    ids = F.col("file_ref").alias("file_id")
    catalog = files.where(F.col("source") == "catalog")
    # With one row per file, the tables of files are broadcast, so that records need not be shuffled to meet them.
    rows = list_rows.select("file_id", "record_no", *ROLES).join(F.broadcast(catalog.select(ids)), "file_id", "left_semi")
    if not replays:
        # Replays are exact copies of their record, so a distinct over all cells removes
        # them.  Dealt by file before, records are in place for that and for writing.
        rows = (rows.withColumn("slice", F.floor(F.col("record_no") / SLICE_RECORDS)).repartition("file_id", "slice")
                .distinct().drop("slice"))
    catalog_rows = rows.withColumnRenamed("file_id", "file_ref").join(F.broadcast(catalog), "file_ref")
    inbox_ids = current.where(F.col("source") == "inbox").select(F.col("file_ref").alias("delivery_id"))
    current_inbox = ParsedInbox(deliveries=parsed.deliveries.join(inbox_ids, "delivery_id", "left_semi"),
                                records=parsed.records)
    inbox_rows = (bind_records(current_inbox).withColumn("source", F.lit("inbox"))
                  .withColumnRenamed("delivery_id", "file_ref"))
    return catalog_rows.select(*MERGED_COLUMNS).unionByName(inbox_rows.select(*MERGED_COLUMNS))


def without_replays(list_rows: DataFrame) -> DataFrame:
    """Entry rows with exact replays removed, as by a distinct over all cells.

    Only records whose number comes more than once in their file can be replays.  They
    are found by these two columns, so that all other records need no shuffle.
    """
    rows = list_rows.select("file_id", "record_no", *ROLES)
    checkpoint_dir(rows.sparkSession)
    repeated = (rows.groupBy("file_id", "record_no").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
                .select(F.col("file_id").alias("_file"), F.col("record_no").alias("_record")).checkpoint())
    number = repeated.count()
    if number == 0:
        return rows
    if number > REPEATED_RECORDS:
        return rows.distinct()
    same = F.col("file_id").eqNullSafe(F.col("_file")) & F.col("record_no").eqNullSafe(F.col("_record"))
    return (rows.join(F.broadcast(repeated), same, "left_anti")
            .unionByName(rows.join(F.broadcast(repeated), same, "left_semi").distinct()))


def refresh_editions(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
                     parsed: ParsedInbox | None = None) -> DataFrame:
    """Every record of every current file, replays once, tagged with its source.

    ``parsed`` may hold the already parsed deliveries (see ``parsed_deliveries``).
    """
    parsed = parsed_deliveries(inbox) if parsed is None else parsed
    return current_rows(merge_candidates(edition_files, parsed).where("current"), list_rows, parsed)


def refresh_loaded(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame, out_dir: str,
                   force: bool = False) -> DataFrame:
    """Merge the inbox into the loaded table under ``out_dir`` and return its rows.

    Only files that became current or changed since the last refresh are written; all
    others stay as they are, unless ``force`` is set.  ``<out_dir>/merged`` lists
    the merged files with their delivery time and source.
    """
    parsed = parsed_deliveries(inbox)
    current = merge_candidates(edition_files, parsed).where("current").withColumn("file_id", file_id()).checkpoint()

    def build(todo: DataFrame) -> DataFrame:
        rows = current_rows(current.join(todo, "file_id", "left_semi"), list_rows, parsed)
        return rows.withColumn("file_id", file_id())

    table = update_files(f"{out_dir}/loaded", current.select("file_id", "version"), build,
                         f"file_id bigint, {MERGED_SCHEMA}", force, grouped=True)
    (current.select("source", "file_ref", "list_name", "file_name", "delivered_at").coalesce(1)
     .write.mode("overwrite").parquet(f"{out_dir}/merged"))
    return table.select(*MERGED_COLUMNS)


def merge_log(edition_files: DataFrame, inbox: DataFrame, parsed: ParsedInbox | None = None) -> DataFrame:
    """The current files of the merge: name, delivery time and source."""
    parsed = parsed_deliveries(inbox) if parsed is None else parsed
    current = merge_candidates(edition_files, parsed).where("current")
    return current.select("source", "file_ref", "list_name", "file_name", "delivered_at")


def merged_list_data(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
                     parsed: ParsedInbox | None = None) -> ListData:
    """The merged editions as operator input.

    Catalogued files keep their ``file_id``; a file from a delivery gets
    ``-1 - delivery_id``, so the two id spaces never collide.
    """
    parsed = parsed_deliveries(inbox) if parsed is None else parsed
    current = merge_candidates(edition_files, parsed).where("current")
    files = order_files(current.select(file_id().alias("file_id"), "list_name", "file_name",
                                       edition_key("file_name").alias("edition"), "roles"))
    rows = current_rows(current, without_replays(list_rows), parsed, replays=True)
    rows = rows.select(file_id().alias("file_id"), "record_no", *ROLES)
    return ListData(files=files, rows=rows)


def refresh_editions_at(spark, base_dir: str) -> DataFrame:
    """The loaded table after merging the folder's inbox; it is kept, so a later run writes only what changed."""
    return refresh_loaded(read_table(spark, base_dir, "edition_files"), read_table(spark, base_dir, "list_rows"),
                          read_table(spark, base_dir, "inbox_files"), folder_path(spark, "loaded", base_dir))
