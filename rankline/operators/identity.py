"""System identity across records, files and lists.

* key_format_drift: ids written in several forms (``123`` / ``123.0``).
* cross_list_overlap: systems shared by two lists in the same edition.
* duplicate_conflicts: systems listed twice in one file, with disagreeing roles.
* system_tenure: unbroken runs of consecutive editions per system.
* system_lineage: connected components of records linked by id or (name, site).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.components import connected_components
from rankline.functions.text import is_missing, normalise_id, trim_u
from rankline.operators.base import has, keyed
from rankline.operators.counts import dedupe_servers
from rankline.session import checkpoint_dir
from rankline.sources.roles import ROLES
from rankline.sources.tables import ListData, load_list_data


def _ids(data: ListData) -> DataFrame:
    """Non-missing ids of files with a system id column: list, file, raw form and normalised id."""
    return (data.entries().where(has("system_id") & ~is_missing("system_id"))
            .select("list_name", "file_id", "edition", trim_u("system_id").alias("raw"),
                    normalise_id("system_id").alias("server_key")))


def key_format_drift(data: ListData) -> DataFrame:
    """Per list, ids that occur in more than one written form across its files.

    The distinct (key, form, file) triples are aggregated first, so a hot id is
    reduced to its few forms and files before the per-key step.
    """
    triples = _ids(data).select("list_name", "server_key", "raw", "file_id").distinct()
    return (triples.groupBy("list_name", "server_key")
            .agg(F.array_sort(F.collect_set("raw")).alias("forms"),
                 F.countDistinct("file_id").alias("files"))
            .where(F.size("forms") > 1)
            .select("list_name", "server_key", "forms", F.col("files").cast("long")))


def cross_list_overlap(data: ListData) -> DataFrame:
    """Per edition, pairs of files of different lists that share system ids.

    Each file's distinct ids are joined on (edition, id) to those of files of
    other lists.  A (pair, id) row is produced only for an id both files hold,
    so the work is the sum of the ``shared`` column, never all pairs of files.
    """
    ids = _ids(data).select("edition", "list_name", "file_id", "server_key").distinct()
    sizes = ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    a = ids.select("edition", "server_key", F.col("list_name").alias("list_a"), F.col("file_id").alias("file_a"))
    b = ids.select("edition", "server_key", F.col("list_name").alias("list_b"), F.col("file_id").alias("file_b"))
    shared = (a.join(b, ["edition", "server_key"]).where(F.col("list_a") < F.col("list_b"))
              .groupBy("edition", "list_a", "list_b", "file_a", "file_b")
              .agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("file_id").alias("file_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("file_id").alias("file_b"), F.col("n").alias("nb"))
    return (shared.join(sa, "file_a").join(sb, "file_b")
            .select(F.col("edition").cast("int"), "list_a", "list_b", "file_a", "file_b",
                    F.col("shared").cast("long"), (F.col("na") - F.col("shared")).cast("long").alias("a_only"),
                    (F.col("nb") - F.col("shared")).cast("long").alias("b_only")))


def duplicate_conflicts(data: ListData) -> DataFrame:
    """Systems held by two or more records of one file, with the roles whose cells disagree.

    Two steps.  A narrow hash aggregate over (file, key, record_no) finds the
    keys held by two or more records; only those keys' records (a small share)
    are then compared cell by cell with min, max and null flags, so the wide
    string aggregation never runs over all rows.  All aggregates combine on the
    map side, so replays and hot keys are reduced before each shuffle.
    """
    keys = keyed(data)
    dups = (keys.select("file_id", "server_key", "record_no").distinct()
            .groupBy("file_id", "server_key")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("record_no").alias("first_record_no"))
            .where("n_records >= 2"))
    rows = keys.join(dups.select("file_id", "server_key"), ["file_id", "server_key"], "left_semi")
    aggs = []
    for r in ROLES:
        aggs += [F.min(r).alias(f"{r}__min"), F.max(r).alias(f"{r}__max"),
                 F.max(F.col(r).isNull().cast("int")).alias(f"{r}__null"),
                 F.max(F.col(r).isNotNull().cast("int")).alias(f"{r}__value")]
    cells = rows.groupBy("file_id", "list_name", "server_key").agg(*aggs)
    differs = [F.when((F.col(f"{r}__min") != F.col(f"{r}__max")) |
                      ((F.col(f"{r}__null") == 1) & (F.col(f"{r}__value") == 1)), F.lit(r)) for r in ROLES]
    return cells.join(dups, ["file_id", "server_key"]).select(
        "file_id", "list_name", "server_key", F.col("n_records").cast("long"), "first_record_no",
        F.array_compact(F.array(*differs)).alias("differing"))


def system_tenure(data: ListData) -> DataFrame:
    """Per list and server key, each maximal run of consecutive edition files holding the key.

    Gaps-and-islands: within (list, key) the kept files are numbered; seq minus
    that number is constant along a run.  A (list, key) partition holds at most
    one row per file of the list.
    """
    kept = dedupe_servers(data).join(data.files.select("file_id", "edition_seq"), "file_id")
    w = Window.partitionBy("list_name", "server_key").orderBy("edition_seq")
    runs = kept.withColumn("_island", F.col("edition_seq") - F.row_number().over(w))
    out = runs.groupBy("list_name", "server_key", "_island").agg(
        F.min(F.struct("edition_seq", "edition")).alias("first"),
        F.max(F.struct("edition_seq", "edition")).alias("last"),
        F.count(F.lit(1)).alias("files"))
    return out.select("list_name", "server_key", F.col("first.edition_seq").alias("first_seq"),
                      F.col("last.edition_seq").alias("last_seq"), F.col("first.edition").alias("first_edition"),
                      F.col("last.edition").alias("last_edition"), F.col("files").cast("int"))


def with_lineage(data: ListData, *cells: Column | str) -> DataFrame:
    """file_id, record_no, lineage_file_id, lineage_record_no and ``cells`` of every row, replays included.

    A record carries at most two links, and most records repeat those of the same
    system in other files.  So components are sought among the distinct pairs of
    links, whose number grows with the systems, not with the records.  The records
    take the first record of their component through one of their links; they bring
    their cells along, so that they are shuffled once for both.
    """
    def link(kind: str, *cells: Column | str) -> Column:
        return F.concat_ws("\u0001", "list_name", F.lit(kind), *cells)

    by_id = F.when(~is_missing("system_id"), link("id", normalise_id("system_id")))
    by_site = F.when(~is_missing("name") & ~is_missing("site_id"), link("site", "name", "site_id"))
    alone = link("record", F.col("file_id").cast("string"), F.col("record_no").cast("string"))
    node = F.coalesce(by_id, by_site, alone).alias("node")
    rows = data.entries()
    both = rows.select(by_id.alias("a"), by_site.alias("b")).where("a is not null and b is not null").distinct()
    firsts = (rows.select("file_id", "record_no", node).groupBy("node")
              .agg(F.min(F.struct("file_id", "record_no")).alias("first"))
              .join(connected_components(both), "node", "left")
              .select("node", "first", F.coalesce("component", "node").alias("system")))
    lowest = firsts.groupBy("system").agg(F.min("first").alias("lineage"))
    named = firsts.join(lowest, "system").select("node", F.col("lineage.file_id").alias("lineage_file_id"),
                                                 F.col("lineage.record_no").alias("lineage_record_no"))
    return rows.select("file_id", "record_no", node, *cells).join(named, "node").drop("node")


def system_lineage(data: ListData, spark: SparkSession | None = None) -> DataFrame:
    """Connected components of a list's records, linked by id or by (name, site id); replays count once."""
    checkpoint_dir(spark or data.rows.sparkSession)
    return with_lineage(data, "list_name").select("file_id", "record_no", "list_name", "lineage_file_id",
                                                  "lineage_record_no").distinct().checkpoint()


def key_format_drift_at(spark, base_dir: str) -> DataFrame:
    return key_format_drift(load_list_data(spark, base_dir))


def cross_list_overlap_at(spark, base_dir: str) -> DataFrame:
    return cross_list_overlap(load_list_data(spark, base_dir))


def duplicate_conflicts_at(spark, base_dir: str) -> DataFrame:
    return duplicate_conflicts(load_list_data(spark, base_dir))


def system_tenure_at(spark, base_dir: str) -> DataFrame:
    return system_tenure(load_list_data(spark, base_dir))


def system_lineage_at(spark, base_dir: str) -> DataFrame:
    return system_lineage(load_list_data(spark, base_dir), spark)
