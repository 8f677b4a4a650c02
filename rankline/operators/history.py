"""What happens to systems and sites over the editions of a list.

* system_history: dated versions of each system's hardware and owner data.
* vendor_displacement: sites where one processor vendor gave way to another.
* retention_by_vendor: how long newcomers stay listed.
* fill_absent_roles: cells for columns that an edition lacks, from the nearest edition that has them.

Windows only ever run over one row per system and file, so a partition is no
larger than the number of editions of a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions import classify
from rankline.functions.text import is_missing, normalise_id, trim_u
from rankline.operators.base import all_firsts, has
from rankline.operators.identity import with_lineage
from rankline.operators.labels import cpu_text
from rankline.sources.tables import ListData, load_list_data

TRACKED = ("manufacturer", "country", "processor", "accelerator", "interconnect_family")
FILLED = ("processor_technology", "accelerator")
SYSTEM = ("lineage_file_id", "lineage_record_no")


def system_history(data: ListData) -> DataFrame:
    """One row per version of a system: its tracked values, when they held, and which of them changed.

    A column that a file lacks takes the system's value from its nearest earlier
    file with that column, else from the nearest later one, else ``''``.
    """
    files = data.files.select("file_id", "list_name", "edition", "edition_seq", "roles")
    key = Window.partitionBy("list_name", "server_key")
    order = key.orderBy("edition_seq")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rows = all_firsts(data, list(TRACKED)).join(files, "file_id").select(
        "list_name", "server_key", "file_id", "edition", "edition_seq",
        *[F.when(has(r), F.when(is_missing(r), F.lit("")).otherwise(trim_u(r))).alias(r) for r in TRACKED])
    filled = rows.select(
        "list_name", "server_key", "file_id", "edition", "edition_seq",
        F.row_number().over(order).alias("_at"), F.count(F.lit(1)).over(key).alias("_all"),
        *[F.coalesce(F.last(r, ignorenulls=True).over(until), F.first(r, ignorenulls=True).over(after), F.lit(""))
          .alias(r) for r in TRACKED])
    changed = F.array_compact(F.array(*[F.when(F.col(r) != F.lag(r).over(order), F.lit(r)) for r in TRACKED]))
    versions = filled.withColumn("changed", changed).where((F.col("_at") == 1) | (F.size("changed") > 0))
    return versions.select(
        "list_name", "server_key", F.row_number().over(order).alias("version"), F.col("file_id").alias("first_file_id"),
        F.col("edition").alias("valid_from"), F.lead("edition").over(order).alias("valid_to"),
        (F.coalesce(F.lead("_at").over(order), F.col("_all") + 1) - F.col("_at")).cast("long").alias("files"),
        "changed", *TRACKED)


def vendor_displacement(data: ListData) -> DataFrame:
    """Per pair of consecutive files with site ids: sites that lost one processor vendor and won another.

    Vendors are first reduced to one row per (file, site, vendor), so a site
    with a large share of all systems weighs no more than any other.
    """
    order = Window.partitionBy("list_name").orderBy("edition_seq")
    files = (data.files.where(F.array_contains("roles", "site_id"))
             .select("file_id", "list_name", "edition", "roles", F.lag("file_id").over(order).alias("previous_file_id"),
                     F.lead("file_id").over(order).alias("next_file_id")))
    cells = ["site_id", "processor_technology", "processor_generation", "processor"]
    vendors = (all_firsts(data, cells).where(~is_missing("site_id")).join(files, "file_id")
               .select("file_id", "previous_file_id", "next_file_id", normalise_id("site_id").alias("site"),
                       classify.cpu_vendor(cpu_text()).alias("vendor")).distinct())
    sides = vendors.select("site", "vendor", F.explode(F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("pair"), F.lit(True).alias("now")),
        F.struct(F.col("next_file_id").alias("pair"), F.lit(False).alias("now")))).alias("side")
    ).where("side.pair is not null")
    sites = sides.groupBy(F.col("side.pair").alias("current_file_id"), "site").agg(
        F.collect_set(F.when(~F.col("side.now"), F.col("vendor"))).alias("before"),
        F.collect_set(F.when(F.col("side.now"), F.col("vendor"))).alias("now"))
    counts = (sites.where("size(before) > 0 and size(now) > 0")
              .select("current_file_id", F.explode(F.array_except("before", "now")).alias("lost_vendor"), "before", "now")
              .select("current_file_id", "lost_vendor", F.explode(F.array_except("now", "before")).alias("won_vendor"))
              .groupBy("current_file_id", "lost_vendor", "won_vendor").agg(F.count(F.lit(1)).alias("sites")))
    return (files.select("list_name", "previous_file_id", F.col("file_id").alias("current_file_id"),
                         F.col("edition").alias("current_edition"))
            .join(counts, "current_file_id")
            .select("list_name", "previous_file_id", "current_file_id", "current_edition", "lost_vendor", "won_vendor",
                    "sites"))


def retention_by_vendor(data: ListData) -> DataFrame:
    """Of the systems that entered a list in an edition, by processor vendor, the share listed at every later one.

    Systems are lineages, so a changed id doesn't end one.  Those in a list's
    first file are left out, since they may have entered earlier.
    """
    files = data.files.select("file_id", "list_name", "edition", "edition_seq")
    records = with_lineage(data, "edition_seq", classify.cpu_vendor(cpu_text()).alias("cpu_vendor"))
    systems = (records.groupBy(*SYSTEM)
               .agg(F.min(F.struct("edition_seq", "record_no", "file_id", "cpu_vendor")).alias("entry"),
                    F.collect_set("edition_seq").alias("listed_in"))
               .where("entry.edition_seq > 1")
               .select(F.col("entry.file_id").alias("entry_file_id"), "entry.cpu_vendor",
                       F.explode(F.transform("listed_in", lambda seq: seq - F.col("entry.edition_seq"))).alias("age")))
    listed = systems.groupBy("entry_file_id", "cpu_vendor", "age").agg(F.count(F.lit(1)).alias("listed")).checkpoint()
    last = F.max("edition_seq").over(Window.partitionBy("list_name"))
    entries = files.select("list_name", F.col("file_id").alias("entry_file_id"), F.col("edition").alias("entry_edition"),
                           (last - F.col("edition_seq")).alias("_ages"))
    grid = (entries.join(listed.where("age = 0").select("entry_file_id", "cpu_vendor", F.col("listed").alias("entered")),
                         "entry_file_id")
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("_ages")))))
    return (grid.join(listed, ["entry_file_id", "cpu_vendor", "age"], "left")
            .withColumn("listed", F.coalesce("listed", F.lit(0)).cast("long"))
            .select("list_name", "entry_file_id", "entry_edition", "cpu_vendor", "age", "entered", "listed",
                    (F.col("listed") / F.col("entered") * 100).alias("retention_pct")))


def _nearest(role: str, order) -> Column:
    """The source of ``role`` in the nearest file of the system; the earlier one at equal distance."""
    source = F.when(F.col(f"has_{role}"), F.struct(
        F.col("edition_seq").alias("seq"), F.col("file_id").alias("source_file_id"),
        F.col("first.record_no").alias("source_record_no"), F.col(f"first.{role}").alias("value")))
    before = F.last(source, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(source, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    closer = after["seq"] - F.col("edition_seq") < F.col("edition_seq") - before["seq"]
    return F.when(before.isNull() | closer, after).otherwise(before)


def fill_absent_roles(data: ListData) -> DataFrame:
    """Processor technology and accelerator of every record whose file lacks the column.

    Values come from the same lineage in the nearest file that has the column,
    missing cells included; without such a file they are null.  Sources are
    reduced to one per system and file, then found by windows, not by joining
    the records of a system with each other.  Only records of files that lack a
    column are then joined with what was found.
    """
    files = data.files.select("file_id", "edition_seq", *[has(r).alias(f"has_{r}") for r in FILLED])
    lacking = files.where(~(F.col(f"has_{FILLED[0]}") & F.col(f"has_{FILLED[1]}"))).select("file_id")
    records = with_lineage(data, *FILLED).checkpoint()
    # Dealt by system before the windows' inputs are made, since those repeat the cells.
    firsts = (records.groupBy(*SYSTEM, "file_id").agg(F.min(F.struct("record_no", *FILLED)).alias("first"))
              .repartition(*SYSTEM).join(F.broadcast(files), "file_id"))
    order = Window.partitionBy(*SYSTEM).orderBy("edition_seq")
    found = (firsts.select(*SYSTEM, "file_id", F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(f"has_{r}").alias("held"), _nearest(r, order).alias("source"))
        for r in FILLED]).alias("found"))
        .withColumn("found", F.filter("found", lambda x: ~x["held"])).where("size(found) > 0"))
    targets = records.join(lacking, "file_id", "left_semi").select(*SYSTEM, "file_id", "record_no").distinct()
    return (targets.join(found, [*SYSTEM, "file_id"]).select("file_id", "record_no", F.explode("found").alias("f"))
            .select("file_id", "record_no", "f.role", "f.source.value", "f.source.source_file_id",
                    "f.source.source_record_no"))


def system_history_at(spark, base_dir: str) -> DataFrame:
    return system_history(load_list_data(spark, base_dir))


def vendor_displacement_at(spark, base_dir: str) -> DataFrame:
    return vendor_displacement(load_list_data(spark, base_dir))


def retention_by_vendor_at(spark, base_dir: str) -> DataFrame:
    return retention_by_vendor(load_list_data(spark, base_dir))


def fill_absent_roles_at(spark, base_dir: str) -> DataFrame:
    return fill_absent_roles(load_list_data(spark, base_dir))
