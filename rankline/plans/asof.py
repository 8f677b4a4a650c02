"""What each list looked like at any past moment, so that an earlier report can be reproduced.

Every delivered file is a version of an edition.  It counts from its delivery
until the edition's next version arrives.  A version's growth depends on the
version before it in the list, which can be delivered late or corrected, so each
version has one row for every period with the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.functions.text import edition_key, file_stem, growth_label
from rankline.plans.incremental import cohort_entries
from rankline.session import checkpoint_dir
from rankline.sources.inbox import parsed_deliveries
from rankline.sources.refresh import current_rows, file_id, merge_candidates
from rankline.sources.tables import read_table

VERSION = ("source", "file_ref", "list_name", "file_name", "edition")


def file_versions(candidates: DataFrame) -> DataFrame:
    """The versions that ever counted, with the time from ``valid_from`` up to, but excluding, ``valid_to``.

    Of an edition's versions that arrive at the same time one counts: the
    catalogued one, then the one with the highest number.
    """
    edition = ["list_name", "stem"]
    same_time = Window.partitionBy(*edition, "delivered_at").orderBy(F.col("source") != "catalog", F.desc("file_ref"))
    return (candidates.withColumn("stem", file_stem("file_name")).withColumn("edition", edition_key("file_name"))
            .withColumn("place", F.row_number().over(same_time)).where("place = 1")
            .withColumn("valid_to", F.lead("delivered_at").over(Window.partitionBy(*edition).orderBy("delivered_at")))
            .select(*VERSION, F.col("delivered_at").alias("valid_from"), "valid_to"))


def known_periods(versions: DataFrame) -> DataFrame:
    """Each version's longest periods with one predecessor: known_from, known_to and ``previous`` (source, file_ref).

    A list changes only when one of its files arrives, so its versions are put in
    order once per arrival.  This table grows with files times arrivals of a
    list, not with its entries.
    """
    arrivals = (versions.groupBy("list_name").agg(F.array_sort(F.collect_set("valid_from")).alias("moments")))
    # The moments at which a version counts, each with the next one of the list.
    at = F.expr("""inline(filter(transform(moments, (m, i) -> struct(m as moment, get(moments, i + 1) as until)),
                   x -> x.moment >= valid_from and (valid_to is null or x.moment < valid_to)))""")
    states = versions.join(arrivals, "list_name").select(*VERSION, at)
    order = Window.partitionBy("list_name", "moment").orderBy("edition", "file_name", "source", "file_ref")
    own = Window.partitionBy("source", "file_ref").orderBy("moment")
    states = states.withColumn("previous", F.lag(F.struct("source", "file_ref")).over(order))
    starts = (F.row_number().over(own) == 1) | ~F.col("previous").eqNullSafe(F.lag("previous").over(own))
    return (states.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(own))
            .groupBy(*VERSION, "previous", "period")
            .agg(F.min("moment").alias("known_from"), F.max_by("until", "moment").alias("known_to")).drop("period"))


def catalog_as_of(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame) -> DataFrame:
    """Cohort size and growth of every version in every period: filter known_from <= t < known_to for the lists at t.

    known_to is null for what still holds.  growth_pct is null without a
    predecessor or if its cohort is empty.
    """
    checkpoint_dir(edition_files.sparkSession)
    parsed = parsed_deliveries(inbox)
    candidates = merge_candidates(edition_files, parsed).checkpoint()
    sizes = (cohort_entries(current_rows(candidates, list_rows, parsed)).select("file_id", "server_key").distinct()
             .groupBy("file_id").count())
    counts = (candidates.select("source", "file_ref", file_id().alias("file_id")).join(sizes, "file_id", "left")
              .select("source", "file_ref", F.coalesce("count", F.lit(0)).cast("long").alias("amd_server_count")).checkpoint())
    before = counts.toDF("previous_source", "previous_file_ref", "previous_count")
    periods = (known_periods(file_versions(candidates)).withColumn("previous_source", F.col("previous.source"))
               .withColumn("previous_file_ref", F.col("previous.file_ref")))
    return (periods.join(counts, ["source", "file_ref"]).join(before, ["previous_source", "previous_file_ref"], "left")
            .select(*VERSION, "known_from", "known_to", "amd_server_count", "previous_source", "previous_file_ref",
                    "previous_count", growth_label(F.col("amd_server_count"), F.col("previous_count"))[1].alias("growth_pct")))


def catalog_as_of_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_as_of(*[read_table(spark, base_dir, t) for t in ("edition_files", "list_rows", "inbox_files")])
