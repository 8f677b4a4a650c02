"""What a re-delivered edition would change, for review before it is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions.text import file_stem, is_missing
from rankline.operators.base import first_records, keyed
from rankline.sources.inbox import ParsedInbox, bind_records, parsed_deliveries
from rankline.sources.roles import ROLES, bound_roles
from rankline.sources.tables import ListData, read_table
from rankline.sources.validate import accepted_deliveries


def _firsts(files: DataFrame, rows: DataFrame, side: str) -> DataFrame:
    """(delivery_id, server_key, <side>): the cells of each system's first record, as a map from role to text."""
    kept = first_records(keyed(ListData(files=files, rows=rows)), ["roles", *ROLES], ("delivery_id", "server_key"))
    cells = F.array(*[F.struct(F.lit(r).alias("role"), F.array_contains("roles", r).alias("held"),
                               F.col(r).alias("value")) for r in ROLES])
    return kept.select("delivery_id", "server_key", cells.alias(side))


def redelivery_changes(edition_files: DataFrame, list_rows: DataFrame, inbox: DataFrame,
                       parsed: ParsedInbox | None = None) -> DataFrame:
    """Systems added to or removed from each re-delivered edition, and cells that differ.

    Each accepted delivery is compared with the loaded file of its list and
    stem, system by system.  Only columns that both files have are compared;
    two missing cells are equal, however they are written.
    """
    accepted = accepted_deliveries(parsed_deliveries(inbox) if parsed is None else parsed)
    newest = Window.partitionBy("list_name", "stem").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    loaded = (edition_files.select("file_id", "list_name", file_stem("file_name").alias("stem"), "delivered_at",
                                   bound_roles("header").alias("roles"))
              .withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "delivered_at"))
    pairs = loaded.join(accepted.deliveries.select("delivery_id", "list_name", file_stem("file_name").alias("stem"),
                                                   bound_roles("header").alias("new_roles")), ["list_name", "stem"])
    new_files = pairs.select(F.col("delivery_id").alias("file_id"), "delivery_id", F.col("new_roles").alias("roles"))
    new_rows = bind_records(accepted).withColumnRenamed("delivery_id", "file_id").select("file_id", "record_no", *ROLES)
    old = _firsts(pairs.select("file_id", "delivery_id", "roles"), list_rows.select("file_id", "record_no", *ROLES), "old")
    new = _firsts(new_files, new_rows, "new")

    cells = F.arrays_zip("old", "new")
    differ = F.filter(cells, lambda c: c["old"]["held"] & c["new"]["held"]
                      & ~c["old"]["value"].eqNullSafe(c["new"]["value"])
                      & ~(is_missing(c["old"]["value"]) & is_missing(c["new"]["value"])))

    def change(role, kind: str, before, after):
        return F.struct(role.alias("role"), F.lit(kind).alias("change"), before.cast("string").alias("old_value"),
                        after.cast("string").alias("new_value"))

    none = F.lit(None)
    changes = (F.when(F.col("new").isNull(), F.array(change(F.lit(""), "removed", none, none)))
               .when(F.col("old").isNull(), F.array(change(F.lit(""), "added", none, none)))
               .otherwise(F.transform(differ, lambda c: change(c["old"]["role"], "changed", c["old"]["value"],
                                                               c["new"]["value"]))))
    return (old.join(new, ["delivery_id", "server_key"], "full")
            .select("delivery_id", "server_key", F.explode(changes).alias("c"))
            .join(pairs.select("delivery_id", "file_id"), "delivery_id")
            .select("delivery_id", "file_id", "server_key", "c.*"))


def redelivery_changes_at(spark, base_dir: str) -> DataFrame:
    return redelivery_changes(read_table(spark, base_dir, "edition_files"), read_table(spark, base_dir, "list_rows"),
                              read_table(spark, base_dir, "inbox_files"))
