"""Accelerator model breakdown of each list's latest edition as a ranked hierarchy.

Leaf counts (vendor, family, detail) are aggregated once, then a ``rollup``
over the aggregated leaves yields the total, vendor, family and detail levels.
Rows whose own level is empty (no family for ``none``, no detail outside the
older NVIDIA family) and the hidden remainder groups are dropped, and ``ord``
numbers the rest in display order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions import classify, rules
from rankline.functions.text import trim_u
from rankline.operators.base import has
from rankline.operators.counts import kept_records
from rankline.operators.labels import accelerator_vendor_col
from rankline.sources.tables import ListData, load_list_data

HIDDEN_FAMILIES = (rules.AMD_FAMILY_OTHER, rules.INTEL_FAMILY_OTHER)


def _family_position():
    out = None
    for vendor, families in rules.BREAKDOWN_FAMILIES.items():
        pos = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family"))
        cond = F.col("vendor") == vendor
        out = F.when(cond, pos) if out is None else out.when(cond, pos)
    return out.otherwise(F.lit(1))


def model_breakdown(data: ListData, include_other: bool = False) -> DataFrame:
    """Latest file's deduplicated systems by vendor, model family and older NVIDIA detail.

    ``include_other`` also lists the remainder groups (Other AMD, Other Intel,
    Other Ampere and older), which are hidden by default so children need not
    sum to their parent.
    """
    latest = kept_records(data.latest(), ["accelerator"]).where(has("accelerator"))
    vendor = accelerator_vendor_col()
    labelled = (latest.select("list_name", "file_id", "accelerator", vendor.alias("vendor"))
                .withColumn("family", F.when(F.col("vendor") == rules.ACCELERATOR_VENDOR_OTHER,
                                             trim_u("accelerator"))
                            .otherwise(classify.model_family("vendor", "accelerator")))
                .withColumn("detail", classify.model_detail("family", "accelerator")))
    leaves = labelled.groupBy("list_name", "file_id", "vendor", "family", "detail").agg(
        F.count(F.lit(1)).alias("n"))
    rolled = (leaves.rollup("list_name", "file_id", "vendor", "family", "detail")
              .agg(F.sum("n").cast("long").alias("server_count"),
                   F.grouping("file_id").alias("g_file"), F.grouping("vendor").alias("g_vendor"),
                   F.grouping("family").alias("g_family"), F.grouping("detail").alias("g_detail")))
    level = 3 - F.col("g_vendor") - F.col("g_family") - F.col("g_detail")
    rows = rolled.where((F.col("g_file") == 0) & F.col("list_name").isNotNull()).withColumn("level", level.cast("int"))
    rows = rows.where(~((F.col("level") >= 2) & F.col("family").isNull()))
    rows = rows.where(~((F.col("level") == 3) & F.col("detail").isNull()))
    is_other = F.col("vendor") == rules.ACCELERATOR_VENDOR_OTHER
    if not include_other:
        rows = rows.where(~((F.col("level") >= 2) & ~is_other & F.col("family").isin(*HIDDEN_FAMILIES)))
        rows = rows.where(~((F.col("level") == 3) & (F.col("detail") == rules.NVIDIA_OLDER_OTHER)))
    rows = rows.where(F.col("server_count") > 0)
    vendors = F.array(*[F.lit(v) for v in rules.BREAKDOWN_VENDORS])
    details = F.array(*[F.lit(d) for d in (*rules.BREAKDOWN_DETAILS, rules.NVIDIA_OLDER_OTHER)])
    v_ord = F.when(F.col("level") == 0, 0).otherwise(F.array_position(vendors, F.col("vendor")))
    f_ord = F.when(F.col("level") < 2, 0).otherwise(F.coalesce(F.nullif(_family_position(), F.lit(0)), F.lit(99)))
    f_cnt = F.when((F.col("level") == 2) & is_other, -F.col("server_count")).otherwise(0)
    f_txt = F.when(is_other & (F.col("level") == 2), F.col("family")).otherwise(F.lit(""))
    d_ord = F.when(F.col("level") < 3, 0).otherwise(F.coalesce(F.array_position(details, F.col("detail")),
                                                              F.lit(99)))
    w = Window.partitionBy("list_name").orderBy(v_ord, f_ord, f_cnt, f_txt, d_ord)
    names = data.files.select("file_id", "file_name")
    out = rows.join(names, "file_id").withColumn("ord", F.row_number().over(w).cast("int"))
    return out.select("list_name", "file_name", "ord", "level",
                      F.when(F.col("level") >= 1, F.col("vendor")).alias("vendor"),
                      F.when(F.col("level") >= 2, F.col("family")).alias("family"),
                      F.when(F.col("level") >= 3, F.col("detail")).alias("detail"),
                      "server_count")


def model_breakdown_at(spark, base_dir: str) -> DataFrame:
    return model_breakdown(load_list_data(spark, base_dir))
