"""Performance and power of each edition: list totals, the cohort's part, and efficiency by vendor.

Both reports start from the first record of each system and add up numbers per
file on the map side, so no task holds a whole edition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions.text import decimal_value
from rankline.operators.base import FILE_META, all_firsts, attach_files, cohort_condition
from rankline.operators.labels import accelerator_vendor_col
from rankline.sources.tables import ListData, load_list_data


def finite(cell: str) -> Column:
    """The cell read as a decimal number; null when it is none or too large for a double."""
    value = decimal_value(cell)
    return F.when(F.abs(value) < float("inf"), value)


def performance_development(data: ListData) -> DataFrame:
    """Per file: total, best and lowest Rmax, growth of the total, and the part of systems with AMD processors.

    Records without a readable Rmax are left out.  A file without any has null
    totals; growth is also null for a list's first file and after a total of 0.
    """
    values = (all_firsts(data, ["rmax", "processor_generation"])
              .select("file_id", finite("rmax").alias("value"), cohort_condition().alias("amd")))
    sums = values.groupBy("file_id").agg(
        F.count("value").alias("systems"), F.sum("value").alias("total_rmax"), F.max("value").alias("top_rmax"),
        F.min("value").alias("entry_rmax"), F.sum(F.when(F.col("amd"), F.col("value"))).alias("amd_rmax"))
    previous = F.lag("total_rmax").over(Window.partitionBy("list_name").orderBy("edition_seq"))
    return (data.files.select(*FILE_META, "edition_seq").join(sums, "file_id", "left")
            .withColumn("_previous", previous)
            .select(*FILE_META, F.coalesce("systems", F.lit(0)).cast("long").alias("systems"), "total_rmax", "top_rmax",
                    "entry_rmax",
                    F.when(F.col("_previous") != 0, (F.col("total_rmax") - F.col("_previous"))
                           / F.col("_previous") * 100).alias("growth_pct"),
                    F.coalesce("amd_rmax", F.lit(0.0)).alias("amd_rmax"),
                    F.when(F.col("total_rmax") != 0, F.coalesce("amd_rmax", F.lit(0.0)) / F.col("total_rmax") * 100)
                    .alias("amd_share_pct")))


def vendor_efficiency(data: ListData) -> DataFrame:
    """Per file and accelerator vendor: GFlop/s per watt over all its systems, and of its best system.

    Only systems with a positive Rmax and power count, in files that have an
    accelerator column.
    """
    known = data.files.where(F.array_contains("roles", "accelerator")).select("file_id")
    systems = (all_firsts(data, ["rmax", "power", "accelerator"]).join(known, "file_id", "left_semi")
               .select("file_id", accelerator_vendor_col().alias("vendor"), finite("rmax").alias("rmax"),
                       finite("power").alias("power"))
               .where("rmax > 0 and power > 0"))
    sums = systems.groupBy("file_id", "vendor").agg(
        F.count(F.lit(1)).alias("systems"), F.sum("rmax").alias("total_rmax"), F.sum("power").alias("total_power"),
        F.max(F.col("rmax") / F.col("power")).alias("best_gflops_per_watt"))
    return attach_files(sums, data).select(
        *FILE_META, "vendor", "systems", "total_rmax", "total_power",
        (F.col("total_rmax") / F.col("total_power")).alias("gflops_per_watt"), "best_gflops_per_watt")


def performance_development_at(spark, base_dir: str) -> DataFrame:
    return performance_development(load_list_data(spark, base_dir))


def vendor_efficiency_at(spark, base_dir: str) -> DataFrame:
    return vendor_efficiency(load_list_data(spark, base_dir))
