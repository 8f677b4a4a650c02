"""Approximate aggregates: distinct systems per list and performance quantiles per file.

Both are single-pass sketches that merge on the map side (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so their memory per
group is fixed however many rows a list or file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.functions.text import decimal_value
from rankline.operators.base import FILE_META, attach_files
from rankline.operators.counts import kept_records
from rankline.operators.base import keyed
from rankline.sources.tables import ListData, load_list_data

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_systems(data: ListData, rsd: float = 0.01) -> DataFrame:
    """Per list, the approximate number of distinct server keys over all its files."""
    return (keyed(data).groupBy("list_name")
            .agg(F.approx_count_distinct("server_key", rsd).cast("double").alias("approx_systems")))


def approx_rmax_quantiles(data: ListData, accuracy: int = 10000) -> DataFrame:
    """Per file, approximate p50, p90 and p99 of Rmax over its deduplicated systems.

    ``percentile_approx`` returns values of the column, with rank error at most
    1/accuracy of the group size.
    """
    values = (kept_records(data, ["rmax"]).select("file_id", decimal_value("rmax").alias("v"))
              .where(F.col("v").isNotNull()))
    q = (values.groupBy("file_id")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("v", list(QUANTILES), accuracy).alias("q")))
    return attach_files(q, data).select(*FILE_META, F.col("n").cast("long"), F.col("q")[0].alias("p50"),
                                        F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_systems_at(spark, base_dir: str) -> DataFrame:
    return approx_distinct_systems(load_list_data(spark, base_dir))


def approx_rmax_quantiles_at(spark, base_dir: str) -> DataFrame:
    return approx_rmax_quantiles(load_list_data(spark, base_dir))
